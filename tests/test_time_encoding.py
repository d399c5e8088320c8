"""Tests for encoding dates and timestamps as model features."""

from datetime import date, datetime

import numpy as np

from cartcast.models.encoding import MISSING_SENTINEL, FeatureEncoder
from cartcast.session import checkpoint


def test_encodes_epoch_days_with_one_timestampdiff_per_timestamp(frame):
    temporal_values = [
        (date(2020, 9, 14), datetime(2020, 9, 14, 8)),
        (date(1, 1, 1), datetime(1969, 12, 31, 17, 59, 59, 500_000)),
        (None, None),
    ]
    df = checkpoint(
        frame(
            "place int, features struct<day: date, moment: timestamp_ntz>",
            enumerate(temporal_values),
        )
    )
    encoded_df = FeatureEncoder.fit(df).encode(df).select("place", "encoded")
    assert dict(encoded_df.collect()) == {
        0: [18_519, float(np.float32(18_519 + 1 / 3))],
        1: [-719_162, -0.25],
        2: [MISSING_SENTINEL, MISSING_SENTINEL],
    }
    assert (
        encoded_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("timestampdiff")
        == 1
    )
