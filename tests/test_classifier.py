"""Tests for the link classifier and its jobs, using a dataset where each customer buys from one of four departments.

A quarter of the negatives are indistinguishable from positives, so no model can exceed an accuracy of about 0.875.
"""

import math
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from cartcast.models.classifier import BoostingParams
from cartcast.models.encoding import MISSING_SENTINEL, FeatureEncoder
from cartcast.operators import joins
from cartcast.operators.levels import UNSEEN_CODE
from cartcast.streaming import stream_recommend_requests

# Used to test the code around model training. Training itself is tested with the default parameters.
SMALL_BOOSTING_CONFIG = BoostingParams(trees=3)


def auc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return (
        1 + np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean()
    ) / 2


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_encoder_indexes_every_category_and_resolves_features_by_name(
    spark, frame, output, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [[(f"c{n:04}", date(1970, 1, 11), 0.5)] for n in [*range(5000), *[99] * 500]]
    train_df = frame("features struct<code: string, day: date, size: double>", rows)
    FeatureEncoder.fit(train_df).save(output)
    encoder = FeatureEncoder.load(spark, output)
    codes = {
        row.features.code: row.encoded[0] for row in encoder.encode(train_df).collect()
    }
    assert codes == {f"c{n:04}": n for n in range(5000)}

    values = [
        (2.5, date(1970, 1, 3), "c0099"),
        (math.nan, None, "c0000"),
        (None, None, "new"),
        (math.inf, None, None),
    ]
    reordered_df = frame(
        "features struct<size: double, day: date, code: string>",
        [[value] for value in values],
    )
    assert sorted(row.encoded for row in encoder.encode(reordered_df).collect()) == [
        [MISSING_SENTINEL, MISSING_SENTINEL, MISSING_SENTINEL],
        [UNSEEN_CODE, MISSING_SENTINEL, MISSING_SENTINEL],
        [0, MISSING_SENTINEL, MISSING_SENTINEL],
        [99, 2, 2.5],
    ]
    with pytest.raises(ValueError, match="needs day as a time, but it is absent"):
        encoder.encode(frame("features struct<code: string>", []))
