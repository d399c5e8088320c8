"""Tests that vectorized scoring matches MLlib's row-by-row scoring, before and after saving the model."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel

from cartcast.models.classifier import BoostingParams, SavedModel, TrainingData

PAIRS_SCHEMA = "pair_key long, label int, features struct<size: double, tiny: double, colour: string>"


@pytest.fixture(scope="module")
def pairs(frame):
    """Return pairs with missing, negative and very small values, so split thresholds include signs and exponents."""
    rows = [
        (
            key,
            int(key % 7 == 0 or size + tiny > noise),
            (size * 1e9 if key % 7 else None, tiny * 1e-9, f"c{key % 5}"),
        )
        for key, (size, tiny, noise) in enumerate(
            np.random.default_rng(4).normal(size=(900, 3)).tolist()
        )
    ]
    return frame(
        PAIRS_SCHEMA,
        [*rows, (-1, 0, (None, None, None)), (-2, 1, (np.nan, np.inf, "unseen"))],
    )


@pytest.fixture(scope="module")
def train(pairs):
    return TrainingData.of(pairs.filter("pair_key >= 0"))


def collect_scores(scored_df) -> dict[int, float]:
    return dict(scored_df.select("pair_key", "score").collect())


@pytest.mark.parametrize("depth", [0, 5, 16])
def test_scores_match_mllib_without_row_by_row_transform(
    spark, pairs, train, output, monkeypatch, depth
):
    model = train.fit(
        BoostingParams(trees=4, max_depth=depth, learning_rate=0.3, pairs_per_leaf=1)
    )
    assert (model.classifier.trees[0].numNodes > 255) == (depth == 16)
    expected = collect_scores(model.score_encoded(model.encoding.encode(pairs)))
    loaded_model = SavedModel.load(spark, model.save(spark, output))

    monkeypatch.setattr(
        GBTClassificationModel,
        "transform",
        lambda *_: pytest.fail("Pairs were scored row by row"),
    )
    actual = collect_scores(model.score(pairs))
    assert actual == pytest.approx(expected, abs=1e-12, rel=0)
    assert collect_scores(loaded_model.score(pairs.repartition(3))) == actual
    assert loaded_model.score(pairs, "chance").columns == [*pairs.columns, "chance"]
    assert collect_scores(loaded_model.score(pairs.filter("pair_key < -2"))) == {}
