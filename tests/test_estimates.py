"""Tests that compare approximate results and fitted models with exact computations."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cartcast.plans import evaluation, features, graph
from cartcast.plans.evaluation.calibration import apply_calibration
from cartcast.plans.features.sketches import build_buyer_sketches, merge_buyer_sketches
from cartcast.plans.graph.co_purchases import similar_products
from cartcast.sources.stored import VersionedFolder
from cartcast.sources.tables import read_table
from tests import shops
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql


@pytest.mark.parametrize(
    "job",
    [
        features.approx_distinct_buyers,
        features.approx_feature_quantiles,
        features.cluster_customers,
        graph.approx_similar_products,
        evaluation.bootstrap_accuracy_interval,
        evaluation.calibrate_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_small_buyer_counts_are_exact(spark, awkward_dir):
    reference_sql = """
        SELECT product_id, CAST(date_trunc('month', time_date) AS DATE) AS month_start,
               count(*) AS purchases, count(DISTINCT customer_id) AS buyers
        FROM purchases WHERE time_date IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY CUBE (1, 2)"""
    assert_matches_sql(
        features.approx_distinct_buyers(spark, awkward_dir), reference_sql, awkward_dir
    )


def test_large_buyer_counts_are_within_tolerance_and_ignore_duplicates(spark):
    purchases = spark.range(240_000).selectExpr(
        "make_timestamp_ntz(2020, 1 + int(id % 2), 1, 0, 0, 0) as time_date",
        "id as customer_id",
        "id % 3 as product_id",
    )
    baseline = merge_buyer_sketches(build_buyer_sketches(purchases)).collect()
    assert all(row.buyers == pytest.approx(row.purchases, rel=0.04) for row in baseline)
    duplicated = merge_buyer_sketches(
        build_buyer_sketches(purchases.union(purchases).repartition(5))
    ).collect()
    assert_same_rows(
        duplicated, [(*row[:2], 2 * row.purchases, row.buyers) for row in baseline]
    )


@pytest.mark.parametrize("data", ["awkward_dir", "larger_dir"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reference_sql = """
        WITH p AS (SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM purchases)
        SELECT feature, list(value) FROM (
            SELECT 'price' AS feature, price AS value FROM p
            UNION ALL SELECT unnest(['total_purchases', 'total_spent']), unnest([count(*), coalesce(sum(price), 0)])
                      FROM p WHERE customer_id IS NOT NULL GROUP BY customer_id
            UNION ALL SELECT unnest(['popularity', 'average_price']), unnest([count(*), avg(price)])
                      FROM p WHERE product_id IS NOT NULL GROUP BY product_id)
        WHERE value IS NOT NULL GROUP BY feature"""
    feature_values = {
        feature: np.array(values)
        for feature, values in run_sql(reference_sql, data_dir)[1]
    }
    quantiles = features.approx_feature_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == sorted(
        itertools.product(feature_values, range(1, 32))
    )
    for feature, quantile_no, n, quantile in quantiles:
        is_equal = np.isclose(feature_values[feature], quantile, rtol=1e-9)
        fraction_below = np.mean((feature_values[feature] < quantile) & ~is_equal)
        assert n == len(is_equal) and is_equal.any()
        assert (
            fraction_below - 0.002
            <= quantile_no / 32
            <= fraction_below + is_equal.mean() + 0.002
        )


@pytest.mark.parametrize("sample_size, tolerance", [(100_000, 1e-12), (1500, 0.05)])
def test_similar_products_match_exact_cosine_similarity(
    spark, shop, sample_size, tolerance
):
    rng = random.Random(7)
    buyers = {
        key: set(
            rng.sample(range(key % 3 * 5000, key % 3 * 5000 + 8000), 400 * key + 4)
        )
        for key in range(14)
    }
    rows = [
        shops.make_purchase(None, buyer, key)
        for key in buyers
        for buyer in [*buyers[key], None, min(buyers[key])]
    ]
    data_dir = shop(products=[[key] for key in range(13)], purchases=rows)
    exact = {
        (a, b): len(buyers[a] & buyers[b]) / math.sqrt(len(buyers[a]) * len(buyers[b]))
        for a, b in itertools.combinations(range(1, 13), 2)
    }
    actual = graph.approx_similar_products(
        spark, data_dir, sample_size=sample_size
    ).collect()
    assert (
        {row[:2] for row in actual}
        >= {pair for pair, value in exact.items() if value >= 0.2 + tolerance}
        != set()
    )
    for a, b, a_buyers, b_buyers, similarity in actual:
        assert (a_buyers, b_buyers) == (len(buyers[a]), len(buyers[b]))
        assert 0.2 <= similarity == pytest.approx(exact[a, b], abs=tolerance)


def test_rare_product_is_not_similar_to_popular_product_with_superset_of_buyers(
    spark, frame
):
    buyers = spark.range(200_000).withColumnRenamed("id", "customer_id")
    product_expr = (
        "explode(if(customer_id % 2 = 0, array(-1L, -2L), array(-1L))) AS product_id"
    )
    popular_df = buyers.selectExpr("customer_id", product_expr)
    rare_df = buyers.filter("customer_id < 7500").selectExpr(
        "customer_id", "customer_id DIV 5 AS product_id"
    )
    products = frame("product_id long", zip(range(-2, 1500)))
    (actual,) = similar_products(
        popular_df.union(rare_df), products, 0.2, 5, sample_size=512, seed=73
    ).collect()
    assert actual == (-2, -1, 100_000, 200_000, pytest.approx(math.sqrt(0.5), abs=0.1))


def test_bootstrap_matches_analytic_standard_error(spark, larger_dir):
    per_customer_sql = """
        SELECT model_name, list(hits), list(n) FROM (
            SELECT model_name, count(*) FILTER ((score >= 0.5) = (bought = 1)) AS hits, count(*) AS n FROM scored_pairs
            WHERE customer_id IS NOT NULL AND bought IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
            GROUP BY model_name, customer_id)
        GROUP BY model_name"""
    intervals = {
        row.model_name: row
        for row in evaluation.bootstrap_accuracy_interval(spark, larger_dir).collect()
    }
    for model_name, correct_counts, row_counts in run_sql(per_customer_sql, larger_dir)[
        1
    ]:
        accuracy = sum(correct_counts) / sum(row_counts)
        actual = intervals[model_name]
        error = np.linalg.norm(
            np.array(correct_counts) - accuracy * np.array(row_counts)
        ) / sum(row_counts)
        assert (actual.customers, actual.accuracy) == (len(row_counts), accuracy)
        assert actual.std_error == pytest.approx(error, rel=0.2)
        assert (actual.low, actual.high) == pytest.approx(
            (accuracy - 1.96 * error, accuracy + 1.96 * error), abs=error
        )
    assert sorted(
        evaluation.bootstrap_accuracy_interval(spark, larger_dir).collect()
    ) == sorted(intervals.values())


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_calibration_converges_to_maximum_likelihood(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fits_df = evaluation.calibrate_scores(spark, data_dir)
    scored_df = read_table(spark, data_dir, "scored_pairs")
    valid_df = scored_df.filter("bought in (0, 1) and score between 0 and 1")
    for fit in fits_df.filter("model_name in ('incumbent', 'challenger')").collect():
        model_df = valid_df.filter(F.col("model_name") == fit.model_name)
        scores, labels = np.array(model_df.select("score", "bought").collect()).T
        clipped = scores.clip(1e-6, 1 - 1e-6)
        x = np.log(clipped / (1 - clipped))
        calibrated = 1 / (1 + np.exp(-(fit.slope * x + fit.intercept)))
        losses = [
            -np.log(np.where(labels == 1, p, 1 - p)).mean()
            for p in (clipped, calibrated)
        ]
        assert [
            np.mean(calibrated - labels),
            np.mean((calibrated - labels) * x),
        ] == pytest.approx([0, 0], abs=1e-10)
        assert [fit.pairs, fit.log_loss_before, fit.log_loss_after] == pytest.approx(
            [len(x), *losses]
        )
        assert apply_calibration(model_df, fits_df).agg(F.avg("score")).first()[
            0
        ] == pytest.approx(labels.mean())


def test_calibration_is_null_without_unique_maximum_likelihood(spark, shop):
    cases = {
        "one class": [(0.2, 1), (0.9, 1)],
        "separated": [(0.2, 1), (0.9, 0)],
        "touching": [(0.2, 0), (0.5, 0), (0.5, 1), (0.9, 1)],
        "constant": [(0.5, 0), (0.5, 1)],
        "barely overlapping": [(0.0, 0)] * 50
        + [(0.5001, 0), (0.5, 1)]
        + [(1.0, 1)] * 50,
    }
    rows = [
        (None, None, name, score, label)
        for name in cases
        for score, label in cases[name]
    ]
    fits = evaluation.calibrate_scores(spark, shop(scored_pairs=rows)).collect()
    assert [fit.model_name for fit in fits if fit.slope is not None] == [
        "barely overlapping"
    ]
    assert len(fits) == 5 and all(fit.log_loss_before > 0 for fit in fits)


def test_clusters_are_compact_and_model_can_be_reloaded(spark, larger_dir, output):
    result = features.cluster_customers(spark, larger_dir, output)
    reference_sql = """
        SELECT customer_id, CAST(DATE '2020-09-14' - CAST(max(time_date) AS DATE) AS INTEGER) AS recency,
               ln(1 + count(*)) AS log_purchases,
               ln(1 + coalesce(sum(price) FILTER (isfinite(price) AND price > 0), 0)) AS log_spent
        FROM purchases WHERE customer_id IS NOT NULL AND time_date < '2020-09-15' GROUP BY customer_id"""
    assert_matches_sql(result.drop("segment"), reference_sql, larger_dir)

    table = np.array(result.drop("customer_id").collect())
    points = (table[:, :3] - table[:, :3].mean(axis=0)) / table[:, :3].std(axis=0)
    segments = table[:, 3].astype(int)
    assert set(segments) == set(range(8))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.2 * (points**2).sum()

    model = PipelineModel.load(
        VersionedFolder(spark, f"{output}/segment_model").latest()
    )
    assert_same_rows(
        model.transform(result.drop("segment")).select(*result.columns).collect(),
        result.collect(),
    )


def test_customers_with_identical_features_share_a_cluster(spark, shop):
    rows = [
        shops.make_purchase("2020-09-01", customer, 7, 1.0 + customer % 2)
        for customer in range(6)
    ]
    segments = defaultdict(set)
    for row in features.cluster_customers(spark, shop(purchases=rows)).collect():
        segments[row.segment].add(row.customer_id)
    assert sorted(map(sorted, segments.values())) == [[0, 2, 4], [1, 3, 5]]
