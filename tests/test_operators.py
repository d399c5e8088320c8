"""Tests that compare distributed operators with brute-force results, using many small partitions and blocks."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartcast.operators import features, joins, ordering, point_in_time, ranking
from cartcast.operators.overlap import cooccurring_product_pairs
from cartcast.operators.product_index import ProductIndex
from cartcast.plans.features import enrich_customers, enrich_products
from cartcast.plans.graph import random_walk
from cartcast.sources.tables import read_tables
from tests.comparison import assert_same_rows
from tests.shops import NAN, make_purchase


@pytest.fixture
def many_partitions(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("size", [0, 3, 500])
def test_row_numbers_are_consecutive(frame, many_partitions, size):
    values = random.Random(1).sample(range(-(10**12), 10**12), size)
    numbered_df, count = ordering.with_row_number(
        frame("value long", zip(values)), ["value"], "place", start=1
    )
    assert count == size
    assert_same_rows(numbered_df.collect(), zip(sorted(values), itertools.count(1)))


def test_running_totals_span_range_partitions(frame, many_partitions):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"g{rng.randrange(40)}"]),
            pos,
            rng.randrange(9),
        )
        for pos in range(700)
    ]
    df = frame("key string, at int, n long", rows)
    totals_df = ordering.with_running_totals(df, ["key"], [F.desc("at")], ["n"])
    expected = [
        (
            key,
            pos,
            n,
            sum(m for k, p, m in rows if k == key and p > pos),
            sum(m for k, _, m in rows if k == key),
        )
        for key, pos, n in rows
    ]
    assert_same_rows(totals_df.collect(), expected)
    hot_key_df = totals_df.withColumn("task", F.spark_partition_id()).filter(
        "key = 'hot'"
    )
    assert hot_key_df.select("task").distinct().count() > 2


def test_lower_median_is_exact(frame, many_partitions):
    rng = random.Random(3)
    groups = {
        size: [rng.randrange(size) / 4 for _ in range(size)]
        for size in (1, 2, 3, 4, 50, 601)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = ordering.lower_median(
        frame("key int, value double", rows), ["key"], "value", "median"
    )
    assert_same_rows(
        medians.collect(),
        [(key, statistics.median_low(values), key) for key, values in groups.items()],
    )


def test_lookup_join_splits_skewed_key_when_joining_an_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "xxhash64(id) as load"
    )
    joined_df = joins.lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max(F.col("load") / F.col("count")))
    )


def test_lookup_join_rejects_duplicate_column_names(frame):
    df = frame("key int, note string", [(1, "a")])
    with pytest.raises(ValueError, match="note"):
        joins.lookup_join(df, df, "key")


@pytest.mark.parametrize("limit, broadcast", [(10**6, True), (100, False)])
def test_broadcast_depends_on_measured_size(
    spark, configure, monkeypatch, limit, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    products = spark.range(50).toDF("product_id")
    wide_row_df = spark.range(1).selectExpr(
        "id as product_id", "array(repeat('x', 500)) as notes"
    )
    for joined_df in (
        products.join(joins.broadcast_if_small(wide_row_df), "product_id"),
        products.join(ProductIndex.of(products).table, "product_id"),
        products.transform(joins.make_key_prefilter(products, "product_id")),
    ):
        assert ("Broadcast" in get_final_plan(joined_df)) == broadcast


def test_recommendations_are_top_k_thresholded_and_sorted_by_ascending_score(frame):
    scores = [(1, product, 0.5 + product / 100) for product in range(1, 15)]
    scores += [
        (2, 10, 0.5),
        (2, 20, 0.49),
        (2, 30, 0.9),
        (3, 10, 0.1),
        (4, 10, 0.7),
        (4, 20, 0.7),
    ]
    ranked = ranking.filter_by_threshold(
        ranking.top_products(
            frame("customer_id long, product_id long, score double", scores)
        )
    )
    requests = frame(
        "request_pos long, customer_id long", enumerate([1, 2, 3, 4, None, 2])
    )
    result = ranking.join_lists_to_requests(
        requests, ranking.collect_customer_lists(ranked)
    ).orderBy("request_pos")
    assert [row.product_ids for row in result.collect()] == [
        [*range(3, 15)],
        [10, 30],
        [],
        [20, 10],
        [],
        [10, 30],
    ]
    assert dict(ranking.collect_customer_lists(ranked, best_first=True).collect())[
        2
    ] == [30, 10]


@pytest.mark.parametrize("block_size", [1000, 7])
def test_cooccurrence_counts_match_brute_force(frame, block_size):
    rng = random.Random(5)
    catalogue = rng.sample(range(10**13), 30)
    basket_items = [(0, product) for product in catalogue[:-1]]
    basket_items += [
        (rng.randrange(400), rng.choice([*catalogue[:-1], -5])) for _ in range(3000)
    ]
    baskets = defaultdict(set)
    for basket, product in basket_items:
        baskets[basket] |= {product} - {-5}
    counts = Counter(
        pair for items in baskets.values() for pair in itertools.product(items, items)
    )

    index = ProductIndex.of(
        frame("product_id long", [[product] for product in catalogue])
    )
    pairs = cooccurring_product_pairs(
        frame("basket int, product_id long", basket_items),
        ["basket"],
        index,
        block_size,
    )
    assert_same_rows(
        pairs.select(
            "product_id", "other_product_id", "shared", "groups", "other_groups"
        ).collect(),
        [
            (a, b, shared, counts[a, a], counts[b, b])
            for (a, b), shared in counts.items()
            if a != b
        ],
    )


@pytest.mark.parametrize("steps", [4, 5])
def test_random_walk_with_split_hub_nodes_matches_power_iteration(
    frame, monkeypatch, steps
):
    monkeypatch.setattr(random_walk, "EDGES_PER_PIECE", 4)
    adjacency = np.random.default_rng(8).random((12, 30)) < 0.1
    adjacency[0], adjacency[:, 0] = True, True
    seeds = np.isin(range(12), [0, 3]) / 2
    customer_scores = seeds
    product_scores = np.zeros(30)
    for _ in range(steps):
        to_customers = adjacency @ (product_scores / adjacency.sum(axis=0))
        to_products = (customer_scores / adjacency.sum(axis=1)) @ adjacency
        customer_scores = 0.85 * to_customers + 0.15 * seeds
        product_scores = 0.85 * to_products

    purchases = frame(
        "customer_id long, product_id long",
        [*np.argwhere(adjacency).tolist(), (0, 0), (None, 1)],
    )
    result = random_walk.random_walk(
        purchases, frame("customer_id long", zip([0, 3, 3, 99, None])), steps, 0.85
    )
    assert_same_rows(
        result.collect(),
        zip(range(30), adjacency.sum(axis=0).tolist(), product_scores.tolist()),
    )


def test_enrichment_matches_hand_computed_values(spark, shop):
    data_dir = shop(
        customers=[[1], [2], [3], [4]],
        products=[[10], [20], [30], [40]],
        purchases=[
            make_purchase("2020-08-01", 1, 10, 10.0),
            make_purchase("2020-08-03", 1, 10, 20.0),
            make_purchase("2020-08-03", 1, 20, 5.0),
            make_purchase("2020-08-05", 2, 10, 30.0),
            make_purchase(None, 4, 30, NAN),
            make_purchase("2020-08-07", None, 10, 40.0),
        ],
    )
    customers = enrich_customers(
        spark, data_dir, extra=[F.count_distinct("product_id").alias("variety")]
    )
    last_day = F.day("last_purchase_date")
    assert_same_rows(
        customers.select(
            "customer_id", last_day, "total_purchases", "total_spent", "variety"
        ).collect(),
        [
            (1, 3, 3, 35.0, 2),
            (2, 5, 1, 30.0, 1),
            (3, None, None, None, None),
            (4, None, 1, 0.0, 1),
        ],
    )
    assert_same_rows(
        enrich_products(spark, data_dir)
        .select("product_id", "average_price", "price_std", "popularity")
        .collect(),
        [
            (10, 25.0, (500 / 3) ** 0.5, 4),
            (20, 5.0, None, 1),
            (30, None, None, 1),
            (40, None, None, None),
        ],
    )
    with pytest.raises(ValueError, match="tier"):
        enrich_customers(spark, data_dir, extra=[F.count("*").alias("tier")])


def test_pooled_stddev_is_numerically_stable_for_large_similar_prices(spark, shop):
    prices = {1: [98765.43] * 60, 2: [1e7 + cents / 100 for cents in range(60)]}
    rows = [
        make_purchase(f"2020-08-{n % 7 + 1:02}", 1, key, price)
        for key in prices
        for n, price in enumerate(prices[key])
    ]
    products, purchases = read_tables(
        spark, shop(products=[[1], [2]], purchases=rows), "products", "purchases"
    )
    as_of_df = point_in_time.product_features_as_of(
        products, purchases, [date(2020, 7, 1), date(2020, 9, 1)]
    )
    daily_df = purchases.groupBy("product_id", "time_date").agg(
        *features.price_moments()
    )
    pooled_df = features.pool_price_moments(daily_df, "product_id").withColumn(
        "price_std", features.price_std()
    )
    for result in (as_of_df.filter("cutoff = '2020-09-01'"), pooled_df):
        stddevs = dict(result.select("product_id", "price_std").collect())
        assert stddevs == pytest.approx(
            {1: 0, 2: statistics.stdev(prices[2])}, abs=1e-8
        )


def test_constant_prices_have_zero_stddev_across_partitions(spark):
    purchases = spark.range(0, 5000, 1, 7).selectExpr(
        "id % 97 as product_id", "id % 97 + 0.95d as price"
    )
    assert {
        row.price_std for row in features.product_features(purchases).collect()
    } == {0.0}
