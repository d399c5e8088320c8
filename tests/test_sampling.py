"""Tests for negative sampling and the training set."""

import math
from collections import Counter, defaultdict

import pytest

from cartcast.operators import links
from cartcast.plans.labels import sample_negatives, sample_unlinked_negatives
from cartcast.plans.stages import inputs
from tests import shops
from tests.comparison import assert_same_rows, run_job_sql

CATALOGUE = [3, 4, 5, 90, 10**12, *range(2000, 2045, 3)]


def assert_near_expectation(counts: Counter, expected: dict) -> None:
    assert set(counts) <= set(expected)
    assert all(
        abs(counts[key] - mean) <= 5 * math.sqrt(mean) for key, mean in expected.items()
    )


def test_duplicate_rows_get_independent_uniform_samples(spark, shop, monkeypatch):
    data_dir = shop(
        products=[[key] for key in CATALOGUE],
        train_links=[(None, None, "[3 3]")] * 2500,
    )
    samples = sample_negatives(spark, data_dir).collect()
    assert len(samples) == 5000
    assert_near_expectation(
        Counter(row.product_id for row in samples),
        dict.fromkeys(CATALOGUE, 5000 / len(CATALOGUE)),
    )
    monkeypatch.setattr(links, "COPIES_PER_TASK", 7)
    assert_same_rows(sample_negatives(spark, data_dir).collect(), samples)


@pytest.mark.parametrize("job", [sample_negatives, sample_unlinked_negatives])
def test_samples_depend_on_seed_but_not_row_order_or_partitioning(
    spark, awkward_dir, shop, configure, job
):
    baseline = job(spark, awkward_dir).collect()
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    reversed_dir = shop(
        **{name: rows[::-1] for name, rows in shops.make_edge_case_shop().items()}
    )
    assert_same_rows(job(spark, reversed_dir).collect(), baseline)
    assert Counter(job(spark, awkward_dir, seed=1).collect()) != Counter(baseline)


def test_empty_catalogue_yields_no_sampled_products(spark, shop):
    data_dir = shop(train_links=[("2020-08-31", 1, "[10 20]")])
    assert [row.product_id for row in sample_negatives(spark, data_dir).collect()] == [
        None,
        None,
    ]
    assert sample_unlinked_negatives(spark, data_dir).collect() == []


def test_unlinked_negatives_exclude_positives_and_duplicates(spark, awkward_dir):
    catalogue = {row[0] for row in shops.make_edge_case_shop()["products"]}
    positives = defaultdict(set)
    negatives = defaultdict(dict)
    for split, _, customer, product in run_job_sql(inputs.linked_products, awkward_dir):
        if customer is not None:
            positives[split, customer].add(product)
    for row in sample_unlinked_negatives(spark, awkward_dir).collect():
        negatives[row.split, row.customer_id][row.draw_no] = row.product_id
    assert set(negatives) <= set(positives)
    for key, positive_ids in positives.items():
        expected_count = min(len(positive_ids), len(catalogue - positive_ids))
        assert sorted(negatives[key]) == list(range(1, expected_count + 1))
        assert (
            len(set(negatives[key].values()) & (catalogue - positive_ids))
            == expected_count
        )


@pytest.mark.parametrize("linked", [2, 9])
def test_unlinked_negatives_are_uniform(spark, shop, linked):
    rows = [
        ("2020-08-31", customer, str(CATALOGUE[:linked])) for customer in range(2000)
    ]
    samples = sample_unlinked_negatives(
        spark, shop(products=[[key] for key in CATALOGUE], train_links=rows)
    ).collect()
    eligible = CATALOGUE[linked:]
    for draw_no in (1, linked):
        counts = Counter(row.product_id for row in samples if row.draw_no == draw_no)
        assert_near_expectation(counts, dict.fromkeys(eligible, 2000 / len(eligible)))
