"""Tests for the matrix factorization model and two-stage ranker, using brute-force results and the held-out week."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np

from cartcast.models.classifier import BoostingParams, SavedModel
from cartcast.plans.recommenders import recommend_by_factors, recommend_two_stage
from cartcast.plans.stages.inputs import linked_products
from cartcast.sources.stored import StoredTable
from tests import shops
from tests.comparison import assert_same_rows, read_published_text, run_job_sql


def get_purchase_history(tables: dict, since: datetime = datetime.min) -> list[tuple]:
    """Return timestamped purchases of catalogue products from `since` through the validation cutoff."""
    catalogue = {row[0] for row in tables["products"]}
    purchases = [
        row
        for row in tables["purchases"]
        if row[0] and since <= row[0] < datetime(2020, 9, 8)
    ]
    return [row for row in purchases if row[2] in catalogue]


def get_held_out_purchases(data_dir: str) -> dict[int, set]:
    products_by_customer = defaultdict(set)
    for split, _, customer, product in run_job_sql(linked_products, data_dir):
        if split == "val" and customer is not None:
            products_by_customer[customer].add(product)
    return products_by_customer


def test_factor_recommendations_match_saved_factors(spark, awkward_dir, output):
    results = recommend_by_factors(spark, awkward_dir, output).collect()
    customers = dict(StoredTable(spark, f"{output}/customer_factors").read().collect())
    products = dict(StoredTable(spark, f"{output}/product_factors").read().collect())
    tables = shops.make_edge_case_shop()
    held_out = get_held_out_purchases(awkward_dir)
    history = [row for row in get_purchase_history(tables) if row[1] is not None]
    sales = Counter(row[2] for row in history)
    assert (set(customers), set(products)) == ({row[1] for row in history}, set(sales))
    assert {len(factors) for factors in [*customers.values(), *products.values()]} == {
        16
    }

    def get_top_k(scores: dict) -> list[int]:
        return sorted(scores, key=lambda product: (scores[product], -product))[-12:]

    expected = []
    for position, customer in tables["to_predict"]:
        has_factors = customer in customers
        ids = get_top_k(
            {key: np.dot(customers[customer], products[key]) for key in products}
            if has_factors
            else sales
        )
        hits = (
            bool(held_out[customer] & set(recommended))
            for recommended in (ids, get_top_k(sales))
        )
        expected.append((position, customer, has_factors, ids, *hits))
    assert_same_rows(results, expected)


def test_factor_recommendations_are_empty_without_history(spark, shop):
    assert recommend_by_factors(spark, shop(to_predict=[(1, 7)])).collect() == [
        (1, 7, False, [], False, False)
    ]


def test_factor_model_learns_customer_category_preference(spark, loyal_dir):
    results = [
        row for row in recommend_by_factors(spark, loyal_dir).collect() if row.personal
    ]
    assert (
        np.mean(
            [
                product % 4 == row.customer_id % 4
                for row in results
                for product in row.product_ids
            ]
        )
        > 0.95
    )
    assert sum(row.hit for row in results) > sum(row.bestseller_hit for row in results)


def test_two_stage_ranks_exactly_the_candidate_set(spark, awkward_dir, output):
    results = sorted(
        recommend_two_stage(
            spark, awkward_dir, output, popular=5, boosting=BoostingParams(trees=2)
        ).collect()
    )
    tables = shops.make_edge_case_shop()
    held_out = get_held_out_purchases(awkward_dir)
    sales = Counter(
        row[2] for row in get_purchase_history(tables, since=datetime(2020, 9, 1))
    )
    bestsellers = sorted(
        (row[0] for row in tables["products"]),
        key=lambda product: (-sales[product], product),
    )
    assert [row[:2] for row in results] == sorted(tables["to_predict"])
    for row in results:
        purchased = {
            purchase[2]
            for purchase in get_purchase_history(tables)
            if purchase[1] == row.customer_id is not None
        }
        candidates = purchased | set(bestsellers[:5])
        assert row.candidates == len(candidates)
        assert (
            len(row.product_ids)
            == len(set(row.product_ids) & candidates)
            == min(12, len(candidates))
        )
        assert row.hit == bool(held_out[row.customer_id] & set(row.product_ids))
        assert row.bestseller_hit == bool(
            held_out[row.customer_id] & set(bestsellers[:12])
        )
    assert (
        len(read_published_text(spark, f"{output}/submission").splitlines())
        == len(results) + 1
    )


def test_two_stage_outperforms_bestseller_baseline(spark, loyal_dir):
    results = recommend_two_stage(spark, loyal_dir).collect()
    assert sum(row.hit for row in results) > 1.5 * sum(
        row.bestseller_hit for row in results
    )


def test_two_stage_learns_from_attributes_on_cold_start(spark, shop, output):
    results = recommend_two_stage(
        spark, shop(**shops.make_planted_signal_shop() | {"purchases": []}), output
    ).collect()
    known_customers = [row for row in results if row.customer_id in range(1000, 1120)]
    assert (
        np.mean(
            [
                product % 4 == row.customer_id % 4
                for row in known_customers
                for product in row.product_ids
            ]
        )
        > 0.9
    )
    history_cols = {
        "times_bought",
        "days_since_bought",
        "family_purchases",
        "department_purchases",
    }
    assert set(SavedModel.load(spark, f"{output}/ranker").encoding.names) >= {
        *shops.FEATURE_COLUMNS[1:],
        *history_cols,
    }
