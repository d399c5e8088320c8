"""Tests for the purchase history features of candidate products."""

from datetime import date

from pyspark.sql import functions as F

from cartcast.plans.recommenders.two_stage import CandidateGenerator
from cartcast.sources.dataset import Dataset
from tests import shops


def test_candidates_have_point_in_time_history_and_explode_without_shuffle(
    spark, shop, frame
):
    history = [
        ("2020-08-01", 1),
        ("2020-08-05", 1),
        ("2020-08-12", 1),
        ("2020-08-17", 2),
        ("2020-08-18", 2),
        (None, 2),
    ]
    data_dir = shop(
        customers=[[7]],
        products=[[1, "toys", "kites"], [2, "toys", "balls"]],
        purchases=[shops.make_purchase(day, 7, product) for day, product in history],
    )
    early_cutoff = date(2020, 8, 10)
    late_cutoff = date(2020, 8, 17)
    cutoffs_df = frame(
        "cutoff date, customer_id long",
        [(early_cutoff, 7), (late_cutoff, 7), (late_cutoff, 8)],
    )
    candidates = CandidateGenerator(
        cutoffs_df, Dataset.open(spark, data_dir), date(2020, 9, 7), popular=1
    ).of(F.lit(True))
    plan = candidates._jdf.queryExecution().executedPlan().toString()
    history_cols = (
        "times_bought",
        "days_since_bought",
        "family_purchases",
        "department_purchases",
    )
    result = candidates.select(
        "cutoff",
        "customer_id",
        "product_id",
        *(f"features.{name}" for name in history_cols),
    )
    assert sorted(result.collect()) == [
        (early_cutoff, 7, 1, 2, 5, 2, 2),
        (late_cutoff, 7, 1, 3, 5, 3, 4),
        (late_cutoff, 7, 2, 1, 0, 1, 4),
        (late_cutoff, 8, 1, 0, None, 0, 0),
    ]
    assert "Exchange hashpartitioning" not in plan
