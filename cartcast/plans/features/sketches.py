"""Approximate aggregates from fixed-size sketches, for when exact results would require shuffling the purchase log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.dates import purchase_date
from cartcast.functions.prices import finite_price, sum_or_zero
from cartcast.operators.ranking import PAIR_KEYS, drop_null_ids
from cartcast.session import resolve_output_dir, get_parallelism
from cartcast.sources.stored import publish_table
from cartcast.sources.tables import read_table

# A sketch keeps the 2^13 smallest customer hashes: exact up to that many buyers, about 1.1% relative error beyond.
SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per product and month, with totals, from stored sketches."""
    sketches = build_buyer_sketches(read_table(spark, data_dir, "purchases"))
    return merge_buyer_sketches(
        publish_table(
            sketches, f"{resolve_output_dir(spark, output_dir)}/buyer_summaries"
        )
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, bins: int = 32
) -> DataFrame:
    """Estimate the cut points that divide each numeric feature into equal-frequency bins."""
    return feature_quantiles(read_table(spark, data_dir, "purchases"), bins)


def build_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Compute the purchase count and a theta sketch of the buyers for each product and month.

    Unlike HyperLogLog's running estimate, a theta sketch's estimate depends only on the set of buyers, not on
    row order or duplicates.
    """
    return (
        drop_null_ids(purchases.filter(F.col("time_date").isNotNull()))
        .groupBy("product_id", F.trunc(purchase_date(), "month").alias("month_start"))
        .agg(
            F.count("*").alias("purchases"),
            F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
    )


def merge_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches from one or more loads by product, by month, by both and overall."""
    distinct_buyers = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS))
    return sketches.cube("product_id", "month_start").agg(
        F.sum("purchases").alias("purchases"), distinct_buyers.alias("buyers")
    )


def feature_quantiles(purchases: DataFrame, bins: int) -> DataFrame:
    """Return ``bins - 1`` cut points for the price and for each numeric customer and product feature.

    Each task sends one sketch per feature to the final merge, so the input is coalesced to a few partitions per core.
    """
    price = finite_price()
    row_count = F.count("*").cast("double")

    def build_feature_map(key: str, **features: Column) -> Column:
        return F.when(
            F.col(key).isNotNull(),
            F.map_from_arrays(F.lit([*features]), F.array(*features.values())),
        )

    customer_features = build_feature_map(
        "customer_id", total_purchases=row_count, total_spent=sum_or_zero(price)
    )
    product_features = build_feature_map(
        "product_id", popularity=row_count, average_price=F.avg(price)
    )
    grouped = purchases.groupingSets([[key] for key in PAIR_KEYS], *PAIR_KEYS)
    entity_features = grouped.agg(
        F.coalesce(customer_features, product_features).alias("own")
    )
    cut_points = F.percentile_approx(
        "value", [i / bins for i in range(1, bins)], QUANTILE_ACCURACY
    )
    return (
        purchases.select(F.lit("price").alias("feature"), price.alias("value"))
        .union(entity_features.select(F.explode("own")))
        .filter(F.col("value").isNotNull())
        .coalesce(4 * get_parallelism(purchases.sparkSession))
        .groupBy("feature")
        .agg(F.count("*").alias("n"), cut_points.alias("cuts"))
        .select("feature", "n", F.posexplode("cuts").alias("at", "cut"))
        .select("feature", (F.col("at") + 1).alias("cut_no"), "n", "cut")
    )
