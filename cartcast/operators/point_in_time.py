"""Point-in-time features, computed as of a cutoff to prevent leakage from later purchases.

Purchases are first aggregated to one row per key and day, then unioned with the cutoff rows. A running
aggregate is evaluated at each cutoff. Regardless of a key's purchase volume, its window partition holds at
most two rows per calendar day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.dates import purchase_date
from cartcast.operators import features


def distinct_cutoffs(df: DataFrame) -> list[date]:
    """Return the distinct ``cutoff`` dates, ascending. Safe to collect, as there is at most one per day."""
    return sorted(
        row.cutoff for row in df.select("cutoff").distinct().collect() if row.cutoff
    )


def cross_join_cutoffs(df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Repeat each row once per cutoff, adding a ``cutoff`` column."""
    cutoff_dates = F.lit([cutoff.isoformat() for cutoff in cutoffs]).cast("array<date>")
    return df.select(F.explode(cutoff_dates).alias("cutoff"), "*")


def customer_features_as_of(
    spine: DataFrame, purchases: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute customer features for ``spine``: distinct ``(cutoff, customer_id)`` rows with these cutoffs."""
    timeline, window = _build_timeline(
        spine, purchases, "customer_id", cutoffs, features.customer_aggregates()
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    running_aggs = {
        name: agg.over(running_window)
        for name, agg in features.merge_customer_aggregates().items()
    }
    return (
        timeline.withColumns(running_aggs)
        .filter("is_point")
        .select("cutoff", "customer_id", *running_aggs)
    )


def product_features_as_of(
    products: DataFrame, purchases: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute product features for each of ``products`` at each cutoff."""
    spine = cross_join_cutoffs(products.select("product_id"), cutoffs)
    timeline, window = _build_timeline(
        spine, purchases, "product_id", cutoffs, features.price_moments()
    )
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    price_count = F.col("priced")
    mean = F.col("average_price")
    prior_count = F.sum(price_count).over(prior_window)
    prior_mean = F.try_divide(F.sum(price_count * mean).over(prior_window), prior_count)
    # Variance update (Chan, Golub and LeVeque): each day adds its within-group and between-group sums of squares.
    between_ss = (
        (mean - prior_mean) ** 2
        * price_count
        * F.try_divide(prior_count, prior_count + price_count)
    )
    running_stats = timeline.select(
        "cutoff",
        "product_id",
        "is_point",
        F.sum("popularity").over(prior_window).alias("popularity"),
        prior_count.alias("priced"),
        prior_mean.alias("average_price"),
        (F.col("scatter") + F.zeroifnull(between_ss)).alias("added_scatter"),
    )
    return (
        running_stats.withColumn("scatter", F.sum("added_scatter").over(prior_window))
        .filter("is_point")
        .select(
            "cutoff", "product_id", "average_price", features.price_std(), "popularity"
        )
    )


def _build_timeline(
    spine: DataFrame,
    purchases: DataFrame,
    key: str,
    cutoffs: Sequence[date],
    aggregates,
):
    """Return the daily aggregates unioned with the spine, and a window that sorts spine rows last within a day."""
    min_cutoff, max_cutoff = (
        F.lit(fn(cutoffs, default=date.min).isoformat()).cast("date")
        for fn in (min, max)
    )
    daily = (
        purchases.filter(F.col(key).isNotNull() & (purchase_date() <= max_cutoff))
        .groupBy(key, F.greatest(purchase_date(), min_cutoff).alias("cutoff"))
        .agg(*aggregates, F.lit(False).alias("is_point"))
    )
    spine_rows = spine.select(key, "cutoff", F.lit(True).alias("is_point"))
    timeline = daily.unionByName(spine_rows, allowMissingColumns=True)
    return timeline, Window.partitionBy(key).orderBy("cutoff", "is_point")
