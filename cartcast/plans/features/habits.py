"""Customer behaviour features: recent activity, purchase frequency, department affinity and price sensitivity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.defaults import SCORING_DATE
from cartcast.functions.dates import (
    purchased_on_or_before,
    purchased_within,
    purchase_date,
)
from cartcast.functions.prices import non_nan_price, positive_price
from cartcast.operators.features import aggregate_by_key, median_prices
from cartcast.operators.joins import broadcast_if_small, lookup_join
from cartcast.sources.tables import read_table, read_tables

ACTIVITY_WINDOWS = (7, 28, 91)


def customer_recent_activity(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Compute each customer's purchase count, spend and distinct products over the last 7, 28 and 91 days."""
    return recent_activity(
        *read_tables(spark, data_dir, "customers", "purchases"), as_of
    )


def customer_purchase_gaps(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Summarise the days between each customer's visits and flag whether the next visit is overdue."""
    return purchase_gaps(read_table(spark, data_dir, "purchases"), as_of)


def customer_department_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's share of purchases per department, and its lift over the overall share."""
    return department_affinity(*read_tables(spark, data_dir, "purchases", "products"))


def customer_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and by how much each customer pays less than a product's median price."""
    return price_position(read_table(spark, data_dir, "purchases"))


def recent_activity(
    customers: DataFrame,
    purchases: DataFrame,
    as_of: date,
    windows: Sequence[int] = ACTIVITY_WINDOWS,
) -> DataFrame:
    """Return one row per customer with activity metrics for each lookback window.

    Purchases older than every window are pre-aggregated to one row per customer before the shuffle.
    """
    product_aggs, customer_aggs = [], {}
    for days in windows:
        in_window = purchased_within(days, as_of)
        count_col = f"purchases_{days}d"
        spend_col = f"spent_{days}d"
        product_aggs += [
            F.count_if(in_window).alias(count_col),
            F.sum(F.when(in_window, non_nan_price())).alias(spend_col),
        ]
        customer_aggs |= {count_col: F.sum(count_col), spend_col: F.sum(spend_col)}
        customer_aggs[f"products_{days}d"] = F.count(
            F.when(F.col(count_col) > 0, F.col("recent_product"))
        )
    recent_product = F.when(
        purchased_within(max(windows), as_of), F.col("product_id")
    ).alias("recent_product")
    activity = (
        purchases.filter(purchased_on_or_before(as_of))
        .groupBy("customer_id", recent_product)
        .agg(*product_aggs, F.max(purchase_date()).alias("last_day"))
        .groupBy("customer_id")
        .agg(
            *(agg_expr.alias(name) for name, agg_expr in customer_aggs.items()),
            F.datediff(F.lit(as_of), F.max("last_day")).alias("days_since_last"),
        )
    )
    all_customers = customers.select("customer_id").join(
        activity, "customer_id", "left"
    )
    return all_customers.withColumns(
        {name: F.zeroifnull(name) for name in customer_aggs}
    )


def purchase_gaps(purchases: DataFrame, as_of: date) -> DataFrame:
    """Return one row per buyer with statistics on the gaps between visits.

    A visit is a day with purchases, so each buyer's array is bounded by the number of days in the log.
    """
    days, gaps = F.col("days"), F.col("gaps")
    gap_count = F.size(days) - 1
    visit_gaps = F.zip_with(
        F.slice(days, 2, gap_count), F.slice(days, 1, gap_count), F.datediff
    )
    middle_gaps = (
        F.get(gaps, (position / 2).cast("int"))
        for position in (gap_count - 1, gap_count)
    )
    return (
        aggregate_by_key(
            purchases.filter(purchased_on_or_before(as_of)),
            "customer_id",
            F.collect_set(purchase_date()).alias("days"),
        )
        .withColumn("days", F.sort_array(days))
        .withColumn("gaps", F.sort_array(visit_gaps))
        .select(
            "customer_id",
            F.size(days).cast("bigint").alias("visits"),
            F.try_divide(
                F.datediff(F.array_max(days), F.array_min(days)), gap_count
            ).alias("mean_gap"),
            (sum(middle_gaps) / 2).alias("median_gap"),
            F.array_max(gaps).alias("max_gap"),
            F.datediff(F.lit(as_of), F.array_max(days)).alias("days_since_last"),
        )
        .withColumn("overdue", F.col("days_since_last") > F.col("median_gap"))
    )


def department_affinity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return the purchase share, lift and rank for each customer and department they bought from."""
    purchase_count = F.col("purchases")
    customer_window = Window.partitionBy("customer_id")
    counts = (
        purchases.join(
            broadcast_if_small(products.select("product_id", "department")),
            "product_id",
        )
        .filter(F.col("customer_id").isNotNull() & F.col("department").isNotNull())
        .groupBy("customer_id", "department")
        .agg(F.count("*").alias("purchases"))
    )
    department_totals = counts.groupBy("department").agg(
        F.sum(purchase_count).alias("sales")
    )
    overall_share = F.col("sales") / department_totals.agg(F.sum("sales")).scalar()
    share = purchase_count / F.sum(purchase_count).over(customer_window)
    return lookup_join(
        counts,
        department_totals.select("department", overall_share.alias("overall")),
        "department",
    ).select(
        *counts.columns,
        share.alias("share"),
        (share / F.col("overall")).alias("lift"),
        F.row_number()
        .over(customer_window.orderBy(purchase_count.desc(), "department"))
        .alias("taste_rank"),
    )


def price_position(purchases: DataFrame) -> DataFrame:
    """Return discount metrics for each customer with at least one positively priced purchase."""
    price = F.col("price")
    median_price = F.col("usual_price")
    product_prices = broadcast_if_small(
        median_prices(purchases, "product_id").drop("observations")
    )
    return aggregate_by_key(
        purchases.filter(positive_price().isNotNull()).join(
            product_prices, "product_id"
        ),
        "customer_id",
        F.count("*").alias("priced_purchases"),
        F.count_if(price < median_price).alias("discounted"),
        (F.count_if(price < median_price) / F.count("*")).alias("discount_share"),
        F.avg(price / median_price).alias("price_ratio"),
    )
