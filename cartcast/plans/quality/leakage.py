"""Measure label leakage in features computed over the full purchase log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.functions.dates import purchase_date
from cartcast.operators.links import distinct_links, with_cutoff
from cartcast.operators.ranking import PAIR_KEYS
from cartcast.sources.tables import read_links, read_table


def audit_label_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per split and cutoff, the links and customers with post-cutoff purchases and the links in both splits.

    High counts mean that validation metrics are overly optimistic; use point-in-time features to avoid this.
    """
    return label_leakage(
        read_links(spark, data_dir), read_table(spark, data_dir, "purchases")
    )


def label_leakage(links: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the leakage counts from the raw link rows of both splits and a purchase log."""
    cutoff = F.col("cutoff")
    pair_window = Window.partitionBy(*PAIR_KEYS)
    pair_date_ranges = purchases.groupBy(*PAIR_KEYS).agg(
        F.min(purchase_date()).alias("first_day"),
        F.max(purchase_date()).alias("last_day"),
    )
    last_purchase_dates = purchases.groupBy("customer_id").agg(
        F.max(purchase_date()).alias("last_visit")
    )
    link_counts = {
        "links": F.count("*"),
        "seen_after": F.count_if(F.col("last_day") > cutoff),
        "seen_before": F.count_if(F.col("first_day") <= cutoff),
        "in_other_split": F.count_if("in_both"),
    }
    return (
        distinct_links(with_cutoff(links), "split", "cutoff")
        .withColumn(
            "in_both",
            F.min("split").over(pair_window) != F.max("split").over(pair_window),
        )
        .join(pair_date_ranges, [*PAIR_KEYS], "left")
        .groupBy("split", "cutoff", "customer_id")
        .agg(*(count.alias(name) for name, count in link_counts.items()))
        .join(last_purchase_dates, "customer_id", "left")
        .groupBy("split", "cutoff")
        .agg(
            *(F.sum(name).alias(name) for name in link_counts),
            F.count("*").alias("customers"),
            F.count_if(F.col("last_visit") > cutoff).alias("leaking_customers"),
        )
    )
