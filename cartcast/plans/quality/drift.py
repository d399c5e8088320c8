"""Feature drift between the training and scoring customer populations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators.features import history_band, aggregate_by_key
from cartcast.sources.tables import read_tables


def check_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and requested customers by tier, home area and purchase history length.

    A feature's ``drift`` values sum to its population stability index (PSI).
    """
    return feature_drift(
        *read_tables(
            spark, data_dir, "train_links", "to_predict", "customers", "purchases"
        )
    )


def feature_drift(
    train_links: DataFrame,
    requests: DataFrame,
    customers: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Return the PSI contribution of each feature and level. Add-one smoothing keeps every share above zero."""
    population_flags = train_links.select(
        "customer_id", F.lit(1).alias("train"), F.lit(0).alias("request")
    ).union(requests.select("customer_id", F.lit(0), F.lit(1)))
    level_counts = (
        aggregate_by_key(
            population_flags,
            "customer_id",
            F.max("train").alias("train"),
            F.max("request").alias("request"),
        )
        .join(customers, "customer_id", "left")
        .join(purchases.groupBy("customer_id").count(), "customer_id", "left")
        .withColumn("history", history_band(F.col("count")))
        .unpivot(
            ["train", "request"],
            ["tier", "home_area", "history"],
            "feature",
            "feature_level",
        )
        .groupBy("feature", "feature_level")
        .agg(
            F.sum("train").alias("train_customers"),
            F.sum("request").alias("request_customers"),
        )
    )
    totals = level_counts.groupBy("feature").agg(
        *(
            F.sum(F.col(f"{population}_customers") + 1).alias(f"{population}_total")
            for population in ("train", "request")
        )
    )

    def smoothed_share(population: str) -> Column:
        return (F.col(f"{population}_customers") + 1) / F.col(f"{population}_total")

    drift = (smoothed_share("request") - smoothed_share("train")) * F.log(
        smoothed_share("request") / smoothed_share("train")
    )
    return level_counts.join(totals, "feature").select(
        *level_counts.columns, drift.alias("drift")
    )
