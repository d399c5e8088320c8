"""Binary classification metrics at a score threshold."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.defaults import THRESHOLD, VALIDATION_CUTOFF
from cartcast.functions.dates import purchased_on_or_before
from cartcast.functions.measures import CONFUSION_COUNTS, metrics_from_confusion_counts
from cartcast.operators.features import history_band
from cartcast.operators.joins import lookup_join
from cartcast.operators.metrics import confusion_metrics, labelled_scores
from cartcast.sources.tables import read_table, read_tables


def threshold_metrics(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute each model's confusion counts, accuracy, precision, recall and average precision at the threshold."""
    scored = labelled_scores(read_table(spark, data_dir, "scored_pairs"))
    return confusion_metrics(scored, ["model_name"], threshold).select(
        "model_name",
        "pairs",
        *CONFUSION_COUNTS,
        "accuracy",
        "precision",
        "recall",
        "average_precision"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 in 1% threshold steps, flagging the best threshold by F1."""
    return sweep_thresholds(
        labelled_scores(read_table(spark, data_dir, "scored_pairs"))
    )


def metrics_by_segment(
    spark: SparkSession,
    data_dir: str,
    as_of: date = VALIDATION_CUTOFF,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Break down each model's metrics by customer tier, product department and purchase history length."""
    scored, customers, products, purchases = read_tables(
        spark, data_dir, "scored_pairs", "customers", "products", "purchases"
    )
    history = purchases.filter(purchased_on_or_before(as_of))
    return segment_metrics(
        labelled_scores(scored), customers, products, history, threshold
    )


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Return 101 rows per model. Each scored row is counted once, in the bucket of the highest threshold it meets."""
    score = F.col("score")
    threshold_pct = F.col("threshold_pct")
    rounded_pct = F.rint(score * 100).cast("int")
    bucket = rounded_pct - (score < rounded_pct / 100).cast("int")
    label_counts = F.struct(
        F.count_if(F.col("label") == 1).alias("yes"),
        F.count_if(F.col("label") == 0).alias("no"),
    )
    positives, negatives = (
        F.zeroifnull(F.try_element_at("tallies", threshold_pct)[name])
        for name in ("yes", "no")
    )
    model_window = Window.partitionBy("model_name")
    tp, fp = (
        F.sum(count).over(model_window.orderBy(threshold_pct.desc()))
        for count in (positives, negatives)
    )
    return (
        scored.groupBy("model_name", bucket.alias("reached"))
        .agg(label_counts.alias("tally"))
        .groupBy("model_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("reached", "tally"))).alias(
                "tallies"
            )
        )
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .withColumns(
            {
                "tp": tp,
                "fp": fp,
                "fn": F.sum(positives).over(model_window) - tp,
                "tn": F.sum(negatives).over(model_window) - fp,
            }
        )
        .withColumns(metrics_from_confusion_counts())
        .withColumn(
            "best",
            F.row_number().over(model_window.orderBy(F.desc("f1"), threshold_pct)) == 1,
        )
        .select(
            "model_name",
            threshold_pct,
            "tp",
            "fp",
            "fn",
            "precision",
            "recall",
            "f1",
            "best",
        )
    )


def segment_metrics(
    scored: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    history: DataFrame,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute metrics per model, dimension and segment, pre-aggregating by customer before the customer joins."""
    with_department = lookup_join(
        scored, products.select("product_id", "department"), "product_id"
    )
    return (
        confusion_metrics(
            with_department, ["model_name", "customer_id", "department"], threshold
        )
        .join(customers.select("customer_id", "tier"), "customer_id", "left")
        .join(history.groupBy("customer_id").count(), "customer_id", "left")
        .withColumn("history", history_band(F.col("count")))
        .unpivot(
            ["model_name", *CONFUSION_COUNTS],
            ["tier", "department", "history"],
            "dimension",
            "segment",
        )
        .groupBy("model_name", "dimension", "segment")
        .agg(*(F.sum(count_col).alias(count_col) for count_col in CONFUSION_COUNTS))
        .withColumns(metrics_from_confusion_counts())
        .select(
            "model_name",
            "dimension",
            "segment",
            "pairs",
            "positives",
            "accuracy",
            "precision",
            "recall",
        )
    )
