"""The four metrics that training reports, computed individually per model and customer from the serving log."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.defaults import THRESHOLD
from cartcast.operators.metrics import confusion_metrics, labelled_scores
from cartcast.sources.tables import read_table

__all__ = [
    "customer_accuracy",
    "customer_average_precision",
    "customer_precision",
    "customer_recall",
]


def customer_accuracy(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the fraction of each customer's scored pairs that a model classified correctly."""
    return _per_customer_metric(spark, data_dir, threshold, "accuracy")


def customer_precision(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the fraction of a model's predicted purchases that each customer made, or 0 if it predicted none."""
    return _per_customer_metric(spark, data_dir, threshold, "precision")


def customer_recall(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the fraction of each customer's purchases that a model predicted, or 0 if they made none."""
    return _per_customer_metric(spark, data_dir, threshold, "recall")


def customer_average_precision(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the average precision of a model's binary predictions for each customer."""
    return _per_customer_metric(spark, data_dir, threshold, "average_precision")


def _per_customer_metric(
    spark: SparkSession, data_dir: str, threshold: float, measure: str
) -> DataFrame:
    group_cols = ["model_name", "customer_id"]
    scores = labelled_scores(read_table(spark, data_dir, "scored_pairs"))
    return confusion_metrics(scores, group_cols, threshold).select(
        *group_cols, "pairs", measure
    )
