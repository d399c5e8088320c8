"""Exact classification metrics per group, over rows with a 0/1 ``label`` and a ``score``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.defaults import THRESHOLD
from cartcast.functions import measures
from cartcast.operators.ordering import with_running_totals
from cartcast.operators.ranking import filter_valid_scores


def labelled_scores(scored_pairs: DataFrame) -> DataFrame:
    """Keep the serving log rows with a valid score and a 0/1 outcome, renaming ``bought`` to ``label``."""
    return (
        filter_valid_scores(scored_pairs)
        .filter(F.col("bought").isin(0, 1))
        .withColumnRenamed("bought", "label")
    )


def confusion_metrics(
    scored_df: DataFrame, by: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the confusion counts at ``threshold`` and all of ``measures.metrics_from_confusion_counts``."""
    counts = measures.confusion_counts(
        F.col("label") == 1, measures.is_predicted_positive(F.col("score"), threshold)
    )
    return (
        scored_df.groupBy(*by)
        .agg(*counts)
        .withColumns(measures.metrics_from_confusion_counts())
    )


def score_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``pairs`` and ``positives`` per distinct score, with sums over higher scores (``_before``) and group totals."""
    counts = scored_df.groupBy(*by, "score").agg(
        F.count("*").alias("pairs"), F.sum("label").alias("positives")
    )
    return with_running_totals(counts, by, [F.desc("score")], ["pairs", "positives"])


def ranking_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``pairs``, ``positives``, ``auc``, ``average_precision`` and ``log_loss`` without binning scores.

    Tied scores count half towards the AUC, which is null when a class is absent.
    """
    score = F.col("score")
    pairs = F.col("pairs")
    positives = F.col("positives")
    negatives = pairs - positives
    concordant_pairs = negatives * (F.col("positives_before") + positives / 2)
    precision = (F.col("positives_before") + positives) / (
        F.col("pairs_before") + pairs
    )
    loss = positives * measures.log_loss(score) + negatives * measures.log_loss(
        1 - score
    )
    return (
        score_curve(scored_df, by)
        .groupBy(*by)
        .agg(
            F.sum(pairs).alias("pairs"),
            F.sum(positives).alias("positives"),
            F.try_divide(
                F.sum(concordant_pairs),
                F.sum(positives).cast("double") * F.sum(negatives),
            ).alias("auc"),
            measures.safe_divide(F.sum(positives * precision), F.sum(positives)).alias(
                "average_precision"
            ),
            (F.sum(loss) / F.sum(pairs)).alias("log_loss"),
        )
    )
