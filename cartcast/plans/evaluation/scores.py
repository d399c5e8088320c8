"""Threshold-independent metrics, computed from the exact ordering of raw scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.defaults import CHALLENGER, INCUMBENT
from cartcast.operators.metrics import labelled_scores, ranking_metrics, score_curve
from cartcast.operators.ranking import PAIR_KEYS, drop_null_ids
from cartcast.sources.tables import read_table


def score_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, average precision and log loss."""
    return ranking_metrics(
        labelled_scores(read_table(spark, data_dir, "scored_pairs")), ["model_name"]
    )


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean predicted probability, observed purchase rate, lift and gain per model and score decile."""
    return decile_lift(labelled_scores(read_table(spark, data_dir, "scored_pairs")))


def compare_models_per_customer(
    spark: SparkSession,
    data_dir: str,
    incumbent: str = INCUMBENT,
    challenger: str = CHALLENGER,
) -> DataFrame:
    """Compare two models' per-customer AUC on the pairs that both scored, and report the winner."""
    return compare_models(
        labelled_scores(read_table(spark, data_dir, "scored_pairs")),
        incumbent,
        challenger,
    )


def decile_lift(scored: DataFrame) -> DataFrame:
    """Return one row per model and non-empty decile. Decile 1 has the highest scores; ties share a decile."""
    pairs = F.col("pairs")
    positives = F.col("positives")
    model_window = Window.partitionBy("model_name")
    total_positives = F.sum(positives).over(model_window)
    return (
        score_curve(scored, ["model_name"])
        .groupBy(
            "model_name",
            F.expr("1 + 10 * pairs_before div pairs_total").cast("int").alias("decile"),
        )
        .agg(
            F.sum(pairs).alias("pairs"),
            F.sum(positives).alias("positives"),
            (F.sum(F.col("score") * pairs) / F.sum(pairs)).alias("mean_score"),
        )
        .withColumns(
            {
                "purchase_rate": positives / pairs,
                "lift": F.try_divide(
                    positives / pairs, total_positives / F.sum(pairs).over(model_window)
                ),
                "gain": F.try_divide(
                    F.sum(positives).over(model_window.orderBy("decile")),
                    total_positives,
                ),
            }
        )
    )


def compare_models(scored: DataFrame, incumbent: str, challenger: str) -> DataFrame:
    """Compare AUC for each customer with at least one positive and one negative pair scored by both models."""
    models = {"incumbent": incumbent, "challenger": challenger}
    max_scores = (
        F.max(F.when(F.col("model_name") == name, F.col("score"))).alias(side)
        for side, name in models.items()
    )
    common_pairs = (
        drop_null_ids(scored.filter(F.col("model_name").isin(*models.values())))
        .groupBy(*PAIR_KEYS)
        .agg(F.max("label").alias("label"), *max_scores)
        .dropna(subset=[*models])
        .unpivot(["customer_id", "label"], [*models], "side", "score")
    )
    incumbent_auc = F.col("incumbent_auc")
    challenger_auc = F.col("challenger_auc")
    return (
        ranking_metrics(common_pairs, ["customer_id", "side"])
        .filter(F.col("auc").isNotNull())
        .groupBy("customer_id", "pairs", "positives")
        .agg(
            *(
                F.max(F.when(F.col("side") == side, F.col("auc"))).alias(f"{side}_auc")
                for side in models
            )
        )
        .withColumn(
            "winner",
            F.when(incumbent_auc > challenger_auc, incumbent)
            .when(challenger_auc > incumbent_auc, challenger)
            .otherwise("tie"),
        )
    )
