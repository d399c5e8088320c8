"""Bootstrap confidence intervals for accuracy."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.defaults import SEED, THRESHOLD
from cartcast.operators.metrics import confusion_metrics, labelled_scores
from cartcast.session import get_parallelism
from cartcast.sources.tables import read_table

# P(X <= n) for X ~ Poisson(1). Larger counts have probabilities below the resolution of the 32-bit draws.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(n) for n in range(13)))


def bootstrap_accuracy_interval(
    spark: SparkSession,
    data_dir: str,
    resamples: int = 200,
    threshold: float = THRESHOLD,
    seed: int = SEED,
) -> DataFrame:
    """Estimate a 95% confidence interval for each model's accuracy by resampling at the customer level."""
    return accuracy_interval(
        labelled_scores(read_table(spark, data_dir, "scored_pairs")),
        resamples,
        threshold,
        seed,
    )


def accuracy_interval(
    scored: DataFrame, resamples: int, threshold: float = THRESHOLD, seed: int = SEED
) -> DataFrame:
    """Compute one accuracy interval per model using the Poisson bootstrap.

    Each customer gets a Poisson(1) weight per resample, which approximates sampling with replacement.
    Tasks derive the weights independently from a hash, so all resamples are computed in a single pass and
    shared across models.
    """
    customer_metrics = confusion_metrics(
        scored.dropna(subset="customer_id"), ["model_name", "customer_id"], threshold
    )
    correct = F.col("tp") + F.col("tn")
    pairs = F.col("pairs")
    weight = F.col("draws")
    resampled_accuracy = F.col("resampled")
    accuracies = F.col("values")
    mean = _deterministic_sum(accuracies) / F.greatest(F.size(accuracies), F.lit(1))
    variance = F.try_divide(
        _deterministic_sum(F.transform(accuracies, lambda x: (x - mean) ** 2)),
        F.size(accuracies) - 1,
    )
    return (
        customer_metrics.repartition(
            get_parallelism(scored.sparkSession), "customer_id"
        )
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
        .withColumn(
            "chance",
            F.pmod(F.xxhash64(F.lit(seed), "customer_id", "resample"), F.lit(2**32))
            / 2**32,
        )
        .withColumn(
            "draws", sum((F.col("chance") >= cdf).cast("int") for cdf in _POISSON_CDF)
        )
        .groupBy("model_name", "resample")
        .agg(
            F.count("*").alias("customers"),
            (F.sum(correct) / F.sum(pairs)).alias("accuracy"),
            F.try_divide(F.sum(weight * correct), F.sum(weight * pairs)).alias(
                "resampled"
            ),
        )
        .groupBy("model_name", "customers", "accuracy")
        .agg(
            F.sort_array(F.collect_list(resampled_accuracy)).alias("values"),
            F.percentile(resampled_accuracy, 0.025).alias("low"),
            F.percentile(resampled_accuracy, 0.975).alias("high"),
        )
        .select(
            "model_name",
            "customers",
            "accuracy",
            F.sqrt(variance).alias("std_error"),
            "low",
            "high",
        )
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum a sorted array in order. Unlike with ``F.sum``, floating-point rounding is identical across runs."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
