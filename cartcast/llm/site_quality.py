"""A site-aware document quality classifier based on hierarchical empirical Bayes.

A logistic regression scores each text independently, and the scores are aggregated by path and by host. Host means are
shrunk towards the corpus mean and path means towards their host's, by an amount estimated from the between-site
variance. The path estimate then replaces the model's prior. Host and path estimates are leave-one-out: they exclude
the document's own score.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.defaults import SEED, THRESHOLD
from cartcast.functions.measures import sigmoid
from cartcast.llm.rows import stash_columns, restore_columns
from cartcast.llm.signals import counts_or_default, text_ratios
from cartcast.operators.arrays import to_matrix
from cartcast.operators.joins import broadcast_if_small, lookup_join
from cartcast.session import checkpoint

# Maximum number of labelled documents used to fit the text model.
MAX_LABELS = 100_000

# Prior strength is a pseudo-count of at least one document. This cap applies when sites differ only by chance.
_MAX_PRIOR_STRENGTH = 1e9


@dataclass(frozen=True)
class TextQualityModel:
    """Logistic regression of ``quality`` on text length and ratios. ``base_rate`` is its mean training prediction."""

    weights: tuple[float, ...]
    base_rate: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labels: int = MAX_LABELS,
        seed: int = SEED,
        counts: Column | None = None,
    ) -> Self:
        """Fit the model on a hash-based sample of at most ``max_labels`` labelled IDs.

        Null labels and null IDs are ignored. Multiple labels for an ID are averaged into one example. If there are no
        labels, the model predicts 0.5 for every text.
        """
        valid_labels = labels.select("doc_id", F.col("quality").cast("double")).dropna()
        sample = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
        sample = broadcast_if_small(
            sample.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
                max_labels
            )
        )
        examples = (
            docs.join(sample, "doc_id", "left_semi")
            .select("doc_id", counts_or_default(counts).alias("counts"))
            .join(sample, "doc_id")
            .groupBy("doc_id", "quality")
            .agg(F.min(F.array(*_features(F.col("counts")))).alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        if not len(examples):
            return cls((), 0.5)
        features = to_matrix(examples["features"])
        weights = _fit_logistic_regression(features, np.asarray(examples["quality"]))
        return cls(tuple(weights.tolist()), float(_sigmoid(features @ weights).mean()))

    def log_odds(self, counts: Column) -> Column:
        """Return the log-odds that a text with these counts is high quality."""
        return sum(
            (
                weight * feature
                for weight, feature in zip(self.weights, _features(counts))
            ),
            F.lit(0.0),
        )


def score_by_site(
    docs: DataFrame,
    model: TextQualityModel,
    host: Column,
    path: Column,
    counts: Column | None = None,
) -> DataFrame:
    """Add ``text_quality``, ``host_quality``, ``path_quality``, the combined ``quality`` score and a ``kept`` flag.

    A text with no words has quality 0 and is excluded from the site statistics. A null host falls back to the corpus
    prior, and a null path to the host prior. Duplicate rows are each counted. A quality of exactly 0.5 is kept.
    """
    df = stash_columns(
        docs,
        counts=counts_or_default(counts),
        host=host.cast("string"),
        path=path.cast("string"),
    )
    df = df.withColumn(
        "log_odds", F.when(F.col("counts.n_words") > 0, model.log_odds(F.col("counts")))
    )
    df = df.withColumn("vote", sigmoid(F.col("log_odds"))).drop("counts")

    score = F.zeroifnull("vote")
    aggs = (
        F.count("vote").alias("path_n"),
        F.sum(score).alias("path_sum"),
        F.sum(score * score).alias("squares"),
    )
    path_stats = checkpoint(df.groupBy("host", "path").agg(*aggs))
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_n").alias("host_n"), F.sum("path_sum").alias("host_sum")
    )
    site_stats = lookup_join(path_stats, host_stats, "host")
    global_mean, host_strength, path_strength = _estimate_priors(
        site_stats, model.base_rate
    )

    def smooth_mean(
        level: str, prior: Column, strength: float, has_key: Column
    ) -> Column:
        loo_n = F.col(f"{level}_n") - F.col("vote").isNotNull().cast("int")
        return F.when(
            has_key,
            (F.col(f"{level}_sum") - score + strength * prior) / (loo_n + strength),
        ).otherwise(prior)

    has_host = F.col("host").isNotNull()
    host_mean = smooth_mean("host", F.lit(global_mean), host_strength, has_host)
    path_mean = smooth_mean(
        "path", host_mean, path_strength, has_host & F.col("path").isNotNull()
    )
    prior = F.least(F.greatest(path_mean, F.lit(1e-9)), F.lit(1 - 1e-9))
    log_likelihood_ratio = F.col("log_odds") - math.log(
        model.base_rate / (1 - model.base_rate)
    )
    quality = F.zeroifnull(sigmoid(log_likelihood_ratio + F.log(prior / (1 - prior))))
    joined_df = lookup_join(
        df, broadcast_if_small(site_stats.drop("squares")), "host", "path"
    )
    score_cols = {
        "text_quality": score,
        "host_quality": host_mean,
        "path_quality": path_mean,
        "quality": quality,
    }
    return restore_columns(joined_df, docs, **score_cols, kept=quality >= THRESHOLD)


def parse_site(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host, without ``www.`` or ``m.``, and its top-level directory. Each is null if absent."""
    host = F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )
    return host, F.nullif(
        F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]+)/", 1),
        F.lit(""),
    )


def _estimate_priors(
    site_stats: DataFrame, base_rate: float
) -> tuple[float, float, float]:
    """Return the global mean score and the host and path prior strengths, expressed as document pseudo-counts.

    The strengths are ratios of variance components, estimated by an unbalanced nested ANOVA.
    """
    n = F.col("path_n").cast("double")
    host_n = F.col("host_n")
    terms = {
        "n": n,
        "total": F.col("path_sum"),
        "paths": F.lit(1),
        "hosts": n / host_n,
        "by_document": F.col("squares"),
        "by_path": F.col("path_sum") ** 2 / n,
        "by_host": F.col("path_sum") * F.col("host_sum") / host_n,
        "path_in_host": n * n / host_n,
        "path_sizes": n * n,
        "host_sizes": n * host_n,
    }
    sums = (
        site_stats.filter(n > 0)
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .first()
    )
    if not sums.n:
        return base_rate, _MAX_PRIOR_STRENGTH, _MAX_PRIOR_STRENGTH

    def variance(sum_of_squares: float, divisor: float) -> float:
        return max(sum_of_squares / divisor, 0.0) if divisor > 1e-9 * sums.n else 0.0

    def strength(noise_var: float, group_var: float) -> float:
        return (
            min(max(noise_var / group_var, 1.0), _MAX_PRIOR_STRENGTH)
            if group_var > 1e-12
            else _MAX_PRIOR_STRENGTH
        )

    doc_var = variance(sums.by_document - sums.by_path, sums.n - sums.paths)
    path_var = variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * doc_var,
        sums.n - sums.path_in_host,
    )
    expected_ss = (sums.hosts - 1) * doc_var + (
        sums.path_in_host - sums.path_sizes / sums.n
    ) * path_var
    host_var = variance(
        sums.by_host - sums.total**2 / sums.n - expected_ss,
        sums.n - sums.host_sizes / sums.n,
    )
    return (
        (sums.total + base_rate) / (sums.n + 1),
        strength(doc_var + path_var, host_var),
        strength(doc_var, path_var),
    )


def _features(counts: Column) -> list[Column]:
    """Return an intercept plus each signal's ``log1p`` and the square root of that, to allow nonlinear effects."""
    signals = [
        F.log1p(signal) for signal in (counts["n_words"], *text_ratios(counts).values())
    ]
    return [F.lit(1.0), *signals, *map(F.sqrt, signals)]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit by Newton's method, with a standard normal prior (L2 penalty) on the weights of the standardised features."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0)
    mean[0], scale[scale < 1e-9] = 0, 1
    standardised = (features - mean) / scale
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = _sigmoid(standardised @ weights)
        hessian = (
            standardised.T * (probabilities * (1 - probabilities))
        ) @ standardised + np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, standardised.T @ (targets - probabilities) - weights
        )
    weights /= scale
    weights[0] -= weights @ mean
    return weights
