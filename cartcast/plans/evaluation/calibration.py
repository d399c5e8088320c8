"""Platt scaling: a logistic regression of the label on a model's predicted log-odds."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.measures import sigmoid
from cartcast.operators.joins import lookup_join
from cartcast.operators.metrics import labelled_scores
from cartcast.session import checkpoint, create_local_df, resolve_output_dir
from cartcast.sources.stored import publish_table
from cartcast.sources.tables import read_table

# Scores are clipped to this range so that their log-odds are finite.
LOWEST_SCORE, HIGHEST_SCORE = 0.000001, 0.999999

# Limit the model count, because per-model parameters are held in driver memory and broadcast.
MAX_MODELS = 100_000

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 200
_RESULT_SCHEMA = "model_name string, pairs long, slope double, intercept double, log_loss_before double, log_loss_after double"


def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the coefficients that map each model's scores to calibrated probabilities.

    Slope and intercept are null if the scores separate the labels, since no maximum-likelihood estimate exists.
    """
    calibration = fit_calibration(
        labelled_scores(read_table(spark, data_dir, "scored_pairs"))
    )
    return publish_table(
        calibration, f"{resolve_output_dir(spark, output_dir)}/calibration"
    )


def apply_calibration(scored: DataFrame, calibration: DataFrame) -> DataFrame:
    """Replace each valid ``score`` with its calibrated value, if its model has calibration coefficients."""
    score = F.col("score")
    calibrated = F.when(
        score.between(0, 1),
        sigmoid(F.col("slope") * _logit(score) + F.col("intercept")),
    )
    coefficients = calibration.select("model_name", "slope", "intercept")
    return (
        lookup_join(scored, coefficients, "model_name")
        .withColumn("score", F.coalesce(calibrated, score))
        .select(*scored.columns)
    )


def fit_calibration(scored: DataFrame) -> DataFrame:
    """Return each model's maximum-likelihood ``slope`` and ``intercept``, with the log loss before and after."""
    x = F.col("x")
    pairs = F.col("pairs")
    positives = F.col("positives")
    logit_counts = checkpoint(
        scored.groupBy("model_name", _logit(F.col("score")).alias("x")).agg(
            F.count("*").alias("pairs"), F.sum("label").alias("positives")
        )
    )
    positive_x = F.when(positives > 0, x)
    negative_x = F.when(positives < pairs, x)
    model_stats = (
        logit_counts.groupBy("model_name")
        .agg(
            F.sum(pairs).alias("pairs"),
            F.sum(positives).alias("positives"),
            _mean_log_loss(x).alias("loss"),
            (
                (F.min(positive_x) < F.max(negative_x))
                & (F.min(negative_x) < F.max(positive_x))
            ).alias("overlapping"),
        )
        .take(MAX_MODELS + 1)
    )
    if len(model_stats) > MAX_MODELS:
        raise ValueError(
            f"The log has more than {MAX_MODELS} model names; calibrate them in several runs"
        )
    fitted = _fit_newton(
        logit_counts, [model for model in model_stats if model.overlapping]
    )
    rows = []
    for model in model_stats:
        slope, intercept, loss = fitted.get(model.model_name, (None, None, None))
        rows.append((model.model_name, model.pairs, slope, intercept, model.loss, loss))
    return create_local_df(scored.sparkSession, rows, _RESULT_SCHEMA)


def _fit_newton(
    logit_counts: DataFrame, model_stats: list[Row]
) -> dict[str, tuple[float, float, float]]:
    """Fit all models by Newton's method, with one aggregation per iteration and step halving if the loss rises."""
    trial_params = {
        row.model_name: np.array(
            [0.0, math.log(row.positives / (row.pairs - row.positives))]
        )
        for row in model_stats
    }
    accepted, fitted = {}, {}
    for _ in range(_MAX_ITERATIONS):
        if not trial_params:
            return fitted
        for name, loss, gradient, hessian in _compute_derivatives(
            logit_counts, trial_params
        ):
            params = trial_params.pop(name)
            prev_params, prev_loss = accepted.get(name, (params, math.inf))
            if loss > prev_loss * (1 + 1e-12):
                trial_params[name] = (prev_params + params) / 2
                continue
            accepted[name] = params, loss
            step = np.linalg.lstsq(np.reshape(hessian, (2, 2)), gradient)[0]
            if np.abs(step).max() <= _TOLERANCE * max(1.0, np.abs(params).max()):
                fitted[name] = (*(params - step).tolist(), loss)
            else:
                trial_params[name] = params - step
    raise RuntimeError(f"The calibration of {sorted(trial_params)} did not converge")


def _compute_derivatives(
    logit_counts: DataFrame, trial_params: dict[str, np.ndarray]
) -> list[Row]:
    rows = [(name, *params.tolist()) for name, params in trial_params.items()]
    coefficients = create_local_df(
        logit_counts.sparkSession,
        rows,
        "model_name string, slope double, intercept double",
    )
    x, pairs = F.col("x"), F.col("pairs")
    log_odds = F.col("slope") * x + F.col("intercept")
    residual = pairs * sigmoid(log_odds) - F.col("positives")
    weight = pairs * sigmoid(log_odds) * sigmoid(-log_odds)
    gradient = F.array(F.sum(residual * x), F.sum(residual))
    hessian = F.array(
        F.sum(weight * x * x), F.sum(weight * x), F.sum(weight * x), F.sum(weight)
    )
    per_model = logit_counts.join(F.broadcast(coefficients), "model_name").groupBy(
        "model_name"
    )
    return per_model.agg(_mean_log_loss(log_odds), gradient, hessian).collect()


def _logit(score: Column) -> Column:
    clipped = F.least(F.greatest(score, F.lit(LOWEST_SCORE)), F.lit(HIGHEST_SCORE))
    return F.log(clipped / (1 - clipped))


def _mean_log_loss(log_odds: Column) -> Column:
    softplus = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    return F.sum(F.col("pairs") * softplus - F.col("positives") * log_odds) / F.sum(
        "pairs"
    )
