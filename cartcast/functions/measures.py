"""Evaluation metrics, written to allow partial aggregation before a shuffle."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")

# Probabilities are clipped to this lower bound before taking the logarithm.
MIN_PROBABILITY = 1e-15


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_predicted_positive(score: Column, threshold: float) -> Column:
    """Check whether a probability is classified as a purchase. The threshold is inclusive."""
    return score >= threshold


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def log_loss(probability: Column) -> Column:
    """Compute a row's log loss from the probability predicted for its true label."""
    return -F.log(F.greatest(probability, F.lit(MIN_PROBABILITY)))


def confusion_counts(label: Column, prediction: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for two boolean columns."""
    conditions = (
        label & prediction,
        ~label & prediction,
        label & ~prediction,
        ~label & ~prediction,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COUNTS, conditions)
    ]


def metrics_from_confusion_counts() -> dict[str, Column]:
    """Derive classification metrics from the four confusion matrix counts.

    ``average_precision`` is computed on the binary predictions, whose precision-recall curve has only two steps.
    """
    tp, fp, fn, tn = map(F.col, CONFUSION_COUNTS)
    pairs = tp + fp + fn + tn
    precision = safe_divide(tp, tp + fp)
    recall = safe_divide(tp, tp + fn)
    return {
        "pairs": pairs,
        "positives": tp + fn,
        "accuracy": safe_divide(tp + tn, pairs),
        "precision": precision,
        "recall": recall,
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        "average_precision": recall * precision
        + (1 - recall) * safe_divide(tp + fn, pairs),
    }


def hit_mask(position: Column) -> Column:
    """Aggregate the list positions of hits (1 to 63) into a bitmask. Null and 0 count as misses."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (position - 1).cast("int")
    )
    return F.bit_or(F.when(position > 0, bit).otherwise(0))


def list_metrics_at_k(mask: Column, num_relevant: Column, k: int) -> dict[str, Column]:
    """Compute ranking metrics for the top ``k`` products in one customer's list from its ``hit_mask``."""
    if not 1 <= k <= 63:
        raise ValueError(f"Lists can be graded at depths from 1 to 63, not {k}")
    ranks = range(1, k + 1)
    hit = {rank: F.getbit(mask, F.lit(rank - 1)) for rank in ranks}
    cumulative_hits = {
        rank: F.bit_count(mask.bitwiseAND(2**rank - 1)) for rank in ranks
    }
    discounts = [1 / math.log2(rank + 1) for rank in ranks]
    max_hits = F.least(num_relevant, F.lit(k)).cast("int")
    ideal_dcg = F.element_at(F.lit([sum(discounts[:rank]) for rank in ranks]), max_hits)
    return {
        "mean_ap": sum(hit[rank] * cumulative_hits[rank] / rank for rank in ranks)
        / max_hits,
        "precision": cumulative_hits[k] / k,
        "recall": cumulative_hits[k] / num_relevant,
        "hit_rate": (cumulative_hits[k] > 0).cast("double"),
        "ndcg": sum(hit[rank] * discount for rank, discount in zip(ranks, discounts))
        / ideal_dcg,
    }
