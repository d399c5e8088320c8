"""Quality rules with cutoffs calibrated to bound the false rejection rate in every stratum.

The rules tighten together, in steps that are fixed before any data is seen. Each step is tested on documents labelled
as good, using an exact binomial bound. Each stratum stops at its first failing step (fixed-sequence testing), so no
correction for the number of steps is needed, and the error probability is split equally across the strata (Learn then
Test; Angelopoulos et al., 2021).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.cells import column
from cartcast.llm.rows import stash_columns, restore_columns
from cartcast.llm.signals import TextCounts, counts_or_default, text_ratios
from cartcast.operators.joins import broadcast_if_small, lookup_join
from cartcast.session import checkpoint

STRICTNESS_STEPS = 20

# Base rules for every stratum: minimum word count, and maximum percentage of words in repeated passages.
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30


@dataclass(frozen=True)
class QualityRule:
    """Rejects texts whose ``signal`` ratio is beyond a cutoff that ranges from ``lenient`` to ``strict``."""

    signal: str
    lenient: float
    strict: float

    def cutoffs(self) -> list[float]:
        """Return the cutoff for each step, evenly spaced on a logarithmic scale."""
        return np.geomspace(self.lenient, self.strict, STRICTNESS_STEPS).tolist()

    def steps_passed(self, counts: Column) -> Column:
        """Return the strictest step that a text passes."""
        value = text_ratios(counts)[self.signal]
        passes = [
            value <= cutoff if self.strict < self.lenient else value >= cutoff
            for cutoff in self.cutoffs()
        ]
        return sum(passed.cast("int") for passed in passes)


RULES = (
    QualityRule("symbols_per_word", 0.5, 0.1),
    QualityRule("capitals", 0.7, 0.3),
    QualityRule("duplicate_lines", 0.95, 0.6),
    QualityRule("word_length", 30, 10),
    QualityRule("word_length", 1.5, 3),
)


@dataclass(frozen=True)
class RiskGuarantee:
    """With probability ``confidence``, the cutoffs reject at most a fraction ``risk`` of each stratum's good documents."""

    risk: float = 0.03
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.risk < 1 and 0 < self.confidence < 1):
            raise ValueError("Risk and confidence must lie between 0 and 1")


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    guarantee: RiskGuarantee = RiskGuarantee(),
    counts: Column | None = None,
) -> DataFrame:
    """Return the strictest ``step`` per ``stratum`` that meets the guarantee, with its ``cutoffs`` and test statistics.

    The holdout set contains the documents that pass the base rules and whose ``quality`` labels are all 1; it must be
    a random sample of such documents. Null labels and null ids are ignored, an id counts once per stratum, and null
    is a separate stratum. A stratum with too few labels to validate any step is omitted.
    """
    good_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(F.col("quality").cast("int")).alias("quality"))
        .filter("quality = 1")
    )
    good_docs = docs.join(
        broadcast_if_small(good_labels.select("doc_id")), "doc_id", "left_semi"
    )
    doc_counts = good_docs.select(
        "doc_id", column(stratum), counts_or_default(counts)
    ).toDF("doc_id", "stratum", "counts")
    steps_passed = F.min(
        F.when(~_fails_base_rules(F.col("counts")), _steps_passed(rules))
    ).alias("passed")
    holdout = (
        doc_counts.groupBy("stratum", "doc_id")
        .agg(steps_passed)
        .dropna(subset="passed")
    )

    rejections = F.array(
        *(F.count_if(F.col("passed") < step) for step in range(1, STRICTNESS_STEPS + 1))
    )
    stratum_stats = checkpoint(
        holdout.groupBy("stratum").agg(
            F.count("*").alias("n_good"), rejections.alias("rejected")
        )
    )
    alpha = (1 - guarantee.confidence) / max(stratum_stats.count(), 1)

    @F.arrow_udf("double")
    def compute_risk_bound(events: pa.Array, trials: pa.Array) -> pa.Array:
        pairs = zip(events.to_pylist(), trials.to_pylist())
        return pa.array(
            [binomial_upper_bound(*pair, alpha) for pair in pairs], pa.float64()
        )

    tests = stratum_stats.select(
        "stratum", "n_good", F.posexplode("rejected").alias("at", "n_rejected")
    )
    tests = tests.withColumns(
        {
            "step": F.col("at") + 1,
            "risk_bound": compute_risk_bound("n_rejected", "n_good"),
        }
    )
    running_max = F.max("risk_bound").over(
        Window.partitionBy("stratum").orderBy("step")
    )
    valid_steps = tests.withColumn("worst", running_max).filter(
        F.col("worst") <= guarantee.risk
    )
    strictest = valid_steps.groupBy("stratum").agg(
        F.max(F.struct("step", "n_good", "n_rejected", "risk_bound")).alias("best")
    )
    cutoffs = F.array(
        *(F.element_at(F.lit(rule.cutoffs()), F.col("best.step")) for rule in rules)
    )
    return strictest.select("stratum", "best.*", cutoffs.alias("cutoffs"))


def apply_rules(
    docs: DataFrame,
    steps: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    counts: Column | None = None,
) -> DataFrame:
    """Add the ``TextCounts`` fields, ``base_failed``, ``kept`` and the stratum's ``step`` from ``calibrate_cutoffs``.

    A null or empty text fails the base rules. A value exactly at a cutoff passes. An uncalibrated stratum gets step 0
    and is checked against the base rules only. Rows are evaluated independently, so duplicates get the same result.
    """
    rows = stash_columns(
        docs, counts=counts_or_default(counts), stratum=column(stratum)
    )
    rows = lookup_join(
        rows, broadcast_if_small(steps.select("stratum", "step")), "stratum"
    )
    counts, step = F.col("counts"), F.zeroifnull("step")
    passes_rules = ~_fails_base_rules(counts) & (_steps_passed(rules) >= step)
    count_columns = {name: counts[name] for name in TextCounts._fields}
    return restore_columns(
        rows,
        docs,
        **count_columns,
        base_failed=_fails_base_rules(counts),
        kept=passes_rules,
        step=step
    )


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which ``P(X <= events)`` equals ``alpha``."""
    counts = np.arange(events + 1)
    log_binom_coeffs = np.append(
        0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    )
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_tail = np.logaddexp.reduce(
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        )
        low, high = (rate, high) if log_tail > math.log(alpha) else (low, rate)
    return high


def _fails_base_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < LEAST_WORDS) | (
        100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * n_words
    )


def _steps_passed(rules: Sequence[QualityRule]) -> Column:
    return F.array_min(
        F.array(
            F.lit(STRICTNESS_STEPS),
            *(rule.steps_passed(F.col("counts")) for rule in rules)
        )
    )
