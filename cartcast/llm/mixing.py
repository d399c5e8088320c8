"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue that iterates over its shuffled documents for several epochs. A document's virtual finish time
is its source's cumulative token count divided by the source's weight. Ordering by finish time keeps every prefix of
the mixture at the target weights, and the share of an exhausted source is redistributed to the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.defaults import SEED
from cartcast.llm.hashing import WORD_PATTERN
from cartcast.llm.rows import RowKeys, shuffle_key, stash_columns, restore_columns
from cartcast.operators.joins import broadcast_if_small, lookup_join
from cartcast.operators.ordering import with_row_number, with_running_totals
from cartcast.session import checkpoint


@dataclass(frozen=True)
class TokenBudget:
    """Limits the mixture to ``share`` times the corpus token count, sampling each document at most ``epochs`` times."""

    share: float = 1.0
    epochs: int = 3

    def __post_init__(self):
        if not self.share >= 0 or self.epochs < 1:
            raise ValueError(
                "A budget needs a share of at least 0 and at least one epoch"
            )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. A null text counts as 0."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("bigint")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` round-robin to the sources in code point order, nulls last."""
    sources, _ = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "at"
    )
    weight = F.get(
        F.lit(list(map(float, weights))), (F.col("at") % len(weights)).cast("int")
    )
    return sources.select("source", weight.alias("weight"))


class WeightedMixture:
    """A mixture of ``docs`` weighted by a ``(source, weight)`` table. Tokens are words unless ``size`` is given.

    The queue is truncated before the first document that would exceed the budget. Null is treated as a regular source.
    Multiple weights for a source are summed; sources without a positive weight and documents without tokens are
    skipped. Duplicate rows count as separate documents. Ties are broken by the shuffle order, which depends only on
    the seed and the rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: TokenBudget = TokenBudget(),
        size: Column | None = None,
        seed: int = SEED,
    ):
        size = (
            word_count(F.col("text"))
            if size is None
            else F.greatest(size.cast("bigint"), F.lit(0))
        )
        self._docs = docs
        self._tickets = RowKeys(
            stash_columns(docs, doc_id="doc_id", source="source", size=size),
            "doc_id",
            "source",
            "size",
        )
        row_keys = self._tickets.table

        source_sizes = row_keys.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        weight = F.nanvl(F.sum(F.col("weight").cast("double")), F.lit(0.0)).alias(
            "weight"
        )
        sources = checkpoint(
            lookup_join(source_sizes, weights.groupBy("source").agg(weight), "source")
        )
        max_tokens = budget.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        self._weighed = lookup_join(
            row_keys,
            broadcast_if_small(_with_token_targets(sources, max_tokens, budget.epochs)),
            "source",
        )
        self._queue = _queue(self._weighed, budget.epochs, seed).filter(
            F.col("offset") + F.col("size") <= max_tokens
        )

    def documents(self, with_order: bool = False) -> DataFrame:
        """Return one row per sample. ``with_order`` adds its ``epoch`` and ``offset``, the preceding token count."""
        sampled = self._tickets.redeem(self._queue.select("content", "epoch", "offset"))
        return restore_columns(
            sampled, self._docs, *(("epoch", "offset") if with_order else ())
        )

    def report(self) -> DataFrame:
        """Return every document with its ``size``, its source's ``source_size`` and ``target``, and tokens ``taken``."""
        sampled_tokens = self._queue.groupBy("content", "copy").agg(
            F.sum("size").alias("taken")
        )
        rows = self._tickets.redeem(
            self._weighed.join(sampled_tokens, ["content", "copy"], "left")
        )
        return restore_columns(
            rows,
            self._docs,
            "size",
            "source_size",
            "target",
            taken=F.zeroifnull("taken"),
        )


def _queue(row_keys: DataFrame, epochs: int, seed: int) -> DataFrame:
    """Return one row per eligible row key and epoch, with its token ``offset`` in finish time order."""
    candidates = row_keys.filter("size > 0 AND weight > 0").withColumn(
        "epoch", F.explode(F.lit(list(range(epochs))))
    )
    shuffle_order = ["epoch", "draw", "content", "copy"]
    candidates = candidates.withColumn(
        "draw", shuffle_key(F.lit(seed), F.col("epoch"))
    ).select("source", "weight", "size", *shuffle_order)
    source_totals = with_running_totals(candidates, ["source"], shuffle_order, ["size"])
    finish_times = source_totals.select(
        ((F.col("size_before") + F.col("size")) / F.col("weight")).alias("finish"),
        "size",
        *shuffle_order
    )
    merged = with_running_totals(finish_times, [], ["finish", *shuffle_order], ["size"])
    return merged.select(
        "content", "copy", "epoch", "size", F.col("size_before").alias("offset")
    )


def _with_token_targets(
    sources: DataFrame, max_tokens: float, epochs: int
) -> DataFrame:
    """Allocate the token budget by weight, redistributing whatever a source cannot supply.

    Sources are exhausted in order of supply per weight. Assuming that exactly the first k are exhausted gives a lower
    bound on the virtual time at which the budget is spent, and the maximum over all k is the exact time.
    """
    supply = (epochs * F.col("source_size")).cast("double")
    weighted = sources.filter("weight > 0").withColumn("supply", supply)
    running_totals = with_running_totals(
        weighted,
        [],
        [F.col("supply") / F.col("weight"), "source"],
        ["supply", "weight"],
    )
    lower_bound = F.try_divide(
        max_tokens - F.col("supply_before"),
        F.col("weight_total") - F.col("weight_before"),
    )
    end_time = running_totals.agg(F.max(lower_bound)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(supply, end_time * F.greatest("weight", F.lit(0.0)))
    )
