"""Stratified sharding: interleave sources so every shard, and any contiguous range of one, has the corpus mixture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.defaults import SEED
from cartcast.functions.cells import column
from cartcast.llm.rows import RowKeys, shuffle_key, stash_columns, restore_columns
from cartcast.operators.ordering import with_row_number, with_running_totals
from cartcast.session import get_parallelism


def interleave_into_shards(
    docs: DataFrame, num_shards: int, by: str = "source", seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot`` (position within the shard), and return the rows sorted by both.

    Each source's rows are randomly ordered and given evenly spaced fractional ranks between 0 and 1. All rows are then
    sorted by that rank and split into shards whose row counts differ by at most one. Writing the result partitioned
    by ``shard`` produces files in slot order; a shard may span multiple files.

    Null is treated as a separate source. Duplicate rows each get a slot and are ordered independently. The result is
    deterministic for a given seed and does not depend on input order or, if IDs are unique, on any other columns.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    row_keys = RowKeys(
        stash_columns(docs, doc_id="doc_id", source=column(by)), "doc_id", "source"
    )
    keyed_df = row_keys.table.withColumns(
        {"draw": shuffle_key(F.lit(seed)), "n": F.lit(1)}
    )
    sort_cols = ["draw", "content", "copy"]
    ranked_df = with_running_totals(
        keyed_df.drop("doc_id"), ["source"], sort_cols, ["n"]
    )
    fractions_df = ranked_df.select(
        ((F.col("n_before") + 0.5) / F.col("n_total")).alias("fraction"), *sort_cols
    )
    numbered_df, num_rows = with_row_number(
        fractions_df, ["fraction", *sort_cols], "position"
    )

    position = F.col("position")
    num_partitions = get_parallelism(docs.sparkSession)
    num_rows = max(num_rows, 1)
    shard = _multiply_divide(position, num_shards, num_rows)
    shard_start = _multiply_divide(shard, num_rows, num_shards, round_up=True)
    sorted_df = (
        row_keys.redeem(numbered_df.select("content", "position"))
        .repartitionById(
            num_partitions,
            _multiply_divide(position, num_partitions, num_rows).cast("int"),
        )
        .sortWithinPartitions(position)
    )
    return restore_columns(
        sorted_df, docs, shard=shard.cast("int"), slot=position - shard_start
    )


def _multiply_divide(
    value: Column, multiplier: int, divisor: int, round_up: bool = False
) -> Column:
    """Compute ``value * multiplier / divisor`` with integer division, using decimals to avoid 64-bit overflow."""
    return F.call_function(
        "div",
        value.cast("decimal(19)") * multiplier + (divisor - 1) * round_up,
        F.lit(divisor),
    )
