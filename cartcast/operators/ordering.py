"""Exact row numbers, running totals and medians that never move a whole table or group into a single task.

Rows are range partitioned, and each partition is offset by the totals of the preceding partitions.
Range boundaries are sampled, so the result is checkpointed to give every consumer and every retried task
the same partitioning.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.operators.joins import lookup_join
from cartcast.session import checkpoint

# ``monotonically_increasing_id`` stores the row offset within a partition in its lowest 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive global row numbers in the given order. Return the DataFrame and its row count."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    row_number = F.get(F.lit(list(offsets)), "_range") + F.col("_row").bitwiseAND(
        _ROW_OFFSET_MASK
    )
    return partitioned_df.withColumn(output_col, row_number).drop(
        "_range", "_row"
    ), sum(partition_sizes.values())


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_before`` (sum over the group's preceding rows) and ``<name>_total`` (group sum) for ``sum_cols``.

    Rows that tie on ``order_by`` land in the same partition, so aggregate them into one row first.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    partition_sums = partitioned_df.groupBy(*by, "_range").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    preceding_partitions, all_partitions = _window_frames(
        Window.partitionBy(*by).orderBy("_range")
    )
    offsets = partition_sums.select(
        *by,
        "_range",
        F.count("*").over(all_partitions).alias("_pieces"),
        *(
            F.sum(name).over(preceding_partitions).alias(f"{name}_before")
            for name in sum_cols
        ),
        *(
            (F.sum(name).over(all_partitions) - F.col(name)).alias(f"{name}_total")
            for name in sum_cols
        ),
    )
    # Only a partition's first and last groups can span partitions, so this broadcasts at most two rows per partition.
    boundary_offsets = F.broadcast(offsets.filter("_pieces > 1").drop("_pieces"))

    preceding_rows, all_rows = _window_frames(
        Window.partitionBy(*by, "_range").orderBy(*order_by)
    )
    totals = {
        f"{name}_{suffix}": F.zeroifnull(f"{name}_{suffix}")
        + F.zeroifnull(F.sum(name).over(frame))
        for name in sum_cols
        for suffix, frame in (("before", preceding_rows), ("total", all_rows))
    }
    return (
        lookup_join(partitioned_df, boundary_offsets, *by, "_range")
        .withColumns(totals)
        .drop("_range")
    )


def with_row_number_in_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group. Scales to groups of any size."""
    numbered_df = with_running_totals(
        df.withColumn("_one", F.lit(1)), by, order_by, ["_one"]
    )
    return numbered_df.withColumnRenamed("_one_before", output_col).drop(
        "_one", "_one_total"
    )


def lower_median(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's value at position ceil(n / 2) in ascending order, with n as ``observations``."""
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("n"))
    )
    before = F.col("n_before")
    total = F.col("n_total")
    return (
        with_running_totals(counts, by, [value_col], ["n"])
        .filter((2 * before < total) & (2 * (before + F.col("n")) >= total))
        .select(*by, F.col(value_col).alias(output_col), total.alias("observations"))
    )


def _window_frames(window):
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    return window.rowsBetween(first, -1), window.rowsBetween(first, last)
