"""Helpers for document spans, stored as ``(row_no, start, end)`` rows with zero-based, end-exclusive offsets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:int,end:int>>"


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``row_no``, alongside any ``aggregates``."""
    window = Window.partitionBy("row_no").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_span = F.col("reached").isNull() | (F.col("start") > F.col("reached"))
    starts = F.sort_array(F.collect_list(F.when(is_new_span, F.col("start"))))
    ends = F.array_append(
        F.sort_array(F.collect_list(F.when(is_new_span, F.col("reached")))),
        F.max("end"),
    )
    merged_spans = F.arrays_zip(starts, ends).cast(SPANS_TYPE).alias("spans")
    return (
        spans.withColumn("reached", prev_max_end)
        .groupBy("row_no")
        .agg(merged_spans, *aggregates)
    )


def spans_or_empty() -> Column:
    """Return ``spans``, replacing nulls from an outer join with an empty array."""
    return F.coalesce("spans", F.array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
