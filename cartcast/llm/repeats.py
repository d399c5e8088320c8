"""Byte-level deduplication of long repeated substrings using a ``SuffixIndex``.

The index returns candidate segments that may contain duplicate substrings. Segments that are exact duplicates need no
further comparison. For the rest, one segment per distinct content is fetched from its document, and its substrings
are compared by 64-bit hash.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.hashing import byte_window_hashes, duplicate_mask, run_starts
from cartcast.llm.rows import with_row_numbers, restore_columns
from cartcast.llm.spans import merge_spans, spans_or_empty
from cartcast.llm.suffix_index import REPEAT_BYTES, SuffixIndex
from cartcast.operators.arrays import flatten_lists, to_lists
from cartcast.operators.joins import broadcast_if_small, lookup_join
from cartcast.session import checkpoint, resolve_output_dir, get_parallelism

# Segments are compared in groups of about this many bytes.
BYTES_PER_GROUP = 2**20

_SPAN = ("row_no", "start", "end")

# Rows with a null ``share`` hold confirmed duplicate spans. Other rows hold substrings to compare across groups.
_GROUP_RESULT_SCHEMA = "crowd bigint, share bigint, row_no array<bigint>, start array<int>, end array<int>, hash array<bigint>"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = REPEAT_BYTES, batches: int = 3
) -> DataFrame:
    """Add ``repeated_spans`` and ``kept``, the UTF-8 bytes of the text with those spans removed.

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs elsewhere, even in the same
    document or overlapping itself. All occurrences are removed, so duplicate rows lose all their text unless it is
    shorter than ``length``. Spans are byte offsets and may split a character. A null text is treated as empty; ids may
    be null or duplicated. Documents are added to a new index in ``batches`` batches, which does not affect the result.
    """
    rows = with_row_numbers(docs)
    spark = docs.sparkSession
    index = SuffixIndex(spark, resolve_output_dir(spark), length)
    for batch in range(batches):
        index.add(rows.filter(F.pmod(F.xxhash64("row_no"), F.lit(batches)) == batch))
    with_spans = rows.join(repeated_spans(index, rows), "row_no", "left").withColumn(
        "spans", spans_or_empty()
    )
    return restore_columns(
        with_spans,
        docs,
        repeated_spans=F.col("spans"),
        kept=_remove_spans(F.col("text"), F.col("spans")),
    )


def repeated_spans(
    index: SuffixIndex, texts: DataFrame, bytes_per_group: int = BYTES_PER_GROUP
) -> DataFrame:
    """Return the maximal repeated ``spans`` of each ``row_no`` that has any. ``texts`` must hold all indexed rows."""
    matches, span = index.matches(), F.struct(*_SPAN)
    segments = matches.groupBy("seed", "content").agg(
        F.min(span).alias("first"), F.max(span).alias("last")
    )
    segments = checkpoint(
        segments.select(
            "seed", "content", "first.*", F.expr("first != last").alias("twice")
        )
    )
    full_matches = lookup_join(
        matches, segments.filter("twice").drop(*_SPAN), "seed", "content"
    ).filter("twice")

    needs_comparison = (F.count("*") > 1) & ~F.bool_and("twice")
    seeds = segments.groupBy("seed").agg(
        F.sum(F.col("end") - F.col("start")).alias("size"),
        needs_comparison.alias("open"),
    )
    partial_matches = _find_duplicate_spans(
        segments, checkpoint(seeds.filter("open")), texts, index.length, bytes_per_group
    )
    return merge_spans(full_matches.select(*_SPAN).unionByName(partial_matches))


def _find_duplicate_spans(
    segments: DataFrame,
    seeds: DataFrame,
    texts: DataFrame,
    length: int,
    bytes_per_group: int,
) -> DataFrame:
    """Return the spans of substrings that occur more than once among the segments of the given seeds.

    Small seeds share a group. A hot seed (``crowd``), too large for one group, is split across several. Each of them
    then repartitions its distinct substrings by hash, so duplicates are co-located without any task reading the
    whole seed.
    """
    total_bytes = seeds.agg(F.sum("size")).first()[0] or 0
    n_shared_groups = max(
        2 * get_parallelism(texts.sparkSession),
        math.ceil(total_bytes / bytes_per_group),
    )
    n_shards = F.ceil(F.col("size") / bytes_per_group)
    group = F.when(n_shards > 1, F.pmod("content", n_shards)).otherwise(
        F.pmod("seed", F.lit(n_shared_groups))
    )
    hot_seed = F.when(n_shards > 1, F.col("seed"))
    candidates = lookup_join(segments, seeds, "seed").filter("open")
    candidates = candidates.select(
        *_SPAN, hot_seed.alias("crowd"), n_shards.alias("shares"), group.alias("group")
    )

    def compare_group(group: pa.Table) -> pa.Table:
        return _find_duplicates_in_group(group, length)

    segment_bytes = F.substring(
        F.col("text").cast("binary"), F.col("start") + 1, F.col("end") - F.col("start")
    )
    segment_texts = (
        texts.select("row_no", "text")
        .join(broadcast_if_small(candidates), "row_no")
        .withColumn("text", segment_bytes)
    )
    group_results = checkpoint(
        segment_texts.groupBy("crowd", "group").applyInArrow(
            compare_group, _GROUP_RESULT_SCHEMA
        )
    )
    local_spans = group_results.filter(F.col("share").isNull()).select(
        F.inline(F.arrays_zip(*_SPAN))
    )

    def compare_shard(substrings: pa.Table) -> pa.Table:
        is_duplicate = duplicate_mask(flatten_lists(substrings["hash"]))
        return pa.table(
            _coalesce_spans(
                flatten_lists(substrings["row_no"])[is_duplicate],
                flatten_lists(substrings["start"])[is_duplicate],
                length,
            )
        )

    shards = group_results.filter(F.col("share").isNotNull()).groupBy("crowd", "share")
    return local_spans.unionByName(
        shards.applyInArrow(compare_shard, "row_no bigint, start int, end int")
    )


def _find_duplicates_in_group(segments: pa.Table, length: int) -> pa.Table:
    sizes = np.asarray(segments["end"]) - np.asarray(segments["start"])
    window_counts = sizes - length + 1
    segment_ids = np.repeat(np.arange(len(segments)), window_counts)
    offsets = (
        np.arange(len(segment_ids))
        - (np.cumsum(window_counts) - window_counts)[segment_ids]
    )
    hashes = byte_window_hashes(b"".join(segments["text"].to_pylist()), length)
    hashes = hashes[(np.cumsum(sizes) - sizes)[segment_ids] + offsets]
    row_nos = np.asarray(segments["row_no"])[segment_ids]
    starts = np.int32(np.asarray(segments["start"])[segment_ids] + offsets)

    is_duplicate = duplicate_mask(hashes)
    spans = _coalesce_spans(row_nos[is_duplicate], starts[is_duplicate], length)
    local_spans = pa.table(
        {name: to_lists(values, [len(values)]) for name, values in spans.items()}
    )

    n_shards = segments["shares"][0].as_py()
    distinct_idx = (
        np.unique(hashes, return_index=True)[1]
        if n_shards > 1
        else np.empty(0, np.int64)
    )
    shard_ids = hashes[distinct_idx].view(np.int64) % n_shards
    distinct_idx, (shard_ids, lengths) = distinct_idx[
        np.lexsort((distinct_idx, shard_ids))
    ], np.unique(shard_ids, return_counts=True)
    substrings = {"row_no": row_nos, "start": starts, "hash": hashes.view(np.int64)}
    sharded = {
        name: to_lists(values[distinct_idx], lengths)
        for name, values in substrings.items()
    }
    sharded = pa.table(
        {
            "crowd": pa.repeat(segments["crowd"][0], len(shard_ids)),
            "share": shard_ids,
            **sharded,
        }
    )
    return pa.concat_tables([local_spans, sharded], promote_options="default")


def _coalesce_spans(
    row_nos: np.ndarray, starts: np.ndarray, length: int
) -> dict[str, np.ndarray]:
    """Convert substring start offsets to spans, merging runs of consecutive offsets within a row."""
    first_idx = np.union1d(
        run_starts(row_nos), run_starts(starts - np.arange(len(starts)))
    )
    run_lengths = np.diff(first_idx, append=len(starts))
    return {
        "row_no": row_nos[first_idx],
        "start": starts[first_idx],
        "end": np.int32(starts[first_idx] + run_lengths + length - 1),
    }


def _remove_spans(text: Column, spans: Column) -> Column:
    data = F.coalesce(text, F.lit("")).cast("binary")
    gap_starts = F.array_prepend(spans["end"], 0)
    gap_ends = F.array_append(spans["start"], F.length(data))

    def concat_gaps(data: Column) -> Column:
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(gaps, "").cast("binary")

    # Bind the text to a lambda variable so that it is cast to binary once rather than once per gap.
    return F.transform(F.array(data), concat_gaps)[0]
