"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each sliding window of word k-grams, the k-gram with the minimum hash is selected as a fingerprint. A shared passage
that spans such a window yields the same fingerprint at the same offset in both texts, so there are no false negatives.
After joining on fingerprints, each match is expanded to its surrounding passages, which are compared as text, so there
are no false positives either.

A document is paired with a benchmark item only if they share a full passage. A boilerplate phrase that starts thousands
of questions and appears in millions of documents therefore costs a few rows per occurrence rather than one per pair.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.rows import with_row_numbers, restore_columns
from cartcast.llm.spans import total_span_length, merge_spans, spans_or_empty
from cartcast.operators.joins import broadcast_if_small

# A document is contaminated if it shares this many consecutive words with a benchmark item.
WINDOW_WORDS = 10

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
# Java regexes match a list of single characters faster than ranges.
_SEPARATORS = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Shorter k-grams would often match by chance, and longer ones leave fewer candidates per window.
_KGRAM_WORDS = 7

# Cap on the winnowing span, in words. Longer passages are still detected, and the generated code stays small.
_MAX_WINNOW_SPAN = 16


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the word spans ``hit_spans``, the sorted ``item_ids``, and ``contaminated``.

    A word is a hit if it is part of ``window`` consecutive words that also occur in an item of ``benchmark_df``, or
    part of a full match of a shorter item. Matching ignores ASCII case. Null texts and texts without words never match.
    Item IDs are cast to strings (null becomes the empty string) and deduplicated. Each document is evaluated
    independently, regardless of its ID.
    """
    rows_df = with_row_numbers(docs_df)
    candidates_df, item_passages_df = _candidate_passages(rows_df, benchmark_df, window)
    hits_df = candidates_df.join(
        broadcast_if_small(item_passages_df.distinct()), "passage"
    ).drop("passage")
    spans_df = merge_spans(
        hits_df, F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    counts_df = rows_df.withColumn(
        "n_words", F.zeroifnull(F.array_size(_tokenize(F.col("text")))).cast("bigint")
    )
    return restore_columns(
        counts_df.join(spans_df, "row_no", "left"),
        docs_df,
        "n_words",
        n_hit=total_span_length(spans_or_empty()),
        hit_spans=spans_or_empty(),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.col("spans").isNotNull(),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows that ``find_contamination`` would not flag, with only their original columns."""
    rows_df = with_row_numbers(docs_df)
    candidates_df, item_passages_df = _candidate_passages(rows_df, benchmark_df, window)
    hits_df = candidates_df.join(
        broadcast_if_small(item_passages_df.select("passage").distinct()),
        "passage",
        "left_semi",
    )
    return restore_columns(
        rows_df.join(
            broadcast_if_small(hits_df.select("row_no").distinct()),
            "row_no",
            "left_anti",
        ),
        docs_df,
    )


def _candidate_passages(
    rows_df: DataFrame, benchmark_df: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(row_no, passage, start, end)`` around document matches and ``(item_id, passage)`` for the items.

    An item shorter than the window needs denser fingerprints. Its ``reach`` (winnowing's guarantee threshold, the
    passage length that is always detected) is rounded down to a power of two, so that the documents can be winnowed for
    every threshold in a single pass.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items_df = _with_words(benchmark_df.select(item_id, "text").distinct()).filter(
        F.size("words") > 0
    )
    match_len = F.least(F.size("words"), F.lit(window))
    max_span = min(window, _MAX_WINNOW_SPAN)
    lengths = F.lit([max_span, *(2**power for power in range(max_span.bit_length()))])
    items_df = items_df.withColumns(
        {
            "needed": match_len,
            "reach": F.array_max(F.filter(lengths, lambda n: n <= match_len)),
        }
    )
    thresholds = sorted(
        row.reach for row in items_df.select("reach").distinct().collect()
    ) or [max_span]

    item_fingerprints_df = _compute_fingerprints(
        items_df.withColumnRenamed("reach", "own"),
        thresholds,
        window,
        "item_id",
        "needed",
        "own",
    )
    item_fingerprints_df = item_fingerprints_df.filter(F.col("reach") == F.col("own"))
    doc_fingerprints_df = _compute_fingerprints(
        _with_words(rows_df.select("row_no", "text")), thresholds, window, "row_no"
    )
    hits_df = doc_fingerprints_df.join(
        broadcast_if_small(
            item_fingerprints_df.select("fingerprint", "needed").distinct()
        ),
        "fingerprint",
    )
    return _expand_to_passages(hits_df).select(
        "row_no", "passage", "start", "end"
    ), _expand_to_passages(item_fingerprints_df).select("item_id", "passage")


def _expand_to_passages(fingerprints_df: DataFrame) -> DataFrame:
    """Emit each ``passage`` of ``needed`` words that contains a fingerprint's k-gram, with ``start`` and ``end``."""
    match_len = F.col("needed")
    kgram_size = F.col("gram")
    offset = F.col("lead")
    words = F.slice(
        F.concat("before", "onward"), F.size("before") - offset + 1, match_len
    )
    start = F.col("position") - offset
    return (
        fingerprints_df.withColumn(
            "lead",
            F.explode(
                F.sequence(F.lit(0), F.least(match_len - kgram_size, F.size("before")))
            ),
        )
        .filter(match_len - offset <= F.size("onward"))
        .withColumns(
            {
                "passage": F.array_join(words, " "),
                "start": start,
                "end": start + match_len,
            }
        )
    )


def _tokenize(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATORS), "")


def _with_words(texts_df: DataFrame) -> DataFrame:
    lowercased = F.translate(
        F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    return texts_df.withColumn("words", _evaluate_once(_tokenize(lowercased))).drop(
        "text"
    )


def _compute_fingerprints(
    texts_df: DataFrame, thresholds: list[int], window: int, *keys: str
) -> DataFrame:
    """Return each ``fingerprint`` with its ``position`` and the ``before`` and ``onward`` words a window can span.

    A fingerprint is the hash of its ``reach`` and the ``gram`` words starting at that position.
    """
    words = F.col("words")
    position = F.col("position")
    kgram_size = F.least("reach", F.lit(_KGRAM_WORDS))
    num_preceding = F.least(position, window - kgram_size)
    return _winnow(
        texts_df.filter(F.size(words) >= min(thresholds)), thresholds
    ).select(
        *keys,
        "reach",
        position,
        kgram_size.alias("gram"),
        F.xxhash64("reach", F.slice(words, position + 1, kgram_size)).alias(
            "fingerprint"
        ),
        F.slice(words, position - num_preceding + 1, num_preceding).alias("before"),
        F.slice(words, position + 1, window).alias("onward"),
    )


def _winnow(texts_df: DataFrame, thresholds: list[int]) -> DataFrame:
    """Emit one row per ``reach`` and ``position`` of a k-gram with the minimum hash in some window of ``reach`` words.

    Each window is exploded into a row, which is kept only if it selects a different k-gram than the previous window.
    These rows exist only inside whole-stage codegen, which is several times faster than Spark's interpreted
    higher-order array functions.
    """
    window_start = F.col("first")
    word_indices = [window_start + offset for offset in range(-1, max(thresholds))]
    word_cols = {
        f"word_{i}": F.get("hashes", word_index)
        for i, word_index in enumerate(word_indices)
    }
    all_kgram_cols, positions = {}, []
    for threshold in thresholds:
        k = min(threshold, _KGRAM_WORDS)
        # Pack the position into the low bits so that ties on the minimum hash resolve to the leftmost k-gram.
        kgram_cols = {
            f"gram_{k}_{i}": F.shiftleft(
                F.hash(*list(word_cols)[i : i + k]).cast("bigint"), 32
            ).bitwiseOR(word_index)
            for i, word_index in enumerate(word_indices[: threshold - k + 2])
        }
        prev_min, curr_min = (
            reduce(F.least, map(F.col, names))
            for names in (list(kgram_cols)[:-1], list(kgram_cols)[1:])
        )
        is_new_min = (window_start + threshold <= F.size("words")) & (
            (window_start == 0) | (curr_min != prev_min)
        )
        positions.append(F.when(is_new_min, curr_min.bitwiseAND(2**32 - 1).cast("int")))
        all_kgram_cols |= kgram_cols
    return (
        texts_df.withColumn(
            "hashes", _evaluate_once(F.transform("words", lambda word: F.hash(word)))
        )
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), F.size("words") - min(thresholds)))
        )
        .withColumns(word_cols)
        .withColumns(all_kgram_cols)
        .select("*", F.posexplode(F.array(*positions)).alias("way", "position"))
        .filter(F.col("position").isNotNull())
        .withColumn("reach", F.get(F.lit(thresholds), "way"))
    )


def _evaluate_once(value: Column) -> Column:
    """Force one evaluation per row. Spark might otherwise inline the expression into filters and lambdas."""
    return F.explode(F.array(value))
