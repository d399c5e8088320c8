"""Text quality signals (counts and ratios) shared by the quality rules and the quality classifier."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.llm.hashing import (
    iter_text_bytes,
    duplicate_mask,
    run_starts,
    window_hashes,
    word_hashes,
)

# Word n-gram length for repetition detection. An n-gram is repeated if it occurs at least twice in the same text.
REPEAT_NGRAM_WORDS = 8

# Character classes for symbols, whitespace and uppercase letters.
_SYMBOLS, _WHITE_SPACE, _CAPITALS = (
    b"#*$%&|<>",
    b" \t\n\v\f\r",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
)


class TextCounts(NamedTuple):
    """Word, line and character counts for a single text."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_capitals: int
    n_distinct_words: int


def text_counts(text: Column) -> Column:
    """Compute the ``TextCounts`` of the full text as a struct column. All counts are 0 for null text.

    Words are split on ASCII whitespace, and ``word_chars`` is their total length in code points. Blank lines are
    ignored, and a line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts the words covered by any
    occurrence of a repeated n-gram.
    """
    counts_type = pa.struct(dict.fromkeys(TextCounts._fields, pa.int64()))

    @F.arrow_udf(", ".join(f"{name} bigint" for name in TextCounts._fields))
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_counts(text) for text in iter_text_bytes(texts)], counts_type
        )

    return count(text.cast("string"))


def counts_or_default(counts: Column | None) -> Column:
    """Return precomputed ``counts`` if given, which avoids rescanning the text; otherwise compute them from ``text``."""
    return text_counts(F.col("text")) if counts is None else counts


def text_ratios(counts: Column) -> dict[str, Column]:
    """Return the length-normalised counts, keyed by signal name. All ratios are 0 for a text with no words."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "duplicate_lines": ratio("n_dup_lines", "n_lines"),
        "repeated_words": ratio("n_repeat_words", "n_words"),
        "capitals": ratio("n_capitals", "word_chars"),
        "distinct_words": ratio("n_distinct_words", "n_words"),
    }


def _compute_counts(text: bytes) -> TextCounts:
    words = word_hashes(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeat_starts = np.flatnonzero(
        duplicate_mask(window_hashes(words, REPEAT_NGRAM_WORDS))
    )
    return TextCounts(
        n_words=len(words),
        word_chars=len(text.translate(None, _WHITE_SPACE).decode(errors="replace")),
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=int(
            np.minimum(
                np.diff(repeat_starts, prepend=-REPEAT_NGRAM_WORDS), REPEAT_NGRAM_WORDS
            ).sum()
        ),
        n_lines=len(lines),
        n_capitals=len(text) - len(text.translate(None, _CAPITALS)),
        n_distinct_words=len(run_starts(np.sort(words))),
    )
