"""Product ID lists, as arrays and as serialized in link, prediction and submission files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.functions.cells import INTEGER, matches

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long lists.
ID_LIST_PATTERN = rf"\s*+\[[\s,]*+(?:{INTEGER}+(?![0-9-])[\s,]*+)*+\]\s*+"
LINE_PREFIX_PATTERN = rf"\s*+({INTEGER})\s*+,"


def is_id_list(text: Column) -> Column:
    """Check whether the text is a bracketed list of whitespace- or comma-separated integers. Never returns null."""
    return F.coalesce(matches(text, ID_LIST_PATTERN), F.lit(False))


def parse_id_list(text: Column) -> Column:
    """Parse ``[10 20]`` into an array, preserving order. Return null for elided, truncated or other invalid lists."""
    return F.when(
        is_id_list(text),
        F.regexp_extract_all(text, F.lit(INTEGER), 0).try_cast("array<bigint>"),
    )


def format_id_list(ids: Column, separator: str = " ") -> Column:
    """Format an array as ``[10 20]``."""
    return F.concat(
        F.lit("["), F.array_join(ids.cast("array<string>"), separator), F.lit("]")
    )


def extract_digit_sequences(text: Column) -> Column:
    """Extract every digit sequence as a string; signs are dropped, and ``1.0`` yields two sequences."""
    return F.regexp_extract_all(text, F.lit("[0-9]+"), 0)


def id_array_literal(ids: list[int]) -> Column:
    """Convert a short list of IDs to an array literal."""
    return F.lit(ids).cast("array<bigint>")


def backfill_list(ranked_ids: Column, fallback_ids: Column, length: int) -> Column:
    """Backfill a nullable ranked list up to ``length`` with fallback IDs that it does not already contain."""
    return F.slice(
        F.array_union(F.coalesce(ranked_ids, F.array()), fallback_ids), 1, length
    )


def prediction_header(
    customer_key: str = "customer_id", product_key: str = "product_id"
) -> str:
    """Return the header line of a prediction file. The space after the comma is part of the format."""
    return f"{customer_key}, list_{product_key}"


def is_prediction_header(line: Column, header: str = prediction_header()) -> Column:
    """Check whether a line is the header, ignoring surrounding whitespace. Never returns null."""
    return F.coalesce(matches(line, rf"\s*+\Q{header}\E\s*+"), F.lit(False))


def format_prediction_line(customer_id: Column, ids: Column) -> Column:
    """Format a prediction as ``7,[30, 10]``; a null customer ID leaves the first field empty."""
    return F.concat(
        F.coalesce(customer_id.cast("string"), F.lit("")),
        F.lit(","),
        format_id_list(ids, ", "),
    )


def is_prediction_line(line: Column) -> Column:
    """Check whether a line consists of an integer, a comma and a valid ID list. Never returns null."""
    return F.coalesce(
        matches(line, LINE_PREFIX_PATTERN + ID_LIST_PATTERN), F.lit(False)
    )


def parse_line_customer_id(line: Column) -> Column:
    """Parse the integer before a line's first comma, returning null if there is none."""
    return F.regexp_extract(line, rf"\A{LINE_PREFIX_PATTERN}", 1).try_cast("bigint")


def extract_line_list_text(line: Column) -> Column:
    """Return the text after a line's first comma, or null if it has no comma."""
    return F.get(F.split(line, ",", 2), 1)
