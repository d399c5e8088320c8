"""Strict parsers for string values. Each returns null for input that is invalid for its type."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that are treated as missing values.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Up to 18 digits always fit in a 64-bit integer.
INTEGER = r"-?[0-9]{1,18}"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_missing(text: Column) -> Column:
    """Check whether a value is null or a missing-value marker."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def to_text(text: Column) -> Column:
    """Replace missing-value markers with null and leave other values unchanged."""
    return F.when(~is_missing(text), text)


def to_integer(text: Column) -> Column:
    """Parse an integer; ``25.0`` becomes 25, but ``34.5`` is invalid."""
    text = F.trim(text)
    return F.when(
        matches(text, rf"{INTEGER}(?:\.0+)?"),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )


def to_number(text: Column) -> Column:
    """Parse a number with an optional decimal point and exponent; units and decimal commas are invalid."""
    text = F.trim(text)
    return F.when(
        matches(text, rf"{DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)?"),
        text.try_cast("double"),
    )


def to_boolean(text: Column) -> Column:
    """Parse ``true``/``1`` or ``false``/``0``, ignoring case."""
    text = F.trim(text)
    return F.when(matches(text, "(?i)true|1"), True).when(
        matches(text, "(?i)false|0"), False
    )


def to_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date with an optional ``HH:mm:ss`` time as ``timestamp_ntz``."""
    text = F.trim(text)
    return F.when(
        matches(text, rf"{DATE_PATTERN}(?:[ T]{TIME_PATTERN})?"),
        text.try_cast("timestamp_ntz"),
    )


class ColumnKind(StrEnum):
    """Logical type that determines how a column is parsed and featurized. Free text is never used as a feature."""

    INTEGER = "integer"
    NUMBER = "number"
    BOOLEAN = "boolean"
    TIMESTAMP = "timestamp"
    CATEGORY = "category"
    TEXT = "text"

    def parse(self, text: Column) -> Column:
        """Parse a string as this type, returning null if it is missing or invalid."""
        return _PARSERS[self](text)


_PARSERS = {
    ColumnKind.INTEGER: to_integer,
    ColumnKind.NUMBER: to_number,
    ColumnKind.BOOLEAN: to_boolean,
    ColumnKind.TIMESTAMP: to_timestamp,
    ColumnKind.CATEGORY: to_text,
    ColumnKind.TEXT: to_text,
}
