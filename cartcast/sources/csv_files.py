"""CSV and plain text I/O. A path may be a single file or a directory of part files."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import cells
from cartcast.operators.casting import require_columns
from cartcast.operators.joins import lookup_join
from cartcast.operators.ordering import with_row_number
from cartcast.session import checkpoint
from cartcast.sources import files

# RFC 4180: quotes inside a quoted field are doubled; backslashes and surrounding whitespace are literal.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Detect a line that ends inside a quoted field. Only a leading quote opens a field, so an inch mark does not.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)

_FILE_ORDER_COLUMNS = ("_file", "_split", "_read")

# Per-row parsing cost grows with maxColumns (default 20,480), so cap it at the header's column count plus this
# margin. A row with more fields than the header is an error either way.
_SPARE_COLUMNS = 64


def read_csv(spark: SparkSession, path: str, position: str | None = None) -> DataFrame:
    """Read a CSV with all columns as strings. Every part file must have the same header.

    Data is never dropped or truncated: unclosed quotes, text after a closing quote and rows with too few or too
    many fields raise an error that names the file. Spark validates a row only if all its columns are read. If
    ``position`` is given, add a 1-based row number column with that name, unless it already exists.

    Each file is split across tasks unless it contains a multiline field.
    """
    multiline_paths = _find_multiline_files(spark, path)
    splittable_paths = sorted(
        {*map(files.literal_path, spark.read.text(path).inputFiles())}
        - {*multiline_paths}
    )
    strict_options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    schema = spark.read.options(**CSV_OPTIONS).csv(path, header=True).schema
    options = {
        **CSV_OPTIONS,
        **strict_options,
        "maxColumns": len(schema) + _SPARE_COLUMNS,
    }
    dfs = [
        _with_file_order(
            spark.read.options(**options, multiLine=paths is multiline_paths).csv(
                paths, schema
            )
        )
        for paths in (splittable_paths, multiline_paths)
        if paths
    ]
    if not dfs:
        raise ValueError(f"{path} has no header")
    df = reduce(DataFrame.unionByName, dfs)
    return (
        _with_row_number(df, position)
        if position and position not in df.columns
        else df.drop(*_FILE_ORDER_COLUMNS)
    )


def cast_to_schema(
    df: DataFrame, column_types: Mapping[str, str], source: str
) -> DataFrame:
    """Select the given columns and cast them to their Spark types. Fail on a missing column or invalid value."""
    require_columns(df, column_types, source)
    return df.select(
        *(
            _cast_or_fail(name, data_type, source).alias(name)
            for name, data_type in column_types.items()
        )
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files with headers, in a format that round-trips through ``read_csv``."""
    df.write.options(
        **CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path, header=True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_no, line_text)`` rows."""
    lines_df = _with_row_number(_with_file_order(spark.read.text(path)), "line_no")
    return lines_df.select("line_no", F.col("value").alias("line_text"))


def prepend_header_row(
    df: DataFrame, order_col: str, columns: Mapping[str, Column]
) -> DataFrame:
    """Cast ``columns`` to strings, sort by ``order_col`` and prepend a row of column names.

    When written without the header option, the part files concatenate in name order into one file with one header.
    """

    def build_section(
        source_df: DataFrame,
        section_index: int,
        position: Column,
        values: Sequence[Column],
    ) -> DataFrame:
        string_cols = (
            value.cast("string").alias(f"cell_{i}") for i, value in enumerate(values)
        )
        return source_df.select(
            F.lit(section_index).alias("section"),
            position.alias("position"),
            *string_cols,
        )

    header_df = build_section(
        df.sparkSession.range(1, numPartitions=1),
        0,
        F.col("id"),
        [*map(F.lit, columns)],
    )
    body_df = build_section(df, 1, F.col(order_col), [*columns.values()])
    return (
        header_df.unionByName(body_df)
        .orderBy("section", "position")
        .drop("section", "position")
    )


def _with_file_order(df: DataFrame) -> DataFrame:
    """Add sort keys for file path and position within the file. ``df`` must come directly from a file scan."""
    sort_keys = (
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    )
    return df.withColumns(dict(zip(_FILE_ORDER_COLUMNS, sort_keys)))


def _with_row_number(df: DataFrame, name: str) -> DataFrame:
    return with_row_number(df, _FILE_ORDER_COLUMNS, name, start=1)[0].drop(
        *_FILE_ORDER_COLUMNS
    )


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of files that contain a multiline quoted field."""
    line = F.col("value")
    open_quotes_df = spark.read.text(path).filter(
        line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    paths = sorted(
        files.literal_path(uri)
        for (uri,) in open_quotes_df.select("_metadata.file_path").distinct().collect()
    )
    if paths:
        _require_closed_quotes(
            _with_file_order(spark.read.text(paths)).filter(line.contains('"'))
        )
    return paths


def _require_closed_quotes(lines_df: DataFrame) -> None:
    """Fail if a file ends inside a quoted field, since Spark would parse all remaining rows as part of that field.

    Each line is matched twice: starting outside a quoted field, and starting inside one. If both end in the same
    state, the line is a sync point whose end state is independent of earlier lines. After the last sync point, every
    line that opens a field from outside also closes one from inside, so the parity of their count decides the result.
    """
    opens_quote, stays_open = (
        F.concat(F.lit(prefix), "value").rlike(_UNCLOSED_QUOTE_PATTERN)
        for prefix in ("", '"')
    )
    line_position = F.struct("_split", "_read").alias("place")
    flags_df = checkpoint(
        lines_df.select(
            "_file",
            line_position,
            opens_quote.alias("opens"),
            (opens_quote == stays_open).alias("settles"),
        )
    )
    last_sync_df = (
        flags_df.filter("settles").groupBy("_file").agg(F.max("place").alias("settled"))
    )
    toggles_df = lookup_join(flags_df.filter("opens"), last_sync_df, "_file").filter(
        "settled IS NULL OR place >= settled"
    )
    unclosed = (
        toggles_df.groupBy("_file").count().filter(F.col("count") % 2 == 1).first()
    )
    if unclosed:
        raise ValueError(f"In {unclosed['_file']}, a quote never closes")


def _cast_or_fail(name: str, data_type: str, source: str) -> Column:
    text = cells.column(name).cast("string")
    if data_type == "string":
        return text
    cast_attempts = [
        text.try_cast(data_type),
        *([cells.to_integer(text)] if data_type == "bigint" else []),
    ]
    cast_error = F.raise_error(
        F.concat(F.lit(f"In {source}, {name} must be {data_type} but is "), text)
    )
    return F.when(
        ~cells.is_missing(text) & (text != "NaT"),
        F.coalesce(*cast_attempts, cast_error),
    )
