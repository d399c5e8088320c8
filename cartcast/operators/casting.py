"""Cast the string columns of the customer and product tables to the types declared in the manifest."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.cells import ColumnKind, column, is_missing


def require_columns(df: DataFrame, names: Iterable[str], source: str) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{source} lacks the columns {missing}")


def require_unique(df: DataFrame, key: str, source: str) -> None:
    """Raise ``ValueError`` if ``key`` has nulls or duplicates, since joins on it would multiply rows."""
    counts = df.groupBy(key).count()
    violation = counts.filter((F.col("count") > 1) | F.col(key).isNull()).first()
    if violation:
        reason = "is missing" if violation[key] is None else f"{violation[key]} repeats"
        raise ValueError(f"In {source}, {key} {reason}")


def cast_attributes(
    raw_df: DataFrame, key: str, attributes: Mapping[str, ColumnKind]
) -> DataFrame:
    """Select the key and cast the attributes, matched by name. Missing or invalid values become null."""
    return _cast_with_raw_values(raw_df, key, attributes).drop("_raw")


def cast_and_validate(
    raw_df: DataFrame, key: str, attributes: Mapping[str, ColumnKind]
) -> DataFrame:
    """Like ``cast_attributes``, but list failed casts in ``unfit`` as (``field_name``, ``raw_text``), sorted by name."""
    no_errors = F.array().cast("array<struct<field_name: string, raw_text: string>>")

    def get_cast_errors(name: str) -> Column:
        raw_value = F.col("_raw")[name]
        error = F.struct(F.lit(name).alias("field_name"), raw_value.alias("raw_text"))
        return F.when(
            column(name).isNull() & ~is_missing(raw_value), F.array(error)
        ).otherwise(no_errors)

    cast_errors = F.concat(no_errors, *map(get_cast_errors, sorted(attributes)))
    return (
        _cast_with_raw_values(raw_df, key, attributes)
        .withColumn("unfit", cast_errors)
        .drop("_raw")
    )


def is_invalid_cell(raw_value: Column, kind: ColumnKind) -> Column:
    """Check whether a value is present but cannot be parsed as ``kind``."""
    return ~is_missing(raw_value) & kind.parse(raw_value).isNull()


def _cast_with_raw_values(
    raw_df: DataFrame, key: str, attributes: Mapping[str, ColumnKind]
) -> DataFrame:
    require_columns(raw_df, [key, *attributes], f"The table of {key}")
    raw_values = {name: column(name).cast("string") for name in attributes}
    typed_columns = (
        kind.parse(raw_values[name]).alias(name) for name, kind in attributes.items()
    )
    return raw_df.select(
        key,
        *typed_columns,
        F.struct(*(value.alias(name) for name, value in raw_values.items())).alias(
            "_raw"
        ),
    )
