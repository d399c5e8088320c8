"""Ordinal encoding of categorical levels. The mapping stays a DataFrame, as cardinality can grow (e.g. postal codes)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.operators.joins import lookup_join
from cartcast.operators.ordering import with_row_number_in_group

# Code assigned to levels that were not seen during fitting.
UNSEEN_CODE = -1


def fit_levels(df: DataFrame) -> DataFrame:
    """Assign a zero-based ``code`` to each ``attribute``'s distinct non-null ``level`` values, in code point order."""
    levels = df.filter(F.col("level").isNotNull()).distinct()
    indexed_levels = with_row_number_in_group(levels, ["attribute"], ["level"], "code")
    return indexed_levels.withColumn("code", F.col("code").cast("int"))


def with_level_code(
    df: DataFrame, output_col: str, value: Column, levels: DataFrame, attribute: str
) -> DataFrame:
    """Encode ``value`` using an attribute's levels. Nulls stay null, and unknown levels get ``UNSEEN_CODE``."""
    codes = (
        levels.filter(F.col("attribute") == attribute)
        .select("level", "code")
        .toDF("_level", "_code")
    )
    code = F.when(F.col("_level").isNotNull(), F.coalesce("_code", F.lit(UNSEEN_CODE)))
    return (
        lookup_join(df.withColumn("_level", value), codes, "_level")
        .withColumn(output_col, code)
        .drop("_level", "_code")
    )
