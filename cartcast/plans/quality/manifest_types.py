"""Validate entity columns against the types declared in the manifest."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.cells import ColumnKind, column, is_missing
from cartcast.operators.casting import is_invalid_cell
from cartcast.session import create_local_df
from cartcast.sources.manifest import CUSTOMER_SECTION, DTYPES, PRODUCT_SECTION
from cartcast.sources.tables import read_tables


def check_manifest_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, distinct and invalid values of every declared attribute.

    The invalid count (``unfit``) is null for a type that cannot be checked. All three are null for an absent column.
    """
    return type_fit(
        *read_tables(spark, data_dir, "type_manifest", "customers", "products")
    )


def type_fit(
    type_manifest: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the counts for each manifest entry, scanning each table once and parsing each distinct value once."""
    tables = {CUSTOMER_SECTION: customers, PRODUCT_SECTION: products}
    declared = type_manifest.filter(F.col("entry_group").isin(*tables))
    present = [
        entry
        for entry in declared.collect()
        if entry.field_name in tables[entry.entry_group].columns
    ]
    kinds = {entry.entry_no: str(DTYPES.get(entry.dtype, "")) for entry in present}

    # Add a zero-count placeholder row per column so that an empty table reports 0 instead of null.
    placeholders = [(entry_no, kind, None, 0) for entry_no, kind in kinds.items()]
    cell_dfs = [
        create_local_df(
            customers.sparkSession,
            placeholders,
            "entry_no long, kind string, text string, n int",
        )
    ]
    for section, table in tables.items():
        cells = [
            F.struct(
                F.lit(entry.entry_no).cast("bigint").alias("entry_no"),
                F.lit(kinds[entry.entry_no]).alias("kind"),
                column(entry.field_name).cast("string").alias("text"),
            )
            for entry in present
            if entry.entry_group == section
        ]
        if cells:
            cell_dfs.append(
                table.select(F.inline(F.array(*cells)), F.lit(1).alias("n"))
            )

    text, cell_count = F.col("text"), F.col("n")
    is_invalid = F.coalesce(
        *(
            F.when(F.col("kind") == kind.value, is_invalid_cell(text, kind))
            for kind in ColumnKind
        )
    )
    counts = (
        reduce(DataFrame.unionByName, cell_dfs)
        .groupBy("entry_no", "kind", "text")
        .agg(F.sum(cell_count).alias("n"))
        .groupBy("entry_no")
        .agg(
            F.sum(cell_count * is_missing(text).cast("int")).alias("missing"),
            F.count_if(~is_missing(text)).alias("levels"),
            F.sum(cell_count * is_invalid.cast("int")).alias("unfit"),
        )
    )
    return declared.select("entry_no", "field_name", "dtype").join(
        counts, "entry_no", "left"
    )
