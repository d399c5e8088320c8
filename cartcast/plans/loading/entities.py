"""Load customers and products. Invalid values are set to null and reported, and their rows are always kept."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.cells import ColumnKind
from cartcast.operators.casting import cast_and_validate
from cartcast.session import checkpoint, resolve_output_dir
from cartcast.sources.dataset import Dataset
from cartcast.sources.manifest import STANDARD_MANIFEST
from cartcast.sources.stored import publish_table


def load_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed customer table, listing the columns that failed validation in ``bad_fields``.

    Uses the standard schema unless ``data_dir`` contains a manifest file.
    """
    dataset = Dataset.open(spark, data_dir, STANDARD_MANIFEST)
    path = f"{resolve_output_dir(spark, output_dir)}/customers"
    return load_entity(
        dataset.table("customers"),
        "customer_id",
        dataset.manifest.customer_attributes,
        path,
    )


def load_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed product table, listing the columns that failed validation in ``bad_fields``.

    Free text is preserved. Uses the standard schema unless ``data_dir`` contains a manifest file.
    """
    dataset = Dataset.open(spark, data_dir, STANDARD_MANIFEST)
    path = f"{resolve_output_dir(spark, output_dir)}/products"
    return load_entity(
        dataset.table("products"),
        "product_id",
        dataset.manifest.product_attributes,
        path,
    )


def load_entity(
    raw_df: DataFrame, key: str, attributes: Mapping[str, ColumnKind], path: str
) -> DataFrame:
    """Write the typed table to ``path``, and the key and raw text of each invalid value to ``<path>_quarantine``."""
    validated_df = checkpoint(cast_and_validate(raw_df, key, attributes))
    publish_table(validated_df.select(key, F.inline("unfit")), f"{path}_quarantine")
    return publish_table(
        validated_df.withColumn("bad_fields", F.col("unfit.field_name")).drop("unfit"),
        path,
    )
