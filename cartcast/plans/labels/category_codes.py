"""Integer encoding of the categorical attributes of linked customer-product pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.cells import is_missing
from cartcast.operators.joins import lookup_join
from cartcast.operators.levels import fit_levels, with_level_code
from cartcast.operators.links import distinct_links
from cartcast.session import checkpoint, resolve_output_dir
from cartcast.sources.stored import publish_table
from cartcast.sources.tables import read_links, read_tables

CUSTOMER_CATEGORIES = ("tier", "home_area", "postal_code")
PRODUCT_CATEGORIES = ("department", "product_family", "colour")


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the categorical attributes of every linked pair. Levels are fitted on the train split only, and saved."""
    customers, products = read_tables(spark, data_dir, "customers", "products")
    pairs = checkpoint(distinct_links(read_links(spark, data_dir), "split"))
    train_pairs = pairs.filter(F.col("split") == "train")
    dimensions = (
        (customers, "customer_id", CUSTOMER_CATEGORIES),
        (products, "product_id", PRODUCT_CATEGORIES),
    )

    customer_values, product_values = (
        entities.join(train_pairs.select(key).distinct(), key, "left_semi").unpivot(
            [], [*attributes], "attribute", "level"
        )
        for entities, key, attributes in dimensions
    )
    path = f"{resolve_output_dir(spark, output_dir)}/category_levels"
    category_values = customer_values.union(product_values).filter(
        ~is_missing(F.col("level"))
    )
    levels = publish_table(
        fit_levels(category_values), path, partition_by=["attribute"]
    )
    for entities, key, attributes in dimensions:
        pairs = lookup_join(
            pairs, _encode_categories(entities, key, attributes, levels), key
        )
    return pairs


def _encode_categories(
    entities: DataFrame, key: str, attributes: Sequence[str], levels: DataFrame
) -> DataFrame:
    """Return the key and ``<attribute>_code`` columns. Missing values encode as null and unseen values as -1."""
    encoded = entities.select(key, *attributes)
    for name in attributes:
        encoded = with_level_code(
            encoded,
            f"{name}_code",
            F.when(~is_missing(F.col(name)), F.col(name)),
            levels,
            name,
        )
    return encoded.drop(*attributes)
