"""Negative sampling strategies."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.defaults import SEED
from cartcast.operators.links import OBSERVED_LINK_COLUMNS, deduplicate_with_counts
from cartcast.operators.sampling import draw_negatives, sample_unlinked_products
from cartcast.sources.tables import read_links, read_table


def sample_negatives(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample one catalogue product uniformly at random for every observed link, as in training."""
    link_counts = deduplicate_with_counts(read_links(spark, data_dir))
    return draw_negatives(
        link_counts, read_table(spark, data_dir, "products"), seed
    ).select(*OBSERVED_LINK_COLUMNS, "product_id")


def sample_unlinked_negatives(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Sample one negative per distinct link, excluding products that the customer is linked to."""
    return sample_unlinked_products(
        read_links(spark, data_dir), read_table(spark, data_dir, "products"), seed
    )
