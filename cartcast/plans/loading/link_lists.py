"""Load the train and validation link files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.dates import cutoff_of
from cartcast.functions.id_lists import is_id_list, parse_id_list
from cartcast.operators.links import invalid_links
from cartcast.session import resolve_output_dir
from cartcast.sources.dataset import Dataset
from cartcast.sources.manifest import STANDARD_MANIFEST
from cartcast.sources.stored import publish_table


def load_link_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every link row. Valid rows are stored partitioned by split, and invalid rows are quarantined unchanged."""
    links = Dataset.open(spark, data_dir, STANDARD_MANIFEST).links()
    output_root = resolve_output_dir(spark, output_dir)
    valid_links = publish_table(
        parse_links(links).filter("valid"),
        f"{output_root}/links",
        partition_by=["split"],
    )
    return parse_links(quarantine_links(links, output_root)).unionByName(valid_links)


def parse_links(links: DataFrame) -> DataFrame:
    """Parse link rows into a ``cutoff`` date and a ``product_ids`` array, which is null unless ``valid`` is true."""
    text = F.col("list_product_id")
    return links.select(
        "split",
        cutoff_of(F.col("time_date")).alias("cutoff"),
        "customer_id",
        is_id_list(text).alias("valid"),
        parse_id_list(text).alias("product_ids"),
    )


def quarantine_links(links: DataFrame, output_dir: str) -> DataFrame:
    """Write the rows with invalid product lists to ``links_quarantine``."""
    return publish_table(invalid_links(links), f"{output_dir}/links_quarantine")
