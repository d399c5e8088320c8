"""The input tables as the jobs load them from CSV or Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.cells import to_timestamp
from cartcast.functions.dates import cutoff_of
from cartcast.functions.id_lists import parse_id_list
from cartcast.functions.prices import non_nan_price
from cartcast.operators.links import explode_listed_products
from cartcast.sources.dataset import Dataset

__all__ = [
    "link_dates",
    "link_ids",
    "linked_products",
    "scan_entities",
    "scan_link_lists",
    "scan_requests",
    "scan_transactions",
]


def scan_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of customers and products, cast to the manifest types, with nulls for missing columns."""
    dataset = Dataset.open(spark, data_dir)
    return dataset.customers().unionByName(dataset.products(), allowMissingColumns=True)


def scan_link_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, unparsed link rows of both splits."""
    return Dataset.open(spark, data_dir).links()


def scan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers to generate recommendations for, with their position in the request file."""
    return Dataset.open(spark, data_dir).requests()


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four purchase log columns used to build features, with NaN prices replaced by null."""
    purchases = Dataset.open(spark, data_dir).purchases()
    return purchases.select(
        "time_date", "customer_id", "product_id", non_nan_price().alias("price")
    )


def link_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link row's raw date string with its parsed timestamp and cutoff."""
    raw_date = F.col("time_date")
    parsed_cols = (
        to_timestamp(raw_date).alias("moment"),
        cutoff_of(raw_date).alias("cutoff"),
    )
    return scan_link_lists(spark, data_dir).select(
        "split", "customer_id", raw_date, *parsed_cols
    )


def link_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link row's raw product list string with its parsed ids."""
    return scan_link_lists(spark, data_dir).withColumn(
        "product_ids", parse_id_list(F.col("list_product_id"))
    )


def linked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each link's product list into ``product_id`` rows, ready to join to the catalogue."""
    return explode_listed_products(scan_link_lists(spark, data_dir))
