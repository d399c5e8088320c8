"""Readers for input tables, stored as Parquet files or directories at ``<data_dir>/<table>.parquet``."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINK_TABLES = {"train": "train_links", "val": "validation_links"}
LINK_COLUMNS = ("time_date", "customer_id", "list_product_id")
SPLITS = tuple(LINK_TABLES)


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table."""
    return spark.read.parquet(get_table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train and validation link tables into one DataFrame with a ``split`` column."""
    return union_splits(lambda table: read_table(spark, data_dir, table))


def union_splits(
    read_fn: Callable[[str], DataFrame], splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read each split's link table with ``read_fn``, add a ``split`` column and union the results."""
    split_dfs = (
        read_fn(LINK_TABLES[split]).select(F.lit(split).alias("split"), *LINK_COLUMNS)
        for split in splits
    )
    return reduce(DataFrame.unionByName, split_dfs)
