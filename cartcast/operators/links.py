"""Explode link lists, the products a customer bought after a cutoff, into one row per link."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.dates import cutoff_of
from cartcast.functions.id_lists import is_id_list, parse_id_list
from cartcast.session import get_parallelism

# A link row with more duplicates than this is expanded across multiple tasks.
COPIES_PER_TASK = 10_000

OBSERVED_LINK_COLUMNS = (
    "split",
    "time_date",
    "customer_id",
    "list_pos",
    "listed_product_id",
)
_LINK_ROW_COLUMNS = ("split", "time_date", "customer_id", "list_product_id")


def with_cutoff(links: DataFrame) -> DataFrame:
    """Add ``cutoff`` from the date prefix of ``time_date``, dropping rows without a valid date."""
    return links.withColumn("cutoff", cutoff_of(F.col("time_date"))).filter(
        F.col("cutoff").isNotNull()
    )


def explode_listed_products(links: DataFrame) -> DataFrame:
    """Explode each list into one row per ``product_id``. Empty and invalid lists produce no rows."""
    product_id = F.explode(parse_id_list(F.col("list_product_id")))
    return links.withColumn("product_id", product_id).drop("list_product_id")


def distinct_links(links: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct customer-product pairs per ``group_cols`` group, excluding null customers."""
    pairs = explode_listed_products(links.filter(F.col("customer_id").isNotNull()))
    return pairs.select(*group_cols, "customer_id", "product_id").distinct()


def invalid_links(links: DataFrame) -> DataFrame:
    """Return the rows whose product list cannot be parsed, unmodified."""
    return links.filter(~is_id_list(F.col("list_product_id")))


def drop_empty_lists(links: DataFrame) -> DataFrame:
    """Keep only the rows that list at least one product."""
    return links.filter(F.size(parse_id_list(F.col("list_product_id"))) > 0)


def deduplicate_with_counts(links: DataFrame) -> DataFrame:
    """Deduplicate the link rows that have a valid list, storing each row's occurrence count in ``copies``."""
    valid_links = links.filter(is_id_list(F.col("list_product_id")))
    return valid_links.groupBy(*_LINK_ROW_COLUMNS).agg(F.count("*").alias("copies"))


def explode_observed_links(rows: DataFrame) -> DataFrame:
    """Explode ``deduplicate_with_counts`` output into one positive per element per copy; an empty list gives one null.

    Other columns of ``rows`` are preserved. ``link_key`` is a hash that identifies each positive, even across
    duplicates. It depends only on row content, so sampling based on it is deterministic across row orders and task
    retries. Rows are repartitioned before exploding to avoid skew from large customers or heavily duplicated rows.
    """
    last_copy = F.col("copies") - 1
    chunk_start = F.col("_first_copy")
    chunk_starts = F.sequence(F.lit(0), last_copy, F.lit(COPIES_PER_TASK))
    copy_indices = F.sequence(
        chunk_start, F.least(chunk_start + (COPIES_PER_TASK - 1), last_copy)
    )
    exploded_products = F.posexplode_outer(
        parse_id_list(F.col("list_product_id"))
    ).alias("_at", "listed_product_id")
    return (
        rows.select(
            "*",
            F.xxhash64(*_LINK_ROW_COLUMNS).alias("_row_key"),
            F.explode(chunk_starts).alias("_first_copy"),
        )
        .repartition(get_parallelism(rows.sparkSession), "_row_key", "_first_copy")
        .withColumn("_copy", F.explode(copy_indices))
        .select("*", exploded_products)
        .withColumns(
            {
                "list_pos": F.zeroifnull("_at"),
                "link_key": F.xxhash64("_row_key", "_copy", "_at"),
            }
        )
        .drop("list_product_id", "copies", "_row_key", "_first_copy", "_copy", "_at")
    )
