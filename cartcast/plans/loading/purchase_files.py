"""Ingest the transaction files delivered by outlets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.session import resolve_output_dir
from cartcast.sources.feed import (
    ACCEPTED,
    FIELDS,
    LINE_KEY,
    REJECTED,
    FeedStore,
    read_feed_files,
)
from cartcast.sources.tables import read_table


def ingest_purchase_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Append each delivered line to the stored purchase log exactly once, and quarantine invalid lines.

    Lines are read from the ``purchase_feed`` table, or from the raw files in ``files_dir``. Returns every
    stored line except headers and empty lines, with its typed values or its rejection reason.
    """
    feed_store = FeedStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/purchase_log"
    )
    feed_store.ingest(
        read_feed_files(spark, files_dir)
        if files_dir
        else read_table(spark, data_dir, "purchase_feed")
    )
    is_accepted = (F.col("status") == ACCEPTED).alias("accepted")
    return feed_store.lines((ACCEPTED, REJECTED)).select(
        *LINE_KEY, is_accepted, *FIELDS, "reason"
    )
