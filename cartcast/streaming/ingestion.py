"""Streaming ingestion of raw transaction lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.prices import sum_or_zero
from cartcast.session import resolve_output_dir
from cartcast.sources.feed import ACCEPTED, REJECTED, SKIPPED, FeedStore, classify_lines
from cartcast.sources.stored import StoredTable
from cartcast.streaming.running import (
    TriggerConfig,
    run_batches,
    read_or_empty,
    read_table_stream,
)


def stream_purchase_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest transaction lines into the purchase log exactly once, and maintain a per-file data quality report.

    Lines are deduplicated against stored data rather than streaming state, so duplicates may arrive arbitrarily
    late. The report for a batch's files is recomputed from stored data, which makes both steps idempotent.
    """
    output_path = resolve_output_dir(spark, output_dir)
    purchase_log = FeedStore(spark, f"{output_path}/purchase_log")
    report_table = StoredTable(
        spark, f"{output_path}/live_file_report", key=["file_name"]
    )

    def ingest_batch(batch_df: DataFrame, batch_id: str) -> None:
        purchase_log.ingest(batch_df)
        report_table.add(
            build_file_report(purchase_log.lines_of_files(batch_df)), batch_id
        )

    stream_df = read_table_stream(spark, data_dir, "purchase_feed", output_path, pace)
    run_batches(stream_df, ingest_batch, report_table, pace)
    return read_or_empty(
        report_table,
        build_file_report(classify_lines(stream_df)).schema.toNullable().toDDL(),
    )


def build_file_report(classified_df: DataFrame) -> DataFrame:
    """Aggregate classified lines by file into skipped, accepted and rejected counts, time range and revenue."""
    return classified_df.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        *(
            F.count_if(F.col("status") == status).alias(status)
            for status in (SKIPPED, ACCEPTED, REJECTED)
        ),
        F.min("time_date").alias("first_time"),
        F.max("time_date").alias("last_time"),
        sum_or_zero(F.col("price")).alias("revenue"),
    )
