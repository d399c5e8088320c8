"""Helpers for reading tables as streams and writing streams to stored tables."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartcast.session import create_local_df
from cartcast.sources import files
from cartcast.sources.stored import StoredTable, VersionedFolder
from cartcast.sources.tables import get_table_path

_SINGLE_FILE_CHUNKS = 12


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    If ``follow`` is an interval such as ``1 minute``, the query polls for new files at that interval; otherwise it
    processes the available files and stops. A micro-batch reads at most ``files_per_batch`` files. Without ``follow``,
    it is also capped at ``1 / backlog_batches`` of the table's files, to limit the work lost on failure.
    """

    follow: str | None = None
    files_per_batch: int = 10_000
    backlog_batches: int = 3


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Read a table as a file stream, oldest file first, including files added later.

    Micro-batches consist of whole files, so a table stored as a single file is split into part files on first use.
    """
    source_path = get_table_path(data_dir, table)
    source_df = spark.read.parquet(source_path)
    if not files.is_folder(spark, source_path):
        staging_folder = VersionedFolder(spark, f"{output_dir}/{table}_parts")
        if not staging_folder.versions():
            with staging_folder.publish() as version_dir:
                rows_per_file = math.ceil(source_df.count() / _SINGLE_FILE_CHUNKS)
                source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    version_dir
                )
        source_path = staging_folder.latest()
    files_per_batch = trigger_config.files_per_batch
    if not trigger_config.follow:
        num_files = len(
            spark.read.schema(source_df.schema).parquet(source_path).inputFiles()
        )
        files_per_batch = min(
            files_per_batch,
            max(1, math.ceil(num_files / trigger_config.backlog_batches)),
        )
    return (
        spark.readStream.schema(source_df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )


def run_batches(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, str], object],
    target: VersionedFolder,
    trigger_config: TriggerConfig,
) -> None:
    """Call ``batch_fn`` with each micro-batch and its ID, storing the checkpoint under ``target``.

    After a restart, the last micro-batch may be replayed with the same ID, so ``batch_fn`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{target.path}/_stream"
    )
    writer = (
        writer.trigger(processingTime=trigger_config.follow)
        if trigger_config.follow
        else writer.trigger(availableNow=True)
    )
    query = writer.foreachBatch(
        lambda batch_df, epoch_id: batch_fn(batch_df, f"batch-{epoch_id}")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_changes(
    aggregates_df: DataFrame, table: StoredTable, trigger_config: TriggerConfig
) -> DataFrame:
    """Run a streaming aggregation, upsert the rows updated by each micro-batch, and return the stored table.

    Spark's state store holds the running aggregates. Updated rows contain the full values, so replays are idempotent.
    """
    run_batches(aggregates_df, table.add, table, trigger_config)
    return read_or_empty(table, aggregates_df.schema.toNullable().toDDL())


def read_or_empty(table: StoredTable, schema: str) -> DataFrame:
    """Read the table, or return an empty DataFrame with ``schema`` if no batch has been committed."""
    return (
        table.read() if table.versions() else create_local_df(table.spark, [], schema)
    )
