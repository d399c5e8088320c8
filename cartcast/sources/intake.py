"""Incremental ingestion of an append-only Parquet table, processing each file once."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.session import checkpoint
from cartcast.sources import files
from cartcast.sources.stored import DELTA, StoredTable, VersionedFolder


class FileIngestionLog:
    """A write-ahead log of discovered files and a commit log of processed batches.

    An *arrival* is the batch of new files discovered by one run. It is logged before any file is read, so an
    interrupted run replays the same files under the same batch ID, even if more files have arrived since.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._arrived = StoredTable(spark, f"{path}/arrived")
        self._done = VersionedFolder(spark, f"{path}/done")

    def arrivals(self) -> list[str]:
        """Return the IDs of all logged batches, oldest first."""
        return [
            version.batch
            for version in self._arrived.versions()
            if version.kind == DELTA
        ]

    def process(
        self, table_path: str, process_batch: Callable[[str, DataFrame], None]
    ) -> None:
        """Log new files, then call ``process_batch`` with the ID and DataFrame of each uncommitted batch.

        Processed files are not read again and may be archived. Fail if the size of a logged file has changed.
        """
        self._record_new_files(table_path)
        committed_ids = {version.batch for version in self._done.versions()}
        for batch_id in self.arrivals():
            if batch_id not in committed_ids:
                uri_rows = (
                    self._arrived.read()
                    .filter(F.col("arrival") == batch_id)
                    .select("uri")
                    .collect()
                )
                with self._done.publish(DELTA, batch_id):
                    process_batch(
                        batch_id,
                        self._spark.read.parquet(
                            *(files.literal_path(uri) for (uri,) in uri_rows)
                        ),
                    )

    def _record_new_files(self, table_path: str) -> None:
        uri = F.col("_metadata.file_path")
        relative_path = F.substring_index(uri, f"/{posixpath.basename(table_path)}", -1)
        new_files_df = (
            self._spark.read.format("binaryFile")
            .load(table_path)
            .select(relative_path.alias("name"), "length", uri.alias("uri"))
        )
        if self._arrived.versions():
            known_files_df = self._arrived.read()
            new_files_df = checkpoint(
                new_files_df.join(known_files_df, ["name", "length"], "left_anti")
            )
            modified_file = new_files_df.join(
                known_files_df, "name", "left_semi"
            ).first()
            if modified_file:
                raise ValueError(
                    f"{modified_file.uri} has changed since it was read; deliver new rows as new files"
                )
        if not new_files_df.isEmpty():
            batch_id = f"arrival-{len(self.arrivals())}"
            self._arrived.add(
                new_files_df.withColumn("arrival", F.lit(batch_id)), batch_id
            )
