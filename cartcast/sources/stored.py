"""Versioned outputs that are crash-safe and support reruns.

Nothing is overwritten or deleted. Each write goes to a new numbered folder, which is committed by creating an
empty marker file::

    customers/v000000001/part-...parquet
    customers/v000000002/...                an uncommitted write; not visible to readers
    customers/v000000003/part-...parquet
    customers/_finished/v000000001.full.
    customers/_finished/v000000003.delta.load-2020-09-10

A *full* version replaces all earlier ones, a *delta* adds to them, and a version of kind ``from-v000000003`` compacts
the versions from that one onward. The marker name also includes the batch ID, so the markers serve as the log of
applied batches. Each output supports a single writer at a time.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.sources import files

FULL, DELTA = "full", "delta"

# Compact the latest versions once this many deltas have accumulated. An older version is included only if it is at most
# ``_COMPACTION_RATIO`` times their total size, which avoids rewriting a large table for small changes.
DELTAS_BEFORE_COMPACTION = 16
_COMPACTION_RATIO = 3
_COMPACTED_PREFIX = "from-"


class Version(NamedTuple):
    """Metadata for a committed write."""

    name: str
    kind: str
    batch: str
    folder: str


class VersionedFolder:
    """A folder whose contents are published as atomic versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        markers = (
            name.split(".", 2)
            for name in files.list_names(self.spark, f"{self.path}/_finished")
        )
        return [
            Version(name, kind, batch, f"{self.path}/{name}")
            for name, kind, batch in markers
        ]

    def live(self) -> list[Version]:
        """Return the versions in the current snapshot, i.e. those not superseded by a later version."""
        live_versions = []
        for version in self.versions():
            first_replaced = {FULL: "", DELTA: version.name}.get(
                version.kind, version.kind.removeprefix(_COMPACTED_PREFIX)
            )
            live_versions = [
                *(
                    previous
                    for previous in live_versions
                    if previous.name < first_replaced
                ),
                version,
            ]
        return live_versions

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return versions[-1].folder

    def applied(self, batch: str) -> bool:
        """Return whether a batch with this ID has ever been committed."""
        return any(version.batch == batch for version in self.versions())

    def is_at(self, batch: str) -> bool:
        """Return whether the latest version was written by this batch."""
        return any(version.batch == batch for version in self.versions()[-1:])

    def superseded(self) -> list[str]:
        """Return the paths of superseded and aborted versions, which can be deleted once no reader uses them."""
        live_names = {version.name for version in self.live()}
        return [
            f"{self.path}/{name}"
            for name in self._begun()
            if name not in live_names and name < max(live_names, default="")
        ]

    @contextmanager
    def publish(self, kind: str = FULL, batch: str = "") -> Iterator[str]:
        """Yield the path of a new version, and commit it unless the block raises."""
        if not re.fullmatch(r"[\w.-]*", batch):
            raise ValueError(
                f"A batch name holds only letters, digits, '_', '.' and '-', unlike {batch!r}"
            )
        name = f"v{max((int(name[1:]) for name in self._begun()), default=0) + 1:09d}"
        yield f"{self.path}/{name}"
        files.write_text(self.spark, f"{self.path}/_finished/{name}.{kind}.{batch}", "")

    def _compact(self, compact_fn: Callable[[list[Version], str], None]) -> None:
        """If compaction is due, call ``compact_fn`` with the versions to compact and the version kind to publish."""
        live_versions = self.live()
        if len(live_versions) > DELTAS_BEFORE_COMPACTION:
            sizes = [
                files.size(self.spark, version.folder) for version in live_versions
            ]
            start = len(live_versions) - 2
            while start > 0 and sizes[start - 1] <= _COMPACTION_RATIO * sum(
                sizes[start:]
            ):
                start -= 1
            compact_fn(
                live_versions[start:], f"{_COMPACTED_PREFIX}{live_versions[start].name}"
            )

    def _begun(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if re.fullmatch(r"v[0-9]+", name)
        ]


class StoredTable(VersionedFolder):
    """A versioned Parquet table. If ``key`` is set, added rows are upserted on it. Key columns must not be null."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        super().__init__(spark, path)
        self.key = list(key)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read(self.live())

    def replace(
        self, rows: DataFrame, batch: str = "", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table contents with ``rows`` and return the new snapshot."""
        self._write(rows, FULL, batch, partition_by)
        return self.read()

    def add(self, rows: DataFrame, batch: str = "") -> None:
        """Append ``rows``, or upsert them if the table has a key. The new delta contains only these rows."""
        self._write(rows, DELTA, batch)
        self._compact(
            lambda versions, kind: self._write(
                self._read(versions).hint("rebalance"), kind, batch
            )
        )

    def merge(
        self,
        aggregates_df: DataFrame,
        combine_fn: Callable[[DataFrame], DataFrame],
        batch: str,
    ) -> bool:
        """Merge a batch's per-key aggregates into the table. Return False if the batch was already applied.

        ``combine_fn`` receives the new and existing rows for the batch's keys and must return one row per key.
        """
        if self.applied(batch):
            return False
        if self.versions():
            aggregates_df = combine_fn(
                self.read()
                .join(aggregates_df, self.key, "left_semi")
                .unionByName(aggregates_df)
            )
        self.add(aggregates_df, batch)
        return True

    def _read(self, versions: list[Version]) -> DataFrame:
        reader = self.spark.read.schema(
            files.read_text(self.spark, f"{self.latest()}/_schema")
        )
        base_path, *delta_paths = (version.folder for version in versions)
        if not (self.key and delta_paths):
            return reader.parquet(base_path, *delta_paths)
        deltas_df = reader.parquet(*delta_paths)
        dedup_window = Window.partitionBy(*self.key).orderBy(
            F.desc("_metadata.file_path")
        )
        latest_df = (
            deltas_df.withColumn("_age", F.row_number().over(dedup_window))
            .filter("_age = 1")
            .drop("_age")
        )
        return latest_df.unionByName(
            reader.parquet(base_path).join(deltas_df, self.key, "left_anti")
        )

    def _write(
        self, rows: DataFrame, kind: str, batch: str, partition_by: Sequence[str] = ()
    ) -> None:
        with self.publish(kind, batch) as version_dir:
            rows.write.partitionBy(*partition_by).parquet(version_dir)
            files.write_text(
                self.spark, f"{version_dir}/_schema", rows.schema.toNullable().toDDL()
            )


def publish_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``rows`` as a full version of the table at ``path`` and return the new snapshot."""
    return StoredTable(rows.sparkSession, path).replace(rows, partition_by=partition_by)
