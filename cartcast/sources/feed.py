"""Parse the transaction files delivered by outlets and ingest them into the stored purchase log."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import cells
from cartcast.operators.joins import broadcast_if_small
from cartcast.operators.ordering import with_row_number_in_group
from cartcast.session import checkpoint
from cartcast.sources import files
from cartcast.sources.stored import DELTA, Version, VersionedFolder

LINE_KEY = ["file_name", "line_no"]
STATUSES = ACCEPTED, REJECTED, SKIPPED = "accepted", "rejected", "skipped"

# Field values that are treated as null.
NULL_FIELDS = ("", "NaN")


def _to_id(text: Column) -> Column:
    return F.regexp_extract(text, rf"\A({cells.INTEGER})(?:\.0)?\z", 1).try_cast(
        "bigint"
    )


def _to_price(text: Column) -> Column:
    return F.when(cells.matches(text, cells.DECIMAL_PATTERN), text.try_cast("double"))


# Parser for each field, in column order.
FIELDS = {
    "time_date": cells.to_timestamp,
    "customer_id": _to_id,
    "product_id": _to_id,
    "price": _to_price,
}
HEADER = ",".join(FIELDS)

_FEED_STORE_SCHEMA = (
    "file_name string, line_no bigint, time_date timestamp_ntz, customer_id bigint, product_id bigint, "
    "price double, line_text string, reason string"
)


def read_feed_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read a directory of feed files as ``(file_name, line_no, line_text)`` rows."""
    lines_df = spark.read.text(feed_dir).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    numbered_df = with_row_number_in_group(
        lines_df, ["file_name"], ["split_start", "read_order"], "position"
    )
    return numbered_df.select(
        "file_name", (F.col("position") + 1).alias("line_no"), "line_text"
    )


def classify_lines(feed_df: DataFrame) -> DataFrame:
    """Assign each line a ``status``, with typed fields if accepted, or raw text and a ``reason`` if rejected.

    Headers and empty lines are skipped. Valid values never contain commas or quotes, so splitting on
    commas and unquoting fully quoted fields accepts the same lines as a CSV parser would.
    """
    text = F.col("text")
    fields = F.col("fields")
    status = F.col("status")
    raw_field_cols = {
        f"{name}_text": F.trim(F.regexp_replace(F.get(fields, i), r'\A"(.*)"\z', "$1"))
        for i, name in enumerate(FIELDS)
    }
    rejection_reasons = [
        F.when(
            F.size(fields) != len(FIELDS),
            F.format_string("%d comma-separated parts", F.size(fields)),
        ),
        *(
            F.when(
                F.col(name).isNull() & ~F.col(f"{name}_text").isin(*NULL_FIELDS),
                f"{name} does not fit",
            )
            for name in FIELDS
        ),
    ]
    is_blank_or_header = text.isNull() | text.isin("", HEADER)
    status_expr = (
        F.when(is_blank_or_header, SKIPPED)
        .when(F.col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    return (
        feed_df.withColumn("text", F.regexp_replace("line_text", r"\r\z", ""))
        .withColumn("fields", F.split(text, ","))
        .withColumns(raw_field_cols)
        .withColumns(
            {name: parse(F.col(f"{name}_text")) for name, parse in FIELDS.items()}
        )
        .withColumn("reason", F.coalesce(*rejection_reasons))
        .withColumn("status", status_expr)
        .select(
            *LINE_KEY,
            *(F.when(status == ACCEPTED, F.col(name)).alias(name) for name in FIELDS),
            *(
                F.when(status == REJECTED, F.col(name)).alias(name)
                for name in ("line_text", "reason")
            ),
            status,
        )
    )


class FeedStore(VersionedFolder):
    """Append-only store of all delivered lines, deduplicated by file name and line number.

    Each delivery is one version partitioned by status, so purchases, quarantined lines and deduplication state
    are committed atomically. Late-arriving rows never modify an earlier delivery. Small deliveries are compacted
    periodically, so reads open only a few directories regardless of the number of deliveries.
    """

    def ingest(self, feed_df: DataFrame) -> None:
        """Append the lines of ``feed_df`` that are not already stored. This operation is idempotent."""
        new_lines_df = feed_df.dropDuplicates(LINE_KEY)
        if self.versions():
            new_lines_df = checkpoint(
                new_lines_df.join(self.lines_of_files(feed_df), LINE_KEY, "left_anti")
            )
            if new_lines_df.isEmpty():
                return
        self._write(classify_lines(new_lines_df), DELTA)
        self._compact(
            lambda versions, kind: self._write(
                self._read(STATUSES, versions).orderBy(*LINE_KEY), kind
            )
        )

    def deliveries(self) -> list[Version]:
        """Return the delta version of each delivery, oldest first. They remain readable after compaction."""
        return [version for version in self.versions() if version.kind == DELTA]

    def purchases(self, delivery: Version | None = None) -> DataFrame:
        """Return the parsed purchases from ``delivery``, or from all deliveries by default."""
        return self._read([ACCEPTED], [delivery] if delivery else self.live()).select(
            *LINE_KEY, *FIELDS
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and rejection reason."""
        return self._read([REJECTED], self.live()).select(
            *LINE_KEY, "line_text", "reason"
        )

    def lines(self, statuses: Sequence[str] = STATUSES) -> DataFrame:
        """Return the stored lines with the given statuses, in the output schema of ``classify_lines``."""
        return self._read(statuses, self.live())

    def lines_of_files(self, feed_df: DataFrame) -> DataFrame:
        """Return the stored lines whose file name appears in ``feed_df``.

        The file name range predicate is pushed down to Parquet, which skips deliveries entirely outside that range.
        """
        file_names_df = broadcast_if_small(feed_df.select("file_name").distinct())
        min_name, max_name = file_names_df.agg(
            F.min("file_name"), F.max("file_name")
        ).first()
        in_range_df = self.lines().filter(
            F.col("file_name").between(F.lit(min_name), F.lit(max_name))
        )
        return in_range_df.join(file_names_df, "file_name", "left_semi")

    def _read(self, statuses: Sequence[str], versions: list[Version]) -> DataFrame:
        def read_partition(status: str) -> DataFrame:
            partition_dirs = (
                f"{version.folder}/status={status}" for version in versions
            )
            return (
                self.spark.read.schema(_FEED_STORE_SCHEMA)
                .parquet(*partition_dirs)
                .withColumn("status", F.lit(status))
            )

        return reduce(DataFrame.unionByName, map(read_partition, statuses))

    def _write(self, lines_df: DataFrame, kind: str) -> None:
        with self.publish(kind) as version_dir:
            lines_df.write.partitionBy("status").parquet(version_dir)
            for status in STATUSES:
                files.make_folder(self.spark, f"{version_dir}/status={status}")
