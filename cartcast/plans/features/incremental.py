"""Incremental updates of stored feature tables from new purchases.

Each batch is committed together with its batch name, so an interrupted run leaves the previous version
readable and a replayed batch is skipped.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.dates import start_of_day
from cartcast.operators import features
from cartcast.session import checkpoint, resolve_output_dir
from cartcast.sources.feed import FeedStore
from cartcast.sources.intake import FileIngestionLog
from cartcast.sources.stored import StoredTable
from cartcast.sources.tables import read_table, get_table_path

FIRST_NIGHTLY_LOAD = date(2020, 9, 9)


def merge_customer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load: date = FIRST_NIGHTLY_LOAD,
) -> DataFrame:
    """Upsert each nightly load into the stored customer features, oldest first.

    Each run reads only unprocessed purchase files, so a late-arriving file for an already merged day is counted
    exactly once. Rows loaded before ``first_load`` form one backfill batch, which initialises the table on the first run.
    """
    output_root = resolve_output_dir(spark, output_dir)
    loaded_at = F.col("loaded_at")
    table = CustomerFeatureTable(spark, output_root)

    def merge_batch(ingestion_id: str, purchases: DataFrame) -> None:
        table.merge_load(
            purchases.filter(loaded_at < start_of_day(first_load)), ingestion_id, None
        )
        nightly_purchases = checkpoint(
            purchases.filter(loaded_at >= start_of_day(first_load))
        )
        for (load_date,) in sorted(
            nightly_purchases.select(loaded_at.cast("date")).distinct().collect()
        ):
            table.merge_load(
                daily_batch(nightly_purchases, load_date), ingestion_id, load_date
            )

    table.intake.process(get_table_path(data_dir, "purchases"), merge_batch)
    return table.read()


def merge_product_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly delivered transaction files into the stored product features, keeping the aggregates exact.

    Only the first run reads the purchase log. The feed store deduplicates incoming lines and quarantines
    invalid ones; each of its deliveries is then merged exactly once.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = StoredTable(spark, f"{output_root}/product_features", key=["product_id"])
    if not table.versions():
        table.replace(
            _product_summaries(
                read_table(spark, data_dir, "purchases"), from_feed=False
            )
        )
    feed_store = FeedStore(spark, f"{output_root}/purchase_log")
    feed_store.ingest(read_table(spark, data_dir, "purchase_feed"))
    applied_batches = {version.batch for version in table.versions()}
    for delivery in feed_store.deliveries():
        if delivery.name not in applied_batches:
            table.merge(
                _product_summaries(feed_store.purchases(delivery), from_feed=True),
                _merge_product_summaries,
                delivery.name,
            )
    return table.read().select(
        "product_id", "average_price", features.price_std(), "popularity", "feed_rows"
    )


def daily_batch(purchases: DataFrame, load_date: date) -> DataFrame:
    """Return the purchases loaded on ``load_date``."""
    return purchases.filter(F.col("loaded_at").cast("date") == F.lit(load_date))


class CustomerFeatureTable(StoredTable):
    """Stored customer features, including each customer's latest load timestamp."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, f"{output_dir}/customer_features", key=["customer_id"])
        self.intake = FileIngestionLog(spark, f"{output_dir}/customer_features_intake")

    def merge_load(
        self, purchases: DataFrame, ingestion_id: str, load_date: date | None
    ) -> bool:
        """Merge one ingestion's rows for ``load_date``, or its backfill rows if None. Return whether the batch was new."""
        return self.merge(
            checkpoint(self._summaries(purchases)),
            self._pool,
            f"{ingestion_id}-load-{load_date or 'early'}",
        )

    @staticmethod
    def _summaries(purchases: DataFrame) -> DataFrame:
        return features.customer_features(
            purchases, [F.max("loaded_at").alias("last_loaded_at")]
        )

    @staticmethod
    def _pool(parts: DataFrame) -> DataFrame:
        agg_exprs = features.merge_customer_aggregates() | {
            "last_loaded_at": F.max("last_loaded_at")
        }
        return parts.groupBy("customer_id").agg(
            *(agg_expr.alias(name) for name, agg_expr in agg_exprs.items())
        )


def _product_summaries(purchases: DataFrame, from_feed: bool) -> DataFrame:
    feed_rows = F.count_if(F.lit(from_feed)).alias("feed_rows")
    return features.aggregate_by_key(
        purchases, "product_id", *features.price_moments(), feed_rows
    )


def _merge_product_summaries(parts: DataFrame) -> DataFrame:
    return features.pool_price_moments(
        parts, "product_id", F.sum("feed_rows").alias("feed_rows")
    )
