"""Incremental features and links from the purchase stream, using the same aggregations as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.dates import purchase_date
from cartcast.operators.features import (
    customer_features,
    join_features,
    product_features,
)
from cartcast.operators.joins import make_key_prefilter
from cartcast.operators.ranking import PAIR_KEYS, drop_null_ids
from cartcast.session import resolve_output_dir
from cartcast.sources.stored import StoredTable
from cartcast.sources.tables import read_table
from cartcast.streaming.running import (
    TriggerConfig,
    run_batches,
    read_or_empty,
    read_table_stream,
    upsert_changes,
)

# ID and timestamp columns inherit their types from the purchase log.
_LINK_SCHEMA = (
    "customer_id {customer_id}, product_id {product_id}, first_bought {time_date}, last_bought {time_date}, "
    "units bigint, days_bought bigint, days array<date>"
)


def stream_customer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update each customer's recency, frequency and spend features as purchases arrive."""
    output_path = resolve_output_dir(spark, output_dir)
    table = StoredTable(
        spark, f"{output_path}/live_customer_features", key=["customer_id"]
    )
    return upsert_changes(
        customer_features(
            read_table_stream(spark, data_dir, "purchases", output_path, pace)
        ),
        table,
        pace,
    )


def stream_product_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update each product's mean price, price deviation and popularity as purchases arrive.

    The catalogue is joined at read time, so a late-arriving product retains its earlier sales.
    """
    output_path = resolve_output_dir(spark, output_dir)
    table = StoredTable(
        spark, f"{output_path}/live_product_features", key=["product_id"]
    )
    features_df = upsert_changes(
        product_features(
            read_table_stream(spark, data_dir, "purchases", output_path, pace)
        ),
        table,
        pace,
    )
    return join_features(
        read_table(spark, data_dir, "products").select("product_id", "department"),
        features_df,
        "product_id",
    )


def stream_purchase_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the timestamped customer-product links used for labels and already-purchased filters.

    There are nearly as many links as purchases and they never expire, so state is kept only in the stored table
    rather than on the executors between micro-batches.
    """
    output_path = resolve_output_dir(spark, output_dir)
    table = StoredTable(spark, f"{output_path}/live_links", key=PAIR_KEYS)
    stream_df = drop_null_ids(
        read_table_stream(spark, data_dir, "purchases", output_path, pace)
    ).select(*PAIR_KEYS, "time_date")
    schema = _LINK_SCHEMA.format_map(dict(stream_df.dtypes))

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not table.applied(batch_id):
            history_df = read_or_empty(
                StoredTable(batch_df.sparkSession, table.path), schema
            )
            table.add(
                compute_link_updates(
                    batch_df,
                    history_df.transform(make_key_prefilter(batch_df, "customer_id")),
                ),
                batch_id,
            )

    run_batches(stream_df, upsert_batch, table, pace)
    return read_or_empty(table, schema).drop("days")


def compute_link_updates(purchases_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the updated link row for each customer-product pair in ``purchases_df``.

    The ``days`` array deduplicates purchase dates across batches. ``existing_df`` may include stale rows for a pair,
    because link aggregates are monotonic.
    """
    purchase_ts = F.col("time_date")
    incoming_df = purchases_df.select(
        *PAIR_KEYS,
        purchase_ts.alias("first_bought"),
        purchase_ts.alias("last_bought"),
        purchase_date().alias("day"),
        F.lit(1).alias("new"),
    )
    existing_days_df = existing_df.select(
        *PAIR_KEYS,
        "first_bought",
        "last_bought",
        "units",
        F.explode_outer("days").alias("day"),
    )
    return (
        incoming_df.unionByName(existing_days_df, allowMissingColumns=True)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min("first_bought").alias("first_bought"),
            F.max("last_bought").alias("last_bought"),
            (F.zeroifnull(F.max("units")) + F.count("new")).alias("units"),
            F.size(F.collect_set("day")).cast("bigint").alias("days_bought"),
            F.collect_set("day").alias("days"),
            F.count("new").alias("new"),
        )
        .filter("new > 0")
        .drop("new")
    )
