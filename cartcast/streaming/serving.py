"""Streaming jobs for serving recommendations and monitoring their hit rate."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.defaults import SCORING_DATE, VALIDATION_CUTOFF
from cartcast.functions.dates import purchased_after, purchase_date
from cartcast.functions.prices import non_nan_price, sum_or_zero
from cartcast.models.classifier import BoostingParams, SavedModel
from cartcast.models.entities import EntityFeatures, ExtraColumns
from cartcast.models.recommender import Recommender
from cartcast.operators.joins import broadcast_if_small, lookup_join
from cartcast.operators.ranking import PAIR_KEYS, latest_lists
from cartcast.plans.training.fitting import saved_model
from cartcast.session import checkpoint, resolve_output_dir
from cartcast.sources import files
from cartcast.sources.dataset import Dataset
from cartcast.sources.stored import StoredTable, VersionedFolder
from cartcast.sources.tables import read_table
from cartcast.streaming.running import (
    TriggerConfig,
    run_batches,
    read_or_empty,
    read_table_stream,
)

_RESPONSE_SCHEMA = "request_pos bigint, customer_id bigint, product_ids array<bigint>, scores array<double>"
_HITS_SCHEMA = "purchase_day date, purchases bigint, covered bigint, hits bigint, hit_revenue double"


def stream_recommend_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    as_of: date = SCORING_DATE,
    boosting: BoostingParams = BoostingParams(),
    pace: TriggerConfig = TriggerConfig(),
    customer_extra: ExtraColumns = (),
    product_extra: ExtraColumns = (),
) -> DataFrame:
    """Serve recommendation requests as they arrive, scoring the full catalogue with the saved classifier.

    The first run pins the model version (training one unless ``model_path`` is given), the features and the
    scoring date, so a customer gets the same recommendations across micro-batches and restarts.
    """
    dataset = Dataset.open(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    serving_snapshot = VersionedFolder(spark, f"{output_path}/serving")
    if not serving_snapshot.versions():
        entity_features = EntityFeatures.of(dataset, customer_extra, product_extra)
        with serving_snapshot.publish() as version_dir:
            model = saved_model(
                dataset, entity_features, output_path, model_path, boosting
            )
            entity_features.require(model.encoding.names)
            files.write_text(
                spark, f"{version_dir}/model_and_date.txt", f"{model.folder}\n{as_of}\n"
            )
            entity_features.customers.write.parquet(f"{version_dir}/customers")
            entity_features.products.write.parquet(f"{version_dir}/products")
    recommender = _load_pinned_recommender(spark, serving_snapshot.latest())
    responses_table = StoredTable(spark, f"{output_path}/live_recommendations")

    def score_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not responses_table.applied(batch_id):
            responses_table.add(recommender.answer(batch_df), batch_id)

    stream_df = read_table_stream(spark, data_dir, "to_predict", output_path, pace)
    customer_id_col = F.col(dataset.manifest.customer_key).alias("customer_id")
    run_batches(
        stream_df.select("request_pos", customer_id_col),
        score_batch,
        responses_table,
        pace,
    )
    return read_or_empty(responses_table, _RESPONSE_SCHEMA)


def stream_recommendation_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    made_on: date = VALIDATION_CUTOFF,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track the daily recommendation hit rate for purchases after the recommendations were generated."""
    output_path = resolve_output_dir(spark, output_dir)
    recommendations_df = broadcast_if_small(
        latest_lists(read_table(spark, data_dir, "prediction_lines"))
    )
    hits_table = StoredTable(spark, f"{output_path}/live_hits", key=["purchase_day"])

    def sum_by_day(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("purchase_day").agg(
            *(F.sum(name).alias(name) for name in partials_df.columns[1:])
        )

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        hits_table.merge(
            checkpoint(compute_daily_hits(batch_df, recommendations_df)),
            sum_by_day,
            batch_id,
        )

    stream_df = read_table_stream(spark, data_dir, "purchases", output_path, pace)
    run_batches(
        stream_df.filter(purchased_after(made_on)), merge_batch, hits_table, pace
    )
    hit_rate = F.try_divide("hits", "covered").alias("hit_rate")
    totals_df = read_or_empty(hits_table, _HITS_SCHEMA)
    return totals_df.select(
        "purchase_day", "purchases", "covered", "hits", hit_rate, "hit_revenue"
    )


def compute_daily_hits(
    purchases_df: DataFrame, recommendations_df: DataFrame
) -> DataFrame:
    """Count daily purchases, covered purchases (the customer has recommendations) and hits, and sum hit revenue.

    Purchases are pre-aggregated before the join to reduce skew from high-volume customers.
    """
    units = F.col("units")
    is_hit = F.array_contains("product_ids", F.col("product_id"))
    daily_purchases_df = purchases_df.groupBy(
        purchase_date().alias("purchase_day"), *PAIR_KEYS
    ).agg(F.count("*").alias("units"), F.sum(non_nan_price()).alias("revenue"))
    return (
        lookup_join(daily_purchases_df, recommendations_df, "customer_id")
        .groupBy("purchase_day")
        .agg(
            F.sum(units).alias("purchases"),
            sum_or_zero(F.when(F.size("product_ids") > 0, units)).alias("covered"),
            sum_or_zero(F.when(is_hit, units)).alias("hits"),
            sum_or_zero(F.when(is_hit, F.col("revenue"))).alias("hit_revenue"),
        )
    )


def _load_pinned_recommender(spark: SparkSession, version_dir: str) -> Recommender:
    model_dir, as_of = files.read_text(
        spark, f"{version_dir}/model_and_date.txt"
    ).splitlines()
    entity_features = EntityFeatures(
        spark.read.parquet(f"{version_dir}/customers"),
        spark.read.parquet(f"{version_dir}/products"),
    )
    return Recommender(
        SavedModel.load(spark, model_dir), entity_features, date.fromisoformat(as_of)
    )
