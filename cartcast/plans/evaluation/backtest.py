"""Weekly backtest of the bestseller and repurchase baselines over the purchase log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.defaults import DEFAULT_TOP_K
from cartcast.functions.dates import purchase_date, week_cutoff
from cartcast.functions.id_lists import id_array_literal, backfill_list
from cartcast.functions.measures import hit_mask, list_metrics_at_k
from cartcast.operators import ranking
from cartcast.operators.joins import broadcast_if_small, lookup_join
from cartcast.session import checkpoint
from cartcast.sources.tables import read_table

_CUSTOMER_WEEK_KEYS = ("customer_id", "cutoff")


def backtest_baselines(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute weekly hit rate and MAP for the previous week's bestsellers and the customer's latest products.

    A model should outperform both baselines.
    """
    return backtest(read_table(spark, data_dir, "purchases"), k)


def backtest(purchases: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return metrics per baseline and cutoff. All weeks are evaluated from a single scan of the purchases."""
    ground_truth = checkpoint(
        ranking.drop_null_ids(purchases.filter(F.col("time_date").isNotNull()))
        .groupBy(
            "customer_id", week_cutoff(purchase_date()).alias("cutoff"), "product_id"
        )
        .agg(F.count("*").alias("units"), F.max(purchase_date()).alias("last_day"))
    )
    weekly_sales = ground_truth.groupBy("cutoff", "product_id").agg(
        F.sum("units").alias("sales")
    )
    weekly_top_k = ranking.top_products(weekly_sales, ["cutoff"], ["sales"], k)
    lagged_top_k = broadcast_if_small(
        weekly_top_k.select(
            F.date_add("cutoff", 7).alias("cutoff"), "product_id", "rank"
        )
    )
    metrics = list_metrics_at_k(F.col("hits"), F.col("size"), k)
    return (
        lookup_join(
            lookup_join(ground_truth, lagged_top_k, "cutoff", "product_id"),
            _latest_products(ground_truth, k),
            *_CUSTOMER_WEEK_KEYS
        )
        .groupBy(*_CUSTOMER_WEEK_KEYS)
        .agg(
            F.count("*").alias("size"),
            hit_mask(F.col("rank")).alias("bestsellers"),
            hit_mask(F.array_position("latest", F.col("product_id"))).alias(
                "repurchase"
            ),
        )
        .unpivot(["cutoff", "size"], ["bestsellers", "repurchase"], "baseline", "hits")
        .groupBy("baseline", "cutoff")
        .agg(
            F.count("*").alias("customers"),
            *(F.avg(metrics[name]).alias(name) for name in ("hit_rate", "mean_ap"))
        )
    )


def _latest_products(ground_truth: DataFrame, k: int) -> DataFrame:
    """For each customer and active week, return the ``latest`` products purchased before that week.

    Each week updates the list to its ``k`` most recent products, backfilled from the previous list. The fold
    therefore processes at most ``k`` products per customer and week, regardless of purchase volume.
    """
    weeks = F.col("weeks")
    running_lists = F.aggregate(
        weeks["newest"],
        F.array(id_array_literal([])),
        lambda acc, week_products: F.array_append(
            acc, backfill_list(week_products, F.element_at(acc, -1), k)
        ),
    )
    return (
        ranking.top_products(ground_truth, _CUSTOMER_WEEK_KEYS, ["last_day"], k)
        .groupBy(*_CUSTOMER_WEEK_KEYS)
        .agg(
            ranking.collect_in_rank_order("product_id", best_first=True).alias("newest")
        )
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("cutoff", "newest"))).alias("weeks"))
        .select(
            "customer_id",
            F.inline(F.arrays_zip(weeks["cutoff"], running_lists)).alias(
                "cutoff", "latest"
            ),
        )
        .filter(F.col("cutoff").isNotNull())
    )
