"""Ranking quality and catalogue exposure metrics for recommendation lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.measures import hit_mask, list_metrics_at_k
from cartcast.functions.prices import sum_or_zero
from cartcast.operators import ranking
from cartcast.operators.joins import lookup_join
from cartcast.operators.links import distinct_links
from cartcast.session import checkpoint
from cartcast.sources.tables import read_tables


def evaluate_prediction_lists(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = (1, 5, 12)
) -> DataFrame:
    """Evaluate a prediction file against the validation links: MAP, precision, recall, hit rate and NDCG at k."""
    lines, links = read_tables(spark, data_dir, "prediction_lines", "validation_links")
    return list_metrics(ranking.latest_lists(lines), distinct_links(links), depths)


def candidate_recall(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = (12, 25, 50, 100)
) -> DataFrame:
    """Compute recall of the validation links with each model's candidates truncated to each depth."""
    scored, links = read_tables(spark, data_dir, "scored_pairs", "validation_links")
    return recall_by_depth(
        ranking.max_score_per_pair(scored), distinct_links(links), depths
    )


def catalogue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's share of recommendations in a prediction file with its share of sales."""
    lines, products, purchases = read_tables(
        spark, data_dir, "prediction_lines", "products", "purchases"
    )
    return product_exposure(ranking.latest_lists(lines), products, purchases)


def list_metrics(
    lists: DataFrame, ground_truth: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Average the metrics at each depth ``k`` over ``ground_truth`` customers. ``lists`` are ordered best last."""
    top_k = F.slice(F.array_distinct(F.reverse("product_ids")), 1, max(depths))
    per_customer = (
        lookup_join(
            ground_truth,
            lists.select("customer_id", top_k.alias("predicted")),
            "customer_id",
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("size"),
            hit_mask(F.array_position("predicted", F.col("product_id"))).alias("hits"),
        )
    )

    def aggregate_at_k(k: int):
        means = (
            F.avg(metric).alias(name)
            for name, metric in list_metrics_at_k(
                F.col("hits"), F.col("size"), k
            ).items()
        )
        return F.struct(F.lit(k).alias("k"), F.count("*").alias("customers"), *means)

    return per_customer.agg(
        F.array(*map(aggregate_at_k, depths)).alias("reports")
    ).select(F.inline("reports"))


def recall_by_depth(
    scores: DataFrame, links: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Compute recall per model and depth. ``recall`` only counts links of customers that the model scored."""
    group_keys = ["model_name", "customer_id"]
    rank = F.col("rank")
    depth = F.col("depth")
    link_counts = links.groupBy("customer_id").agg(F.count("*").alias("links"))
    per_rank = (
        ranking.top_products(scores, group_keys, k=max(depths))
        .join(links.withColumn("is_link", F.lit(True)), [*ranking.PAIR_KEYS], "left")
        .join(link_counts, "customer_id", "left")
        .groupBy("model_name", "rank")
        .agg(
            F.count("*").alias("pairs"),
            F.count("is_link").alias("hits"),
            F.sum("links").alias("links"),
        )
    )
    return (
        per_rank.withColumn("depth", F.explode(F.lit(list(depths))))
        .filter(rank <= depth)
        .groupBy("model_name", "depth")
        .agg(
            F.sum("pairs").alias("candidates"),
            sum_or_zero(F.when(rank == 1, F.col("links"))).alias("reachable"),
            F.sum("hits").alias("found"),
        )
        .withColumn("recall", F.try_divide("found", "reachable"))
        .withColumn(
            "overall_recall",
            F.try_divide("found", link_counts.agg(F.sum("links")).scalar()),
        )
    )


def product_exposure(
    lists: DataFrame, products: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compute exposure and purchase shares for each catalogue product. ``lists`` are ordered best last."""
    exposure_counts = (
        lists.withColumn("best", F.try_element_at("product_ids", F.lit(-1)))
        .select("best", F.explode(F.array_distinct("product_ids")).alias("product_id"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lists"),
            F.count_if(F.col("product_id") == F.col("best")).alias("best_picks"),
        )
    )
    counts = checkpoint(
        products.select("product_id")
        .join(exposure_counts, "product_id", "left")
        .join(
            ranking.product_sales(purchases).withColumnRenamed("sales", "purchases"),
            "product_id",
            "left",
        )
        .fillna(0)
    )
    shares = {
        share_col: F.try_divide(count_col, counts.agg(F.sum(count_col)).scalar())
        for share_col, count_col in (
            ("exposure_share", "lists"),
            ("purchase_share", "purchases"),
        )
    }
    return counts.withColumns(shares).withColumn(
        "exposure_ratio", F.try_divide(*shares)
    )
