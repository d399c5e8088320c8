"""Build recommendation lists from logged model scores."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.defaults import (
    CHALLENGER,
    INCUMBENT,
    DEFAULT_TOP_K,
    THRESHOLD,
    VALIDATION_CUTOFF,
)
from cartcast.functions.dates import purchased_on_or_before
from cartcast.operators import ranking
from cartcast.operators.joins import lookup_join, make_key_prefilter
from cartcast.operators.ranking import PAIR_KEYS
from cartcast.session import checkpoint
from cartcast.sources.tables import read_table, read_tables


def top_k_per_customer(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the top ``k`` products per model and customer among those that meet the score threshold."""
    scores = ranking.max_score_per_pair(
        ranking.filter_by_threshold(
            read_table(spark, data_dir, "scored_pairs"), threshold
        )
    )
    group_cols = ["model_name", "customer_id"]
    return ranking.top_products(scores, group_cols, k=k).select(
        *group_cols, "rank", "product_id", "score"
    )


def recommend_unbought(
    spark: SparkSession,
    data_dir: str,
    model_name: str = INCUMBENT,
    as_of: date = VALIDATION_CUTOFF,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend a model's top catalogue products that the customer has not purchased, and count those excluded."""
    requests, scored_pairs, purchases, products = read_tables(
        spark, data_dir, "to_predict", "scored_pairs", "purchases", "products"
    )
    candidates = ranking.filter_by_threshold(
        scored_pairs.filter(F.col("model_name") == model_name)
    )
    scores = ranking.max_score_per_pair(candidates).join(
        products, "product_id", "left_semi"
    )
    return lists_excluding_purchased(
        requests, scores, purchases.filter(purchased_on_or_before(as_of)), k
    )


def blend_model_scores(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = (INCUMBENT, CHALLENGER),
    k: int = DEFAULT_TOP_K,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the top ``k`` products per customer by mean model score, with each model's rank for those products."""
    return blend_scores(
        ranking.max_score_per_pair(read_table(spark, data_dir, "scored_pairs")),
        models,
        k,
        threshold,
    )


def lists_excluding_purchased(
    requests: DataFrame, scores: DataFrame, history: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Build a list per request from distinct scored pairs; pairs in ``history`` are excluded and count as ``removed``."""
    prefilter = make_key_prefilter(requests, "customer_id")
    candidates = prefilter(scores)
    purchased = (
        prefilter(history)
        .select(*PAIR_KEYS, F.lit(True).alias("was_bought"))
        .distinct()
    )
    flagged = checkpoint(candidates.join(purchased, [*PAIR_KEYS], "left"))
    lists = ranking.collect_customer_lists(
        ranking.top_products(flagged.filter(F.col("was_bought").isNull()), k=k)
    )
    removed = flagged.groupBy("customer_id").agg(F.count("was_bought").alias("removed"))
    return ranking.join_lists_to_requests(
        requests, lists.join(removed, "customer_id", "right")
    ).fillna({"removed": 0})


def blend_scores(
    scores: DataFrame,
    models: Sequence[str],
    k: int = DEFAULT_TOP_K,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Blend the output of ``ranking.max_score_per_pair`` by averaging each pair over the models that scored it.

    A model's rank for a selected product is one plus the number of products it ranks higher. Counting these avoids
    sorting a customer's products, however many there are.
    """
    score_cols = {model: f"score_{i}" for i, model in enumerate(models)}
    score_aggs = (
        F.max(F.when(F.col("model_name") == model, F.col("score"))).alias(
            score_cols[model]
        )
        for model in models
    )
    pairs = (
        scores.filter(F.col("model_name").isin(*models))
        .groupBy(*PAIR_KEYS)
        .agg(*score_aggs)
    )
    mean = sum(map(F.zeroifnull, score_cols.values())) / sum(
        F.isnotnull(name).cast("int") for name in score_cols.values()
    )
    top_k = (
        ranking.top_products(
            ranking.filter_by_threshold(pairs.withColumn("score", mean), threshold), k=k
        )
        .groupBy("customer_id")
        .agg(
            F.collect_list(
                F.struct("rank", "product_id", "score", *score_cols.values())
            ).alias("leaders")
        )
    )
    top_product = F.col("leader")

    def rank_by(score_col: str) -> Column:
        ranks_at_or_above = (F.col(score_col) > top_product[score_col]) | (
            (F.col(score_col) == top_product[score_col])
            & (F.col("product_id") <= top_product["product_id"])
        )
        return F.sum(F.when(ranks_at_or_above, 1)).cast("int")

    return (
        lookup_join(pairs, top_k, "customer_id")
        .withColumn("leader", F.explode("leaders"))
        .groupBy(
            "customer_id",
            *(
                top_product[name].alias(name)
                for name in ("rank", "product_id", "score")
            ),
        )
        .agg(
            *(
                rank_by(score_col).alias(f"{model}_rank")
                for model, score_col in score_cols.items()
            )
        )
    )
