"""Rank scored pairs, build recommendation lists and join them to requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cartcast.defaults import DEFAULT_TOP_K, THRESHOLD
from cartcast.functions import id_lists
from cartcast.functions.measures import is_predicted_positive
from cartcast.operators.joins import lookup_join

PAIR_KEYS = ("customer_id", "product_id")


def filter_valid_scores(scored_pairs: DataFrame) -> DataFrame:
    """Keep serving log rows whose score is in [0, 1], which also excludes null and NaN."""
    return scored_pairs.filter(F.col("score").between(0, 1))


def drop_null_ids(pairs: DataFrame) -> DataFrame:
    """Drop rows with a null ``customer_id`` or ``product_id``."""
    return pairs.filter(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    )


def max_score_per_pair(scored_pairs: DataFrame) -> DataFrame:
    """Return the highest valid score per model and pair, excluding pairs with null ids."""
    return (
        drop_null_ids(filter_valid_scores(scored_pairs))
        .groupBy("model_name", *PAIR_KEYS)
        .agg(F.max("score").alias("score"))
    )


def top_products(
    df: DataFrame,
    partition_by: Sequence[str] = ("customer_id",),
    highest: Sequence[str] = ("score",),
    k: int = DEFAULT_TOP_K,
    product: str = "product_id",
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``. Ties are broken by ascending product id.

    Spark also applies the limit before the shuffle, so a skewed group sends only ``k`` rows per map task.
    """
    window = Window.partitionBy(*partition_by).orderBy(*map(F.desc, highest), product)
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)


def filter_by_threshold(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep rows whose score is at or above the threshold."""
    return scored.filter(is_predicted_positive(F.col("score"), threshold))


def collect_in_rank_order(column: str, best_first: bool = False) -> Column:
    """Aggregate a column of the ``top_products`` output into an array ordered by rank, best last by default."""
    entries = F.collect_list(F.struct("rank", F.col(column).alias("value")))
    return F.sort_array(entries, asc=best_first)["value"]


def collect_customer_lists(
    ranked: DataFrame, best_first: bool = False, **extra_arrays: str
) -> DataFrame:
    """Collect each customer's ranked products into ``product_ids``; ``scores="score"`` adds a parallel array."""
    array_columns = {"product_ids": "product_id", **extra_arrays}
    return ranked.groupBy("customer_id").agg(
        *(
            collect_in_rank_order(column, best_first).alias(name)
            for name, column in array_columns.items()
        )
    )


def lists_from_logged_scores(scored_pairs: DataFrame, model_name: str) -> DataFrame:
    """Build each customer's list from one model's logged scores, using the default length and threshold."""
    candidates = filter_by_threshold(
        scored_pairs.filter(F.col("model_name") == model_name)
    )
    return collect_customer_lists(top_products(max_score_per_pair(candidates)))


def requested_customers(requests: DataFrame) -> DataFrame:
    """Return the distinct customer ids in ``requests``, including null if present."""
    return requests.select("customer_id").distinct()


def join_lists_to_requests(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Left-join ``lists`` to ``requests`` by customer. Unmatched requests get empty arrays instead of nulls."""
    array_columns = [
        field.name for field in lists.schema if isinstance(field.dataType, ArrayType)
    ]
    joined = lookup_join(requests, lists, "customer_id")
    return joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_columns}
    )


def bestsellers(
    sales: DataFrame, products: DataFrame, k: int = DEFAULT_TOP_K
) -> list[int]:
    """Return the ids of the top ``k`` of ``products`` by the per-product ``sales`` table, best first."""
    ranked = lookup_join(products.select("product_id"), sales, "product_id").orderBy(
        F.desc("sales"), "product_id"
    )
    return [row.product_id for row in ranked.take(k)]


def product_sales(purchases: DataFrame) -> DataFrame:
    """Count the rows per product as ``sales``."""
    return purchases.groupBy("product_id").agg(F.count("*").alias("sales"))


def latest_lists(prediction_lines: DataFrame) -> DataFrame:
    """Parse each customer's ``product_ids`` (best last) from their last valid line in a prediction file."""
    line = F.col("line_text")
    return (
        prediction_lines.filter(id_lists.is_prediction_line(line))
        .groupBy(id_lists.parse_line_customer_id(line).alias("customer_id"))
        .agg(F.max_by(line, "line_no").alias("line_text"))
        .select(
            "customer_id",
            id_lists.parse_id_list(id_lists.extract_line_list_text(line)).alias(
                "product_ids"
            ),
        )
    )
