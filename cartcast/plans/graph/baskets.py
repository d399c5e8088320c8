"""Market basket analysis. A basket is the set of products one customer bought on one day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.dates import purchase_date
from cartcast.operators.overlap import cooccurring_product_pairs
from cartcast.operators.product_index import ProductIndex
from cartcast.sources.tables import read_table

_BASKET_KEYS = ("customer_id", "day")


def basket_pair_rules(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 3,
    inverse_min_support: int = 10_000,
) -> DataFrame:
    """Compute support, confidence and lift for frequent product pairs, in both directions.

    A pair is frequent if it occurs in at least ``min_baskets`` baskets and has a support of at least
    ``1 / inverse_min_support``.
    """
    return mine_association_rules(
        read_table(spark, data_dir, "purchases"), min_baskets, inverse_min_support
    )


def mine_association_rules(
    purchases: DataFrame, min_baskets: int, inverse_min_support: int
) -> DataFrame:
    """Mine pairwise association rules from purchases. Infrequent products are pruned before pairs are counted."""
    basket_items = purchases.select(
        "customer_id", purchase_date().alias("day"), "product_id"
    ).dropna()
    basket_count = basket_items.select(*_BASKET_KEYS).distinct().count()
    min_count = max(min_baskets, -(-basket_count // inverse_min_support))
    frequent_products = ProductIndex.of(
        basket_items.groupBy("product_id").count().filter(F.col("count") >= min_count)
    )
    pair_count = F.col("shared")
    confidence = pair_count / F.col("groups")
    return (
        cooccurring_product_pairs(basket_items, _BASKET_KEYS, frequent_products)
        .filter(pair_count >= min_count)
        .select(
            "product_id",
            F.col("other_product_id").alias("companion_id"),
            pair_count.alias("baskets"),
            (pair_count / basket_count).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("other_groups") / basket_count)).alias("lift"),
        )
    )
