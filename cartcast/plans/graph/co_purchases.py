"""Item-item similarity and recommendations based on shared buyers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.defaults import DEFAULT_TOP_K, SEED
from cartcast.operators import ranking
from cartcast.operators.arrays import flatten_lists, parent_indices
from cartcast.operators.catalogue_search import (
    CUSTOMERS_PER_TILE,
    PRODUCTS_PER_TILE,
    CatalogueSearch,
    Scorer,
)
from cartcast.operators.joins import make_key_prefilter
from cartcast.operators.overlap import cooccurrence_rows, cooccurring_product_pairs
from cartcast.operators.product_index import ProductIndex
from cartcast.sources.tables import read_tables

# Maximum number of co-occurrence matrix entries a task holds in memory while scoring (128 MB).
_OVERLAPS_PER_TILE = 2**24


def co_purchase_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Find each product's ``k`` nearest neighbours by the exact Jaccard similarity of their buyer sets."""
    return nearest_neighbours(*read_tables(spark, data_dir, "purchases", "products"), k)


def recommend_from_co_purchases(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank each requested customer's unpurchased products by co-occurrence with their purchase history."""
    return co_purchase_recommendations(
        *read_tables(spark, data_dir, "to_predict", "purchases", "products"), k
    )


def approx_similar_products(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.2,
    min_buyers: int = 5,
    sample_size: int = 4096,
    seed: int = SEED,
) -> DataFrame:
    """Find product pairs whose buyer sets have a high cosine similarity, using a fixed-size sketch per product."""
    purchases, products = read_tables(spark, data_dir, "purchases", "products")
    return similar_products(
        purchases, products, min_similarity, min_buyers, sample_size, seed
    )


def nearest_neighbours(purchases: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Return one row per catalogue product and neighbour rank. All buyers are included, regardless of purchase volume."""
    shared_buyers = F.col("shared")
    pairs = cooccurring_product_pairs(
        ranking.drop_null_ids(purchases), ["customer_id"], ProductIndex.of(products)
    ).select(
        "product_id",
        F.col("other_product_id").alias("neighbour_id"),
        shared_buyers.alias("shared_buyers"),
        (
            shared_buyers / (F.col("groups") + F.col("other_groups") - shared_buyers)
        ).alias("similarity"),
    )
    neighbours = ranking.top_products(
        pairs, ["product_id"], ["similarity"], k, product="neighbour_id"
    )
    return neighbours.select(
        "product_id", "rank", "neighbour_id", "shared_buyers", "similarity"
    )


def co_purchase_recommendations(
    requests: DataFrame, purchases: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return one row per customer and rank.

    A product's score is the sum of its co-occurrence counts with the products the customer has purchased.
    """
    index = ProductIndex.of(products)
    links = ranking.drop_null_ids(purchases)
    catalogue = cooccurrence_rows(links, ["customer_id"], index).join(
        index.table, "slot"
    )
    purchase_histories = (
        links.transform(make_key_prefilter(requests, "customer_id"))
        .join(index.table, "product_id")
        .groupBy("customer_id")
        .agg(F.collect_set("slot").alias("owned"))
        .join(ranking.requested_customers(requests), "customer_id", "left_semi")
    )
    products_per_tile = max(
        1, min(PRODUCTS_PER_TILE, _OVERLAPS_PER_TILE // max(index.size, 1))
    )
    search = CatalogueSearch(
        catalogue,
        _make_cooccurrence_scorer(index.size),
        products_per_tile,
        4 * CUSTOMERS_PER_TILE,
    )
    recommendations = search.best(purchase_histories, k).filter(F.col("score") > 0)
    return recommendations.select(
        "customer_id", "rank", "product_id", F.col("score").cast("bigint")
    )


def similar_products(
    purchases: DataFrame,
    products: DataFrame,
    min_similarity: float,
    min_buyers: int,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Return one row per similar product pair, estimating cosine similarity by coordinated sampling.

    Each customer is hashed to a uniform value in [0, 1), and each product keeps about ``sample_size`` of its buyers,
    those with the lowest hashes. A shared buyer appears in both sketches at the lower of the two sampling rates, which
    gives an unbiased estimate with a standard error below ``1 / sqrt(sample_size)``. Results are exact for products
    with at most ``sample_size`` buyers, and the cost of counting pairs stops growing with the purchase log.

    When buyer counts are highly skewed, the weight of one sampled buyer can exceed the smaller product's buyer count,
    so the estimated number of shared buyers is capped at that count.
    """
    links = ranking.drop_null_ids(purchases).select(*ranking.PAIR_KEYS)
    buyers = F.col("buyers")
    other_buyers = F.col("other_buyers")
    buyer_counts = (
        links.distinct()
        .groupBy("product_id")
        .agg(F.count("*").alias("buyers"))
        .filter(buyers >= min_buyers)
    )
    index = ProductIndex.of(
        buyer_counts.join(products, "product_id", "left_semi"), "buyers"
    )
    customer_hash = F.pmod(F.xxhash64(F.lit(seed), "customer_id"), F.lit(2**52)) / 2**52
    sketches = (
        links.join(index.table, "product_id")
        .filter(customer_hash < sample_size / buyers)
        .select(*ranking.PAIR_KEYS)
    )
    sampling_rate = F.least(F.lit(1.0), sample_size / F.greatest(buyers, other_buyers))
    estimated_overlap = F.least(F.col("shared") / sampling_rate, buyers, other_buyers)
    cosine = estimated_overlap / F.sqrt(buyers.cast("double") * other_buyers)
    return (
        cooccurring_product_pairs(sketches, ["customer_id"], index)
        .withColumnRenamed("other_product_id", "other_id")
        .select(
            "product_id", "other_id", buyers, other_buyers, cosine.alias("similarity")
        )
        .filter(
            (F.col("product_id") < F.col("other_id"))
            & (F.col("similarity") >= min_similarity)
        )
    )


def _make_cooccurrence_scorer(num_products: int) -> Scorer:
    def make_tile_scorer(products: pa.Table):
        cooccurrence = np.zeros((num_products, len(products)))
        cooccurrence[
            flatten_lists(products["others"]), parent_indices(products["others"])
        ] = flatten_lists(products["shared"])
        # Exclude products the customer has already purchased.
        cooccurrence[products["slot"].to_numpy(), np.arange(len(products))] = -np.inf
        return lambda customers: np.array(
            [
                cooccurrence[history].sum(axis=0)
                for history in customers["owned"].to_numpy()
            ]
        )

    return make_tile_scorer
