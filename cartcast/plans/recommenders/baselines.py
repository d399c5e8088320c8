"""Rule-based recommenders, used as baselines and as fallbacks for customers with no model predictions."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.defaults import DEFAULT_TOP_K, SCORING_DATE, THRESHOLD, VALIDATION_CUTOFF
from cartcast.functions.dates import (
    purchased_on_or_before,
    purchased_within,
    purchase_date,
)
from cartcast.functions.id_lists import id_array_literal, backfill_list
from cartcast.operators import ranking
from cartcast.operators.catalogue_search import CatalogueSearch
from cartcast.operators.features import median_prices
from cartcast.operators.joins import lookup_join, make_key_prefilter
from cartcast.operators.ranking import PAIR_KEYS
from cartcast.session import checkpoint
from cartcast.sources.tables import read_tables


def recommend_repurchases(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SCORING_DATE,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend previously purchased catalogue products, ranked by distinct purchase days and then by recency."""
    requests, products, purchases = read_tables(
        spark, data_dir, "to_predict", "products", "purchases"
    )
    return repurchase_lists(
        requests, products, purchases.filter(purchased_on_or_before(as_of)), k
    )


def recommend_area_bestsellers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SCORING_DATE,
    days: int = 28,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend the products with the most recent buyers in the customer's area, or overall if it is unknown."""
    *tables, purchases = read_tables(
        spark, data_dir, "to_predict", "customers", "products", "purchases"
    )
    return area_bestseller_lists(
        *tables, purchases.filter(purchased_within(days, as_of)), k
    )


def recommend_by_price_fit(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Recommend popular products from the full catalogue that are priced near the customer's median purchase price."""
    return price_fit_lists(
        *read_tables(spark, data_dir, "to_predict", "products", "purchases"),
        k,
        threshold,
    )


def fill_short_lists(
    spark: SparkSession,
    data_dir: str,
    as_of: date = VALIDATION_CUTOFF,
    days: int = 7,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Backfill short, empty or missing prediction lists with recent bestsellers, ranked below the predictions."""
    *tables, purchases = read_tables(
        spark, data_dir, "to_predict", "prediction_lines", "products", "purchases"
    )
    return backfilled_lists(*tables, purchases.filter(purchased_within(days, as_of)), k)


def repurchase_lists(
    requests: DataFrame, products: DataFrame, history: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return every request with its ``product_ids`` (best last) and their ``days_bought``."""
    purchase_stats = (
        ranking.drop_null_ids(history)
        .transform(make_key_prefilter(requests, "customer_id"))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count_distinct(purchase_date()).alias("days"),
            F.max(purchase_date()).alias("last_day"),
        )
        .join(products, "product_id", "left_semi")
    )
    ranked = ranking.top_products(purchase_stats, highest=("days", "last_day"), k=k)
    return ranking.join_lists_to_requests(
        requests, ranking.collect_customer_lists(ranked, days_bought="days")
    )


def area_bestseller_lists(
    requests: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    recent_purchases: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return every request with its ``product_ids`` (best last).

    Products with no buyers in an area are backfilled from the overall ranking, so only the overall top ``k`` is needed.
    """
    areas = customers.select("customer_id", "home_area")
    buyer_counts = checkpoint(
        lookup_join(
            ranking.drop_null_ids(recent_purchases).select(*PAIR_KEYS).distinct(),
            areas,
            "customer_id",
        )
        .groupBy("home_area", "product_id")
        .agg(F.count("*").alias("area_buyers"))
        .join(products, "product_id", "left_semi")
    )
    overall_sales = buyer_counts.groupBy("product_id").agg(
        F.sum("area_buyers").alias("sales")
    )
    area_sales = buyer_counts.filter(F.col("home_area").isNotNull()).join(
        overall_sales, "product_id"
    )
    area_bestsellers = (
        ranking.top_products(area_sales, ["home_area"], ("area_buyers", "sales"), k)
        .groupBy("home_area")
        .agg(
            ranking.collect_in_rank_order("product_id", best_first=True).alias(
                "favourites"
            )
        )
    )
    best_first = backfill_list(
        F.col("favourites"),
        id_array_literal(ranking.bestsellers(overall_sales, products, k)),
        k,
    )
    enriched_requests = lookup_join(
        lookup_join(requests, areas, "customer_id"), area_bestsellers, "home_area"
    )
    return enriched_requests.select(
        *requests.columns, F.reverse(best_first).alias("product_ids")
    )


def price_fit_lists(
    requests: DataFrame,
    products: DataFrame,
    purchases: DataFrame,
    k: int = DEFAULT_TOP_K,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return every request with its ``product_ids`` (best last) and ``best_score``.

    A pair's score is the smaller of the customer and product median prices divided by the larger. Ties go to the
    product with more sales. Customers and products with no price history are not scored.
    """
    product_prices = median_prices(purchases, "product_id").join(
        products, "product_id", "left_semi"
    )
    customer_prices = median_prices(
        purchases.transform(make_key_prefilter(requests, "customer_id")), "customer_id"
    )
    search = CatalogueSearch(
        product_prices.withColumnRenamed("observations", "priority"),
        _make_price_fit_scorer,
    )
    ranked = search.best(
        customer_prices.join(
            ranking.requested_customers(requests), "customer_id", "left_semi"
        ),
        k,
    )
    lists = (
        ranking.filter_by_threshold(ranked, threshold)
        .groupBy("customer_id")
        .agg(
            ranking.collect_in_rank_order("product_id").alias("product_ids"),
            F.max("score").alias("best_score"),
        )
    )
    return ranking.join_lists_to_requests(requests, lists)


def backfilled_lists(
    requests: DataFrame,
    prediction_lines: DataFrame,
    products: DataFrame,
    recent_purchases: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return every request with its ``product_ids`` (best last) and ``own_picks``, the number not backfilled."""
    predictions = (
        ranking.latest_lists(prediction_lines)
        .join(ranking.requested_customers(requests), "customer_id", "left_semi")
        .select("customer_id", F.posexplode("product_ids").alias("place", "product_id"))
        .join(products, "product_id", "left_semi")
        .groupBy(*PAIR_KEYS)
        .agg(F.max("place").alias("place"))
    )
    lists = ranking.collect_customer_lists(
        ranking.top_products(predictions, highest=["place"], k=k), best_first=True
    )
    fallback_ids = id_array_literal(
        ranking.bestsellers(ranking.product_sales(recent_purchases), products, k)
    )
    return ranking.join_lists_to_requests(requests, lists).select(
        *requests.columns,
        F.reverse(backfill_list(F.col("product_ids"), fallback_ids, k)).alias(
            "product_ids"
        ),
        F.size("product_ids").alias("own_picks"),
    )


def _make_price_fit_scorer(products: pa.Table):
    product_prices = products["usual_price"].to_numpy()

    def score(customers: pa.Table) -> np.ndarray:
        customer_prices = customers["usual_price"].to_numpy()[:, np.newaxis]
        return np.minimum(customer_prices, product_prices) / np.maximum(
            customer_prices, product_prices
        )

    return score
