"""Enrich the customer and product tables with features computed over the full purchase log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from cartcast.operators.features import (
    customer_features,
    join_features,
    product_features,
)
from cartcast.session import resolve_output_dir
from cartcast.sources.stored import publish_table
from cartcast.sources.tables import read_tables


def enrich_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Write the customer table enriched with first and last purchase, purchase count and spend.

    ``extra`` adds custom features, given as aliased aggregates over the customer's purchases.
    """
    customers, purchases = read_tables(spark, data_dir, "customers", "purchases")
    enriched = join_features(
        customers, customer_features(purchases, extra), "customer_id"
    )
    return publish_table(
        enriched, f"{resolve_output_dir(spark, output_dir)}/enriched_customers"
    )


def enrich_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Write the product table enriched with mean price, price standard deviation and purchase count.

    ``extra`` adds custom features, given as aliased aggregates over the product's purchases.
    """
    products, purchases = read_tables(spark, data_dir, "products", "purchases")
    enriched = join_features(products, product_features(purchases, extra), "product_id")
    return publish_table(
        enriched, f"{resolve_output_dir(spark, output_dir)}/enriched_products"
    )
