"""Evaluate recommendations against purchases in the holdout week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.id_lists import id_array_literal, parse_id_list
from cartcast.operators.joins import lookup_join


def with_hits(
    lists: DataFrame, validation_links: DataFrame, bestsellers: list[int]
) -> DataFrame:
    """Flag whether each customer later purchased a recommended product (``hit``) or a bestseller (``bestseller_hit``)."""
    purchased_ids = parse_id_list(F.col("list_product_id"))
    links = validation_links.filter(F.col("customer_id").isNotNull())
    hits = (
        lookup_join(links, lists.select("customer_id", "product_ids"), "customer_id")
        .groupBy("customer_id")
        .agg(
            F.max(F.arrays_overlap(purchased_ids, "product_ids")).alias("hit"),
            F.max(F.arrays_overlap(purchased_ids, id_array_literal(bestsellers))).alias(
                "bestseller_hit"
            ),
        )
    )
    return lists.join(hits, "customer_id", "left").fillna(
        False, ["hit", "bestseller_hit"]
    )
