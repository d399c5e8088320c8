"""Jobs on the customer-product purchase graph."""

from cartcast.plans.graph.baskets import basket_pair_rules
from cartcast.plans.graph.co_purchases import (
    approx_similar_products,
    co_purchase_neighbours,
    recommend_from_co_purchases,
)
from cartcast.plans.graph.random_walk import random_walk_product_rank

__all__ = [
    "approx_similar_products",
    "basket_pair_rules",
    "co_purchase_neighbours",
    "random_walk_product_rank",
    "recommend_from_co_purchases",
]
