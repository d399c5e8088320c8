"""Jobs that compute customer, product and pair features from the purchase log."""

from cartcast.plans.features.as_of import (
    pair_history_features,
    point_in_time_customer_features,
    point_in_time_product_features,
)
from cartcast.plans.features.enrichment import enrich_customers, enrich_products
from cartcast.plans.features.habits import (
    customer_department_affinity,
    customer_price_position,
    customer_purchase_gaps,
    customer_recent_activity,
)
from cartcast.plans.features.incremental import (
    merge_customer_features,
    merge_product_features,
)
from cartcast.plans.features.segments import cluster_customers, customer_rfm_scores
from cartcast.plans.features.sketches import (
    approx_distinct_buyers,
    approx_feature_quantiles,
)
from cartcast.plans.features.trends import product_weekly_trend

__all__ = [
    "approx_distinct_buyers",
    "approx_feature_quantiles",
    "cluster_customers",
    "customer_department_affinity",
    "customer_price_position",
    "customer_purchase_gaps",
    "customer_recent_activity",
    "customer_rfm_scores",
    "enrich_customers",
    "enrich_products",
    "merge_customer_features",
    "merge_product_features",
    "pair_history_features",
    "point_in_time_customer_features",
    "point_in_time_product_features",
    "product_weekly_trend",
]
