"""Alternatives to the link classifier: recommenders based on logged scores, rules and personalised models."""

from cartcast.plans.recommenders.baselines import (
    fill_short_lists,
    recommend_area_bestsellers,
    recommend_by_price_fit,
    recommend_repurchases,
)
from cartcast.plans.recommenders.factors import recommend_by_factors
from cartcast.plans.recommenders.from_scores import (
    blend_model_scores,
    recommend_unbought,
    top_k_per_customer,
)
from cartcast.plans.recommenders.two_stage import recommend_two_stage

__all__ = [
    "blend_model_scores",
    "fill_short_lists",
    "recommend_area_bestsellers",
    "recommend_by_factors",
    "recommend_by_price_fit",
    "recommend_repurchases",
    "recommend_two_stage",
    "recommend_unbought",
    "top_k_per_customer",
]
