"""Structured Streaming jobs. Each updates stored tables incrementally and resumes from a checkpoint in ``output_dir``.

By default, a job processes all available files and then returns its result. With
``TriggerConfig(follow="1 minute")`` it keeps running and polls for new files at that interval. Late data is never dropped.
"""

from cartcast.streaming.features import (
    stream_customer_features,
    stream_product_features,
    stream_purchase_links,
)
from cartcast.streaming.ingestion import stream_purchase_files
from cartcast.streaming.serving import (
    stream_recommend_requests,
    stream_recommendation_hits,
)
from cartcast.streaming.trending import stream_trending_products

__all__ = [
    "stream_customer_features",
    "stream_product_features",
    "stream_purchase_files",
    "stream_purchase_links",
    "stream_recommend_requests",
    "stream_recommendation_hits",
    "stream_trending_products",
]
