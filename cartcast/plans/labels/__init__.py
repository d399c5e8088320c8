"""Jobs that prepare training data: link files, negative samples, category codes and pair features."""

from cartcast.plans.labels.category_codes import encode_categories
from cartcast.plans.labels.link_lists import build_link_lists
from cartcast.plans.labels.negatives import sample_negatives, sample_unlinked_negatives

__all__ = [
    "build_link_lists",
    "encode_categories",
    "sample_negatives",
    "sample_unlinked_negatives",
]
