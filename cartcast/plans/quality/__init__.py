"""Data quality checks for inputs before training and for prediction files before submission."""

from cartcast.plans.quality.drift import check_feature_drift
from cartcast.plans.quality.foreign_keys import check_references
from cartcast.plans.quality.leakage import audit_label_leakage
from cartcast.plans.quality.manifest_types import check_manifest_types
from cartcast.plans.quality.predictions import check_predictions

__all__ = [
    "audit_label_leakage",
    "check_feature_drift",
    "check_manifest_types",
    "check_predictions",
    "check_references",
]
