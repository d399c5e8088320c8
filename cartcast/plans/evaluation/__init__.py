"""Model-agnostic evaluation jobs for scores and recommendation lists."""

from cartcast.plans.evaluation.backtest import backtest_baselines
from cartcast.plans.evaluation.bootstrap import bootstrap_accuracy_interval
from cartcast.plans.evaluation.calibration import calibrate_scores
from cartcast.plans.evaluation.lists import (
    candidate_recall,
    catalogue_exposure,
    evaluate_prediction_lists,
)
from cartcast.plans.evaluation.scores import (
    compare_models_per_customer,
    score_decile_lift,
    score_ranking_metrics,
)
from cartcast.plans.evaluation.thresholds import (
    metrics_by_segment,
    threshold_metrics,
    threshold_sweep,
)

__all__ = [
    "backtest_baselines",
    "bootstrap_accuracy_interval",
    "calibrate_scores",
    "candidate_recall",
    "catalogue_exposure",
    "compare_models_per_customer",
    "evaluate_prediction_lists",
    "metrics_by_segment",
    "score_decile_lift",
    "score_ranking_metrics",
    "threshold_metrics",
    "threshold_sweep",
]
