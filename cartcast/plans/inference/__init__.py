"""Jobs that run inference with the saved classifier and write submission files."""

from cartcast.plans.inference.submission import export_submission

__all__ = [
    "export_submission",
]
