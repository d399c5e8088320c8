"""Registry of jobs by name, used by the CLI and by schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cartcast import streaming
from cartcast.plans import (
    evaluation,
    features,
    graph,
    inference,
    labels,
    loading,
    quality,
    recommenders,
    training,
)
from cartcast.plans.stages import grading, inputs, learning, serving

JOB_MODULES = (
    loading,
    quality,
    labels,
    features,
    training,
    inference,
    recommenders,
    graph,
    evaluation,
    streaming,
    inputs,
    learning,
    serving,
    grading,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(mod, name) for mod in JOB_MODULES for name in mod.__all__
}
