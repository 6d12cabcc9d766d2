"""Discover the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from swipesieve.plans import (
    evaluation,
    features,
    ingestion,
    landing_streams,
    monitoring,
    registry,
    scoring,
    training,
    training_data,
)

Job = Callable[..., DataFrame]

_MODULES = (
    ingestion,
    landing_streams,
    features,
    training_data,
    training,
    registry,
    scoring,
    evaluation,
    monitoring,
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public DataFrame-returning functions, keyed by name in pipeline order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(member).return_annotation is DataFrame
    }


def get_summary(job: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(job).partition("\n")[0].replace("``", "")
