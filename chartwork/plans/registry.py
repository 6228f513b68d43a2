"""Registry for looking up the built-in plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chartwork.plans import (
    clinical,
    learning,
    quality,
    streams,
    tracker_loads,
    tracker_reports,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            clinical,
            tracker_loads,
            tracker_reports,
            quality,
            streams,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
