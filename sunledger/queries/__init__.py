"""Predefined queries: each takes a SparkSession and a warehouse directory and returns a DataFrame.

Each query runs a plan, model or job on the warehouse tables with default parameters. The warehouse is
read-only; queries that run a job write to a new directory under ``spark.checkpoint.dir``.

``sql/`` contains the equivalent SQL for each query with a deterministic result.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import get_type_hints

from pyspark.sql import DataFrame

from sunledger.queries import (
    compliance,
    dashboard,
    ingest,
    models,
    records,
    streams,
    telemetry,
    tickets,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in this package's modules that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            records,
            compliance,
            dashboard,
            telemetry,
            tickets,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and get_type_hints(function)["return"] is DataFrame
    }
