"""Predefined queries. Each takes a session and a folder of Parquet tables and returns a DataFrame.

Queries that can be expressed in SQL have a DuckDB reference statement named after the query.
The reference SQL favors readability over scalability, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import (
    count_jobs,
    counting,
    formats,
    halton_points,
    measured_points,
    modelling,
    stop_words,
    streams,
    task_reports,
    vocabularies,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    counting,
    vocabularies,
    stop_words,
    count_jobs,
    formats,
    halton_points,
    measured_points,
    task_reports,
    modelling,
    streams,
)


def catalog() -> dict[str, Query]:
    """Return all queries (the public functions defined in ``MODULES``), keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
