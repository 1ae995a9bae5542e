"""Helpers that compare Spark results with expected rows and with DuckDB."""

import math
import re
import sys
from contextlib import contextmanager

import duckdb

from tallymill.sources.tables import SCHEMAS

DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows(df, expected):
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_reference_sql(query):
    """Return the reference DuckDB SQL from the query's module, or None if it is not defined."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def run_sql(statement, data_dir):
    """Run DuckDB SQL on a directory of Parquet tables and return Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        types = [(name, str(dtype)) for name, dtype, *_ in result.description]
        spark_types = [
            (name, DUCKDB_TYPES.get(dtype, dtype.lower())) for name, dtype in types
        ]
        return spark_types, result.fetchall()


def assert_matches_sql(df, statement, data_dir):
    expected_dtypes, expected_rows = run_sql(statement, data_dir)
    assert df.dtypes == expected_dtypes
    assert_rows(df, expected_rows)


def final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Strip the indented initial plan that Spark also prints for the query and each subquery.
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1   .*\n)*", "", plan)


def shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""
    return _total_metric(df, "shuffleRecordsWritten")


def shuffled_bytes(df):
    """Execute a DataFrame and return the total number of shuffle bytes written."""
    return _total_metric(df, "shuffleBytesWritten")


def _total_metric(df, metric_name):
    def sum_subtree(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        metric = node.metrics().get(metric_name)
        children = node.children()
        node_value = metric.get().value() if metric.isDefined() else 0
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row):
    """Build a sort key with non-float values first, so rounding cannot reorder distinct keys."""
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(exact_values), [
        f"{value:.9g}" for value in row if isinstance(value, float)
    ]


def _same(got, wanted):
    if isinstance(got, float) and isinstance(wanted, int | float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
