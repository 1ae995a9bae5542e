"""Join helpers that handle large inputs and skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, octet_length

MAX_BROADCAST_BYTES = 32 * 2**20


def fits_broadcast(n_rows: int, n_columns: int, text_bytes: int = 0) -> bool:
    """Return whether a table of the given dimensions is small enough to broadcast."""
    return 8 * n_rows * (n_columns + 1) + text_bytes <= MAX_BROADCAST_BYTES


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame with a flat schema is small enough to broadcast.

    This evaluates the DataFrame, so materialize it first if it is expensive to compute.
    """
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    n_rows, *sizes = df.agg(
        count("*"), *(F.sum(octet_length(name)) for name in variable_width_cols)
    ).first()
    return fits_broadcast(n_rows, len(df.columns), sum(size or 0 for size in sizes))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a DataFrame and hint a broadcast join if it is small, otherwise a sort-merge join."""
    return df.hint("broadcast" if is_small(df) else "merge")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Also use this to join rows to their group's aggregates. A plain join would reuse the aggregate's
    partitioning, and adaptive query execution splits a skewed key across tasks only when both
    sides are shuffled for the join itself, as they are for a null-safe comparison.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_keys_of(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``stored`` to a cached ``batch`` on non-null numeric or date keys.

    The batch's key range is pushed down to the scan, which skips most of a table sorted by those
    keys. A small set of keys is broadcast, so that unmatched stored rows are not shuffled.
    """
    batch_keys = batch.select(*keys).distinct()
    key_ranges = (array(F.min(key), F.max(key)) for key in keys)
    n_keys, *bounds = batch_keys.agg(count("*"), *key_ranges).first()
    for key, (low, high) in zip(keys, bounds):
        stored = stored.filter(col(key).between(low, high))
    strategy = "broadcast" if fits_broadcast(n_keys, len(keys)) else "merge"
    return stored.join(batch_keys.hint(strategy), list(keys), "left_semi")


def union_by_name(*parts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result replaces a full outer join of all the inputs with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
