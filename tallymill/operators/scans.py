"""Running totals and other ordered window functions over groups of any size.

A standard window processes an entire group in one task. ``scan`` instead range-partitions the rows
into blocks of roughly equal size, regardless of group boundaries. The window function is evaluated
per block and then combined with a carry value computed from the group's other blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from tallymill.operators.joins import null_safe_join
from tallymill.session import materialize, task_count


@dataclass(frozen=True)
class ScanFunction:
    """A window function decomposed into the four steps that ``scan`` evaluates."""

    summary: Callable[[Column], Column]
    """Aggregates a group's rows in one block, given their sort key."""

    carry: Callable[[Column, WindowSpec], Column]
    """Computes a block's carry value from the summaries, using a window over the group's blocks."""

    local: Callable[[WindowSpec], Column]
    """Computes a row's result within its own block only."""

    combine: Callable[[Column, Column], Column]
    """Computes the final result from the local result and the carry, which may be null."""


def running_sum(value: Column | str) -> ScanFunction:
    """Sum a non-null value up to and including the current row."""
    return ScanFunction(
        summary=lambda _: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_frame_up_to(window, -1)),
        local=lambda window: F.sum(value).over(_frame_up_to(window, Window.currentRow)),
        combine=_add_carry,
    )


def group_sum(value: Column | str) -> ScanFunction:
    """Sum a non-null value over the row's entire group."""
    return ScanFunction(
        summary=lambda _: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_unbounded_frame(window)) - sums,
        local=lambda window: F.sum(value).over(_unbounded_frame(window)),
        combine=_add_carry,
    )


def preceding_max(value: Column | str) -> ScanFunction:
    """Find the maximum value in the preceding rows, or null for a group's first row."""
    return ScanFunction(
        summary=lambda _: F.max(value),
        carry=lambda maxima, window: F.max(maxima).over(_frame_up_to(window, -1)),
        local=lambda window: F.max(value).over(_frame_up_to(window, -1)),
        combine=greatest,
    )


def preceding_non_null(value: Column | str) -> ScanFunction:
    """Find the last non-null value in the preceding rows, or null if there is none."""
    return ScanFunction(
        summary=lambda sort_key: max_by(value, when(isnotnull(value), sort_key)),
        carry=lambda last_values, window: last(last_values, ignorenulls=True).over(
            _frame_up_to(window, -1)
        ),
        local=lambda window: last(value, ignorenulls=True).over(
            _frame_up_to(window, -1)
        ),
        combine=coalesce,
    )


def scan(
    df: DataFrame, by: Sequence[str], order: Sequence[str], **functions: ScanFunction
) -> DataFrame:
    """Add one column per function, computed within each ``by`` group in ascending ``order``.

    ``by`` and ``order`` together must uniquely identify a row. The input is evaluated eagerly:
    block boundaries come from sampling, so a checkpoint keeps them consistent across both passes.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_block", spark_partition_id())
    )
    block_keys = ["_block", *by]
    carry_functions = {
        f"_carry_{name}": function for name, function in functions.items()
    }

    summaries = partitioned_df.groupBy(block_keys).agg(
        *(
            function.summary(struct(*order)).alias(name)
            for name, function in carry_functions.items()
        )
    )
    carry_window = Window.partitionBy(*by).orderBy("_block")
    carries = summaries.select(
        *block_keys,
        *(
            function.carry(col(name), carry_window).alias(name)
            for name, function in carry_functions.items()
        ),
        count("*").over(_unbounded_frame(carry_window)).alias("_n_blocks"),
    )
    # Only a block's first and last groups can span blocks, so at most two rows per block are
    # broadcast.
    boundary_carries = broadcast(carries.filter(col("_n_blocks") > 1))

    local_window = Window.partitionBy(*block_keys).orderBy(*order)
    rows = partitioned_df.repartitionById(task_count(df.sparkSession), "_block")
    return null_safe_join(rows, boundary_carries, block_keys, "left").select(
        *df.columns,
        *(
            function.combine(function.local(local_window), col(f"_carry_{name}")).alias(
                name
            )
            for name, function in functions.items()
        ),
    )


def median(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str = "median"
) -> DataFrame:
    """Compute the exact median of each group's non-null values.

    For an even count, the two middle values are averaged. Unlike Spark's built-in ``median``, this
    does not collect all of a group's distinct values in one task.
    """
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(count("*").alias("_copies"))
    )
    ranked = scan(
        value_counts,
        by,
        [value_col],
        _up_to=running_sum("_copies"),
        _all=group_sum("_copies"),
    )
    n_below = col("_up_to") - col("_copies")
    n_cumulative = col("_up_to")
    n_total = col("_all")
    median_rows = ranked.filter(
        (2 * n_below <= n_total) & (2 * n_cumulative >= n_total)
    )
    return median_rows.groupBy(*by).agg(avg(value_col).alias(output_col))


def _frame_up_to(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return _frame_up_to(window, Window.unboundedFollowing)


def _add_carry(local: Column, carry: Column) -> Column:
    return local + coalesce(carry, lit(0))
