"""Expand index ranges into rows, points and tallies, handling skewed range sizes.

A range is defined by an offset and a size, and covers indices ``offset + 1`` to ``offset + size``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, try_add

from tallymill.functions.geometry import in_circle
from tallymill.functions.halton import halton_point
from tallymill.functions.validity import range_rejection_reason
from tallymill.operators.screening import filter_valid_rows
from tallymill.operators.tallies import predicate_tally
from tallymill.session import task_count

MIN_SLICE_SIZE = 2**12
MAX_SLICES = 2**16


def consecutive_ranges(
    spark: SparkSession, n_ranges: int, range_size: int
) -> DataFrame:
    """Create ``n_ranges`` contiguous ranges of equal size, starting at index 1."""
    if n_ranges < 0 or range_size < 0 or n_ranges * range_size >= 2**63:
        raise ValueError(
            "the count and size must not be negative, and their product must fit"
        )
    size = lit(range_size).cast("bigint")
    return spark.range(n_ranges).select(
        col("id").alias("range_id"),
        (col("id") * size).alias("start_offset"),
        size.alias("range_size"),
    )


def filter_valid_ranges(ranges: DataFrame) -> DataFrame:
    """Keep the ranges in which every index has a Halton point."""
    return filter_valid_rows(ranges, range_rejection_reason())


def expand_ranges(
    df: DataFrame, offset_col: str = "start_offset", size_col: str = "range_size"
) -> DataFrame:
    """Explode each range into one row per index, adding ``idx``.

    A range produces no rows if its offset or size is null, its size is not positive, or its last
    index overflows a bigint. Ranges are sliced and repartitioned first, so even one huge range is
    spread across all tasks. Only slices are shuffled, never individual indices.
    """
    slices = slice_ranges(df, offset_col, size_col).repartition(
        task_count(df.sparkSession)
    )
    return expand_slices(slices).select(*df.columns, "idx")


def slice_ranges(
    df: DataFrame, offset_col: str = "start_offset", size_col: str = "range_size"
) -> DataFrame:
    """Split each range into one row per slice, adding ``slice_offset, slice_size``."""
    offset = col(offset_col).cast("bigint")
    size = col(size_col).cast("bigint")
    valid_ranges = df.filter((size > 0) & try_add(offset, size).isNotNull())
    source_ranges = valid_ranges.withColumns(
        {"_whole_offset": offset, "_whole_size": size}
    )
    return _split_ranges(source_ranges, "_whole", "slice").drop(
        "_whole_offset", "_whole_size"
    )


def expand_slices(slices: DataFrame) -> DataFrame:
    """Explode each slice into one row per index, adding ``idx``, without a shuffle.

    Slices of very large ranges are split again because ``sequence`` builds an array in memory.
    """
    chunks = _split_ranges(slices, "slice", "_piece")
    indices = expr("sequence(_piece_offset + 1, _piece_offset + _piece_size)")
    return chunks.select(*slices.columns, explode(indices).alias("idx"))


def tally_ranges(ranges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the Halton points of valid ranges inside and outside the inscribed circle.

    Returns ``by, n_inside, n_outside``. Points are generated, tested and counted in a single
    codegen loop; only the counts are shuffled.
    """
    return predicate_tally(expand_ranges(ranges), in_circle(*halton_point("idx")), by)


def _split_ranges(df: DataFrame, in_prefix: str, out_prefix: str) -> DataFrame:
    """Split each ``<in_prefix>_offset, <in_prefix>_size`` range into up to ``MAX_SLICES`` parts."""
    step = f"greatest({MIN_SLICE_SIZE}L, {in_prefix}_size div {MAX_SLICES} + 1)"
    numbered = df.selectExpr(
        "*", f"explode(sequence(0L, ({in_prefix}_size - 1) div {step})) AS _part"
    )
    return numbered.withColumns(
        {
            f"{out_prefix}_offset": expr(f"{in_prefix}_offset + _part * {step}"),
            f"{out_prefix}_size": expr(
                f"least({step}, {in_prefix}_size - _part * {step})"
            ),
        }
    ).drop("_part")
