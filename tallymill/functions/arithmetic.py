"""Sums and ratios of counts that behave the same with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, raise_error, try_divide, try_sum, when

# Unit square area / squared radius of its inscribed circle. Scales the inside fraction to pi.
PI_SCALE = 4.0


def checked_sum(value: Column | str) -> Column:
    """Return a group's 64-bit sum, or 0 if it has no non-null values. Raises on overflow."""
    fallback = when(F.count(value) == 0, 0).otherwise(
        raise_error("a sum of counts does not fit a bigint")
    )
    return coalesce(try_sum(value), fallback)


def ratio(
    count_col: str = "n_inside", other_col: str = "n_outside", scale: float = 1.0
) -> Column:
    """Return ``scale * count_col / (count_col + other_col)``, or null if both counts are 0."""
    count = col(count_col).cast("double")
    return try_divide(count * float(scale), count + col(other_col))
