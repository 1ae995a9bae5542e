"""Assign coordinates to rows and compute distance and uniformity statistics for points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    floor,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from tallymill.functions.geometry import (
    CENTER,
    RADIUS,
    Point,
    all_finite,
    dist2,
    in_circle,
)
from tallymill.functions.halton import halton_point


def with_halton_point(df: DataFrame, index_col: str) -> DataFrame:
    """Add ``x, y``, the Halton point of an integer column, or null for a null or negative index.

    The points are evenly distributed if the indices form dense ranges.
    """
    x, y = halton_point(index_col)
    return df.withColumns({"x": x, "y": y})


def with_squared_distance(
    df: DataFrame, x_col: str = "x", y_col: str = "y", center: Point = CENTER
) -> DataFrame:
    """Add ``dist2``, the squared distance from the center."""
    return df.withColumn("dist2", dist2(x_col, y_col, center))


def filter_within_circle(
    df: DataFrame,
    x_col: str = "x",
    y_col: str = "y",
    center: Point = CENTER,
    radius: float = RADIUS,
) -> DataFrame:
    """Keep the rows whose point lies inside or on the circle."""
    return df.filter(in_circle(x_col, y_col, center, radius))


def chi_square_uniformity(
    points: DataFrame, by: Sequence[str], cells_per_side: int = 4
) -> DataFrame:
    """Compute the chi-square statistic for uniformity of points over the unit square.

    Returns ``by, n_points, n_excluded, chi_square``.

    Pearson's statistic over k equal cells is ``(k * sum(count^2) - n^2) / n``. Empty cells add
    nothing to that sum, and decimal arithmetic avoids precision loss in the subtraction.
    """
    x, y = col("x"), col("y")
    in_square = (x >= 0) & (x < 1) & (y >= 0) & (y < 1)
    cell = floor(x * cells_per_side) * cells_per_side + floor(y * cells_per_side)
    cell_counts = points.groupBy(*by, when(in_square, cell).alias("cell")).count()

    included_count = when(isnotnull("cell"), col("count")).otherwise(0)
    decimal_count = included_count.cast("decimal(18, 0)")
    numerator = F.sum(decimal_count * decimal_count) * cells_per_side**2 - F.sum(
        decimal_count
    ) * F.sum(decimal_count)
    return cell_counts.groupBy(*by).agg(
        F.sum(included_count).alias("n_points"),
        (F.sum("count") - F.sum(included_count)).alias("n_excluded"),
        try_divide(numerator.cast("double"), F.sum(included_count)).alias("chi_square"),
    )


def radius_quantiles(
    points: DataFrame,
    by: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate the squared radius that contains ``pct`` percent of each group's points.

    Returns ``by, pct, n_points, dist2``. Uses mergeable quantile sketches with a relative rank
    error of at most ``1 / accuracy``. Points without finite coordinates are excluded.
    """
    quantiles = percentile_approx(dist2(), [pct / 100 for pct in percentiles], accuracy)
    summaries = (
        points.filter(all_finite("x", "y"))
        .groupBy(*by)
        .agg(count("*").alias("n_points"), quantiles.alias("dist2"))
        .withColumn("pct", lit(list(percentiles)))
    )
    exploded = summaries.select(*by, "n_points", inline(arrays_zip("pct", "dist2")))
    return exploded.select(*by, "pct", "n_points", "dist2")
