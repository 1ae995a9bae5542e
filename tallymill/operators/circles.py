"""Spatial joins and aggregations between points and many circles.

``circles`` is a DataFrame of ``circle_id, center_x, center_y, radius``. Invalid rows are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    shiftright,
    struct,
    try_divide,
    zeroifnull,
)

from tallymill.functions.arithmetic import checked_sum, ratio
from tallymill.functions.geometry import all_finite, dist2
from tallymill.functions.halton import halton_point
from tallymill.operators.grid import (
    CIRCLE_CENTER,
    SHAPE,
    Grid,
    join_containing,
    join_nearest_candidates,
)
from tallymill.operators.joins import null_safe_join, union_by_name
from tallymill.operators.ranges import expand_slices, slice_ranges, filter_valid_ranges
from tallymill.session import task_count
from tallymill.sources.scratch import ScratchTables


def filter_valid_circles(circles: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the id, geometry and ``extra_cols`` of finite circles with a non-negative radius."""
    valid_circles = circles.filter(all_finite(*SHAPE) & (col("radius") >= 0))
    return valid_circles.select("circle_id", *SHAPE, *extra_cols)


def count_points_per_circle(points: DataFrame, circles: DataFrame) -> DataFrame:
    """Return ``circle_id, n_inside, n_outside, n_series, share`` per circle, including empty ones.

    Only contained points are joined. All other points with non-null coordinates count as outside.
    """
    circles = filter_valid_circles(circles)
    inside = join_containing(
        _filter_finite_points(points, "series_id"), circles, Grid.fit(circles)
    )
    n_points = points.filter(isnotnull("x") & isnotnull("y")).agg(count("*")).scalar()
    return (
        union_by_name(inside, circles)
        .groupBy("circle_id")
        .agg(
            count("x").alias("n_inside"), count_distinct("series_id").alias("n_series")
        )
        .withColumn("n_outside", n_points - col("n_inside"))
        .select(
            "circle_id", "n_inside", "n_outside", "n_series", ratio().alias("share")
        )
    )


def nearest_circle(points: DataFrame, circles: DataFrame) -> DataFrame:
    """Return ``point_id, circle_id, dist2, is_inside`` for each point's nearest circle center.

    Ties go to the smallest ``circle_id``. Points are deduplicated, and non-finite ones are dropped.
    """
    circles = filter_valid_circles(circles)
    pairs = join_nearest_candidates(
        _filter_finite_points(points, "point_id"), circles, Grid.fit(circles)
    )
    squared_dist = dist2(center=CIRCLE_CENTER)
    is_inside = squared_dist <= col("radius") * col("radius")
    match = struct(
        squared_dist.alias("dist2"), "circle_id", is_inside.alias("is_inside")
    )
    nearest = pairs.groupBy("point_id").agg(F.min(match).alias("best"))
    return nearest.select("point_id", "best.circle_id", "best.dist2", "best.is_inside")


def recenter_circles(
    points: DataFrame, circles: DataFrame, steps: int = 5
) -> DataFrame:
    """Run flat-kernel mean shift, returning ``circle_id, center_x, center_y, n_before, n_after``.

    Each step moves every circle to the centroid of the distinct points it contains. Empty circles
    do not move. Points are cached across iterations; only per-circle aggregates are shuffled.
    """
    current = filter_valid_circles(circles).withColumn(
        "n_before", lit(None).cast("bigint")
    )
    columns = current.columns
    grid = Grid.fit(current)
    distinct_points = (
        _filter_finite_points(points, "point_id").distinct().drop("point_id")
    )
    points = distinct_points.coalesce(task_count(points.sparkSession)).persist()
    scratch = ScratchTables(points.sparkSession, "mean-shift")
    try:
        for _ in range(steps + 1):
            circle_stats = scratch.finish(
                union_by_name(join_containing(points, current, grid), current)
                .groupBy(columns)
                .agg(
                    count("x").alias("n_after"),
                    *(
                        avg(col(a) - col(f"center_{a}")).alias(f"shift_{a}")
                        for a in "xy"
                    ),
                )
                .withColumn("n_before", coalesce("n_before", "n_after"))
            )
            centers = {
                f"center_{a}": col(f"center_{a}") + zeroifnull(f"shift_{a}")
                for a in "xy"
            }
            current = circle_stats.withColumns(centers).select(columns)
    finally:
        points.unpersist()
    return circle_stats.select("circle_id", *CIRCLE_CENTER, "n_before", "n_after")


def layer_areas(ranges: DataFrame, circles: DataFrame) -> DataFrame:
    """Estimate each layer's area as the fraction of the ranges' Halton points that it contains.

    Returns ``layer_name, n_points, n_inside, area``. A point counts once per layer, even if several
    of the layer's circles contain it. Hits are deduplicated within each task using bitmasks of 64
    consecutive indices, so no points are shuffled. Duplicate ranges are expanded once and weighted.
    """
    circles = filter_valid_circles(circles, "layer_name")
    layers = circles.groupBy("layer_name").agg(F.min("circle_id").alias("layer_id"))
    shapes = (
        null_safe_join(circles, layers, ["layer_name"])
        .select("layer_id", *SHAPE)
        .distinct()
    )

    ranges = filter_valid_ranges(ranges)
    slices = (
        slice_ranges(ranges)
        .groupBy("slice_offset", "slice_size")
        .agg(count("*").alias("copies"))
    )
    indices = expand_slices(
        slices.repartition(task_count(ranges.sparkSession), *slices.columns)
    )
    # Coordinates are never null. Marking them non-nullable stops the join from recomputing them
    # for a null check.
    x, y = map(zeroifnull, halton_point("idx"))
    hits = join_containing(
        indices.withColumns({"x": x, "y": y}), shapes, Grid.fit(circles)
    )
    bitmasks = hits.groupBy(*slices.columns, "layer_id", shiftright("idx", 6)).agg(
        expr("bit_or(shiftleft(1L, int(idx & 63)))").alias("mask")
    )
    hit_counts = bitmasks.groupBy("layer_id").agg(
        F.sum(bit_count("mask") * col("copies")).alias("n_inside")
    )
    totals = layers.join(hit_counts, "layer_id", "left").select(
        "layer_name",
        ranges.agg(checked_sum("range_size")).scalar().alias("n_points"),
        zeroifnull("n_inside").alias("n_inside"),
    )
    return totals.withColumn("area", try_divide("n_inside", "n_points"))


def _filter_finite_points(points: DataFrame, id_col: str) -> DataFrame:
    return points.filter(all_finite("x", "y")).select(id_col, "x", "y")
