"""Spatial joins between points and circles, using a grid index to avoid a cross join.

``points`` must have finite ``x, y``, and ``circles`` finite ``center_x, center_y, radius``.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
)

from tallymill.functions.geometry import in_circle
from tallymill.operators.joins import broadcast_if_small, fits_broadcast, null_safe_join
from tallymill.session import materialize, task_count

CELL = ["cell_x", "cell_y"]
CIRCLE_CENTER = ("center_x", "center_y")
SHAPE = (*CIRCLE_CENTER, "radius")

CELLS_ACROSS_CIRCLE = 16
MAX_RESOLUTION = 2**20

# Approximate number of candidate rows at the first grid level of the nearest-center search.
FIRST_LEVEL_ROWS = 2**16


@dataclass(frozen=True)
class Grid:
    """A grid of ``resolution`` by ``resolution`` cells covering the whole plane.

    Each axis is compressed by ``t / (1 + |t|)``, where ``t`` is the offset from ``origin`` in units
    of ``scale``. Cells are therefore small near the circles, and distant points still map to one.
    """

    origin: dict[str, float]
    scale: float
    resolution: int
    n_circles: int

    @classmethod
    def fit(cls, circles: DataFrame) -> "Grid":
        """Fit a grid to the bulk of the circles, with cells much smaller than a typical circle."""
        deciles = [percentile_approx(name, [0.1, 0.5, 0.9]) for name in SHAPE]
        n_circles, x_deciles, y_deciles, radius_deciles = circles.agg(
            count("*"), *deciles
        ).first()
        if n_circles == 0:
            return cls({"x": 0.0, "y": 0.0}, 1.0, 1, 0)
        spread = (
            max(x_deciles[2] - x_deciles[0], y_deciles[2] - y_deciles[0]) / 2
            + radius_deciles[1]
        )
        scale = spread if 0 < spread < math.inf else 1.0

        # Upper bound on the fraction of an axis that a circle spans, regardless of its position.
        span = least(col("radius") / scale, lit(1.0))
        rms_span = circles.agg(sqrt(avg(span * span))).first()[0]
        resolution = CELLS_ACROSS_CIRCLE / max(
            rms_span, CELLS_ACROSS_CIRCLE / MAX_RESOLUTION
        )
        return cls(
            {"x": x_deciles[1], "y": y_deciles[1]}, scale, int(resolution), n_circles
        )

    def cell(self, value: str, axis: str) -> Column:
        """Return the cell index of a SQL expression along one axis.

        Each step is monotonic even in floating point, so the index is non-decreasing in the value.
        """
        t = f"(({value}) - {self.origin[axis]!r}D) / {self.scale!r}D"
        compressed = f"signum({t}) * (1 - 1 / (1 + abs({t})))"
        cell_index = f"int(({compressed} + 1) * {self.resolution / 2}D)"
        return expr(f"least({cell_index}, {self.resolution - 1})")

    def locate(self, points: DataFrame) -> DataFrame:
        """Add ``cell_x, cell_y``, the grid cell of each point."""
        return points.withColumns(
            {f"cell_{axis}": self.cell(axis, axis) for axis in "xy"}
        )


def join_containing(points: DataFrame, circles: DataFrame, grid: Grid) -> DataFrame:
    """Join each point to every circle that contains it. All circle columns must be numeric.

    Circles are indexed by the cells they overlap. ``grid`` must have been fitted to circles with
    these radii, which bounds the index size: it is broadcast if the bound is small, else shuffled.
    """
    max_rows = grid.n_circles * (CELLS_ACROSS_CIRCLE + 2) ** 2
    can_broadcast = fits_broadcast(max_rows, len(circles.columns) + len(CELL))

    # Pad the radius to cover points that test as inside due to rounding, underflow or overflow.
    padded_radius = "(sqrt(radius * radius) * (1 + 1e-9) + 1e-150)"
    index = circles
    for axis in "xy":
        first_cell, last_cell = (
            grid.cell(f"center_{axis} {sign} {padded_radius}", axis) for sign in "-+"
        )
        if not can_broadcast:
            index = index.repartition(task_count(circles.sparkSession))
        index = index.withColumn(
            f"cell_{axis}", explode(sequence(first_cell, last_cell))
        )

    candidates = grid.locate(points).join(
        index.hint("broadcast" if can_broadcast else "merge"), CELL
    )
    return candidates.filter(in_circle(center=CIRCLE_CENTER, radius="radius")).drop(
        *CELL
    )


def join_nearest_candidates(
    points: DataFrame, circles: DataFrame, grid: Grid
) -> DataFrame:
    """Join each point to a few candidate circles, including all those with the nearest center.

    All circles start as candidates in a single cell. Cells are subdivided until they outnumber the
    circles, and each subcell keeps only the candidates that could be nearest to one of its points.
    """
    split_factors = [
        min(64, max(4, math.isqrt(FIRST_LEVEL_ROWS // max(grid.n_circles, 1))))
    ]
    while math.prod(split_factors) ** 2 < 4 * grid.n_circles:
        split_factors.append(4)
    finest_grid = replace(grid, resolution=math.prod(split_factors))
    indexed_points = finest_grid.locate(points)
    corners = {f"{side}_{axis}": col(axis) for side in ("low", "high") for axis in "xy"}
    boxes = materialize(_enclosing_boxes(indexed_points.withColumns(corners), 1))

    candidates = circles.withColumns(dict.fromkeys(CELL, lit(0)))
    resolution = 1
    for factor in split_factors:
        resolution *= factor
        level_boxes = _enclosing_boxes(boxes, finest_grid.resolution // resolution)
        candidates = materialize(
            _prune_candidates(
                _subdivide_cells(candidates, factor), level_boxes, resolution**2
            )
        )
    return indexed_points.join(broadcast_if_small(candidates), CELL).drop(*CELL)


def _enclosing_boxes(boxes: DataFrame, width: int) -> DataFrame:
    """Merge each ``width`` by ``width`` block of cells and compute its combined bounding box."""
    return boxes.groupBy(
        *(expr(f"int({name} div {width}) AS {name}") for name in CELL)
    ).agg(
        *(F.min(f"low_{axis}").alias(f"low_{axis}") for axis in "xy"),
        *(F.max(f"high_{axis}").alias(f"high_{axis}") for axis in "xy"),
    )


def _subdivide_cells(candidates: DataFrame, factor: int) -> DataFrame:
    """Replicate each cell's candidates to its ``factor`` by ``factor`` subcells."""
    candidates = candidates.repartition(task_count(candidates.sparkSession))
    for name in CELL:
        first_cell = col(name) * factor
        candidates = candidates.withColumn(
            name, explode(sequence(first_cell, first_cell + (factor - 1)))
        )
    return candidates


def _prune_candidates(
    candidates: DataFrame, boxes: DataFrame, n_cells: int
) -> DataFrame:
    """Drop centers whose minimum distance to a cell's bounding box exceeds another's maximum."""
    min_deltas = [
        f"greatest(low_{axis} - center_{axis}, center_{axis} - high_{axis}, 0)"
        for axis in "xy"
    ]
    max_deltas = [
        f"greatest(center_{axis} - low_{axis}, high_{axis} - center_{axis})"
        for axis in "xy"
    ]
    min_dist2, max_dist2 = (
        expr(f"{dx} * {dx} + {dy} * {dy}") for dx, dy in (min_deltas, max_deltas)
    )

    strategy = "broadcast" if fits_broadcast(n_cells, len(boxes.columns)) else "merge"
    with_boxes = null_safe_join(candidates, boxes.hint(strategy), CELL)
    bounds = with_boxes.groupBy(CELL).agg(F.min(max_dist2).alias("bound"))
    with_bounds = null_safe_join(with_boxes, bounds.hint(strategy), CELL)
    return with_bounds.filter(min_dist2 <= col("bound")).select(candidates.columns)
