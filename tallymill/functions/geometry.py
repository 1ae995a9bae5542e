"""Distances and point-in-circle tests in double precision."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

# The circle inscribed in the unit square.
CENTER = (0.5, 0.5)
RADIUS = 0.5

Coordinate = Column | str | float
Point = tuple[Coordinate, Coordinate]


def dist2(x: Coordinate = "x", y: Coordinate = "y", center: Point = CENTER) -> Column:
    """Return the squared distance from the center, or null if a coordinate is null."""
    dx = _double(x) - _double(center[0])
    dy = _double(y) - _double(center[1])
    return dx * dx + dy * dy


def in_circle(
    x: Coordinate = "x",
    y: Coordinate = "y",
    center: Point = CENTER,
    radius: Coordinate = RADIUS,
) -> Column:
    """Check whether a point is inside or on a circle. NaN counts as outside; nulls propagate."""
    radius = _double(radius)
    return dist2(x, y, center) <= radius * radius


def all_finite(first: Coordinate, *others: Coordinate) -> Column:
    """Return a predicate matching rows where none of the values is null, NaN or infinite."""
    is_finite = F.abs(_double(first)) < math.inf
    return is_finite & all_finite(*others) if others else is_finite


def _double(value: Coordinate) -> Column:
    if isinstance(value, int | float):
        return lit(float(value))
    return (col(value) if isinstance(value, str) else value).cast("double")
