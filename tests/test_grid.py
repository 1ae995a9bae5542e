"""Test that grid joins exactly match a brute-force comparison of all point-circle pairs."""

import numpy as np
import pytest

from tallymill.operators import joins
from tallymill.operators.circles import nearest_circle
from tallymill.operators.grid import Grid, join_containing, join_nearest_candidates
from tests.support import assert_rows, final_plan

POINTS_SCHEMA = "point_id bigint, x double, y double"
CIRCLES_SCHEMA = "circle_id bigint, center_x double, center_y double, radius double"


def make_random_case(n_circles, offset=0.0, scale=1.0):
    rng = np.random.default_rng(3)
    points = np.vstack([rng.random((500, 2)), rng.standard_cauchy((30, 2))])
    radii = rng.random((n_circles, 1)) ** 4 / 5
    circles = np.hstack([rng.random((n_circles, 2)) * scale + offset, radii * scale])
    return points * scale + offset, circles


def make_lattice_case():
    """Build a lattice with many points exactly on circle boundaries or equidistant from centers."""
    points = [(x / 8, y / 8) for x in range(-2, 11) for y in range(-2, 11)]
    circles = [(x / 4, y / 4, x / 8) for x in range(5) for y in range(5)]
    return np.array(points), np.array(circles)


def make_extreme_value_case():
    """Build points and circles with values that overflow or underflow when squared."""
    values = [0.0, 1e-170, 0.5, -1e17, 1e200, -1.7e308, 1.7e308]
    circles = [
        (0, 0, 0),
        (0.5, 0.5, 1e200),
        (1.7e308, 0, 1),
        (-1.7e308, 0.5, 1),
        (0.1, 0, 1e17),
    ]
    return np.array([(x, y) for x in values for y in values]), np.array(circles)


@pytest.fixture(
    params=[
        make_random_case(40),
        make_random_case(1500),
        make_random_case(40, -4e6, 1e3),
        make_lattice_case(),
        make_extreme_value_case(),
    ],
    ids=["few", "many", "far and large", "lattice", "extremes"],
)
def layout(request, frame):
    """Return point and circle DataFrames with their squared-distance and containment matrices."""
    points, circles = request.param
    with np.errstate(over="ignore"):
        squared_distances = ((points[:, None, :] - circles[None, :, :2]) ** 2).sum(
            axis=2
        )
        is_inside = squared_distances <= circles[:, 2] ** 2
    return (
        frame(to_indexed_rows(points), POINTS_SCHEMA),
        frame(to_indexed_rows(circles), CIRCLES_SCHEMA),
        squared_distances,
        is_inside,
    )


def to_indexed_rows(array):
    return [(index, *values) for index, values in enumerate(array.tolist())]


def test_containment_join_matches_brute_force(layout):
    points, circles, _, is_inside = layout
    pairs_df = join_containing(points, circles, Grid.fit(circles))
    assert_rows(
        pairs_df.select("point_id", "circle_id"), np.argwhere(is_inside).tolist()
    )


def test_nearest_circle_matches_brute_force(layout):
    points, circles, squared_distances, is_inside = layout
    expected = [
        (
            point_id,
            circle_id,
            float(squared_distances[point_id, circle_id]),
            bool(is_inside[point_id, circle_id]),
        )
        for point_id, circle_id in enumerate(squared_distances.argmin(axis=1).tolist())
    ]
    assert_rows(nearest_circle(points, circles), expected)


def test_uses_shuffle_join_when_circles_exceed_broadcast_threshold(frame, monkeypatch):
    points, circles = make_lattice_case()
    points = frame(to_indexed_rows(points), POINTS_SCHEMA)
    circles = frame(to_indexed_rows(circles), CIRCLES_SCHEMA)
    broadcast_join_df = join_containing(points, circles, Grid.fit(circles))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    shuffle_join_df = join_containing(points, circles, Grid.fit(circles))
    assert "Broadcast" in final_plan(
        broadcast_join_df
    ) and "Broadcast" not in final_plan(shuffle_join_df)
    assert_rows(shuffle_join_df, broadcast_join_df.collect())


def test_nearest_join_prunes_candidate_circles(frame):
    points, circles = make_random_case(1500)
    points = frame(to_indexed_rows(points[:500]), POINTS_SCHEMA)
    circles = frame(to_indexed_rows(circles), CIRCLES_SCHEMA)
    assert join_nearest_candidates(points, circles, Grid.fit(circles)).count() < 5 * 500
