import math

import pytest
from pyspark.errors import PySparkException

from tallymill.functions.geometry import in_circle
from tallymill.operators import points, tallies
from tests.support import assert_rows, settings

POINTS = [
    (0.5, 0.5),
    (1.0, 0.5),
    (0.875, 0.875),
    (0.0, 0.0),
    (math.nan, 0.5),
    (None, 0.5),
]
TALLY_SCHEMA = "n_inside bigint, n_outside bigint"


def test_squared_distances(frame):
    distances_df = points.with_squared_distance(
        frame(POINTS, "x double, y double")
    ).select("dist2")
    assert_rows(distances_df, zip([0.0, 0.25, 0.28125, 0.5, math.nan, None]))


def test_boundary_is_inside_nan_is_outside_and_null_is_ignored(frame):
    df = frame(POINTS, "x double, y double")
    assert_rows(points.filter_within_circle(df), POINTS[:2])
    assert_rows(tallies.predicate_tally(df, in_circle()), [(2, 3)])


def test_circle_filter_accepts_custom_columns_center_and_radius(frame):
    df = frame([(4, 6), (4, 7)], "east int, north int")
    assert_rows(
        points.filter_within_circle(df, "east", "north", center=(1, 2), radius=5),
        [(4, 6)],
    )


def test_partial_counts_are_summed_as_bigint(frame):
    partial_counts = [("word", n) for n in (1, 2, 4, 1)] + [("big", 2**31 - 1)] * 2
    totals_df = tallies.sum_by_key(
        frame(partial_counts, "word string, n int"), ["word"]
    )
    assert_rows(totals_df, [("word", 8), ("big", 2**32 - 2)])


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("partitions", [1, 3])
def test_sum_raises_on_bigint_overflow(spark, frame, ansi, partitions):
    counts_df = frame([(True, 2**62)] * 3, "is_inside boolean, n bigint").coalesce(
        partitions
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="does not fit a bigint"):
            tallies.sum_by_key(counts_df, ["is_inside"]).collect()


def test_unpivot_preserves_zero_counts(frame):
    unpivoted_df = tallies.unpivot_tally(
        frame([("a", 7, 0)], f"key string, {TALLY_SCHEMA}")
    )
    assert_rows(unpivoted_df, [("a", True, 7), ("a", False, 0)])


def test_ratio_estimate_sums_counts_before_dividing(frame):
    assert_rows(
        tallies.ratio_estimate(frame([(1, 0), (5, 2)], TALLY_SCHEMA), scale=4),
        [(6, 2, 3.0)],
    )
    assert_rows(
        tallies.ratio_estimate(frame([(2**62, 2**62)], TALLY_SCHEMA)),
        [(2**62, 2**62, 0.5)],
    )
    assert_rows(tallies.ratio_estimate(frame([], TALLY_SCHEMA)), [(0, 0, None)])
