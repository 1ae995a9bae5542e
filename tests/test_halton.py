import math
import random
from fractions import Fraction

import pytest

from tallymill.functions import halton
from tallymill.operators.points import with_halton_point
from tallymill.operators.sampling import halton_sample, in_halton_box
from tests.brute_force import radical_inverse
from tests.support import assert_rows

POWERS = [2**k for k in range(63)] + [3**k for k in range(40)]
INDICES = sorted(
    {*range(600), 2**63 - 1}
    | {power + offset for power in POWERS for offset in (-1, 0, 1)}
    | {random.Random(seed).getrandbits(1 + seed % 63) for seed in range(2000)}
)


@pytest.fixture
def indices(frame):
    return frame([(index,) for index in INDICES], "idx bigint")


def test_halton_points_match_known_values(frame):
    points_df = with_halton_point(
        frame([(0,), (1,), (5,), (8,), (-1,), (None,)], "idx int"), "idx"
    )
    expected = [(0, 0.0, 0.0), (1, 1 / 2, 1 / 3), (5, 5 / 8, 7 / 9), (8, 1 / 16, 8 / 9)]
    assert_rows(points_df, [*expected, (-1, None, None), (None, None, None)])


@pytest.mark.parametrize(
    ("base", "exact_below"), [(2, 2**63), (3, 3**33), (7, 7**18), (251, 251**6)]
)
def test_radical_inverse_rounds_to_nearest_double(indices, base, exact_below):
    for index, actual in indices.select(
        "idx", halton.radical_inverse("idx", base)
    ).collect():
        expected = float(radical_inverse(index, base))
        assert abs(actual - expected) <= (
            0 if index < exact_below else math.ulp(expected)
        ), index


@pytest.mark.parametrize(
    ("base", "strata"), [(2, 16), (2, 1000), (3, 5), (3, 9), (3, 16)]
)
def test_strata_match_exact_arithmetic(indices, base, strata):
    expected = [
        (index, int(radical_inverse(index, base) * strata)) for index in INDICES
    ]
    assert_rows(indices.select("idx", halton.stratum("idx", base, strata)), expected)


def test_sample_breaks_floating_point_ties_by_exact_value(indices):
    sample_rows = (
        halton_sample(indices, "idx", [], len(INDICES)).orderBy("place").collect()
    )
    assert len({row.x for row in sample_rows}) < len(INDICES)
    assert [row.idx for row in sample_rows] == sorted(
        INDICES, key=lambda i: radical_inverse(i, 2)
    )


@pytest.mark.parametrize("size", [1, 50])
def test_sample_selects_first_distinct_indices_per_group_in_halton_order(frame, size):
    groups = {1: INDICES, 2: range(1, 20_001, 2), None: range(3)}
    rows = [
        (index, key) for key, group_indices in groups.items() for index in group_indices
    ] * 2
    sample_df = halton_sample(
        frame(rows, "idx bigint, key bigint"), "idx", ["key"], size
    )
    expected = [
        (index, key, rank)
        for key, group_indices in groups.items()
        for rank, index in enumerate(
            sorted(group_indices, key=lambda i: radical_inverse(i, 2)), 1
        )
        if rank <= size
    ]
    assert_rows(sample_df.drop("x"), expected)


def test_halton_box_samples_consecutive_ids_in_proportion_to_area(spark):
    ids_df = spark.range(5_000_000_000, 5_000_010_000)
    assert (
        abs(
            ids_df.filter(in_halton_box("id", Fraction(1, 4), Fraction(2, 5))).count()
            - 1000
        )
        <= 5
    )


def test_rejects_invalid_arguments():
    with pytest.raises(ValueError, match="base"):
        halton.radical_inverse("idx", 1)
    with pytest.raises(ValueError, match="strata"):
        halton.stratum("idx", 2, 1001)
