import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tallymill.operators import ranges, runs
from tallymill.operators.tallies import ratio_estimate
from tallymill.plans import halton_points
from tallymill.sources.tables import read_table
from tests.awkward import MAX_BIGINT, timestamp_at, write_tables
from tests.support import assert_matches_sql, assert_rows, get_reference_sql

RANGE_SCHEMA = "start_offset bigint, range_size bigint"


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write random overlapping, adjacent and disjoint ranges, with half of them in one run."""
    rng = random.Random(5)
    rows = [
        (
            range_id,
            run_id,
            40 * rng.randrange(90),
            40 * rng.randrange(4),
            timestamp_at(0),
        )
        for range_id, run_id in enumerate([1, 1, 2, None] * 50)
    ]
    return write_tables(tmp_path_factory.mktemp("tangled"), {"index_ranges": rows})


def test_indices_start_after_the_offset(frame):
    rows = [(100, 1), (-2, 3), (2**31 - 1, 2), (MAX_BIGINT - 1, 1)]
    empty = [(5, 0), (5, -2), (5, None), (None, 2), (MAX_BIGINT - 1, 2)]
    expected = [101, -1, 0, 1, 2**31, 2**31 + 1, MAX_BIGINT]
    assert_rows(
        ranges.expand_ranges(frame(rows + empty, RANGE_SCHEMA)).select("idx"),
        zip(expected),
    )


def test_large_range_is_distributed_across_partitions(frame):
    size = 1_000_003
    indices = ranges.expand_ranges(frame([(0, size)], RANGE_SCHEMA))
    partition_counts = indices.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < size / 7
    assert_rows(indices.agg(count("*"), F.sum("idx")), [(size, size * (size + 1) // 2)])


def test_slices_cover_the_largest_range_exactly(frame):
    slices = (
        ranges.slice_ranges(frame([(0, MAX_BIGINT)], RANGE_SCHEMA))
        .orderBy("slice_offset")
        .collect()
    )
    ends = [row.slice_offset + row.slice_size for row in slices]
    assert len(slices) <= ranges.MAX_SLICES
    assert [0, *ends] == [*(row.slice_offset for row in slices), MAX_BIGINT]


@pytest.mark.parametrize(
    ("size", "inside"),
    [(8, 7), (100, 80), (1000, 787), (10_000, 7852), (1_000_000, 785_388)],
)
def test_known_estimates_of_pi(frame, size, inside):
    estimate = ratio_estimate(
        ranges.tally_ranges(frame([(0, size)], RANGE_SCHEMA)), scale=4
    )
    assert_rows(estimate, [(inside, size - inside, 4 * inside / size)])


def test_consecutive_ranges_match_known_inside_counts(spark):
    tallies = ranges.tally_ranges(
        ranges.consecutive_ranges(spark, 10, 100), ["range_id"]
    )
    expected = enumerate([80, 76, 81, 80, 78, 80, 76, 76, 79, 81])
    assert_rows(tallies.select("range_id", "n_inside"), expected)


def test_consecutive_ranges_do_not_overflow(spark):
    offsets = ranges.consecutive_ranges(spark, 3, 2**31 - 1).select("start_offset")
    assert_rows(offsets, [(0,), (2**31 - 1,), (2**32 - 2,)])
    with pytest.raises(ValueError, match="must fit"):
        ranges.consecutive_ranges(spark, 2**32, 2**31)


@pytest.mark.parametrize(
    "query",
    [
        halton_points.range_coverage_audit,
        halton_points.range_repair_plan,
        halton_points.distinct_index_estimate,
    ],
)
def test_range_queries_handle_overlaps_and_gaps(
    spark, tangled_dir, many_partitions, query
):
    assert_matches_sql(query(spark, tangled_dir), get_reference_sql(query), tangled_dir)


def test_convergence_is_independent_of_doublings_per_pass(
    spark, tangled_dir, many_partitions
):
    ranges_df = read_table(spark, tangled_dir, "index_ranges")
    result = runs.estimate_until_stable(ranges_df, doublings_per_pass=1)
    assert_matches_sql(result, halton_points.ESTIMATE_UNTIL_STABLE_SQL, tangled_dir)


def test_converged_run_stops_generating_points(frame):
    huge_range = frame(
        [(1, 1, 0, 10**18)], f"range_id bigint, run_id bigint, {RANGE_SCHEMA}"
    )
    (result,) = runs.estimate_until_stable(huge_range).collect()
    assert result.converged and result.n_points <= 4096
