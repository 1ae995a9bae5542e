"""Analyze the coverage and convergence of runs: sets of index ranges that form one estimate.

``ranges`` has columns ``range_id, run_id, start_offset, range_size``. Invalid ranges are ignored,
and those with a null ``run_id`` form one run. A run's ranges are ordered by offset and then by ID.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    least,
    lit,
    sequence,
    struct,
    try_add,
    when,
)

from tallymill.functions.arithmetic import PI_SCALE, ratio
from tallymill.functions.halton import X_BASE, Y_BASE, stratum
from tallymill.operators.joins import null_safe_join, union_by_name
from tallymill.operators.ranges import expand_ranges, tally_ranges, filter_valid_ranges
from tallymill.operators.scans import (
    group_sum,
    preceding_max,
    preceding_non_null,
    running_sum,
    scan,
)
from tallymill.operators.tallies import TALLY_COLUMNS, sum_by_key
from tallymill.session import materialize
from tallymill.sources.scratch import ScratchTables

RUN_KEYS = ["run_id"]
RANGE_ORDER = ["start_offset", "range_id"]


def estimate_convergence(ranges: DataFrame) -> DataFrame:
    """Compute the running estimate after each range of a run.

    Returns ``range_id, run_id, points_so_far, inside_so_far, estimate``.
    """
    tallies = tally_ranges(
        _select_valid_ranges(ranges), [*RUN_KEYS, *RANGE_ORDER, "range_size"]
    )
    running_totals = scan(
        tallies.drop("n_outside"),
        RUN_KEYS,
        RANGE_ORDER,
        points_so_far=running_sum("range_size"),
        inside_so_far=running_sum("n_inside"),
    )
    estimate = PI_SCALE * col("inside_so_far") / col("points_so_far")
    return running_totals.select(
        "range_id",
        *RUN_KEYS,
        "points_so_far",
        "inside_so_far",
        estimate.alias("estimate"),
    )


def coverage_audit(ranges: DataFrame) -> DataFrame:
    """Return each maximal gap or overlap interval as ``run_id, first_idx, last_idx, kind``.

    A sweep line over the range endpoints tracks coverage depth without enumerating indices.
    """
    endpoints = _select_valid_ranges(ranges).select(
        *RUN_KEYS,
        expr("stack(2, start_offset, 1, start_offset + range_size, -1)").alias(
            "edge", "step"
        ),
    )
    deltas = sum_by_key(endpoints, [*RUN_KEYS, "edge"], ["step"]).filter(
        col("step") != 0
    )
    depths = scan(deltas, RUN_KEYS, ["edge"], depth=running_sum("step"))

    # Any depth of 2 or more is an overlap, so cap it. Intervals end where the capped depth changes.
    prev_depth = least(col("depth") - col("step"), lit(2))
    transitions = depths.filter(prev_depth != least("depth", lit(2))).select(
        *RUN_KEYS,
        col("edge").alias("last_idx"),
        when(prev_depth == 0, "gap").when(prev_depth == 2, "overlap").alias("kind"),
    )
    intervals = scan(
        transitions, RUN_KEYS, ["last_idx"], edge_before=preceding_non_null("last_idx")
    )
    return intervals.dropna(subset=["edge_before", "kind"]).select(
        *RUN_KEYS, (col("edge_before") + 1).alias("first_idx"), "last_idx", "kind"
    )


def plan_gap_backfill(ranges: DataFrame) -> DataFrame:
    """Return the fewest ranges that fill all gaps, as ``run_id, start_offset, range_size``."""
    with_prev_max = _with_previous_max_index(_select_valid_ranges(ranges))
    return with_prev_max.filter(col("reach") < col("start_offset")).select(
        *RUN_KEYS,
        col("reach").alias("start_offset"),
        (col("start_offset") - col("reach")).alias("range_size"),
    )


def distinct_index_estimate(ranges: DataFrame) -> DataFrame:
    """Estimate pi for each run, counting every index once.

    Returns ``run_id, n_requested, n_distinct, n_inside, estimate``. Each range is trimmed to remove
    overlap with earlier ones, so the indices need no deduplication.
    """
    valid_ranges = _select_valid_ranges(ranges)
    start = greatest("start_offset", "reach")
    end = col("start_offset") + col("range_size")
    trimmed = _with_previous_max_index(valid_ranges).select(
        *RUN_KEYS, start.alias("start_offset"), (end - start).alias("range_size")
    )

    requested_sizes = valid_ranges.select(
        *RUN_KEYS, col("range_size").alias("n_requested")
    )
    combined = union_by_name(tally_ranges(trimmed, RUN_KEYS), requested_sizes)
    return sum_by_key(combined, RUN_KEYS, ["n_requested", *TALLY_COLUMNS]).select(
        *RUN_KEYS,
        "n_requested",
        (col("n_inside") + col("n_outside")).alias("n_distinct"),
        "n_inside",
        ratio(scale=PI_SCALE).alias("estimate"),
    )


def discrepancy(ranges: DataFrame, resolution: int = 16) -> DataFrame:
    """Approximate the star discrepancy of each run's points as ``run_id, n_points, discrepancy``.

    This is the largest difference between a box's area and its fraction of the points, over boxes
    from the origin to each corner of a ``resolution`` by ``resolution`` grid. Points are counted
    per grid column, with one counter per box height; the columns are then summed per box width.
    """
    cells = expand_ranges(_select_valid_ranges(ranges)).select(
        *RUN_KEYS,
        stratum("idx", X_BASE, resolution).alias("col"),
        stratum("idx", Y_BASE, resolution).alias("row"),
    )
    heights = {f"below_{height}": height for height in range(1, resolution + 1)}
    column_counts = cells.groupBy(*RUN_KEYS, "col").agg(
        *(
            expr(f"count_if(row < {height}) AS {name}")
            for name, height in heights.items()
        )
    )
    n_points = f"sum(below_{resolution})"
    deviations = [
        expr(
            f"abs(sum(if(col < width, {name}, 0)) / {n_points} - width * {height} / {resolution**2})"
        )
        for name, height in heights.items()
    ]
    max_by_width = (
        column_counts.withColumn("width", explode(sequence(lit(1), lit(resolution))))
        .groupBy(*RUN_KEYS, "width")
        .agg(
            expr(n_points).alias("n_points"),
            array_max(array(deviations)).alias("worst"),
        )
    )
    return max_by_width.groupBy(*RUN_KEYS, "n_points").agg(
        F.max("worst").alias("discrepancy")
    )


def estimate_until_stable(
    ranges: DataFrame,
    initial_size: int = 64,
    tolerance: float = 1 / 128,
    doublings_per_pass: int = 4,
) -> DataFrame:
    """Double each run's sample size every round until its estimate converges.

    Returns ``run_id, n_rounds, n_points, estimate, converged``.

    A run stops when two successive estimates differ by less than ``tolerance`` or its points are
    exhausted. Each pass generates points only for the next few rounds of the active runs, so the
    remainder of a long run is never generated.
    """
    if initial_size < 1 or doublings_per_pass < 1:
        raise ValueError("first_size and doublings_per_pass must be at least 1")
    active_ranges = scan(
        _select_valid_ranges(ranges),
        RUN_KEYS,
        RANGE_ORDER,
        last_place=running_sum("range_size"),
        run_size=group_sum("range_size"),
    )
    results = []
    active_tallies = []
    scratch = ScratchTables(ranges.sparkSession, "open-runs")
    for first_round in count(1, doublings_per_pass):
        round_ranges = _split_ranges_by_round(
            active_ranges,
            range(first_round, first_round + doublings_per_pass),
            initial_size,
        )
        tallies = union_by_name(
            tally_ranges(round_ranges, [*RUN_KEYS, "run_size", "n_rounds"]),
            *active_tallies,
        )
        progress = materialize(_with_convergence_columns(tallies, tolerance))
        results.append(progress.filter(col("n_rounds") == col("stop_at")))

        unfinished = progress.filter(isnull("stop_at")).select(tallies.columns)
        if unfinished.isEmpty():
            scratch.release_all_but()
            finished = union_by_name(*results)
            return finished.select(
                *RUN_KEYS, "n_rounds", "n_points", "estimate", "converged"
            )
        active_tallies = [unfinished]
        active_ranges = scratch.finish(
            null_safe_join(
                active_ranges, unfinished.select(RUN_KEYS), RUN_KEYS, "left_semi"
            )
        )


def _select_valid_ranges(ranges: DataFrame) -> DataFrame:
    return filter_valid_ranges(ranges).select(
        "range_id", *RUN_KEYS, "start_offset", "range_size"
    )


def _with_previous_max_index(ranges: DataFrame) -> DataFrame:
    """Add ``reach``, the maximum index in the run's preceding ranges (null for its first range)."""
    last_index = col("start_offset") + col("range_size")
    return scan(ranges, RUN_KEYS, RANGE_ORDER, reach=preceding_max(last_index))


def _split_ranges_by_round(
    ranges: DataFrame, rounds: range, initial_size: int
) -> DataFrame:
    """Split ranges into the subranges that each round adds, labeled with ``n_rounds``."""

    def sample_size_after(round_number: int) -> Column:
        n_points = initial_size * 2 ** (round_number - 1) if round_number else 0
        return lit(min(n_points, 2**63 - 1)).cast("bigint")

    round_bounds = [
        struct(
            lit(round_number).alias("n_rounds"),
            sample_size_after(round_number - 1).alias("low"),
            sample_size_after(round_number).alias("high"),
        )
        for round_number in rounds
    ]
    offset_in_run = col("last_place") - col("range_size")
    low = greatest("low", offset_in_run)
    high = least("high", "last_place")
    return (
        ranges.select("*", inline(array(round_bounds)))
        .filter(low < high)
        .withColumns(
            {
                "start_offset": try_add("start_offset", low - offset_in_run),
                "range_size": high - low,
            }
        )
    )


def _with_convergence_columns(tallies: DataFrame, tolerance: float) -> DataFrame:
    """Add the running estimate after each round and ``stop_at``, the round in which the run stops.

    A run has at most 64 rounds, which bounds the size of each window partition.
    """
    run_window = Window.partitionBy(RUN_KEYS)
    ordered_window = run_window.orderBy("n_rounds")
    n_points = F.sum(col("n_inside") + col("n_outside")).over(ordered_window)
    delta = F.abs(col("estimate") - lag("estimate").over(ordered_window))
    should_stop = col("converged") | (col("n_points") == col("run_size"))
    return (
        tallies.withColumns(
            {
                "n_points": n_points,
                "estimate": PI_SCALE
                * F.sum("n_inside").over(ordered_window)
                / n_points,
            }
        )
        .withColumn("converged", coalesce(delta < tolerance, lit(False)))
        .withColumn(
            "stop_at", F.min(when(should_stop, col("n_rounds"))).over(run_window)
        )
    )
