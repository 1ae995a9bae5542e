"""Queries that derive Halton points, samples and estimates from ids and index ranges."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.estimates import estimate_from_ranges
from tallymill.jobs.incremental import RangeTallies
from tallymill.operators import circles, points, ranges, runs, sampling
from tallymill.plans import sql
from tallymill.session import scratch_path
from tallymill.sources.tables import read_table


def halton_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deterministic, evenly distributed Halton coordinates from each line's id."""
    lines = read_table(spark, data_dir, "text_lines").select("line_id")
    return points.with_halton_point(lines, "line_id")


HALTON_COLUMNS_SQL = f"""
SELECT line_id, {sql.halton_point_sql("idx")}
FROM (SELECT line_id, CASE WHEN line_id >= 0 THEN line_id END AS idx FROM text_lines)
"""


def halton_sample_by_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample the 50 lines with the smallest Halton coordinate in each corpus."""
    lines = read_table(spark, data_dir, "text_lines")
    return sampling.halton_sample(lines, "line_id", ["corpus_id"], 50)


HALTON_SAMPLE_BY_CORPUS_SQL = f"""
SELECT line_id, corpus_id,
       row_number() OVER (PARTITION BY corpus_id ORDER BY mirrored)::INT AS place,
       mirrored::DOUBLE / {2**63}::DOUBLE AS x
FROM (SELECT DISTINCT line_id, corpus_id, {sql.reversed_digits_sql("line_id", 2, 0, 63)} AS mirrored
      FROM text_lines WHERE line_id >= 0)
QUALIFY place <= 50
"""


def expand_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each range into one row per index."""
    return ranges.expand_ranges(_read_ranges(spark, data_dir)).select("range_id", "idx")


EXPAND_RANGES_SQL = f"""
SELECT range_id, start_offset + unnest(generate_series(1, range_size)) AS idx
FROM index_ranges WHERE start_offset::HUGEINT + range_size < {2**63}
"""


def range_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pi from all ranges, staging them in SequenceFiles before tallying."""
    return estimate_from_ranges(
        _read_ranges(spark, data_dir), scratch_path(spark, "range-estimate")
    )


RANGE_ESTIMATE_JOB_SQL = f"""
SELECT count(DISTINCT range_id) AS n_ranges,
       (SELECT count(*) FROM index_ranges) - count(DISTINCT range_id) AS n_rejected,
       {sql.TALLY}, {sql.ESTIMATE} AS estimate
FROM {sql.RANGE_POINTS}
"""


def range_tally_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist each range's tally, stopping after one batch and resuming with the pending ranges."""
    path = scratch_path(spark, "range-tallies")
    RangeTallies(spark, path).resume(_read_ranges(spark, data_dir), max_batches=1)
    restarted_job = RangeTallies(spark, path)
    restarted_job.resume(_read_ranges(spark, data_dir))
    return restarted_job.table.read()


RANGE_TALLY_RESUME_SQL = (
    f"SELECT range_id, {sql.TALLY} FROM {sql.RANGE_POINTS} GROUP BY range_id"
)


def estimate_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative estimate after every range to show its convergence."""
    return runs.estimate_convergence(_read_ranges(spark, data_dir))


ESTIMATE_CONVERGENCE_SQL = f"""
SELECT range_id, run_id, sum(n_inside + n_outside) OVER so_far::BIGINT AS points_so_far,
       sum(n_inside) OVER so_far::BIGINT AS inside_so_far,
       4 * inside_so_far / points_so_far AS estimate
FROM (SELECT range_id, run_id, start_offset, {sql.TALLY} FROM {sql.RANGE_POINTS} GROUP BY ALL)
WINDOW so_far AS (PARTITION BY run_id ORDER BY start_offset, range_id)
"""


def range_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps and overlaps in each run's index ranges."""
    return runs.coverage_audit(_read_ranges(spark, data_dir))


RANGE_COVERAGE_AUDIT_SQL = f"""
WITH covered AS (SELECT run_id, idx, count(*) AS depth FROM {sql.RANGE_POINTS} GROUP BY ALL)
SELECT run_id, lag(idx) OVER (PARTITION BY run_id ORDER BY idx) + 1 AS first_idx,
       idx - 1 AS last_idx, 'gap' AS kind
FROM covered QUALIFY first_idx <= last_idx
UNION ALL
SELECT run_id, min(idx), max(idx), 'overlap'
FROM (SELECT *, idx - row_number() OVER (PARTITION BY run_id ORDER BY idx) AS island
      FROM covered WHERE depth > 1)
GROUP BY run_id, island
"""


def range_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets and sizes of the ranges needed to backfill each run's gaps."""
    return runs.plan_gap_backfill(_read_ranges(spark, data_dir))


RANGE_REPAIR_PLAN_SQL = f"""
SELECT run_id, first_idx - 1 AS start_offset, last_idx - first_idx + 1 AS range_size
FROM ({RANGE_COVERAGE_AUDIT_SQL}) WHERE kind = 'gap'
"""


def distinct_index_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's estimate, deduplicating indices from resubmitted or overlapping ranges."""
    return runs.distinct_index_estimate(_read_ranges(spark, data_dir))


DISTINCT_INDEX_ESTIMATE_SQL = f"""
SELECT run_id, count(*) AS n_requested, count(DISTINCT idx) AS n_distinct,
       count(DISTINCT idx) FILTER ({sql.IS_INSIDE}) AS n_inside,
       4 * n_inside / n_distinct AS estimate
FROM {sql.RANGE_POINTS} GROUP BY run_id
"""


def run_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how uniformly each run's points cover the unit square, using a 16 by 16 grid."""
    return runs.discrepancy(_read_ranges(spark, data_dir))


RUN_DISCREPANCY_SQL = f"""
WITH cells AS (
    SELECT run_id, count(*) AS n,
           (16::HUGEINT * {sql.reversed_digits_sql("idx", 2, 0, 63)} // {2**63})::INT AS cell_x,
           (16::HUGEINT * {sql.reversed_digits_sql("idx", 3, 0, 40)} // {3**40})::INT AS cell_y
    FROM {sql.RANGE_POINTS} GROUP BY ALL),
boxes AS (
    SELECT run_id, sum(n)::BIGINT AS n_points, box // 16 + 1 AS a, box % 16 + 1 AS b,
           sum(if(cell_x <= box // 16 AND cell_y <= box % 16, n, 0)) AS n_within
    FROM (SELECT *, unnest(range(256)) AS box FROM cells) GROUP BY run_id, box)
SELECT run_id, n_points, max(abs(n_within / n_points - a * b / 256)) AS discrepancy
FROM boxes GROUP BY ALL
"""


def estimate_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's estimate from its first 64, 128, 256, ... points until it converges."""
    return runs.estimate_until_stable(_read_ranges(spark, data_dir))


ESTIMATE_UNTIL_STABLE_SQL = f"""
WITH running AS (
    SELECT run_id, row_number() OVER so_far AS n_points,
           count(*) OVER (PARTITION BY run_id) AS total,
           4 * sum({sql.IS_INSIDE}::INT) OVER so_far / n_points AS estimate
    FROM {sql.RANGE_POINTS}
    WINDOW so_far AS (PARTITION BY run_id ORDER BY start_offset, range_id, idx)),
doublings AS (
    SELECT *, row_number() OVER in_turn::INT AS n_rounds,
           coalesce(abs(estimate - lag(estimate) OVER in_turn) < 1 / 128, false) AS converged
    FROM running WHERE n_points = total OR (n_points >= 64 AND bit_count(n_points) = 1)
    WINDOW in_turn AS (PARTITION BY run_id ORDER BY n_points))
SELECT run_id, n_rounds, n_points, estimate, converged
FROM doublings WHERE converged OR n_points = total
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY n_points) = 1
"""


def layer_area_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of the unit square covered by each layer of overlapping circles."""
    return circles.layer_areas(
        _read_ranges(spark, data_dir), read_table(spark, data_dir, "circles")
    )


LAYER_AREA_ESTIMATE_SQL = f"""
WITH points AS MATERIALIZED {sql.RANGE_POINTS},
hits AS (
    SELECT DISTINCT layer_name, range_id, idx
    FROM {sql.VALID_CIRCLES} LEFT JOIN points ON {sql.CIRCLE_CONTAINS})
SELECT *, n_inside / nullif(n_points, 0) AS area
FROM (SELECT layer_name, (SELECT count(*) FROM points) AS n_points, count(idx) AS n_inside
      FROM hits GROUP BY layer_name)
"""


def _read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_ranges")
