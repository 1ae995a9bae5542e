"""Process counts reported by remote tasks as ``job_id, task_id, attempt, is_inside, n`` rows.

Each task attempt should report one count per side (inside and outside), but reports can be
missing, duplicated or superseded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    max_by,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tallymill.functions.arithmetic import PI_SCALE, checked_sum, ratio
from tallymill.functions.validity import report_rejection_reason
from tallymill.operators.joins import null_safe_join, union_by_name
from tallymill.operators.scans import median
from tallymill.operators.screening import filter_valid_rows, filter_rejected_rows
from tallymill.operators.tallies import TALLY_COLUMNS, count_on_side, ratio_estimate
from tallymill.session import materialize

TASK_KEYS = ["job_id", "task_id"]
Z_DECIMALS = 6


def current_reports(reports: DataFrame) -> DataFrame:
    """Return the latest valid report per task and side, by highest attempt and then count."""
    return _get_latest_records(
        filter_valid_rows(reports, report_rejection_reason()),
        [*TASK_KEYS, "is_inside"],
        ["attempt", "n"],
    )


def job_estimates(reports: DataFrame) -> DataFrame:
    """Estimate pi for each job from its latest valid reports.

    Returns ``job_id, n_inside, n_outside, n_rejected, estimate``.
    """
    rejected = filter_rejected_rows(reports, report_rejection_reason()).select(
        "job_id", "reason"
    )
    return (
        union_by_name(current_reports(reports), rejected)
        .groupBy("job_id")
        .agg(
            checked_sum(count_on_side(True)).alias("n_inside"),
            checked_sum(count_on_side(False)).alias("n_outside"),
            count("reason").alias("n_rejected"),
        )
        .withColumn("estimate", ratio(scale=PI_SCALE))
    )


def pair_side_counts(reports: DataFrame, by: list[str]) -> DataFrame:
    """Pivot valid reports to ``by, n_inside, n_outside``, keeping groups that have both counts.

    Uses the maximum count per side. In a stream, a group is emitted once both sides have arrived.
    """
    side_counts = (
        filter_valid_rows(reports, report_rejection_reason())
        .groupBy(by)
        .agg(
            F.max(count_on_side(True)).alias("n_inside"),
            F.max(count_on_side(False)).alias("n_outside"),
        )
    )
    return side_counts.dropna(subset=list(TALLY_COLUMNS))


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return each task's latest attempt from ``job_id, task_id, attempt, n_inside, n_outside``."""
    return _get_latest_records(attempts, TASK_KEYS, ["attempt", *TALLY_COLUMNS])


def audit_reports(reports: DataFrame) -> DataFrame:
    """Return ``job_id, task_id, finding`` for tasks that did not report each side exactly once.

    A task is ``invalid`` if any of its reports is invalid, ``retried`` if it has multiple attempts,
    ``repeated`` if an attempt reported a side more than once, and ``incomplete`` if its latest
    attempt is missing a side.
    """
    is_valid = report_rejection_reason().isNull()
    is_inside = col("is_inside")
    attempts = reports.groupBy(*TASK_KEYS, "attempt").agg(
        bool_or(~is_valid).alias("has_invalid"),
        count_if(is_valid & is_inside).alias("n_true"),
        count_if(is_valid & ~is_inside).alias("n_false"),
    )
    findings = array(
        when(bool_or("has_invalid"), "invalid"),
        when(count("*") > 1, "retried"),
        when(F.max(greatest("n_true", "n_false")) > 1, "repeated"),
        when(max_by(least("n_true", "n_false"), "attempt") == 0, "incomplete"),
    )
    tasks = attempts.groupBy(TASK_KEYS).agg(findings.alias("findings"))
    return tasks.select(*TASK_KEYS, explode("findings").alias("finding")).dropna(
        subset="finding"
    )


def outlier_tasks(reports: DataFrame, max_z: float = 4.0) -> DataFrame:
    """Find tasks whose inside count has an absolute z-score above ``max_z``.

    Returns ``job_id, task_id, n_inside, n_outside, z_score``.

    Each count is compared with a binomial distribution at the job's median inside ratio, which is
    robust to a few bad tasks. Jobs with a median of 0 or 1 have zero variance and are skipped.
    """
    tasks = materialize(_tasks_with_points(reports).withColumn("share", ratio()))
    n_points, p = col("points"), col("median")
    medians = median(tasks, ["job_id"], "share").filter((p > 0) & (p < 1))
    z_score = try_divide(col("n_inside") - n_points * p, sqrt(n_points * p * (1 - p)))
    scored = null_safe_join(tasks, medians, ["job_id"]).select(
        *TASK_KEYS, *TALLY_COLUMNS, z_score.alias("z_score")
    )
    return scored.filter(F.round(F.abs("z_score"), Z_DECIMALS) > max_z)


def estimate_errors(reports: DataFrame) -> DataFrame:
    """Compute each job's standard error from tasks with both counts and at least one point.

    Returns ``job_id, n_tasks, estimate, standard_error``.

    The binomial formula would overstate the error for low-discrepancy points, so this uses the
    standard error of a ratio estimator, based on between-task variance. It is null for one task.
    """
    tasks = materialize(_tasks_with_points(reports))
    pooled_estimates = ratio_estimate(tasks, PI_SCALE, ["job_id"]).select(
        "job_id", "estimate"
    )
    residual = PI_SCALE * col("n_inside") - col("estimate") * col("points")
    standard_error = stddev_samp(residual) / sqrt(count("*")) / avg("points")
    return (
        null_safe_join(tasks, pooled_estimates, ["job_id"])
        .groupBy("job_id", "estimate")
        .agg(count("*").alias("n_tasks"), standard_error.alias("standard_error"))
        .select("job_id", "n_tasks", "estimate", "standard_error")
    )


def _tasks_with_points(reports: DataFrame) -> DataFrame:
    """Return the latest counts of tasks that reported both sides and at least one point.

    The output columns are ``job_id, task_id, n_inside, n_outside, points``.
    """
    n_points = col("n_inside").cast("double") + col("n_outside")
    return (
        pair_side_counts(current_reports(reports), TASK_KEYS)
        .filter(n_points > 0)
        .withColumn("points", n_points)
    )


def _get_latest_records(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    latest = df.groupBy(keys).agg(F.max(struct(*order_by)).alias("latest"))
    return latest.select(*keys, "latest.*")
