"""Queries that aggregate, store and audit the counts reported by remote tasks."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.estimates import estimate_from_reports
from tallymill.jobs.incremental import TaskTallies
from tallymill.operators.reports import audit_reports, estimate_errors, outlier_tasks
from tallymill.plans import sql
from tallymill.session import scratch_path
from tallymill.sources.tables import read_table, table_path


def tally_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one estimate per job from its latest valid reports, and quarantine invalid reports."""
    reports_df = spark.read.parquet(table_path(data_dir, "task_tallies"))
    return estimate_from_reports(reports_df, scratch_path(spark, "job-estimates"))


TALLY_ESTIMATE_JOB_SQL = f"""
SELECT job_id, coalesce(sum(n) FILTER (is_inside), 0)::BIGINT AS n_inside,
       coalesce(sum(n) FILTER (NOT is_inside), 0)::BIGINT AS n_outside,
       n_rejected, {sql.ESTIMATE} AS estimate
FROM (SELECT job_id, count(*) FILTER (NOT {sql.IS_VALID_REPORT}) AS n_rejected
      FROM task_tallies GROUP BY job_id)
LEFT JOIN {sql.CURRENT_REPORTS} USING (job_id) GROUP BY job_id, n_rejected
"""


def task_tally_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reports in weekly batches into a table of each task's latest counts."""
    job = TaskTallies(spark, scratch_path(spark, "task-tallies"))
    return job.load(read_table(spark, data_dir, "task_tallies"), until=None)


TASK_TALLY_UPSERT_SQL = (
    f"SELECT job_id, task_id, is_inside, attempt, n FROM {sql.CURRENT_REPORTS}"
)


def tally_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tasks that did not report exactly one inside and one outside count, with the reason."""
    return audit_reports(read_table(spark, data_dir, "task_tallies"))


TALLY_AUDIT_SQL = f"""
SELECT job_id, task_id, 'invalid' AS finding FROM task_tallies WHERE NOT {sql.IS_VALID_REPORT}
UNION
SELECT job_id, task_id, 'retried' FROM task_tallies
GROUP BY job_id, task_id HAVING count(DISTINCT attempt) > 1
UNION
SELECT job_id, task_id, 'repeated' FROM task_tallies WHERE {sql.IS_VALID_REPORT}
GROUP BY job_id, task_id, attempt, is_inside HAVING count(*) > 1
UNION
SELECT job_id, task_id, 'incomplete'
FROM (SELECT * FROM task_tallies QUALIFY attempt = max(attempt) OVER (PARTITION BY job_id, task_id))
GROUP BY job_id, task_id HAVING count(DISTINCT is_inside) FILTER ({sql.IS_VALID_REPORT}) < 2
"""


def tally_outlier_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks whose fraction of inside points is an outlier for their job, e.g. stuck tasks."""
    return outlier_tasks(read_table(spark, data_dir, "task_tallies"))


TASKS_WITH_POINTS = f"""(
    SELECT job_id, task_id, max(n) FILTER (is_inside) AS n_inside,
           max(n) FILTER (NOT is_inside) AS n_outside, n_inside::DOUBLE + n_outside AS t
    FROM {sql.CURRENT_REPORTS} GROUP BY job_id, task_id HAVING t > 0)"""

TALLY_OUTLIER_TASKS_SQL = f"""
SELECT job_id, task_id, n_inside, n_outside, (n_inside - t * p) / sqrt(t * p * (1 - p)) AS z_score
FROM (SELECT *, median(n_inside / t) OVER (PARTITION BY job_id) AS p FROM {TASKS_WITH_POINTS})
WHERE p > 0 AND p < 1 AND round(abs(z_score), 6) > 4
"""


def tally_estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's estimate, with its standard error as a measure of precision."""
    return estimate_errors(read_table(spark, data_dir, "task_tallies"))


TALLY_ESTIMATE_ERRORS_SQL = f"""
SELECT job_id, count(*) AS n_tasks, 4 * p AS estimate,
       4 * sqrt(sum((n_inside - p * t) ** 2) / nullif(count(*) * (count(*) - 1), 0)) / avg(t)
           AS standard_error
FROM (SELECT *, sum(n_inside) OVER job / sum(t) OVER job AS p
      FROM {TASKS_WITH_POINTS} WINDOW job AS (PARTITION BY job_id))
GROUP BY job_id, p
"""
