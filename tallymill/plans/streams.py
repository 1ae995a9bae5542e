"""Queries that replay a table through a streaming job and return the job's stored result.

The rows arrive in several batches, and the job restarts from its checkpoint for each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour, to_date

from tallymill.plans import sql
from tallymill.session import scratch_path
from tallymill.sources.tables import read_table
from tallymill.streaming.estimates import JobEstimates, RunEstimates, SlidingInsideShare
from tallymill.streaming.replay import replay
from tallymill.streaming.words import (
    CorpusWordTotals,
    FirstSightings,
    FolderWordTotals,
    HourlyTopWords,
)


def stream_folder_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word counts over raw text files arriving in a watched directory."""
    job = FolderWordTotals(spark, *_make_stream_paths(spark))
    return replay(job, read_table(spark, data_dir, "text_files"), "modified_at")


def stream_word_count_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of lines and count words per corpus, excluding stop words."""
    job = CorpusWordTotals(
        spark, *_make_stream_paths(spark), read_table(spark, data_dir, "stop_words")
    )
    return replay(job, read_table(spark, data_dir, "text_lines"), "shipped_at")


STREAM_WORD_COUNT_ONCE_SQL = f"""
SELECT corpus_id, word, count(*) AS n
FROM {sql.TOKENS_OF_DISTINCT_LINES} WHERE NOT {sql.IS_STOP_WORD} GROUP BY ALL
"""


def stream_hourly_top_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent word per event-time hour, accepting lines up to 24 hours late."""
    job = HourlyTopWords(
        spark, *_make_stream_paths(spark), read_table(spark, data_dir, "stop_words")
    )
    return replay(job, read_table(spark, data_dir, "text_lines"), "shipped_at")


STREAM_HOURLY_TOP_WORD_SQL = f"""
SELECT written_on, written_hour, first(word ORDER BY uses DESC, word) AS word, max(uses) AS n,
       sum(uses)::BIGINT AS n_words
FROM (SELECT written_at::DATE AS written_on, hour(written_at)::INT AS written_hour, word,
             count(*) AS uses
      FROM {sql.TOKENS}
      WHERE written_at >= shipped_at - INTERVAL 24 HOUR AND NOT {sql.IS_STOP_WORD} GROUP BY ALL)
GROUP BY written_on, written_hour
"""


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line, file and ship date of each word's first occurrence."""
    job = FirstSightings(spark, *_make_stream_paths(spark))
    first_occurrences_df = replay(
        job, read_table(spark, data_dir, "text_lines"), "shipped_at"
    )
    shipped_on = to_date("shipped_at").alias("shipped_on")
    return first_occurrences_df.select("word", "line_id", "file_id", shipped_on)


STREAM_NEW_WORDS_SQL = f"""
SELECT word, line_id, file_id, shipped_at::DATE AS shipped_on FROM {sql.TOKENS}
QUALIFY row_number() OVER (PARTITION BY word ORDER BY shipped_at, line_id) = 1
"""


def stream_range_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's estimate as ranges are submitted, deduplicating resubmissions."""
    job = RunEstimates(spark, *_make_stream_paths(spark))
    return replay(job, read_table(spark, data_dir, "index_ranges"), "submitted_at")


DISTINCT_RANGES = (
    f"(SELECT DISTINCT run_id, start_offset, range_size FROM {sql.VALID_RANGES})"
)

STREAM_RANGE_ESTIMATE_SQL = f"""
SELECT run_id, count(DISTINCT (start_offset, range_size)) AS n_ranges, {sql.TALLY},
       {sql.ESTIMATE} AS estimate
FROM {sql.range_points_sql(DISTINCT_RANGES)} GROUP BY run_id
"""


def stream_tally_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each job's estimate from attempts that reported both inside and outside counts."""
    job = JobEstimates(spark, *_make_stream_paths(spark))
    estimates_df = replay(
        job, read_table(spark, data_dir, "task_tallies"), "reported_at"
    )
    return estimates_df


STREAM_TALLY_ESTIMATE_SQL = f"""
WITH tasks AS (
    SELECT job_id, max(n) FILTER (is_inside) AS inside, max(n) FILTER (NOT is_inside) AS outside
    FROM task_tallies WHERE {sql.IS_VALID_REPORT}
    GROUP BY job_id, task_id, attempt HAVING count(DISTINCT is_inside) = 2
    QUALIFY attempt = max(attempt) OVER (PARTITION BY job_id, task_id))
SELECT job_id, count(*) AS n_tasks, sum(inside)::BIGINT AS n_inside,
       sum(outside)::BIGINT AS n_outside, {sql.ESTIMATE} AS estimate
FROM tasks GROUP BY job_id
"""


def stream_sliding_inside_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of points in the circle over six-hour windows with a two-hour slide."""
    job = SlidingInsideShare(spark, *_make_stream_paths(spark))
    return replay(
        job, read_table(spark, data_dir, "sample_points"), "received_at"
    ).select(
        to_date("window_start").alias("start_date"),
        hour("window_start").alias("start_hour"),
        "n_inside",
        "n_outside",
        "share",
    )


STREAM_SLIDING_INSIDE_SHARE_SQL = f"""
WITH windowed AS (
    SELECT x, y, time_bucket(INTERVAL 2 HOUR, observed_at) - to_hours(unnest([0, 2, 4])) AS opens
    FROM (SELECT DISTINCT * FROM sample_points)
    WHERE observed_at IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL)
SELECT opens::DATE AS start_date, hour(opens)::INT AS start_hour, {sql.TALLY}, {sql.SHARE} AS share
FROM windowed GROUP BY opens
"""


def _make_stream_paths(spark: SparkSession) -> tuple[str, str]:
    work_dir = scratch_path(spark, "stream")
    return f"{work_dir}/input", f"{work_dir}/output"
