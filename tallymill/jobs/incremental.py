"""Incremental jobs that update a table batch by batch and are safe to interrupt at any point."""

from collections.abc import Container, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, to_date, trunc, xxhash64
from pyspark.sql.types import StructType

from tallymill.functions.arithmetic import checked_sum
from tallymill.functions.validity import report_rejection_reason
from tallymill.jobs.estimates import REPORT_SCHEMA
from tallymill.operators.ranges import tally_ranges, filter_valid_ranges
from tallymill.operators.reports import current_reports
from tallymill.operators.screening import filter_rejected_rows
from tallymill.operators.words import (
    deduplicate_and_repartition_lines,
    text_task_count,
    tokenize,
)
from tallymill.session import materialize, scratch_path
from tallymill.sources.merge_table import MergeTable
from tallymill.sources.tables import SCHEMAS

# Rewriting a table partitioned by week costs about as much as this many full scans.
MAX_SCANS = 4


def weekly_batches(
    df: DataFrame, timestamp_col: str, until: date | None, done: Container[str] = ()
) -> list[tuple[date, DataFrame]]:
    """Split rows into ``(week_start, batch)`` pairs by a non-null timestamp, oldest first.

    Weeks start on Monday. A week is skipped if its start date is in ``done`` or it has not ended
    by the start of ``until``; pass ``None`` if the input is complete. A large backlog is first
    rewritten partitioned by week, so each batch scans only one partition.
    """
    weekly_df = df.withColumn("_week", _week_start(timestamp_col))
    pending_weeks = [
        week
        for (week,) in sorted(weekly_df.select("_week").distinct().collect())
        if str(week) not in done
        and (until is None or until - week >= timedelta(weeks=1))
    ]
    if len(pending_weeks) > MAX_SCANS:
        path = scratch_path(df.sparkSession, "weeks")
        weekly_df.filter(col("_week").isin(pending_weeks)).write.partitionBy(
            "_week"
        ).parquet(path)
        weekly_df = df.sparkSession.read.schema(weekly_df.schema).parquet(path)
    return [
        (week, weekly_df.filter(col("_week") == week).drop("_week"))
        for week in pending_weeks
    ]


def build_weekly_batch_ids(
    table: MergeTable, df: DataFrame, week_start: Column, key: Sequence[str]
) -> dict[date, str]:
    """Build each week's batch ID from its start date and the count and checksum of distinct keys.

    A week can be merged only once. Raises ``ValueError`` if one was already merged with different
    keys, to prevent silent data loss.
    """
    distinct_keys = df.select(week_start.alias("_week"), *key).distinct()
    week_stats = distinct_keys.groupBy("_week").agg(
        count("*"), F.hex(bit_xor(xxhash64(*key)))
    )
    batch_ids = {
        week: f"{week}_{n_keys}_{checksum}"
        for week, n_keys, checksum in week_stats.collect()
    }
    applied = get_applied_weeks(table)
    conflicts = sorted(
        str(week)
        for week, new_id in batch_ids.items()
        if applied.get(str(week), new_id) != new_id
    )
    if conflicts:
        raise ValueError(
            f"these weeks were already merged with other rows: {', '.join(conflicts)}"
        )
    return batch_ids


def get_applied_weeks(table: MergeTable) -> dict[str, str]:
    """Map the start date of each merged week to its batch ID."""
    return {
        batch_id.partition("_")[0]: batch_id for batch_id in table.applied_batches()
    }


class WordTotals:
    """Persistent table of ``word, n, first_week, last_week``, loaded in weekly batches of lines."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "word string, n bigint, first_week date, last_week date"
        self.table = MergeTable(spark, path, schema, self._merge)

    def add_week(self, week_start: date, lines: DataFrame) -> bool:
        """Idempotently merge a complete week and return whether it was newly applied.

        Duplicate lines share the same ``shipped_at``, so they never span weeks. Fails if the week
        was already merged with different lines.
        """
        batch_ids = build_weekly_batch_ids(
            self.table, lines, lit(week_start), ["line_id"]
        )
        return week_start in batch_ids and self.table.apply(
            batch_ids[week_start], self._tokens(week_start, lines)
        )

    def load(self, lines: DataFrame, until: date | None) -> DataFrame:
        """Merge unprocessed weeks, based on ``shipped_at``, and return the updated table.

        Pass today as ``until`` if lines are still arriving, or ``None`` if the input is complete.
        Fails without modifying the table if a week was already merged with different lines.
        """
        batch_ids = build_weekly_batch_ids(
            self.table, lines, _week_start("shipped_at"), ["line_id"]
        )
        for week_start, batch in weekly_batches(
            lines, "shipped_at", until, get_applied_weeks(self.table)
        ):
            self.table.apply(batch_ids[week_start], self._tokens(week_start, batch))
        return self.table.read()

    @staticmethod
    def _tokens(week_start: date, lines: DataFrame) -> DataFrame:
        week = lit(week_start)
        return tokenize(
            deduplicate_and_repartition_lines(lines, tasks=text_task_count(lines))
        ).select(
            "word", lit(1).alias("n"), week.alias("first_week"), week.alias("last_week")
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("word").agg(
            checked_sum("n").alias("n"),
            F.min("first_week").alias("first_week"),
            F.max("last_week").alias("last_week"),
        )


class TaskTallies:
    """Persistent table of the current report per task and ``is_inside``, with a quarantine table."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(
            spark, f"{path}/current", REPORT_SCHEMA, current_reports
        )
        self.quarantine = MergeTable(
            spark, f"{path}/rejected", f"{SCHEMAS['task_tallies']}, reason string"
        )

    def add_batch(self, batch_id: object, reports: DataFrame) -> bool:
        """Upsert valid reports, quarantine invalid ones and return whether the batch was new."""
        self.quarantine.apply(
            batch_id, filter_rejected_rows(reports, report_rejection_reason())
        )
        return self.table.apply(batch_id, reports)

    def load(self, reports: DataFrame, until: date | None) -> DataFrame:
        """Merge unprocessed weeks, based on ``reported_at``, and return the updated table.

        Pass today as ``until`` if reports are still arriving, or ``None`` if the input is complete.
        Fails without modifying the table if a week was already merged with different reports.
        """
        timestamp_col = "reported_at"
        batch_ids = build_weekly_batch_ids(
            self.table,
            reports,
            _week_start(timestamp_col),
            StructType.fromDDL(REPORT_SCHEMA).names,
        )
        for week_start, batch in weekly_batches(
            reports, timestamp_col, until, get_applied_weeks(self.table)
        ):
            self.add_batch(batch_ids[week_start], batch)
        return self.table.read()


class RangeTallies:
    """Persistent table of ``range_id, n_inside, n_outside``, populated by resumable runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(
            spark, path, "range_id bigint, n_inside bigint, n_outside bigint"
        )

    def resume(self, ranges: DataFrame, max_batches: int | None = None) -> int:
        """Tally valid ranges not yet in the table and return the number of batches processed.

        Ranges are batched by week of ``submitted_at``, and each batch is committed on completion.
        ``max_batches`` limits the run, for example to fit a maintenance window.
        """
        pending_ranges = materialize(
            filter_valid_ranges(ranges).join(self.table.read(), "range_id", "left_anti")
        )
        batches = weekly_batches(pending_ranges, "submitted_at", until=None)[
            :max_batches
        ]
        for batch_id, (_, batch) in enumerate(
            batches, start=len(self.table.applied_batches())
        ):
            self.table.apply(batch_id, tally_ranges(batch, ["range_id"]))
        return len(batches)


def _week_start(timestamp_col: str) -> Column:
    return trunc(to_date(timestamp_col), "week")
