"""Tests for batch job behavior: validation, quarantine, reruns and restarts."""

from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, to_date, when

from tallymill.jobs import estimates, word_counts
from tallymill.jobs.incremental import (
    RangeTallies,
    TaskTallies,
    WordTotals,
    get_applied_weeks,
    weekly_batches,
)
from tallymill.plans import count_jobs, halton_points, task_reports
from tallymill.sources.sequencefile import sequencefile_scan
from tallymill.sources.tables import SCHEMAS, read_table
from tests.awkward import timestamp_at
from tests.support import assert_matches_sql, assert_rows, final_plan, rows


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


def count_rejection_reasons(spark, output_dir):
    return Counter(
        row.reason for row in spark.read.parquet(str(output_dir / "rejected")).collect()
    )


def test_schema_validation_reports_all_missing_and_mistyped_columns(frame, tmp_path):
    with pytest.raises(
        ValueError, match="word must be string but is missing; n must be .* double"
    ):
        word_counts.merge_partial_counts(frame([], "n double"), str(tmp_path))
    with pytest.raises(ValueError, match="is_inside must be boolean but is string"):
        estimates.estimate_from_reports(frame([], "is_inside string"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_counts_are_partitioned_by_corpus_and_unmatched_lines_quarantined(
    spark, table, tmp_path
):
    output = tmp_path / "output"
    word_counts.count_corpora(table("text_lines"), table("corpora"), str(output))
    assert {path.name for path in output.glob("counts/*=*")} == {
        f"corpus_id={corpus}" for corpus in (1, 2, 3, 6)
    }
    assert count_rejection_reasons(spark, output) == {
        "no corpus": 4,
        "unknown corpus": 2,
    }
    with pytest.raises(FileExistsError):
        word_counts.count_corpora(table("text_lines"), table("corpora"), str(output))


def test_merge_partial_counts_returns_same_totals_on_rerun(spark, table, tmp_path):
    first = rows(
        word_counts.merge_partial_counts(table("partial_counts"), str(tmp_path))
    )
    assert ("word", 8, 4) in first and ("zero", 0, 1) in first
    assert_rows(
        word_counts.merge_partial_counts(table("partial_counts"), str(tmp_path)), first
    )
    assert count_rejection_reasons(spark, tmp_path / "version-000002") == dict.fromkeys(
        ["null word", "empty word", "null count", "negative count"], 1
    )


def test_merged_totals_can_be_merged_again(table, tmp_path):
    partials = table("partial_counts")
    shards = [
        word_counts.merge_partial_counts(
            partials.filter(f"n {condition}"), str(tmp_path)
        )
        for condition in ("< 2", ">= 2")
    ]
    totals = word_counts.merge_partial_counts(shards[0].union(shards[1]), str(tmp_path))
    assert {("word", 8), ("big", 3 * (2**31 - 1))} <= set(
        rows(totals.select("word", "n"))
    )


def test_merge_exports_writes_sorted_text_and_quarantines_malformed_lines(
    spark, table, tmp_path
):
    output = tmp_path / "output"
    word_counts.merge_count_exports(table("count_exports"), str(output))
    text = b"".join(
        part.read_bytes() for part in sorted(output.glob("counts/part-*"))
    ).decode()
    assert text == "Z\t1\na\t11\nb\t1\n～\t3\n😀\t999999999999999999\n"
    assert count_rejection_reasons(spark, output) == {
        "null line": 1,
        "not two fields": 3,
        "malformed word": 2,
        "malformed count": 6,
    }


def test_merge_exports_publishes_nothing_on_overflow(frame, tmp_path):
    lines = [(1, line_no, "a\t" + "9" * 18) for line_no in range(10)]
    exports = frame(lines, "export_id bigint, line_no bigint, raw_line string")
    with pytest.raises(Exception, match="does not fit a bigint"):
        word_counts.merge_count_exports(exports, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_word_index_lookup_uses_predicate_pushdown(table, tmp_path):
    index = word_counts.build_word_index(table("text_lines"), str(tmp_path / "index"))
    lookup = index.filter(col("word") == "sit")
    assert_rows(lookup, [("sit", 1, 3, 0, 2), ("sit", 3, 3, 0, 2)])
    assert "EqualTo(word,sit)" in final_plan(lookup)


def test_word_index_is_sorted_and_splits_hot_key_across_files(
    spark, tmp_path, many_partitions
):
    lines = spark.range(3000).selectExpr(
        "id AS line_id",
        "id AS file_id",
        "0L AS byte_offset",
        "'the w' || id % 100 AS line_text",
    )
    word_counts.build_word_index(lines, str(tmp_path / "index"))
    parts = [
        pq.read_table(part).to_pylist()
        for part in sorted(tmp_path.glob("index/part-*"))
    ]
    stored = [
        (row["word"], row["file_id"], row["n_files"]) for part in parts for row in part
    ]
    common = [("the", file_id, 3000) for file_id in range(3000)]
    assert stored == common + sorted(
        (f"w{file_id % 100}", file_id, 30) for file_id in range(3000)
    )
    assert max(map(len, parts)) < 1500


def test_estimate_excludes_ranges_from_previous_run(spark, table, frame, tmp_path):
    estimates.estimate_from_ranges(table("index_ranges"), str(tmp_path))
    assert count_rejection_reasons(spark, tmp_path / "version-000001") == {
        "null offset": 1,
        "null size": 1,
        "negative offset": 1,
        "size is not positive": 2,
        "last index exceeds a bigint": 1,
    }
    ranges = [(0, 300), (300, 700)]
    report = estimates.estimate_from_ranges(
        frame(ranges, estimates.RANGE_SCHEMA), str(tmp_path)
    )
    assert_rows(report, [(2, 0, 787, 213, 3.148)])
    staging_path = str(tmp_path / "version-000002" / "ranges")
    assert_rows(sequencefile_scan(spark, staging_path, estimates.RANGE_SCHEMA), ranges)


def test_invalid_reports_are_quarantined(spark, table, tmp_path):
    estimates.estimate_from_reports(table("task_tallies"), str(tmp_path))
    expected = {"null side": 1, "null count": 1, "negative count": 1}
    assert count_rejection_reasons(spark, tmp_path / "version-000001") == expected


@pytest.mark.parametrize("n_weeks", [4, 9], ids=["filtered", "copied into folders"])
def test_weekly_batches_span_monday_to_sunday(frame, n_weeks):
    mondays = [timestamp_at(2 + 7 * week) for week in range(n_weeks)]
    weeks = [
        [(monday,), (monday + timedelta(days=7, microseconds=-1),)]
        for monday in mondays
    ]
    df = frame([row for week in weeks for row in week], "time timestamp_ntz")

    last_sunday = mondays[-1].date() + timedelta(days=6)
    batches = weekly_batches(df, "time", until=last_sunday, done={"2026-03-09"})
    assert [monday for monday, _ in batches] == [
        monday.date() for monday in mondays[1:-1]
    ]
    assert [sorted(rows(batch)) for _, batch in batches] == weeks[1:-1]


def test_word_totals_resume_without_recounting_earlier_weeks(
    spark, table, awkward_dir, tmp_path
):
    lines = table("text_lines")
    WordTotals(spark, str(tmp_path)).load(lines, until=date(2026, 3, 12))
    restarted = WordTotals(spark, str(tmp_path))
    assert set(get_applied_weeks(restarted.table)) == {"2026-03-02"}

    is_old = to_date("shipped_at") < date(2026, 3, 9)
    altered = lines.withColumn(
        "line_text", when(is_old, "again").otherwise(col("line_text"))
    )
    for _ in range(2):
        totals = restarted.load(altered, until=None)
        assert_matches_sql(totals, count_jobs.WORD_TOTALS_UPSERT_SQL, awkward_dir)


@pytest.mark.parametrize(
    "job, name, row",
    [
        (
            WordTotals,
            "text_lines",
            lambda key, time: (key, 1, None, 0, "word", None, time),
        ),
        (TaskTallies, "task_tallies", lambda key, time: (1, 1, key, True, 5, time)),
    ],
    ids=["words", "tasks"],
)
def test_load_rejects_late_rows_for_merged_week_and_accepts_max_date(
    spark, frame, tmp_path, job, name, row
):
    def load(*keys_and_times):
        df = frame(
            [row(*key_and_time) for key_and_time in keys_and_times], SCHEMAS[name]
        )
        return rows(job(spark, str(tmp_path)).load(df, until=None))

    monday = (0, timestamp_at(2))
    wednesday = (1, timestamp_at(4))
    first = load(monday)
    for changed_batch in [(monday, wednesday), (wednesday,)]:
        with pytest.raises(
            ValueError, match="already merged with other rows: 2026-03-09"
        ):
            load(*changed_batch)
    assert load(monday, monday) == first != load(monday, (2, datetime(9999, 12, 31)))


def test_range_tallies_include_max_date(spark, frame, tmp_path):
    tallies = RangeTallies(spark, str(tmp_path))
    tallies.resume(
        frame([(1, 1, 0, 8, datetime(9999, 12, 31))], SCHEMAS["index_ranges"])
    )
    assert_rows(tallies.table.read(), [(1, 7, 1)])


def test_task_tallies_ignore_batch_order_and_replays(
    spark, table, awkward_dir, tmp_path
):
    batches = weekly_batches(table("task_tallies"), "reported_at", until=None)
    applied = [
        TaskTallies(spark, str(tmp_path)).add_batch(*batch)
        for batch in batches[::-1] * 2
    ]
    assert applied == [True] * 4 + [False] * 4

    tallies = TaskTallies(spark, str(tmp_path))
    assert_matches_sql(
        tallies.table.read(), task_reports.TASK_TALLY_UPSERT_SQL, awkward_dir
    )
    assert tallies.quarantine.read().count() == 3


def test_range_tallies_resume_only_unprocessed_ranges(
    spark, table, awkward_dir, tmp_path
):
    ranges = table("index_ranges")
    tallies = RangeTallies(spark, str(tmp_path))
    assert tallies.resume(ranges.filter(col("range_id") != 2), max_batches=2) == 2
    assert_rows(tallies.table.read().select("range_id"), zip([1, 4, 5, 6, 8]))
    assert tallies.resume(ranges) == 3
    assert tallies.resume(ranges) == 0
    assert_matches_sql(
        tallies.table.read(), halton_points.RANGE_TALLY_RESUME_SQL, awkward_dir
    )
