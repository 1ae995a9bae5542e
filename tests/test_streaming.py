"""Test restarts, redelivery and late data. Each job's full-table results are tested elsewhere."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.operators import joins
from tallymill.sources.merge_table import MergeTable
from tallymill.sources.tables import SCHEMAS
from tallymill.streaming.estimates import JobEstimates, RunEstimates, SlidingInsideShare
from tallymill.streaming.replay import split_into_time_batches
from tallymill.streaming.words import (
    CorpusWordTotals,
    FirstSightings,
    FolderWordTotals,
    HourlyTopWords,
)
from tests.awkward import timestamp_at
from tests.support import assert_rows, final_plan, shuffled_rows


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "input"), str(tmp_path / "output")


@pytest.fixture
def deliver(frame, monkeypatch):
    """Return a helper that writes input rows and runs the job.

    If ``crash_after`` is given, the job fails after writing that table and is then restarted.
    """

    def run_batch(job, rows, crash_after=None):
        job.land(frame(rows, SCHEMAS[job.input_table]))
        if crash_after is not None:
            original_apply = MergeTable.apply

            def apply_and_crash(table, batch_id, changes):
                original_apply(table, batch_id, changes)
                if table.path == crash_after.path:
                    raise RuntimeError("power cut")

            with monkeypatch.context() as patch:
                patch.setattr(MergeTable, "apply", apply_and_crash)
                with pytest.raises(StreamingQueryException, match="power cut"):
                    job.catch_up()
        job.catch_up()

    return run_batch


def make_line(line_id, text, written_at=timestamp_at(0), shipped_at=timestamp_at(0)):
    return (line_id, 10 * line_id, None, 0, text, written_at, shipped_at)


def test_running_job_counts_each_file_once_regardless_of_mtime(
    spark, folders, tmp_path
):
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "new.txt").write_text("a b a")
    job = FolderWordTotals(spark, *folders, stop_words="b")
    query = job.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "old.txt").write_text("a b a")
        os.utime(tmp_path / "old.txt", (1, 1))
        (tmp_path / "old.txt").rename(tmp_path / "input" / "old.txt")
        query.processAllAvailable()
    finally:
        query.stop()
    job.catch_up()
    assert_rows(job.result.read(), [("a", 4)])


def test_lines_are_counted_exactly_once_after_batch_retry(spark, folders, deliver):
    job = CorpusWordTotals(spark, *folders)
    deliver(job, [make_line(1, "a b"), make_line(1, "a b")], crash_after=job.result)
    deliver(
        job,
        [make_line(1, "a b"), make_line(2, "a", timestamp_at(900), timestamp_at(900))],
    )
    assert_rows(job.result.read(), [(None, "a", 2), (None, "b", 1)])


@pytest.mark.parametrize("limit", [0, 2**20], ids=["shuffled", "broadcast"])
def test_stop_words_size_is_checked_once(
    spark, folders, frame, deliver, monkeypatch, limit
):
    checked_dfs, is_small = [], joins.is_small
    monkeypatch.setattr(
        joins, "is_small", lambda df: checked_dfs.append(df) or is_small(df)
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    job = CorpusWordTotals(
        spark, *folders, frame([("b",), ("b",), ("",), (None,)], "word string")
    )
    deliver(job, [make_line(1, "a b"), make_line(1, "a b"), make_line(2, None)])
    deliver(job, [make_line(1, "a b"), make_line(3, "b B a"), make_line(4, "")])
    assert_rows(job.result.read(), [(None, "a", 2), (None, "B", 1)])
    assert len(checked_dfs) == 1


def test_lines_are_partially_deduplicated_before_shuffle(spark, folders, frame):
    job = CorpusWordTotals(spark, *folders)
    job.land(
        frame(
            [make_line(1, "stuck")] * 50_000 + [make_line(2, "fine")],
            SCHEMAS["text_lines"],
        )
    )
    query = job.start()
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 100
    assert "rocksdbGetCount" in state_operator.customMetrics
    assert_rows(job.result.read(), [(None, "stuck", 1), (None, "fine", 1)])


def test_late_lines_update_hourly_window_or_are_quarantined(spark, folders, deliver):
    job = HourlyTopWords(spark, *folders)
    deliver(
        job,
        [
            make_line(1, "a a b"),
            make_line(2, "fast clock", written_at=timestamp_at(30)),
        ],
    )
    late_lines = [
        make_line(3, "b b", shipped_at=timestamp_at(1)),
        make_line(4, "c c c c", shipped_at=timestamp_at(1, 0.01)),
        make_line(5, "c c c c", written_at=None),
    ]
    deliver(job, late_lines, crash_after=job.counts)
    expected = [(date(2026, 3, 7), 0, "b", 3, 5), (date(2026, 4, 6), 0, "clock", 1, 2)]
    assert_rows(job.result.read(), expected)
    assert_rows(
        job.set_aside.read().select("line_id", "reason"),
        [(4, "too late"), (5, "undated")],
    )


def test_out_of_order_lines_update_first_occurrence(spark, folders, deliver):
    job = FirstSightings(spark, *folders)
    deliver(job, [make_line(2, "a b c", shipped_at=timestamp_at(5))])
    deliver(
        job,
        [
            make_line(3, "a", shipped_at=timestamp_at(4)),
            make_line(1, "b", shipped_at=timestamp_at(5)),
        ],
    )
    assert_rows(
        job.result.read(),
        [
            ("a", timestamp_at(4), 3, 30),
            ("b", timestamp_at(5), 1, 10),
            ("c", timestamp_at(5), 2, 20),
        ],
    )


def test_job_with_results_but_no_checkpoint_fails_to_start(spark, folders, frame):
    job = FolderWordTotals(spark, *folders)
    job.result.apply(0, frame([("a", 1)], "word string, n bigint"))
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        job.catch_up()


def test_deduplicates_valid_ranges_and_quarantines_all_invalid_ranges(
    spark, folders, deliver
):
    job = RunEstimates(spark, *folders)
    deliver(
        job,
        [(1, None, 0, 100, timestamp_at(0)), (2, None, -1, 8, timestamp_at(0))],
        crash_after=job.quarantine,
    )
    assert_rows(job.result.read(), [(None, 1, 80, 20, 3.2)])
    deliver(
        job,
        [
            (3, None, 0, 100, timestamp_at(90)),
            (4, None, 100, 900, timestamp_at(90)),
            (5, None, -1, 8, timestamp_at(90)),
        ],
    )
    assert_rows(job.result.read(), [(None, 2, 787, 213, 3.148)])
    assert_rows(job.quarantine.read().select("range_id"), [(2,), (5,)])


def test_newer_attempt_replaces_older_only_after_both_counts_arrive(
    spark, folders, deliver
):
    job = JobEstimates(spark, *folders)
    reports = [
        (1, 7, 0, True, 30, timestamp_at(0)),
        (1, 7, 0, False, 10, timestamp_at(0)),
        (1, 7, 1, True, 1, timestamp_at(0)),
    ]
    deliver(job, reports, crash_after=job.result)
    assert_rows(job.result.read(), [(7, 1, 30, 10, 3.0)])
    deliver(
        job,
        [(1, 7, 1, False, 3, timestamp_at(90)), (1, 7, 0, True, 99, timestamp_at(90))],
        crash_after=job.tasks,
    )
    assert_rows(job.result.read(), [(7, 1, 1, 3, 1.0)])


def test_single_task_batch_does_not_shuffle_stored_tasks(
    spark, folders, frame, monkeypatch
):
    job = JobEstimates(spark, *folders)
    history_df = spark.range(20_000).selectExpr(
        "7L AS job_id",
        "id AS task_id",
        "0 AS attempt",
        "3L AS n_inside",
        "1L AS n_outside",
    )
    job.store(history_df, 0)
    job.store(frame([(7, 5, 1, 0, 0)], job.tasks.schema), 1)

    changes, apply = [], MergeTable.apply
    monkeypatch.setattr(
        MergeTable, "apply", lambda *args: changes.append(args[2]) or apply(*args)
    )
    job.store(frame([(7, 5, 2, 6, 2)], job.tasks.schema), 2)
    assert_rows(job.result.read(), [(7, 20_000, 60_003, 20_001, 3.0)])
    assert 0 < sum(map(shuffled_rows, changes)) < 20
    assert "GreaterThanOrEqual(job_id,7)" in final_plan(changes[0])


def test_late_point_updates_stored_windows(spark, folders, deliver):
    job = SlidingInsideShare(spark, *folders)
    original_conf = spark.conf.getAll
    inside_point = (1, 1, 0.5, 0.5, timestamp_at(0, 4), timestamp_at(0, 4))
    deliver(job, [inside_point])
    deliver(job, [inside_point, (2, 1, 0.0, 0.0, timestamp_at(0, 1), timestamp_at(90))])
    assert_rows(
        job.result.read().filter("n_inside > 0"),
        [
            (timestamp_at(0), 1, 1, 0.5),
            (timestamp_at(0, 2), 1, 0, 1.0),
            (timestamp_at(0, 4), 1, 0, 1.0),
        ],
    )
    assert spark.conf.getAll == original_conf


def test_time_batches_contain_each_row_once_in_order(frame):
    timestamps = [timestamp_at(days) for days in (-30_000, 0, 1, 1, 10_000, 30_000)]
    batches = split_into_time_batches(
        frame(list(zip(timestamps)), "time timestamp_ntz"), "time", 3
    )
    assert [[row.time for row in batch_df.collect()] for batch_df in batches] == [
        timestamps[:1],
        timestamps[1:5],
        timestamps[5:],
    ]
