from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, raise_error

from tallymill.operators.tallies import sum_by_key
from tallymill.sources.folders import publishing, write_metadata_file
from tallymill.sources.merge_table import MergeTable
from tests.support import assert_rows

COUNTS_SCHEMA = "word string, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    return MergeTable(
        spark, str(tmp_path), COUNTS_SCHEMA, partial(sum_by_key, keys=["word"])
    )


@pytest.fixture
def large_batch(spark):
    return spark.range(5000).selectExpr("md5(string(id)) AS word", "1 AS n")


def count_versions(table_dir):
    return len(list(table_dir.glob("version-*")))


def test_batches_are_applied_exactly_once_across_compactions(table, frame, tmp_path):
    assert_rows(table.read(), [])
    for batch_id in (3, 1, 2, 0):
        assert table.apply(
            batch_id,
            frame([("all", 1), ("all", 1), (f"w{batch_id}", 1)], COUNTS_SCHEMA),
        )
    assert count_versions(tmp_path) > 1

    reopened = replace(table)
    assert reopened.applied_batches() == {"0", "1", "2", "3"}
    assert not any(
        reopened.apply(batch_id, frame([("all", 9)], COUNTS_SCHEMA))
        for batch_id in range(4)
    )
    assert_rows(
        reopened.read(), [("all", 8), *((f"w{batch_id}", 1) for batch_id in range(4))]
    )


def test_small_batches_defer_compaction_of_large_table(
    table, frame, large_batch, tmp_path
):
    table = replace(table, max_pending=2)
    table.apply("large", large_batch)
    for batch_id, expected_versions in enumerate([1, 1, 2]):
        table.apply(batch_id, frame([("small", 1)], COUNTS_SCHEMA))
        assert count_versions(tmp_path) == expected_versions
    assert_rows(table.read().agg(count("*"), F.sum("n")), [(5001, 5003)])


def test_read_snapshot_is_isolated_from_later_batches(table, frame):
    table.apply(0, frame([("a", 1)], COUNTS_SCHEMA))
    snapshot = table.read()
    for batch_id in (1, 2):
        table.apply(batch_id, frame([("a", 1)], COUNTS_SCHEMA))
    assert_rows(snapshot, [("a", 1)])


def test_retention_removes_only_old_versions_written_by_same_instance(
    table, frame, tmp_path
):
    table.apply("earlier-run", frame([("a", 1)], COUNTS_SCHEMA))
    table_with_retention = replace(table, max_pending=0, keep_versions=2)
    for batch_id in range(4):
        table_with_retention.apply(batch_id, frame([("a", 1)], COUNTS_SCHEMA))
    assert sorted(int(path.name[-6:]) for path in tmp_path.glob("version-*")) == [
        1,
        4,
        5,
    ]
    assert_rows(table_with_retention.read(), [("a", 5)])


def test_failed_and_uncommitted_writes_are_not_visible(table, frame, tmp_path):
    batch = frame([("a", 1)], COUNTS_SCHEMA)
    table.apply(0, batch)
    with pytest.raises(Exception, match="executor lost"):
        table.apply(
            1, batch.withColumn("n", raise_error("executor lost").cast("bigint"))
        )
    # Simulate staging directories orphaned by a killed process.
    batch.write.parquet(str(tmp_path / "version-000001" / ".staging-killed" / "draft"))
    batch.write.parquet(str(tmp_path / ".staging-killed" / "draft" / "base"))
    assert_rows(table.read(), [("a", 1)])

    assert table.apply(1, batch)
    assert_rows(table.read(), [("a", 2)])


def test_rejects_path_traversal_in_batch_id(table, frame):
    with pytest.raises(ValueError, match="batch id"):
        table.apply("../elsewhere", frame([], COUNTS_SCHEMA))


def test_publish_fails_if_concurrent_writer_finishes_first(spark, tmp_path):
    with pytest.raises(FileExistsError), publishing(
        spark, str(tmp_path / "out")
    ) as staging_path:
        write_metadata_file(spark, f"{staging_path}/note", "slower")
        write_metadata_file(spark, str(tmp_path / "out" / "note"), "faster")
    assert [path.read_text() for path in tmp_path.rglob("note")] == ["faster"]
