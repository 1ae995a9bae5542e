import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tallymill.sources.ordered import (
    kv_text_scan,
    kv_text_sink,
    add_row_numbers,
    read_counts,
    write_ordered,
)
from tests.support import assert_rows, final_plan, settings

# The last two values would sort in the opposite order in UTF-16.
UTF8_ORDER = ["10", "9", "Z", "a", "a\x01", "é", "\ufeffa", "～", "😀"]
COUNTS_SCHEMA = "word string, n bigint"

pytestmark = pytest.mark.usefixtures("many_partitions")


def read_part_files(directory):
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(directory.glob("part-*"))
    )


def test_text_files_are_sorted_by_utf8_bytes_and_round_trip(spark, frame, tmp_path):
    output = tmp_path / "an output"
    kv_text_sink(
        frame([(word, 2**40) for word in reversed(UTF8_ORDER)], COUNTS_SCHEMA),
        str(output),
    )
    assert read_part_files(output) == "".join(
        f"{word}\t{2**40}\n" for word in UTF8_ORDER
    )
    expected = [
        (word, 2**40, line_no) for line_no, word in enumerate(UTF8_ORDER, start=1)
    ]
    assert_rows(read_counts(spark, str(output)), expected)


def test_line_numbers_are_consecutive_across_input_splits(spark, frame, tmp_path):
    counts = [(f"\ufeff{i:04d}", i) for i in range(1, 501)]
    kv_text_sink(frame(counts, COUNTS_SCHEMA), str(tmp_path / "output"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert_rows(
            read_counts(spark, str(tmp_path / "output")), [(w, n, n) for w, n in counts]
        )


def test_row_numbers_are_stable_when_input_splits_change_between_passes(
    spark, tmp_path
):
    """Split size depends on the core count, which changes as executors are added or removed."""
    counts = spark.range(1, 2001).selectExpr("lpad(id, 4, '0') AS word", "id AS n")
    kv_text_sink(counts, str(tmp_path / "text"))
    write_ordered(counts, str(tmp_path / "table"), ["word"])
    text_df = read_counts(spark, str(tmp_path / "text"))
    parquet_df = add_row_numbers(spark.read.parquet(str(tmp_path / "table")))

    expected = [(n, n) for n in range(1, 2001)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert_rows(text_df.select("n", "line_no"), expected)
        assert_rows(parquet_df.select("n", "place"), expected)


def test_large_partition_is_written_by_multiple_tasks_and_stays_sorted(
    spark, frame, tmp_path
):
    rows = [(min(i % 4, 1), f"{i:03d}", 1) for i in reversed(range(400))]
    counts = frame(rows, f"corpus_id bigint, {COUNTS_SCHEMA}")
    kv_text_sink(counts, str(tmp_path / "o"), folder_by=["corpus_id"])
    assert len(list((tmp_path / "o" / "corpus_id=1").glob("part-*"))) >= 5
    for corpus in (0, 1):
        expected = "".join(
            f"{word}\t1\n" for key, word, _ in sorted(rows) if key == corpus
        )
        assert read_part_files(tmp_path / "o" / f"corpus_id={corpus}") == expected
    loaded_df = kv_text_scan(spark, str(tmp_path / "o"))
    assert loaded_df.columns == ["corpus_id", "key", "value", "line_no"]


@pytest.mark.parametrize("row", [(None, 1), ("a", None), ("a\tb", 1), ("a\n", 1)])
def test_text_sink_rejects_nulls_and_embedded_delimiters(frame, tmp_path, row):
    with pytest.raises(Exception, match="must not be null or hold a tab"):
        kv_text_sink(frame([row], COUNTS_SCHEMA), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_hot_key_is_split_across_files(spark, tmp_path):
    keys = spark.range(0, 6000, numPartitions=24).select(
        when(col("id") % 2 == 0, 3000).otherwise(col("id")).alias("key")
    )
    write_ordered(keys, str(tmp_path / "sorted"), ["key"])
    parts = [
        pq.read_table(part)["key"].to_pylist()
        for part in sorted(tmp_path.glob("*/part-*"))
    ]
    expected = sorted(row.key for row in keys.collect())
    assert [key for part in parts for key in part] == expected
    assert max(map(len, parts)) < 1500
    assert_rows(
        add_row_numbers(spark.read.parquet(str(tmp_path / "sorted"))),
        enumerate(expected, 1),
    )


def test_unnumbered_counts_are_read_without_a_shuffle(spark, frame, tmp_path):
    kv_text_sink(frame([("a", 1), ("b", 2)], COUNTS_SCHEMA), str(tmp_path / "out"))
    plan = final_plan(read_counts(spark, str(tmp_path / "out"), numbered=False))
    assert "Exchange" not in plan and "Window" not in plan


def test_unnumbered_counts_preserve_leading_byte_order_mark(spark, frame, tmp_path):
    counts = [(word, 1) for word in UTF8_ORDER[5:]]
    path = str(tmp_path / "some counts")
    kv_text_sink(frame(counts, COUNTS_SCHEMA), path)
    assert_rows(read_counts(spark, path, numbered=False), counts)
