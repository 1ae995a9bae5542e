"""Test that single-task counts for small files match distributed counts for large files."""

import math

import pytest
from pyspark.sql.functions import spark_partition_id

from tallymill.operators import files, joins
from tallymill.operators.words import word_count
from tallymill.plans import catalog
from tests.support import assert_rows, final_plan, shuffled_rows

LINES_SCHEMA = "line_id bigint, file_id bigint, byte_offset bigint, line_text string"

# Synthetic rows covering null keys and text, duplicate rows, reused IDs, and files without words.
EDGE_CASE_LINES = [
    (1, 1, 0, "a b a"),
    (1, 1, 0, "a b a"),
    (2, 1, 6, "c\tb"),
    (2, 1, 6, "d"),
    (2, 2, None, "a e"),
    (3, 2, 4, "e"),
    (4, None, 7, "a f f g h i"),
    (None, None, 2, "f"),
    (5, 3, 0, None),
    (6, 4, 0, " \t"),
    (7, 4, 3, ""),
]


@pytest.fixture(params=["all small", "all large", "mixed", "mixed without broadcast"])
def any_file_sizes(request, monkeypatch):
    limit = {"all small": 1000, "all large": 0}.get(request.param, 10)
    monkeypatch.setattr(files, "SMALL_FILE_BYTES", limit, raising=False)
    if request.param == "mixed without broadcast":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture
def small_files(spark):
    """Return lines for 500 two-line files, each with 40 shared words and one unique word."""
    shared_words_expr = (
        "array_join(transform(sequence(1, 20), i -> 'w' || (2 * i + id DIV 500)), ' ')"
    )
    text_expr = f"{shared_words_expr} || ' own' || id % 500 AS line_text"
    columns = "id AS line_id", "id % 500 AS file_id", "id AS byte_offset", text_expr
    return spark.range(0, 1000, numPartitions=4).selectExpr(*columns)


def test_word_index_handles_edge_cases_for_any_file_size(frame, any_file_sizes):
    expected = [
        ("a", 1, 2, 0, 2),
        ("a", 2, 1, None, 2),
        ("a", None, 1, 7, 2),
        ("b", 1, 2, 0, 1),
        ("e", 2, 2, 4, 1),
        ("f", None, 3, 2, 1),
        *((word, 1, 1, 6, 1) for word in "cd"),
        *((word, None, 1, 7, 1) for word in "ghi"),
    ]
    assert_rows(files.word_file_index(frame(EDGE_CASE_LINES, LINES_SCHEMA)), expected)


def test_small_file_index_rows_are_shuffled_once(small_files):
    assert shuffled_rows(files.word_file_index(small_files)) < 1.2 * 500 * 41


@pytest.mark.parametrize("text", ["'a b'", "string(NULL)"])
def test_repartitions_only_small_files_and_scales_partition_count(
    spark, monkeypatch, text
):
    monkeypatch.setattr(files, "SMALL_FILE_BYTES", 50)
    monkeypatch.setattr(files, "SMALL_FILE_BYTES_PER_TASK", 100)
    columns = "if(id % 5 = 0, -1, id % 200) AS file_id", f"{text} AS line_text"
    lines_df = spark.range(0, 2000, numPartitions=4).selectExpr(*columns)
    small_df, large_df = files.split_by_file_size(
        lines_df, files.file_sizes(lines_df), 2
    )

    def count_partitions_per_file(df):
        file_partitions_df = df.select("file_id", spark_partition_id()).distinct()
        return {
            row["count"]
            for row in file_partitions_df.groupBy("file_id").count().collect()
        }

    assert (small_df.count(), count_partitions_per_file(small_df)) == (1600, {1})
    assert (large_df.count(), count_partitions_per_file(large_df)) == (400, {4})
    assert small_df.rdd.getNumPartitions() >= 16


@pytest.mark.parametrize(
    "room", [1, 200, 2**20], ids=["none common", "one common", "all common"]
)
def test_keywords_handle_edge_cases_for_any_size_threshold(
    frame, any_file_sizes, monkeypatch, room
):
    monkeypatch.setattr(files, "COMMON_WORDS_BYTES", room)
    # A null file_id counts toward a word's document frequency but not the total file count (two).
    unique_idf = math.log(2)
    shared_idf = math.log(2 / 3)
    expected = [
        (1, 1, "b", 3, 3 * unique_idf),
        (1, 2, "c", 1, unique_idf),
        (2, 1, "e", 2, 2 * unique_idf),
        (2, 2, "a", 1, shared_idf),
        (None, 1, "f", 3, 3 * unique_idf),
        (None, 2, "g", 1, unique_idf),
    ]
    lines_df = frame(EDGE_CASE_LINES, LINES_SCHEMA)
    assert_rows(files.text_keywords(lines_df, 2), expected)
    assert_rows(files.file_keywords(word_count(lines_df, by=["file_id"]), 2), expected)


def test_common_words_in_small_files_are_ranked_without_shuffle(
    spark, small_files, tmp_path
):
    small_files.write.parquet(str(tmp_path / "text_lines.parquet"))
    keywords_df = catalog()["file_keywords"](spark, str(tmp_path))
    assert shuffled_rows(keywords_df) < 0.5 * 500 * 41
    assert final_plan(keywords_df).count("Generate explode") == 2
    tied_rows = [(7, rank, f"w{rank + 8}", 1, 0.0) for rank in range(2, 6)]
    assert_rows(
        keywords_df.filter("file_id = 7"),
        [(7, 1, "own7", 2, 2 * math.log(500)), *tied_rows],
    )


def test_common_words_respect_byte_limit_with_many_or_long_words(frame, monkeypatch):
    monkeypatch.setattr(files, "COMMON_WORDS_BYTES", 1000)
    doc_frequencies = [
        ("the", 5000),
        ("x" * 1000, 5000),
        *((f"w{i}", 50) for i in range(1000)),
    ]
    common_words_df = files.common_words(
        frame(doc_frequencies, "word string, n_files bigint")
    )
    assert_rows(common_words_df, [("the", 5000)])


@pytest.mark.parametrize(("limit", "scans"), [(0, 1), (1, 1), (10, 2), (1000, 1)])
def test_only_mixed_file_sizes_require_extra_scan(
    frame, tmp_path, monkeypatch, limit, scans
):
    monkeypatch.setattr(files, "SMALL_FILE_BYTES", limit)
    lines_df = frame(EDGE_CASE_LINES, LINES_SCHEMA)
    path = str(tmp_path / "lines")
    lines_df.write.parquet(path)
    keywords_df = files.text_keywords(lines_df.sparkSession.read.parquet(path), 2)
    assert final_plan(keywords_df).count("FileScan parquet") == scans
