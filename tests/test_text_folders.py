import bz2
import gzip

import pytest
from pyspark.errors import AnalysisException

from tallymill.jobs.word_counts import count_folder
from tallymill.plans import count_jobs, formats, streams
from tallymill.sources.text import text_scan, unpack_files, write_text
from tallymill.streaming.words import FolderWordTotals
from tests.awkward import MISLEADING_NAMES
from tests.brute_force import count_words, folder_lines
from tests.support import assert_rows, settings


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "a.txt").write_bytes(b'b "hi" a\\b\r\na\\b')
    (tmp_path / "input" / "b.gz").write_bytes(gzip.compress(b"b b\n"))
    return tmp_path / "input"


def folder_counts(data_dir):
    return sorted(count_words(text for _, text in folder_lines(data_dir)).items())


def test_scanned_lines_match_brute_force(spark, data_dir):
    assert_rows(formats.text_scan(spark, data_dir), folder_lines(data_dir))


def test_written_counts_match_brute_force(spark, data_dir, many_partitions):
    expected = [
        (*row, position)
        for position, row in enumerate(folder_counts(data_dir), start=1)
    ]
    assert_rows(count_jobs.word_count_job(spark, data_dir), expected)


def test_streamed_counts_match_brute_force(spark, data_dir):
    assert_rows(
        streams.stream_folder_word_count(spark, data_dir), folder_counts(data_dir)
    )


def test_single_file_output_is_sorted_plain_text(
    spark, folder, tmp_path, many_partitions
):
    result = count_folder(
        spark, str(folder), str(tmp_path / "output"), single_file=True
    )
    (part_file,) = (tmp_path / "output").glob("part-*")
    assert part_file.read_bytes() == b'"hi"\t1\na\\b\t2\nb\t3\n'
    assert_rows(result.top(), [("b", 3)])


def test_missing_input_fails_without_writing_output(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        count_folder(spark, str(tmp_path / "missing"), str(tmp_path / "output"))
    assert not list(tmp_path.iterdir())


def test_existing_output_is_not_overwritten(spark, folder):
    original_contents = {path: path.read_bytes() for path in folder.iterdir()}
    with pytest.raises(FileExistsError):
        count_folder(spark, str(folder), str(folder))
    assert {path: path.read_bytes() for path in folder.iterdir()} == original_contents


def test_corrupt_file_fails_job_and_rerun_succeeds_after_repair(
    spark, folder, tmp_path
):
    # Simulate a truncated gzip file.
    (folder / "c.gz").write_bytes(gzip.compress(b"c " * 1000)[:20])
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            count_folder(spark, str(folder), str(tmp_path / "output"))
    assert list(tmp_path.iterdir()) == [folder]

    (folder / "c.gz").write_bytes(gzip.compress(b"c " * 1000))
    assert_rows(
        count_folder(spark, str(folder), str(tmp_path / "output")).top(), [("c", 1000)]
    )


@pytest.mark.parametrize("name", MISLEADING_NAMES)
def test_scan_error_reports_misleading_file_name(spark, folder, name):
    (folder / "deeper").mkdir()
    (folder / "deeper" / name).write_text("hello world")
    with pytest.raises(Exception, match=name.split()[-1]):
        text_scan(spark, str(folder)).collect()


def test_stream_fails_on_misleading_file_name(spark, folder, tmp_path):
    (folder / "a.bz2").write_text("hello world")
    with pytest.raises(Exception, match="a.bz2 would not be read"):
        FolderWordTotals(spark, str(folder), str(tmp_path / "output")).catch_up()


def test_other_codecs_require_opt_in(spark, tmp_path):
    (tmp_path / "a.bz2").write_bytes(bz2.compress(b"packed"))
    with pytest.raises(ValueError, match="a.bz2"):
        text_scan(spark, str(tmp_path / "a.bz2"))
    assert_rows(
        text_scan(spark, str(tmp_path), other_codecs=True), [("a.bz2", "packed")]
    )


def test_write_text_preserves_leading_byte_order_mark(spark, frame, tmp_path):
    write_text(
        frame([("\ufeffa",), (None,)], "line_text string"), str(tmp_path / "text")
    )
    assert_rows(
        text_scan(spark, str(tmp_path / "text")).select("line_text"), [(" \ufeffa",)]
    )


def test_unpack_files_rejects_path_traversal(frame, tmp_path):
    files_df = frame([("../escaped", b"text")], "file_name string, content binary")
    with pytest.raises(Exception, match="not a plain file name"):
        unpack_files(files_df, str(tmp_path / "a folder"))
    assert not (tmp_path / "escaped").exists()
