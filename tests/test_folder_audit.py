import gzip
import random
import zlib

import pytest

from tallymill.cli import main
from tallymill.jobs.folder_audit import audit_folder
from tallymill.plans.count_jobs import input_folder_audit_job
from tallymill.sources.raw_files import list_files, read_raw_lines
from tests.awkward import MISLEADING_NAMES
from tests.brute_force import read_rows, words
from tests.support import assert_rows

UTF8_BOM = b"\xef\xbb\xbf"
ARCHIVE = gzip.compress(b"one two\nthree\n")


def expected_audit_row(name, content):
    if name.startswith(("_", ".")):
        return name, "hidden", len(content), None, None, None
    try:
        text = gzip.decompress(content or b"?") if name.endswith(".gz") else content
    except (EOFError, OSError, zlib.error):
        return name, "unreadable", len(content), None, None, None
    raw_lines = text.removeprefix(UTF8_BOM).splitlines()
    decoded_lines = [line.decode(errors="replace") for line in raw_lines]
    n_malformed = sum(
        decoded.encode() != raw for decoded, raw in zip(decoded_lines, raw_lines)
    )
    return (
        name,
        "read",
        len(content),
        len(raw_lines),
        len(words(" ".join(decoded_lines))),
        n_malformed,
    )


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_audit_matches_brute_force(spark, data_dir):
    files = read_rows(data_dir, "text_files")
    expected = [
        expected_audit_row(file["file_name"], file["content"]) for file in files
    ]
    assert_rows(input_folder_audit_job(spark, data_dir), expected)


def test_counts_lines_words_and_malformed_lines(spark, tmp_path):
    # The malformed text is synthetic test data.
    files = {
        "ends": b"a b\r\n\rc\x0bd\fe\n\nf",
        "damaged": b"\xff \xe2\x82\n\xef\xbf\xbd\n\xed\xa0\x80",
        "mark": UTF8_BOM,
        "two marks": UTF8_BOM * 2,
        "empty": b"",
        "_SUCCESS": b"",
        ".ends.crc": b"not a checksum",
        "deep/er/text": b"x y\n",
        "deep/_temporary/text": b"x",
    }
    expected = [
        ("ends", "read", 14, 5, 5, 0),
        ("damaged", "read", 12, 3, 4, 2),
        ("mark", "read", 3, 0, 0, 0),
        ("two marks", "read", 6, 1, 1, 0),
        ("empty", "read", 0, 0, 0, 0),
        ("_SUCCESS", "hidden", 0, None, None, None),
        (".ends.crc", "hidden", 14, None, None, None),
        ("deep/er/text", "read", 4, 1, 2, 0),
        ("deep/_temporary/text", "hidden", 1, None, None, None),
    ]
    assert_rows(
        audit_folder(spark, write_files(tmp_path / "a [folder]", files)), expected
    )


def test_audit_tolerates_corrupt_files_and_leaves_input_unchanged(spark, tmp_path):
    # The corrupt archives are synthetic test data.
    corrupt_files = {
        "empty.gz": b"",
        "plain.gz": b"plain text",
        "cut.gz": ARCHIVE[:-3],
        "checksum.gz": ARCHIVE[:-8] + bytes(4) + ARCHIVE[-4:],
        "garbled.gz": ARCHIVE[:10] + b"\xff" * 20,
        "trailing.gz": ARCHIVE + b"junk",
        "cut late.gz": gzip.compress(b"many words\n" * 300_000)[:-1],
    }
    valid_or_hidden_files = {
        "twice.gz": ARCHIVE * 2,
        "nothing.gz": gzip.compress(b""),
        "_cut.gz": ARCHIVE[:5],
    }
    files = corrupt_files | valid_or_hidden_files
    report_df = audit_folder(spark, write_files(tmp_path, files))
    assert_rows(report_df, [expected_audit_row(*file) for file in files.items()])
    assert {
        row.file_name for row in report_df.filter("status = 'unreadable'").collect()
    } == set(corrupt_files)
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == files


def test_files_with_misleading_names_are_read_as_plain_text(spark, tmp_path):
    files = dict.fromkeys([*MISLEADING_NAMES, "50%.%esc"], b"hello world")
    report_df = audit_folder(spark, write_files(tmp_path, files))
    assert_rows(report_df, [(name, "read", 11, 1, 2, 0) for name in files])


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 64])
def test_counts_are_independent_of_split_size(spark, tmp_path, split_bytes):
    fragments = [b"\r", b"\n", b"\r\n", b" ", b"word", b"\xff", "é".encode(), UTF8_BOM]
    rng = random.Random(split_bytes)
    files = {f"{n}.txt": b"".join(rng.choices(fragments, k=n)) for n in range(60)}
    report_df = audit_folder(spark, write_files(tmp_path, files), split_bytes)
    assert_rows(report_df, [expected_audit_row(*file) for file in files.items()])


def test_large_file_is_split_across_partitions(spark, tmp_path):
    folder = write_files(tmp_path, {"large": b"a line\r\n" * 1000})
    blocks_df = read_raw_lines(list_files(spark, folder), folder, split_bytes=100)
    assert blocks_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_file_deleted_after_listing_is_unreadable(spark, tmp_path):
    report_df = audit_folder(spark, write_files(tmp_path, {"brief": b"here"}))
    (tmp_path / "brief").unlink()
    assert_rows(report_df, [("brief", "unreadable", 4, None, None, None)])


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="missing"):
        audit_folder(spark, str(tmp_path / "missing"))


def test_cli_writes_report_and_prints_summary(spark, tmp_path, capsys):
    files = {"a": b"x y", "b.gz": ARCHIVE, "c.gz": b"", ".d": b"z"}
    command = [
        "audit-folder",
        write_files(tmp_path / "in", files),
        str(tmp_path / "report"),
    ]
    assert main(command) == 0
    assert capsys.readouterr().out.startswith("hidden: 1\nread: 2\nunreadable: 1\n")
    assert_rows(
        spark.read.parquet(command[2]),
        [expected_audit_row(*file) for file in files.items()],
    )
    assert main(command) == 1
