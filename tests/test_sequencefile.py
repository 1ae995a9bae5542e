import pytest

from tallymill.sources.sequencefile import sequencefile_scan, sequencefile_sink
from tests.support import assert_rows

LENGTHS = [0, 127, 128, 255, 256, 65535, 65536]


def make_header(key_class, value_class):
    """Build a version 6 SequenceFile header with no record or block compression."""
    names = [
        f"org.apache.hadoop.io.{name}".encode() for name in (key_class, value_class)
    ]
    return (
        b"SEQ\x06" + b"".join(bytes([len(name)]) + name for name in names) + b"\x00\x00"
    )


@pytest.mark.parametrize(
    ("schema", "classes", "records"),
    [
        (
            "key bigint, value bigint",
            ("LongWritable", "LongWritable"),
            [(0, 1), (0, 1), (2**40, -1), (2**63 - 1, -(2**63))],
        ),
        (
            "key boolean, value int",
            ("BooleanWritable", "IntWritable"),
            [(True, 5), (False, -(2**31))],
        ),
        ("key boolean, value bigint", ("BooleanWritable", "LongWritable"), []),
        (
            "key string, value string",
            ("Text", "Text"),
            [("x" * n, " é😀\t\0") for n in LENGTHS],
        ),
    ],
    ids=["longs", "booleans", "no records", "texts"],
)
def test_round_trip(spark, frame, tmp_path, schema, classes, records):
    sequencefile_sink(
        frame(records, schema).repartition(2), str(tmp_path / "out"), "key", "value"
    )
    part_files = list((tmp_path / "out").glob("part-*"))
    assert part_files or not records
    assert all(
        path.read_bytes().startswith(make_header(*classes)) for path in part_files
    )
    assert_rows(sequencefile_scan(spark, str(tmp_path / "out"), schema), records)


def test_header_only_file_returns_no_rows(spark, tmp_path):
    empty_metadata, sync_marker = bytes(4), bytes(16)
    (tmp_path / "part").write_bytes(
        make_header("Text", "Text") + empty_metadata + sync_marker
    )
    assert_rows(sequencefile_scan(spark, str(tmp_path), "key string, value string"), [])


def test_scan_casts_to_schema_and_fails_on_invalid_values(spark, tmp_path):
    path = str(tmp_path / "records")
    spark.sparkContext.parallelize([("12", "many")], 1).saveAsSequenceFile(path)
    assert_rows(
        sequencefile_scan(spark, path, "id bigint, amount string"), [(12, "many")]
    )
    with pytest.raises(Exception, match="amount is no bigint: many"):
        sequencefile_scan(spark, path, "id bigint, amount bigint").collect()


def test_sink_rejects_nulls_unsupported_types_and_existing_paths(frame, tmp_path):
    df = frame([("a", None, 0.5)], "word string, n int, share double")
    with pytest.raises(Exception, match="cannot hold a null n"):
        sequencefile_sink(df, str(tmp_path / "out"), "word", "n")
    with pytest.raises(TypeError, match="share is double"):
        sequencefile_sink(df, str(tmp_path / "out"), "word", "share")
    with pytest.raises(FileExistsError):
        sequencefile_sink(df, str(tmp_path), "word", "word")
    assert not list(tmp_path.iterdir())
