"""Small edge-case tables. All rows, including the malformed ones, are synthetic test data."""

import gzip
import math
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.sources.tables import SCHEMAS

MAX_BIGINT = 2**63 - 1
BOM = b"\xef\xbb\xbf"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(days, hours=0.0):
    """Return a timestamp offset from Saturday 7 March 2026.

    New York's DST transition skips from 02:00 to 03:00 on the following day.
    """
    return datetime(2026, 3, 7) + timedelta(days=days, hours=hours)


TEXT_LINES = [
    (0, 1, 1, 0, "Lorem ipsum dolor sit amet", timestamp_at(0, 1), timestamp_at(0, 2)),
    (4, 1, 1, 30, "  lorem\tipsum  ipsum,", timestamp_at(0, 23.99), timestamp_at(1)),
    (4, 1, 1, 30, "  lorem\tipsum  ipsum,", timestamp_at(0, 23.99), timestamp_at(1)),
    (5, 1, 1, 60, "", timestamp_at(1), timestamp_at(1)),
    (6, 1, 1, 61, None, None, timestamp_at(1)),
    (7, 1, 1, 62, " \t\r\f ", timestamp_at(1), timestamp_at(1)),
    (
        12,
        1,
        1,
        2**40,
        "sit\r\namet\fsit the",
        timestamp_at(1, 2.5),
        timestamp_at(2, 2.5),
    ),
    (
        9,
        1,
        2,
        2**40,
        'the "amet" a\\b Lorem,ipsum,dolor',
        timestamp_at(1, 2.5),
        timestamp_at(2, 2.51),
    ),
    (
        -3,
        2,
        2,
        0,
        "v\x0bw x\xa0y (A), a A ¿a? ... a.\u2028 it's",
        timestamp_at(2),
        timestamp_at(2),
    ),
    (
        24,
        2,
        2,
        9,
        "10 9 Z a é e\u0301 ～ 😀 ΟΔΟΣ İ",
        timestamp_at(400),
        timestamp_at(2),
    ),
    (
        MAX_BIGINT,
        3,
        None,
        0,
        "\ufeffmark sit sit amet unseen",
        timestamp_at(4),
        timestamp_at(9),
    ),
    (MAX_BIGINT - 3, 3, None, 1, "sit", None, timestamp_at(9)),
    (2**62 - 1, 4, None, 0, None, timestamp_at(4), timestamp_at(9)),
    (36, 5, 99, 0, "stray stray the", timestamp_at(5), timestamp_at(5)),
    (40, 6, 3, 0, "\ufeffonly", timestamp_at(5), timestamp_at(5)),
    (41, 7, None, 0, "😀 😀 😀 😀 😀 😀 😀 😀 10", timestamp_at(5), timestamp_at(5)),
    (42, 8, 5, 0, " ", timestamp_at(5), timestamp_at(5)),
    (
        48,
        9,
        6,
        0,
        "top " * 3 + " ".join(f"w{i}" for i in range(100)),
        timestamp_at(6),
        timestamp_at(6),
    ),
]

# File names that prevent Spark from reading a file as plain text.
MISLEADING_NAMES = [
    *[
        "a.bz2",
        "a.snappy",
        "a.lz4",
        "a._COPYING_",
        "a.GZ",
        "a.gzip",
        "a.deflate",
        "a.zst",
    ],
    "log 12:00.txt",
]

TEXT_FILES = [
    ("mixed ends.txt", BOM + b"a b\r\nc\rd\n\nbad\xff bad\xfe", timestamp_at(0)),
    (
        "packed.gz",
        gzip.compress(BOM + b"zip\n") + gzip.compress(b"zip again"),
        timestamp_at(1),
    ),
    ("nothing.gz", gzip.compress(b""), timestamp_at(2)),
    ("empty", b"", timestamp_at(3)),
    ("mark only", BOM, timestamp_at(3)),
    ("two marks", BOM + BOM + b"kept\n\n", timestamp_at(20)),
    (
        "100% a+b [é]*.txt",
        b"half \xed\xa0\x80 pair \xf0\x9f\x98\nv\x0bw\fx\xc2\x85y\r",
        timestamp_at(21),
    ),
    ("copy", b"a b\n", timestamp_at(40)),
    ("copy 2", b"a b\n", timestamp_at(40)),
    ("_hidden", b"secret", timestamp_at(0)),
    ("_key=value", b"secret", timestamp_at(20)),
    (".hidden.gz", b"not even gzip", timestamp_at(40)),
    *((name, b"hello world", timestamp_at(20)) for name in MISLEADING_NAMES),
    ("at 12:00 +5%.gz", gzip.compress(b"hello zip"), timestamp_at(20)),
    ("a%3A.%esc", b"looks escaped", timestamp_at(20)),
]

CORPORA = [
    (1, "first", "Lorem,,ipsum ,\tipsum,never,"),
    (2, "second", None),
    (3, "third", ""),
    (4, "without text", "the"),
    (6, "sixth", "sit"),
]

STOP_WORDS = [
    ("a", "the"),
    ("b", "the"),
    ("a", None),
    ("a", ""),
    ("a", " sit"),
    ("b", "w.*"),
]

PARTIAL_COUNTS = [
    *((1, 1, "word", n, timestamp_at(0)) for n in (1, 2, 4, 1)),
    *((2, None, "big", 2**31 - 1, timestamp_at(0)) for _ in range(3)),
    (1, 1, "stray", 2, timestamp_at(0)),
    (1, 1, "sit", 1, timestamp_at(0)),
    (1, 1, "zero", 0, timestamp_at(0)),
    (1, 1, " two words\t", 1, timestamp_at(0)),
    (1, 1, "😀" * 100, 1, timestamp_at(0)),
    (1, 1, "wrapped", -(2**31), timestamp_at(0)),
    (1, 1, "", 5, timestamp_at(0)),
    (1, 1, None, 5, timestamp_at(0)),
    (1, 1, "lost", None, timestamp_at(0)),
]

EXPORTS = {
    1: ["Z\t1", "a\t007", "～\t3", "😀\t999999999999999999"],
    2: [
        "word\tcount",
        "b\t1",
        None,
        "",
        "a\t2",
        "a\t2",
        "c\t1\n",
        "c\t+1",
        "c\t1.0",
        "c\t١",
    ],
    3: ["a b\t1", "\t1", "a\t1\t2", "a\t" + "1" * 19, "a 1"],
}

INDEX_RANGES = [
    (1, 1, 0, 100, timestamp_at(0)),
    (2, 1, 100, 100, timestamp_at(0)),
    (3, 1, 100, 100, timestamp_at(20)),
    (4, 1, 150, 10, timestamp_at(3)),
    (5, 1, 200, 5, timestamp_at(3)),
    (6, 1, 200, 1, timestamp_at(3)),
    (7, 1, 206, 9000, timestamp_at(10)),
    (8, None, 2**31 - 1, 2, timestamp_at(0)),
    (9, None, 3**33 - 3, 62, timestamp_at(10)),
    (10, 2, MAX_BIGINT - 5, 5, timestamp_at(20)),
    (11, 2, MAX_BIGINT - 1, 1, timestamp_at(20)),
    (12, 2, MAX_BIGINT - 5, 6, timestamp_at(20)),
    (13, 3, -5, 8, timestamp_at(0)),
    (14, 3, None, 8, timestamp_at(0)),
    (15, 3, 5, None, timestamp_at(0)),
    (16, 3, 5, 0, timestamp_at(0)),
    (17, 3, 5, -2, timestamp_at(0)),
    (18, 4, 0, 128, timestamp_at(20)),
    (19, 5, 0, 7, timestamp_at(20)),
]

SAMPLE_POINTS = [
    (1, 1, 0.5, 0.5, timestamp_at(0), timestamp_at(0)),
    (1, 1, 0.5, 0.5, timestamp_at(0), timestamp_at(0)),
    (2, 1, 1.0, 0.5, timestamp_at(0, 2), timestamp_at(1)),
    (3, 1, math.nextafter(1.0, 2.0), 0.5, timestamp_at(1, 2.5), timestamp_at(2)),
    (4, 1, 0.875, 0.875, None, timestamp_at(2)),
    (5, 1, -0.0, 0.0, timestamp_at(0, 1.99), timestamp_at(9)),
    (6, 2, math.nan, 0.5, timestamp_at(3), timestamp_at(3)),
    (7, 2, None, math.nan, timestamp_at(3), timestamp_at(4)),
    (8, 2, -math.inf, 0.5, timestamp_at(3), timestamp_at(3)),
    (9, None, 0.25, 0.75, timestamp_at(3), timestamp_at(3)),
    (10, None, 1e17, -3.0, timestamp_at(3), timestamp_at(3)),
    (11, None, -1e200, 1e200, timestamp_at(3), timestamp_at(3)),
    (12, 3, 0.5, None, timestamp_at(3), timestamp_at(3)),
    (13, 4, 0.3, 0.7, timestamp_at(3), timestamp_at(3)),
]

CIRCLES = [
    (1, "inscribed", 0.5, 0.5, 0.5),
    (3, "rings", 0.25, 0.75, 0.125),
    (2, "rings", 0.25, 0.75, 0.03125),
    (4, "rings", 0.25, 0.75, 0.125),
    (5, "rings", 0.375, 0.75, 0.25),
    (6, None, 0.5, 0.5, 0.0),
    (7, None, 1.0, 1.0, 0.25),
    (8, "beyond", -30.0, -20.0, 0.5),
    (9, "broken", None, 0.5, 0.1),
    (10, "broken", 0.5, 0.5, math.nan),
    (11, "broken", 0.5, 0.5, math.inf),
    (12, "rings", 0.5, 0.5, -1.0),
]

TASK_TALLIES = [
    *(
        (task, 1, 0, is_inside, n, timestamp_at(task))
        for task, n_inside in enumerate([780, 790, 785, 1000, 0, 770])
        for is_inside, n in [(True, n_inside), (False, 1000 - n_inside)]
    ),
    (0, 2, 1, True, 2**40, timestamp_at(0)),
    (0, 2, 1, True, 2**40, timestamp_at(0)),
    (0, 2, 1, False, 7, timestamp_at(20)),
    (0, 2, 1, False, 9, timestamp_at(10)),
    (0, 2, 0, True, 2**41, timestamp_at(20)),
    (0, 2, 0, False, 1, timestamp_at(0)),
    (1, 2, 0, True, 5, timestamp_at(0)),
    (1, 2, 0, False, 3, timestamp_at(0)),
    (1, 2, 2, True, 6, timestamp_at(10)),
    (1, 2, 2, None, 2, timestamp_at(10)),
    (0, 3, 0, True, -1, timestamp_at(0)),
    (0, 3, 0, False, None, timestamp_at(0)),
    (0, 4, 0, True, 0, timestamp_at(0)),
    (0, 4, 0, False, 0, timestamp_at(20)),
]

TABLES = {
    "documents": [(doc_id, line[4]) for doc_id, line in enumerate(TEXT_LINES)],
    "text_lines": TEXT_LINES,
    "text_files": TEXT_FILES,
    "corpora": CORPORA,
    "stop_words": STOP_WORDS,
    "partial_counts": PARTIAL_COUNTS,
    "count_exports": [
        (export_id, line_no, line)
        for export_id, lines in EXPORTS.items()
        for line_no, line in enumerate(lines, start=1)
    ],
    "index_ranges": INDEX_RANGES,
    "sample_points": SAMPLE_POINTS,
    "circles": CIRCLES,
    "task_tallies": TASK_TALLIES,
}


def arrow_table(rows, schema):
    """Rows as an Arrow table, given a schema such as ``"word string, n bigint"``."""
    fields = [field.split() for field in schema.split(",")]
    columns = {
        name: pa.array([row[index] for row in rows], ARROW_TYPES[type_name])
        for index, (name, type_name) in enumerate(fields)
    }
    return pa.table(columns)


def write_tables(output_dir, tables):
    """Write every query input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
