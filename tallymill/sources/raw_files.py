"""List and read raw files, for jobs that must account for every file in a folder.

Spark's file sources skip hidden and empty files, infer a codec from many extensions, and either
fail on a corrupt archive or drop it silently. Here, tasks list and open the files directly.
"""

import gzip
import io
import math
import sys
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, lit, sequence, when

from tallymill.session import task_count
from tallymill.sources import folders
from tallymill.sources.scratch import ScratchTables
from tallymill.sources.text import BYTE_ORDER_MARK

SPLIT_BYTES = 2**27

_BLOCK_BYTES = 2**20
# Errors caused by the file itself. Others may be transient, so they propagate and Spark retries.
_FILE_READ_ERRORS = (
    EOFError,
    gzip.BadGzipFile,
    zlib.error,
    FileNotFoundError,
    PermissionError,
)

# Serialize the helpers below with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list all files, including hidden ones, as ``path, n_bytes`` with relative paths.

    Tasks list one level of subfolders at a time. Fails if the folder does not exist.
    """
    if not folders.is_folder(spark, folder):
        raise FileNotFoundError(f"no such folder: {folder}")
    uri = folders.to_arrow_uri(spark, folder)

    def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for prefix in (prefix for batch in batches for prefix in batch[0].to_pylist()):
            if entries := filesystem.get_file_info(FileSelector(f"{root}/{prefix}")):
                columns = {
                    "path": [prefix + entry.base_name for entry in entries],
                    "n_bytes": [entry.size or 0 for entry in entries],
                    "is_folder": [
                        entry.type == FileType.Directory for entry in entries
                    ],
                }
                yield pa.record_batch(columns)

    scratch = ScratchTables(spark, "listing")
    schema = "path string, n_bytes bigint, is_folder boolean"
    root_df = spark.range(1, numPartitions=1).select(lit("").alias("prefix"))
    listing_df = level_df = scratch.keep(root_df.mapInArrow(list_entries, schema))
    while not (
        subfolders := level_df.filter("is_folder").selectExpr("path || '/' AS prefix")
    ).isEmpty():
        level_df = scratch.keep(
            subfolders.repartition(task_count(spark)).mapInArrow(list_entries, schema)
        )
        listing_df = listing_df.union(level_df)
    return listing_df.filter("NOT is_folder").drop("is_folder")


def read_raw_lines(
    files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the listed files as ``path, lines``, with undecoded lines in blocks of about 1 MB.

    Files ending in ``.gz`` are read as gzip. Other files are distributed across tasks in splits of
    ``split_bytes``. Line terminators and each file's leading byte order mark are stripped.
    A file that cannot be fully read yields a row with null ``lines``, possibly after valid blocks.
    """
    if split_bytes < 1:
        raise ValueError("a split must hold at least one byte")
    spark = files.sparkSession
    uri = folders.to_arrow_uri(spark, folder)

    def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for path, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            for lines in _read_split_blocks(
                filesystem, f"{root}/{path}", start, split_bytes
            ):
                block = pa.array([lines], pa.list_(pa.binary()))
                yield pa.record_batch({"path": [path], "lines": block})

    last_byte = when(col("path").endswith(".gz"), 0).otherwise(col("n_bytes") - 1)
    split_offsets = sequence(lit(0), greatest(last_byte, lit(0)), lit(split_bytes))
    splits = files.select("path", explode(split_offsets).alias("start"))
    repartitioned_splits = splits.repartition(task_count(spark), "path", "start")
    return repartitioned_splits.mapInArrow(
        read_blocks, "path string, lines array<binary>"
    )


def _read_split_blocks(
    filesystem: FileSystem, path: str, start: int, length: int
) -> Iterator[list[bytes] | None]:
    """Yield the blocks of one split or a whole gzip file, ending with None on a file read error."""
    try:
        with filesystem.open_input_file(path) as stream:
            if not path.endswith(".gz"):
                stream.seek(start)
                yield from _read_line_blocks(stream, length, is_first=start == 0)
            elif stream.size():
                yield from _read_line_blocks(gzip.open(stream), math.inf, is_first=True)
            else:
                yield None
    except _FILE_READ_ERRORS:
        yield None


def _read_line_blocks(
    stream: BinaryIO, length: float, is_first: bool
) -> Iterator[list[bytes]]:
    """Yield a split's lines in blocks. A line on a split boundary belongs to the earlier split."""
    # Latin-1 maps bytes to characters one to one, so the wrapper only detects LF, CR and CRLF.
    reader = io.TextIOWrapper(stream, "latin-1", newline="")
    bom = BYTE_ORDER_MARK.encode() if is_first else b""
    remaining = length if is_first else length - len(reader.readline(length + 1))
    while remaining >= 0 and (
        block := reader.read(min(remaining, _BLOCK_BYTES)) + reader.readline()
    ):
        yield block.encode("latin-1").removeprefix(bom).splitlines()
        remaining, bom = remaining - len(block), b""
