"""Read and write globally sorted datasets, where file name order matches key order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    row_number,
    substring_index,
    when,
)

from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.ordering import sort_by_key
from tallymill.session import materialize, task_count
from tallymill.sources.folders import publishing
from tallymill.sources.text import BYTE_ORDER_MARK

# Spark pads part file numbers to five digits, so more files than this would not sort by name.
MAX_FILES = 100_000


def write_ordered(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write Parquet files globally sorted by key. Fails if the path exists."""
    with publishing(df.sparkSession, path) as staging_path:
        sort_by_key(df, keys, _file_limit(df)).write.parquet(staging_path)


def add_row_numbers(scan_df: DataFrame, row_number_col: str = "place") -> DataFrame:
    """Add a 1-based global row number to a Parquet scan, ordering the files by name.

    The row number is the row's index in its file plus the row count of all preceding files, which
    avoids sorting the rows or moving them to a single partition.
    """
    df = scan_df.select(
        "*", _file_path_column(), (col("_metadata.row_index") + 1).alias(row_number_col)
    )
    return _to_global_row_numbers(df, row_number_col, scan_df).select(
        row_number_col, *scan_df.columns
    )


def kv_text_sink(
    df: DataFrame,
    path: str,
    key: str = "word",
    value: str = "n",
    single_file: bool = False,
    folder_by: Sequence[str] = (),
) -> None:
    """Write tab-separated key-value lines sorted by key, without header, quoting or escaping.

    ``folder_by`` partitions the output by those columns, with each partition sorted.
    ``single_file`` writes from a single task, so use it only for small outputs. Fails if the path
    exists, or if a key or value is null or contains a tab or line break, which would not round-trip.
    """
    line = concat(col(key).cast("string"), lit("\t"), col(value).cast("string"))
    validated_line = when(line.rlike(r"\A[^\t\n\r]*\t[^\t\n\r]*\z"), line).otherwise(
        raise_error("keys and values must not be null or hold a tab or line end")
    )
    with publishing(df.sparkSession, path) as staging_path:
        sorted_df = sort_by_key(
            df, [*folder_by, key], 1 if single_file else _file_limit(df)
        )
        lines = sorted_df.select(*folder_by, validated_line.alias("value"))
        lines.write.partitionBy(*folder_by).text(staging_path, compression="none")


def kv_text_scan(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read ``kv_text_sink`` output as any partition columns followed by ``key, value``.

    ``numbered`` adds the global line number as ``line_no``, which requires a window over each
    file. Without it, lines are shuffled only for the rare file that starts with a BOM (U+FEFF).
    """
    scan_df = spark.read.text(path, lineSep="\n")
    lines = scan_df.select(
        "*",
        _file_path_column(),
        col("_metadata.file_size").alias("_file_size"),
        col("_metadata.file_block_start").alias("_split_start"),
    )
    columns = [
        *scan_df.columns[1:],
        substring_index("value", "\t", 1).alias("key"),
        substring_index("value", "\t", -1).alias("value"),
    ]
    if numbered:
        lines = _to_global_row_numbers(
            _add_file_line_numbers(lines), "line_no", scan_df
        )
        return lines.select(*columns, "line_no")

    files = lines.groupBy("_file", "_file_size").agg(
        F.sum(_line_bytes()).alias("n_read")
    )
    if bom_files := [
        file for file, *_ in files.filter(_has_stripped_bom(col("n_read"))).collect()
    ]:
        has_bom = col("_file").isin(bom_files)
        restored_lines = _add_file_line_numbers(lines.filter(has_bom)).drop("line_no")
        lines = lines.filter(~has_bom).unionByName(restored_lines)
    return lines.select(columns)


def read_counts(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read word counts with ``kv_text_scan``, returning the key and value as ``word, n``."""
    typed_df = kv_text_scan(spark, path, numbered).withColumn(
        "value", col("value").cast("bigint")
    )
    return typed_df.withColumnsRenamed({"key": "word", "value": "n"})


def _file_limit(df: DataFrame) -> int | None:
    return MAX_FILES if task_count(df.sparkSession) > MAX_FILES else None


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("_file")


def _add_file_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` and restore any leading BOM. Each file is one task's output."""
    file_window = Window.partitionBy("_file").orderBy("_split_start", "_row")
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line_no = row_number().over(file_window)
    needs_bom = (line_no == 1) & _has_stripped_bom(
        F.sum(_line_bytes()).over(unbounded_window)
    )
    value = concat(when(needs_bom, BYTE_ORDER_MARK).otherwise(""), "value")
    indexed_lines = lines.withColumn("_row", monotonically_increasing_id())
    return indexed_lines.withColumns({"value": value, "line_no": line_no}).drop("_row")


def _line_bytes() -> Column:
    return octet_length("value") + 1


def _has_stripped_bom(bytes_read: Column) -> Column:
    """Detect a stripped BOM: the file is three bytes larger than the lines read from it.

    Spark drops U+FEFF at the start of a file, but in this format it is part of the first key.
    """
    return col("_file_size") - bytes_read == len(BYTE_ORDER_MARK.encode())


def _to_global_row_numbers(
    df: DataFrame, row_number_col: str, scan_df: DataFrame
) -> DataFrame:
    """Convert row numbers within each ``_file`` to global row numbers.

    The running total covers one row per file. It is independent of Spark's input splits, which
    may change between the two passes as executors are added or removed.
    """
    row_counts = scan_df.select(_file_path_column()).groupBy("_file").count()
    rows_before = F.sum("count").over(Window.orderBy("_file")) - col("count")
    offsets = materialize(row_counts.select("_file", rows_before.alias("_offset")))
    joined_df = df.join(broadcast_if_small(offsets), "_file")
    return joined_df.withColumn(
        row_number_col, col(row_number_col) + col("_offset")
    ).drop("_file", "_offset")
