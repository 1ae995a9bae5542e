"""Round-trip queries that write a table in a file format and return the data read back."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.validity import key_value_rejection_reason
from tallymill.operators.screening import filter_valid_rows, filter_rejected_rows
from tallymill.operators.words import word_count
from tallymill.plans.counting import WORD_COUNT_SQL
from tallymill.session import scratch_path
from tallymill.sources import ordered, sequencefile, text
from tallymill.sources.tables import read_repartitioned, read_table


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines from a folder of plain and compressed files, with their source file names."""
    work_dir = scratch_path(spark, "text-scan")
    text.unpack_files(read_table(spark, data_dir, "text_files"), work_dir)
    return text.text_scan(spark, work_dir)


def kv_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write document word counts as sorted, tab-separated key-value lines and read them back."""
    work_dir = scratch_path(spark, "kv-text")
    ordered.kv_text_sink(
        word_count(read_repartitioned(spark, data_dir, "documents"), "text"), work_dir
    )
    return ordered.kv_text_scan(spark, work_dir)


KV_TEXT_SINK_SQL = f"""
SELECT word AS key, n::VARCHAR AS value, row_number() OVER (ORDER BY word) AS line_no
FROM ({WORD_COUNT_SQL})
"""


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all lines globally sorted by text and read them back with row numbers."""
    work_dir = scratch_path(spark, "sorted-lines")
    lines = read_table(spark, data_dir, "text_lines").select("line_id", "line_text")
    ordered.write_ordered(lines, work_dir, ["line_text", "line_id"])
    return ordered.add_row_numbers(spark.read.schema(lines.schema).parquet(work_dir))


SORT_BY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY line_text NULLS FIRST, line_id) AS place, line_id, line_text
FROM text_lines
"""


def sequencefile_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip partial counts through SequenceFiles with text keys and 32-bit values.

    Rows with a null key or value are quarantined.
    """
    work_dir = scratch_path(spark, "count-records")
    partial_counts = read_repartitioned(spark, data_dir, "partial_counts")
    rejection_reason = key_value_rejection_reason("word", "n")
    filter_rejected_rows(partial_counts, rejection_reason).write.parquet(
        f"{work_dir}/rejected"
    )
    sequencefile.sequencefile_sink(
        filter_valid_rows(partial_counts, rejection_reason),
        f"{work_dir}/records",
        "word",
        "n",
    )
    return sequencefile.sequencefile_scan(
        spark, f"{work_dir}/records", "word string, n int"
    )


SEQUENCEFILE_SINK_SQL = """
SELECT word, n FROM partial_counts WHERE word IS NOT NULL AND n IS NOT NULL
"""


def sequencefile_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip task tallies through SequenceFiles with Boolean keys and 64-bit values."""
    work_dir = scratch_path(spark, "tally-records")
    valid_tallies = filter_valid_rows(
        read_repartitioned(spark, data_dir, "task_tallies"),
        key_value_rejection_reason("is_inside", "n"),
    )
    sequencefile.sequencefile_sink(valid_tallies, work_dir, "is_inside", "n")
    return sequencefile.sequencefile_scan(
        spark, work_dir, "is_inside boolean, n bigint"
    )


SEQUENCEFILE_SCAN_SQL = """
SELECT is_inside, n FROM task_tallies WHERE is_inside IS NOT NULL AND n IS NOT NULL
"""
