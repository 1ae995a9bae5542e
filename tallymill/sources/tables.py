"""Readers and declared schemas for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tallymill.sources.folders import size_in_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "text_lines": (
        "line_id bigint, file_id bigint, corpus_id bigint, byte_offset bigint, line_text string, "
        "written_at timestamp_ntz, shipped_at timestamp_ntz"
    ),
    "text_files": "file_name string, content binary, modified_at timestamp_ntz",
    "corpora": "corpus_id bigint, corpus_name string, stop_config string",
    "stop_words": "list_name string, word string",
    "partial_counts": (
        "shard_id bigint, corpus_id bigint, word string, n int, emitted_at timestamp_ntz"
    ),
    "count_exports": "export_id bigint, line_no bigint, raw_line string",
    "index_ranges": (
        "range_id bigint, run_id bigint, start_offset bigint, range_size bigint, "
        "submitted_at timestamp_ntz"
    ),
    "sample_points": (
        "point_id bigint, series_id bigint, x double, y double, observed_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "circles": (
        "circle_id bigint, layer_name string, center_x double, center_y double, radius double"
    ),
    "task_tallies": (
        "task_id bigint, job_id bigint, attempt int, is_inside boolean, n bigint, "
        "reported_at timestamp_ntz"
    ),
}

MEGABYTE = 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning if needed for expensive per-row work such as tokenization."""
    return ensure_parallelism(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def ensure_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition the table read from ``path`` if it would underuse the available cores.

    Each Parquet row group is read by one task, so a medium-sized table may leave most cores idle.
    A table that already has enough row groups is not shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size_mb = size_in_bytes(spark, path) / MEGABYTE
    if not 2 < size_mb < 128 * cores:
        return df
    target_partitions = min(cores, int(4 * size_mb))
    # Spark's minimum split size is 4 MB. Count non-empty partitions only if there could be enough.
    n_non_empty = (
        0 if size_mb / 4 < target_partitions / 2 else _count_non_empty_partitions(df)
    )
    return (
        df if n_non_empty > target_partitions / 2 else df.repartition(target_partitions)
    )


def require_columns(df: DataFrame, schema: str) -> None:
    """Validate that ``df`` has the schema's columns and types, listing all mismatches on failure.

    An int column is accepted where a bigint is expected.
    """
    dtypes, errors = dict(df.dtypes), []
    for field in StructType.fromDDL(schema):
        expected = field.dataType.simpleString()
        actual = dtypes.get(field.name, "missing")
        if actual != expected and (actual, expected) != ("int", "bigint"):
            errors.append(f"{field.name} must be {expected} but is {actual}")
    if errors:
        raise ValueError("unexpected input: " + "; ".join(errors))


def _count_non_empty_partitions(df: DataFrame) -> int:
    """Count the non-empty partitions without reading any columns."""
    return df.select(spark_partition_id()).distinct().count()
