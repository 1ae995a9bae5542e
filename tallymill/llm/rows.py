"""Shared DataFrame helpers for text columns, fingerprints, row packing and Arrow batching."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallymill.llm.arrays import slices_by_size
from tallymill.operators.joins import is_small

CHUNK_BYTES = 2**20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**23


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it.

    Each task holds several copies of a batch (64 MB by default), off-heap and in the Python worker.
    The setting is not restored, because results are evaluated lazily after the operators return.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def utf8(column: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def valid_text(column: str = "text") -> Column:
    """Return text that Python can decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def fingerprint(content: Column) -> Column:
    """Return a 128-bit hash for grouping duplicates without shuffling their content."""
    return unhex(substring(sha2(content, 256), 1, 32))


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, then add ``columns``."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(struct("*").alias("row"), *aliased_columns)


def unpack_row(
    packed: DataFrame, *added_columns: str, without: str | None = None
) -> DataFrame:
    """Flatten ``row`` and append ``added_columns``, which replace any fields of the same name."""
    excluded_names = {*added_columns, without}
    field_names = packed.schema["row"].dataType.names
    row_columns = [
        col("row")[name].alias(name)
        for name in field_names
        if name.lower() not in excluded_names
    ]
    return packed.select(*row_columns, *added_columns)


def deduplicate_by_fingerprint(texts: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Return one row of ``texts`` per ``fingerprint`` in the materialized ``fingerprints`` table.

    Duplicates are combined map-side. If the key set is small, it is broadcast so that unmatched
    rows are never shuffled.
    """
    keys = fingerprints.select("fingerprint").distinct()
    if is_small(keys):
        return texts.join(broadcast(keys), "fingerprint", "semi").dropDuplicates(
            ["fingerprint"]
        )
    return texts.dropDuplicates(["fingerprint"]).join(
        keys.hint("merge"), "fingerprint", "semi"
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split texts into chunks of about ``chunk_bytes`` to bound the size of intermediate arrays."""
    return (
        texts[chunk_slice]
        for chunk_slice in slices_by_size(
            pc.binary_length(texts).to_numpy(), chunk_bytes
        )
    )


def release_memory() -> None:
    """Return unused Arrow memory to the OS, since a long-lived worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    texts: Column,
    func: Callable[[list], list],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func``, which maps a list of texts to a list of values, in size-limited chunks."""
    limit_arrow_batches(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        results = (func(chunk.to_pylist()) for chunk in iter_chunks(batch, chunk_bytes))
        column = pa.concat_arrays([pa.array(values, arrow_type) for values in results])
        release_memory()
        return column

    # Mark the expensive UDF nondeterministic so Spark does not inline it in filters and rerun it.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(texts)
