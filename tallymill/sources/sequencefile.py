"""Read and write Hadoop SequenceFiles with typed keys and values.

Spark supports this format only through RDDs, so these functions need a classic session.
"""

import struct
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error
from pyspark.sql.types import StructField, StructType

from tallymill.sources.folders import publishing

# The Writable class recorded in the file header for each column type.
WRITABLES = {
    "boolean": "org.apache.hadoop.io.BooleanWritable",
    "int": "org.apache.hadoop.io.IntWritable",
    "bigint": "org.apache.hadoop.io.LongWritable",
    "string": "org.apache.hadoop.io.Text",
}
FIXED_LAYOUTS = {"boolean": ">?", "int": ">i", "bigint": ">q"}

RAW_BYTES = "org.apache.hadoop.io.BytesWritable"
RAW_OUTPUT_FORMAT = (
    "org.apache.hadoop.mapreduce.lib.output.SequenceFileAsBinaryOutputFormat"
)


def sequencefile_scan(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one row per record. ``schema`` defines the key and value columns, in that order.

    Any Writable class is accepted if its values can be cast, such as numbers stored as text. A
    value that cannot be cast fails the job.
    """
    key_field, value_field = StructType.fromDDL(schema)
    records = spark.sparkContext.sequenceFile(path)
    raw_df = spark.createDataFrame(
        records, "key string, value string", verifySchema=False
    )
    return raw_df.select(
        _cast_or_raise("key", key_field), _cast_or_raise("value", value_field)
    )


def sequencefile_sink(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write uncompressed records, deriving the Writable classes from the column types.

    Fails if the path exists or if a key or value is null. PySpark would choose a class from the
    magnitude of each number, so the records are passed as pre-serialized bytes.
    """
    dtypes = dict(df.dtypes)
    for name in (key, value):
        if dtypes[name] not in WRITABLES:
            raise TypeError(
                f"{name} is {dtypes[name]}; it must be one of {', '.join(WRITABLES)}"
            )
    encode_key = _make_encoder(dtypes[key])
    encode_value = _make_encoder(dtypes[value])
    pairs = df.select(
        _require_not_null(key).alias("key"), _require_not_null(value).alias("value")
    )
    hadoop_conf = {
        "mapreduce.output.seqbinaryoutputformat.key.class": WRITABLES[dtypes[key]],
        "mapreduce.output.seqbinaryoutputformat.value.class": WRITABLES[dtypes[value]],
        "mapreduce.output.fileoutputformat.compress": "false",
    }
    with publishing(df.sparkSession, path) as staging_path:
        records = pairs.rdd.map(
            lambda pair: (encode_key(pair[0]), encode_value(pair[1]))
        )
        records.saveAsNewAPIHadoopFile(
            staging_path, RAW_OUTPUT_FORMAT, RAW_BYTES, RAW_BYTES, conf=hadoop_conf
        )


def _cast_or_raise(col_name: str, field: StructField) -> Column:
    error_message = concat(
        lit(f"{field.name} is no {field.dataType.simpleString()}: "), col_name
    )
    cast_value = col(col_name).try_cast(field.dataType)
    return coalesce(cast_value, raise_error(error_message)).alias(field.name)


def _require_not_null(col_name: str) -> Column:
    return coalesce(
        col_name, raise_error(f"a SequenceFile cannot hold a null {col_name}")
    )


def _make_encoder(type_name: str) -> Callable[..., bytes]:
    """Return a function that serializes a value as a Writable without depending on this package."""

    def encode_text(text: str) -> bytes:
        data = text.encode()
        if len(data) <= 127:
            return bytes([len(data)]) + data
        # Hadoop VInt: larger lengths are written big-endian, after a byte that encodes their width.
        width = (len(data).bit_length() + 7) // 8
        return bytes([0x90 - width]) + len(data).to_bytes(width, "big") + data

    return (
        encode_text
        if type_name == "string"
        else partial(struct.pack, FIXED_LAYOUTS[type_name])
    )
