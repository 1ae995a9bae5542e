"""Audit every file in an input directory before running a word count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode_outer,
    is_valid_utf8,
    isnull,
    lit,
    regexp_count,
    when,
    zeroifnull,
)

from tallymill.functions.text import WORD_PATTERN
from tallymill.sources.raw_files import SPLIT_BYTES, list_files, read_raw_lines
from tallymill.sources.text import unescape_file_name


def audit_folder(
    spark: SparkSession, input_path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return ``file_name, status, n_bytes, n_lines, n_words, n_damaged`` for each input file.

    ``status`` is ``hidden`` if the name of the file or an enclosing subdirectory starts with ``_``
    or ``.``. It is ``unreadable`` for empty, truncated or corrupt ``.gz`` files, and for files that
    were deleted after listing or lack read permission. All other files are ``read``, and only they
    have non-null line and word counts. ``n_damaged`` counts lines containing invalid UTF-8.

    Files in subdirectories are named by relative path. A missing directory raises an error, but a
    bad file never does. No file is modified. ``split_bytes`` is the input split size for
    uncompressed files.
    """
    files = list_files(spark, input_path)
    is_hidden = col("path").rlike(r"(\A|/)[_.]")
    lines = read_raw_lines(files.filter(~is_hidden), input_path, split_bytes).select(
        "path", isnull("lines").alias("failed"), explode_outer("lines").alias("line")
    )
    text = col("line").cast("string")
    metrics = {
        "n_lines": count(text),
        "n_words": F.sum(regexp_count(text, lit(WORD_PATTERN))),
        "n_damaged": count_if(~is_valid_utf8(text)),
    }
    file_stats = lines.groupBy("path").agg(
        bool_or("failed").alias("failed"),
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    status = (
        when(is_hidden, "hidden").when(col("failed"), "unreadable").otherwise("read")
    )
    return files.join(file_stats, "path", "left").select(
        unescape_file_name(col("path")).alias("file_name"),
        status.alias("status"),
        "n_bytes",
        *(when(status == "read", zeroifnull(name)).alias(name) for name in metrics),
    )
