"""Parse, merge and audit word count text exports, given as ``export_id, line_no, raw_line``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
)

from tallymill.functions.arithmetic import checked_sum
from tallymill.functions.text import parse_count_line
from tallymill.operators.scans import preceding_non_null, scan


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse lines into ``export_id, line_no, word, n``, with a null word and count if malformed."""
    return exports.select("export_id", "line_no", *parse_count_line("raw_line"))


def merge_exports(exports: DataFrame) -> DataFrame:
    """Aggregate valid lines into ``word, n, n_exports``: total count and distinct export count."""
    valid_lines = parse_exports(exports).filter(isnotnull("word"))
    return valid_lines.groupBy("word").agg(
        checked_sum("n").alias("n"), count_distinct("export_id").alias("n_exports")
    )


def audit_exports(exports: DataFrame) -> DataFrame:
    """Count each export's malformed lines, out-of-order lines and duplicate words.

    A line is out of order if its word sorts before the word on the previous valid line.
    """
    lines = scan(
        parse_exports(exports).drop("n"),
        ["export_id"],
        ["line_no"],
        word_before=preceding_non_null("word"),
    )
    audit = lines.groupBy("export_id").agg(
        count("*").alias("n_lines"),
        count_if(isnull("word")).alias("n_invalid"),
        count_if(col("word") < col("word_before")).alias("n_out_of_order"),
        (count("word") - count_distinct("word")).alias("n_repeated"),
    )
    is_clean = greatest("n_invalid", "n_out_of_order", "n_repeated") == 0
    return audit.withColumn("is_clean", is_clean)
