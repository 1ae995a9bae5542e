"""Jobs that count words or merge existing counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when
from pyspark.sql.types import StructType

from tallymill.functions.arithmetic import checked_sum
from tallymill.functions.validity import (
    count_line_rejection_reason,
    partial_count_rejection_reason,
)
from tallymill.operators.exports import merge_exports
from tallymill.operators.files import word_file_index
from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.screening import filter_valid_rows, filter_rejected_rows
from tallymill.operators.stop_lists import corpus_stop_word_filter
from tallymill.operators.words import (
    StopWords,
    most_frequent_word,
    text_task_count,
    word_count,
)
from tallymill.session import INITIAL_PARTITIONS, PARTITION_BYTES, default_settings
from tallymill.sources.folders import latest_version, new_version, publishing
from tallymill.sources.ordered import kv_text_sink, read_counts
from tallymill.sources.tables import require_columns
from tallymill.sources.text import text_scan


@dataclass(frozen=True)
class FolderCount:
    """Result of a completed word count. All methods read from the written output."""

    spark: SparkSession
    path: str

    def counts(self, numbered: bool = False) -> DataFrame:
        """Return ``word, n``, plus ``line_no`` if ``numbered`` is true."""
        return read_counts(self.spark, self.path, numbered)

    def top(self) -> DataFrame:
        """Return ``word, n`` for the most frequent word, or no rows if there are no words."""
        return most_frequent_word(self.counts())


def count_folder(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stop_words: StopWords = (),
    single_file: bool = False,
) -> FolderCount:
    """Count the words in a directory of text files and write sorted ``word<TAB>count`` lines.

    Fails if the input is missing or unreadable, or if the output exists. The output is published
    only once it is complete.
    """
    counts = word_count(text_scan(spark, input_path), stop_words=stop_words)
    kv_text_sink(counts, output_path, single_file=single_file)
    return FolderCount(spark, output_path)


def count_corpora(lines: DataFrame, corpora: DataFrame, output_path: str) -> DataFrame:
    """Count words for all corpora in one pass, excluding each corpus's stop words.

    Writes sorted text to ``counts/corpus_id=<id>`` and lines with a null or unknown corpus ID to
    ``rejected``. Returns ``corpus_id, word, n`` read from the output. Fails if the output exists.
    """
    require_columns(lines, "corpus_id bigint, line_text string")
    require_columns(corpora, "corpus_id bigint, stop_config string")
    spark = lines.sparkSession
    with publishing(spark, output_path) as staging_path:
        corpus_ids = broadcast_if_small(corpora.select("corpus_id"))
        reason = when(isnull("corpus_id"), "no corpus").otherwise("unknown corpus")
        unmatched_lines = lines.join(corpus_ids, "corpus_id", "left_anti").withColumn(
            "reason", reason
        )
        unmatched_lines.write.parquet(f"{staging_path}/rejected")

        counts = word_count(
            lines.join(corpus_ids, "corpus_id", "left_semi"), by=["corpus_id"]
        )
        filtered_counts = corpus_stop_word_filter(counts, corpora)
        kv_text_sink(filtered_counts, f"{staging_path}/counts", folder_by=["corpus_id"])
    # Spark infers the partition column's type, and omits the column when the output is empty.
    read_schema = StructType.fromDDL("corpus_id string, word string, n bigint")
    written_counts = read_counts(spark, f"{output_path}/counts", numbered=False).to(
        read_schema
    )
    return written_counts.withColumn("corpus_id", col("corpus_id").cast("bigint"))


def merge_partial_counts(partials: DataFrame, output_path: str) -> DataFrame:
    """Sum the valid partial counts into ``word, n, n_partials``, and return the stored table.

    Each run publishes ``totals`` and ``rejected`` as a new version of the output, so a rerun
    supersedes the previous totals instead of double-counting.
    """
    require_columns(partials, "word string, n bigint")
    spark = partials.sparkSession
    totals = (
        filter_valid_rows(partials, partial_count_rejection_reason())
        .groupBy("word")
        .agg(checked_sum("n").alias("n"), count("*").alias("n_partials"))
    )
    with new_version(spark, output_path) as staging_path:
        filter_rejected_rows(partials, partial_count_rejection_reason()).write.parquet(
            f"{staging_path}/rejected"
        )
        totals.write.parquet(f"{staging_path}/totals")
    return spark.read.schema(totals.schema).parquet(
        f"{latest_version(spark, output_path)}/totals"
    )


def merge_count_exports(exports: DataFrame, output_path: str) -> DataFrame:
    """Merge previously exported word counts into one output. Fails if the output exists.

    Writes sorted text to ``counts``, malformed lines to ``rejected`` and ``word, n, n_exports``
    to ``totals``. Returns the ``totals`` table.
    """
    require_columns(exports, "export_id bigint, line_no bigint, raw_line string")
    spark = exports.sparkSession
    totals = merge_exports(exports)
    reader = spark.read.schema(totals.schema)
    with publishing(spark, output_path) as staging_path:
        filter_rejected_rows(exports, count_line_rejection_reason()).write.parquet(
            f"{staging_path}/rejected"
        )
        totals.write.parquet(f"{staging_path}/totals")
        kv_text_sink(reader.parquet(f"{staging_path}/totals"), f"{staging_path}/counts")
    return reader.parquet(f"{output_path}/totals")


def build_word_index(lines: DataFrame, output_path: str) -> DataFrame:
    """Write and return an inverted index from words to files. Fails if the output exists.

    The output is sorted by word, so filters on a word benefit from row group pruning. The task
    count scales with the input text size to keep the data per task bounded.
    """
    spark = lines.sparkSession
    n_tasks = text_task_count(lines)
    shuffle_conf = {INITIAL_PARTITIONS: n_tasks, PARTITION_BYTES: "16m"}
    with default_settings(spark, shuffle_conf), publishing(
        spark, output_path
    ) as staging_path:
        index = word_file_index(lines, n_tasks)
        index.write.parquet(staging_path)
    return spark.read.schema(index.schema).parquet(output_path)
