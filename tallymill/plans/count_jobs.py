"""Queries on persisted word counts. Each job writes to a new scratch folder on shared storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.jobs import word_counts
from tallymill.jobs.folder_audit import audit_folder
from tallymill.jobs.incremental import WordTotals
from tallymill.operators.exports import audit_exports
from tallymill.plans import sql
from tallymill.session import scratch_path
from tallymill.sources.tables import read_repartitioned, read_table, table_path
from tallymill.sources.text import unpack_files, write_text

# Stop-word config that removes the first words of lorem ipsum placeholder text.
PLACEHOLDER_STOP_WORDS = "Lorem,ipsum,dolor"


def input_folder_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hidden, unreadable or badly encoded input files, and what each file contributes."""
    work_dir = scratch_path(spark, "folder-audit")
    unpack_files(
        read_table(spark, data_dir, "text_files"),
        f"{work_dir}/input",
        f"{work_dir}/drafts",
    )
    return audit_folder(spark, f"{work_dir}/input")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in raw files, write the counts as sorted text, and return the numbered lines."""
    work_dir = scratch_path(spark, "word-count")
    unpack_files(read_table(spark, data_dir, "text_files"), f"{work_dir}/input")
    return word_counts.count_folder(
        spark, f"{work_dir}/input", f"{work_dir}/output"
    ).counts(numbered=True)


def stop_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in a folder, excluding configured stop words, and flag the most frequent word."""
    work_dir = scratch_path(spark, "stop-word-count")
    write_text(read_repartitioned(spark, data_dir, "text_lines"), f"{work_dir}/input")
    result = word_counts.count_folder(
        spark, f"{work_dir}/input", f"{work_dir}/output", PLACEHOLDER_STOP_WORDS
    )
    is_top = col("word") == result.top().select("word").scalar()
    return result.counts().select("word", "n", is_top.alias("is_top"))


STOP_WORD_COUNT_JOB_SQL = f"""
SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, word) = 1 AS is_top
FROM {sql.TOKENS} WHERE word NOT IN ('Lorem', 'ipsum', 'dolor') GROUP BY word
"""


def corpus_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words using each corpus's stop-word config, writing one output folder per corpus."""
    lines = read_repartitioned(spark, data_dir, "text_lines")
    corpora = read_table(spark, data_dir, "corpora")
    return word_counts.count_corpora(
        lines, corpora, scratch_path(spark, "corpus-word-count")
    )


CORPUS_WORD_COUNT_JOB_SQL = f"""
SELECT corpus_id, word, count(*) AS n
FROM {sql.TOKENS} ANTI JOIN {sql.CONFIGURED_STOP_WORDS} USING (corpus_id, word)
WHERE corpus_id IN (SELECT corpus_id FROM corpora) GROUP BY ALL
"""


def merge_partial_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the shards' partial counts into a persisted table of 64-bit totals."""
    partial_counts = spark.read.parquet(table_path(data_dir, "partial_counts"))
    return word_counts.merge_partial_counts(
        partial_counts, scratch_path(spark, "merged-counts")
    )


MERGE_PARTIAL_COUNTS_JOB_SQL = f"""
SELECT word, sum(n)::BIGINT AS n, count(*) AS n_partials
FROM {sql.VALID_PARTIAL_COUNTS} GROUP BY word
"""


def merge_count_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the text exports of previous word counts and quarantine malformed lines."""
    exports = read_table(spark, data_dir, "count_exports")
    return word_counts.merge_count_exports(
        exports, scratch_path(spark, "merged-exports")
    )


MERGE_COUNT_EXPORTS_JOB_SQL = f"""
SELECT word, sum(n)::BIGINT AS n, count(DISTINCT export_id) AS n_exports
FROM {sql.VALID_EXPORT_LINES} GROUP BY word
"""


def count_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each export is well formed, sorted and free of duplicate words."""
    return audit_exports(read_table(spark, data_dir, "count_exports"))


COUNT_EXPORT_AUDIT_SQL = f"""
WITH valid AS (
    SELECT *, lag(word) OVER (PARTITION BY export_id ORDER BY line_no) AS word_before
    FROM {sql.VALID_EXPORT_LINES})
SELECT export_id, count(*) AS n_lines, count(*) - count(word) AS n_invalid,
       count(*) FILTER (word < word_before) AS n_out_of_order,
       count(word) - count(DISTINCT word) AS n_repeated,
       n_invalid + n_out_of_order + n_repeated = 0 AS is_clean
FROM count_exports LEFT JOIN valid USING (export_id, line_no) GROUP BY export_id
"""


def word_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert word totals by week, without reprocessing earlier weeks."""
    totals = WordTotals(spark, scratch_path(spark, "word-totals"))
    return totals.load(read_table(spark, data_dir, "text_lines"), until=None)


WORD_TOTALS_UPSERT_SQL = f"""
SELECT word, count(*) AS n, date_trunc('week', min(shipped_at))::DATE AS first_week,
       date_trunc('week', max(shipped_at))::DATE AS last_week
FROM {sql.TOKENS_OF_DISTINCT_LINES} GROUP BY word
"""


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index with each word's count and first offset per file."""
    lines = read_table(spark, data_dir, "text_lines")
    return word_counts.build_word_index(lines, scratch_path(spark, "word-index"))


WORD_FILE_INDEX_SQL = f"""
SELECT word, file_id, count(*) AS n, min(byte_offset) AS first_offset,
       count(*) OVER (PARTITION BY word) AS n_files
FROM {sql.TOKENS_OF_DISTINCT_LINES} GROUP BY word, file_id
"""
