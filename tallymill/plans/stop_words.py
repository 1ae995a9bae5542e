"""Queries that apply stop word lists, audit what they remove, and suggest additions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tallymill.operators import stop_lists, words
from tallymill.plans import sql
from tallymill.sources.tables import read_repartitioned, read_table


def stop_word_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line and filter out stop words."""
    lines_df = read_table(spark, data_dir, "text_lines")
    tokens_df = words.tokenize(lines_df.select("line_id", "line_text"))
    return words.stop_word_filter(tokens_df, read_table(spark, data_dir, "stop_words"))


STOP_WORD_FILTER_SQL = (
    f"SELECT line_id, word FROM {sql.TOKENS} WHERE NOT {sql.IS_STOP_WORD}"
)


def stop_word_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of tokens that are stop words, per corpus and ship date."""
    lines_df = read_repartitioned(spark, data_dir, "text_lines")
    dated_lines_df = lines_df.withColumn("shipped_on", to_date("shipped_at"))
    stop_words_df = read_table(spark, data_dir, "stop_words")
    return stop_lists.stop_word_share(
        dated_lines_df, stop_words_df, ["corpus_id", "shipped_on"]
    )


STOP_WORD_SHARE_SQL = f"""
WITH marks AS (
    SELECT corpus_id, shipped_at, {sql.IS_STOP_WORD} AS stopped FROM {sql.TOKENS}
    UNION ALL SELECT corpus_id, shipped_at, NULL FROM text_lines)
SELECT corpus_id, shipped_at::DATE AS shipped_on, count(*) FILTER (stopped) AS n_stopped,
       count(*) FILTER (NOT stopped) AS n_kept, n_stopped / nullif(n_stopped + n_kept, 0) AS share
FROM marks GROUP BY corpus_id, shipped_on
"""


def stop_config_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each configured stop word's occurrences in its corpus to identify unused entries."""
    corpora_df = read_table(spark, data_dir, "corpora")
    return stop_lists.stop_config_audit(
        read_repartitioned(spark, data_dir, "text_lines"), corpora_df
    )


STOP_CONFIG_AUDIT_SQL = f"""
SELECT corpus_id, word, count(file_id) AS n, count(DISTINCT file_id) AS n_files
FROM {sql.CONFIGURED_STOP_WORDS} LEFT JOIN {sql.TOKENS} USING (corpus_id, word) GROUP BY ALL
"""


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that occur in at least 25% of files and are not already stop words."""
    counts_df = words.word_count(
        read_repartitioned(spark, data_dir, "text_lines"), by=["file_id"]
    )
    return stop_lists.stop_word_candidates(
        counts_df, read_table(spark, data_dir, "stop_words")
    )


STOP_WORD_CANDIDATES_SQL = f"""
WITH files AS (SELECT DISTINCT file_id FROM {sql.TOKENS})
SELECT word, count(*) AS n, count(DISTINCT file_id) AS n_files,
       count(DISTINCT file_id) / (SELECT count(*) FROM files) AS file_share
FROM {sql.TOKENS} WHERE NOT {sql.IS_STOP_WORD}
GROUP BY word HAVING 4 * n_files >= (SELECT count(*) FROM files)
"""


def derive_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive stop words per corpus by removing top words until none exceeds 1% of the remainder."""
    counts_df = words.word_count(
        read_repartitioned(spark, data_dir, "text_lines"), by=["corpus_id"]
    )
    return stop_lists.derive_stop_words(counts_df, ["corpus_id"])


DERIVE_STOP_WORDS_SQL = f"""
WITH ranked AS (
    SELECT corpus_id, row_number() OVER ranking::INT AS round_no, word, n,
           sum(n) OVER (ranking ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)::BIGINT
               AS n_remaining
    FROM (SELECT corpus_id, word, count(*) AS n FROM {sql.TOKENS} GROUP BY ALL)
    WINDOW ranking AS (PARTITION BY corpus_id ORDER BY n DESC, word))
SELECT * FROM ranked
QUALIFY bool_and(100 * n > n_remaining) OVER (PARTITION BY corpus_id ORDER BY round_no)
"""
