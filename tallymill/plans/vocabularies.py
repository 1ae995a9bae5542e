"""Queries that compute vocabulary statistics overall and per corpus, file and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, to_date

from tallymill.operators import files, vocabulary
from tallymill.operators.words import word_count
from tallymill.plans import sql
from tallymill.sources.tables import read_repartitioned, read_table


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by frequency and compute the cumulative token coverage at each rank."""
    return vocabulary.rank_coverage(
        word_count(read_repartitioned(spark, data_dir, "text_lines"))
    )


WORD_RANK_COVERAGE_SQL = f"""
SELECT word, n, row_number() OVER ranking AS place, sum(n) OVER ranking / sum(n) OVER () AS covered
FROM (SELECT word, count(*) AS n FROM {sql.TOKENS} GROUP BY word)
WINDOW ranking AS (ORDER BY n DESC, word)
"""


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words at each frequency to describe the vocabulary's long tail."""
    return vocabulary.frequency_spectrum(
        word_count(read_repartitioned(spark, data_dir, "text_lines"))
    )


FREQUENCY_SPECTRUM_SQL = f"""
SELECT n, count(*) AS n_distinct, n * count(*) / sum(n * count(*)) OVER () AS share
FROM (SELECT count(*) AS n FROM {sql.TOKENS} GROUP BY word) GROUP BY n
"""


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute file, line, word and vocabulary statistics per corpus, including empty corpora."""
    corpora_df = read_table(spark, data_dir, "corpora")
    return vocabulary.corpus_profile(
        read_repartitioned(spark, data_dir, "text_lines"), corpora_df
    )


CORPUS_PROFILE_SQL = f"""
WITH sizes AS (
    SELECT corpus_id, count(DISTINCT file_id) AS files, count(*) AS lines,
           count(*) FILTER (coalesce(len({sql.WORDS}), 0) = 0) AS blanks
    FROM text_lines GROUP BY corpus_id),
vocabularies AS (
    SELECT corpus_id, sum(n)::BIGINT AS words, count(*) AS types,
           count(*) FILTER (n = 1) AS singles, max(length(word))::INT AS longest
    FROM (SELECT corpus_id, word, count(*) AS n FROM {sql.TOKENS} GROUP BY ALL) GROUP BY corpus_id)
SELECT ids.corpus_id, corpus_name, coalesce(files, 0) AS n_files, coalesce(lines, 0) AS n_lines,
       coalesce(blanks, 0) AS n_blank, coalesce(words, 0) AS n_words,
       coalesce(types, 0) AS n_distinct, coalesce(singles, 0) AS n_once, longest
FROM (SELECT corpus_id FROM corpora UNION SELECT corpus_id FROM text_lines) ids
LEFT JOIN corpora ON ids.corpus_id = corpora.corpus_id
LEFT JOIN sizes ON ids.corpus_id IS NOT DISTINCT FROM sizes.corpus_id
LEFT JOIN vocabularies ON ids.corpus_id IS NOT DISTINCT FROM vocabularies.corpus_id
"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five keywords for each file by TF-IDF score."""
    return files.text_keywords(read_repartitioned(spark, data_dir, "text_lines"), 5)


FILE_KEYWORDS_SQL = f"""
WITH counts AS (SELECT file_id, word, count(*) AS n FROM {sql.TOKENS} GROUP BY ALL),
scored AS (
    SELECT *, n * ln((SELECT count(DISTINCT file_id) FROM counts)
                     / count(*) OVER (PARTITION BY word)) AS score
    FROM counts)
SELECT file_id,
       row_number() OVER (PARTITION BY file_id ORDER BY round(score, 9) DESC, word)::INT AS place,
       word, n, score
FROM scored QUALIFY place <= 5
"""

DAILY_COUNTS = f"""(
    SELECT written_at::DATE AS written_on, word, count(*) AS n
    FROM {sql.TOKENS} WHERE written_at IS NOT NULL GROUP BY ALL)"""


def daily_rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words for each event date by relative day-over-day growth in count."""
    return vocabulary.rising_words(_daily_counts(spark, data_dir), "written_on", 10)


DAILY_RISING_WORDS_SQL = f"""
WITH counts AS {DAILY_COUNTS},
rises AS (
    SELECT today.*, coalesce(earlier.n, 0) AS n_before, today.n / (n_before + 1) AS rise
    FROM counts today
    LEFT JOIN counts earlier
        ON earlier.word = today.word AND earlier.written_on = today.written_on - 1
    WHERE today.written_on - 1 IN (SELECT written_on FROM counts))
SELECT written_on,
       row_number() OVER (PARTITION BY written_on ORDER BY rise DESC, word)::INT AS place,
       word, n, n_before, rise
FROM rises WHERE rise > 1 QUALIFY place <= 10
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cumulative vocabulary size against cumulative token count by day."""
    return vocabulary.vocabulary_growth(_daily_counts(spark, data_dir), "written_on")


VOCABULARY_GROWTH_SQL = f"""
WITH counts AS {DAILY_COUNTS},
debuts AS (SELECT word, min(written_on) AS debut FROM counts GROUP BY word),
days AS (
    SELECT written_on, sum(n)::BIGINT AS n_words, count(*) FILTER (written_on = debut) AS n_new
    FROM counts JOIN debuts USING (word) GROUP BY written_on)
SELECT *, sum(n_words) OVER so_far::BIGINT AS words_so_far,
       sum(n_new) OVER so_far::BIGINT AS vocabulary_so_far
FROM days WINDOW so_far AS (ORDER BY written_on)
"""


def _daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = read_repartitioned(spark, data_dir, "text_lines").filter(
        isnotnull("written_at")
    )
    return word_count(
        lines_df.withColumn("written_on", to_date("written_at")), by=["written_on"]
    )
