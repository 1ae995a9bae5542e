"""Queries that tokenize text and count words."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.functions.validity import partial_count_rejection_reason
from tallymill.operators import files, sampling, vocabulary, words
from tallymill.operators.screening import filter_valid_rows
from tallymill.plans import sql
from tallymill.sources.tables import read_repartitioned, read_table


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, with its line id and position in the line."""
    lines = read_table(spark, data_dir, "text_lines").select("line_id", "line_text")
    return words.tokenize(lines, position="word_no")


TOKENIZE_SQL = f"""
SELECT line_id, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
FROM (SELECT line_id, {sql.WORDS} AS words FROM text_lines)
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the ``documents`` table."""
    return words.word_count(read_repartitioned(spark, data_dir, "documents"), "text")


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({sql.tokenize_sql("text")}) AS word FROM documents) GROUP BY word
"""


def most_frequent_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent word, excluding stop words. Ties are broken lexicographically."""
    stop_words = read_table(spark, data_dir, "stop_words")
    counts = words.word_count(
        read_repartitioned(spark, data_dir, "text_lines"), stop_words=stop_words
    )
    return words.most_frequent_word(counts)


MOST_FREQUENT_WORD_SQL = f"""
SELECT word, count(*) AS n FROM {sql.TOKENS} WHERE NOT {sql.IS_STOP_WORD}
GROUP BY word ORDER BY n DESC, word LIMIT 1
"""


def top_words_by_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in each corpus, excluding stop words."""
    stop_words = read_table(spark, data_dir, "stop_words")
    lines = read_repartitioned(spark, data_dir, "text_lines")
    counts = words.word_count(lines, by=["corpus_id"], stop_words=stop_words)
    return words.top_words(counts, ["corpus_id"], 20)


TOP_WORDS_BY_CORPUS_SQL = f"""
SELECT corpus_id,
       row_number() OVER (PARTITION BY corpus_id ORDER BY count(*) DESC, word)::INT AS place,
       word, count(*) AS n
FROM {sql.TOKENS} WHERE NOT {sql.IS_STOP_WORD} GROUP BY corpus_id, word QUALIFY place <= 20
"""


def most_frequent_word_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's most frequent word and the number of words tied at that count."""
    counts = words.word_count(
        read_repartitioned(spark, data_dir, "text_lines"), by=["file_id"]
    )
    return words.most_frequent_word_by(counts, ["file_id"])


MOST_FREQUENT_WORD_BY_FILE_SQL = f"""
SELECT file_id, min(word) AS word, n, count(*) AS n_tied
FROM (SELECT file_id, word, count(*) AS n FROM {sql.TOKENS} GROUP BY file_id, word
      QUALIFY n = max(n) OVER (PARTITION BY file_id))
GROUP BY file_id, n
"""


def folded_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words ignoring case and surrounding punctuation, with their most common spellings."""
    return vocabulary.normalize_word_counts(
        words.word_count(read_repartitioned(spark, data_dir, "text_lines"))
    )


# DuckDB lowercases one character at a time, so final sigma and dotted I are handled explicitly.
FOLDED_WORD_COUNT_SQL = rf"""
WITH spellings AS (
    SELECT word AS spelling, regexp_replace(word, '^\pP+|\pP+$', '', 'g') AS bare, count(*) AS uses
    FROM {sql.TOKENS} GROUP BY word)
SELECT lower(replace(regexp_replace(bare, '(\pL)Σ$', '\1ς'), 'İ', 'i' || chr(775))) AS word,
       sum(uses)::BIGINT AS n, count(*) AS n_spellings,
       first(spelling ORDER BY uses DESC, spelling) AS top_spelling
FROM spellings WHERE bare <> '' GROUP BY 1
"""


def sampled_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate word totals from a 10% sample: the lines whose Halton point is in a corner box."""
    is_sampled = sampling.in_halton_box("line_id", Fraction(1, 4), Fraction(2, 5))
    return sampling.sampled_word_count(
        read_table(spark, data_dir, "text_lines"), is_sampled
    )


SAMPLED_WORD_COUNT_SQL = f"""
WITH sampled AS (
    SELECT * FROM text_lines
    WHERE CASE WHEN line_id >= 0 THEN
        4::HUGEINT * {sql.reversed_digits_sql("line_id", 2, 0, 63)} < {2**63}
        AND 5::HUGEINT * {sql.reversed_digits_sql("line_id", 3, 0, 40)} < {2 * 3**40} END)
SELECT word, count(*) AS n_sampled,
       count(*) * ((SELECT count(*) FROM text_lines) / (SELECT count(*) FROM sampled)) AS n_estimate
FROM (SELECT unnest({sql.WORDS}) AS word FROM sampled) GROUP BY word
"""


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams (consecutive word pairs), including those that span lines within a file."""
    return files.word_pair_counts(read_table(spark, data_dir, "text_lines"))


WORD_PAIR_COUNTS_SQL = f"""
WITH tokens AS (
    SELECT *, generate_subscripts(words, 1) AS word_no, unnest(words) AS word
    FROM (SELECT DISTINCT file_id, byte_offset, line_id, {sql.WORDS} AS words FROM text_lines)),
pairs AS (
    SELECT word AS first_word,
           lead(word) OVER running_text AS second_word
    FROM tokens
    WINDOW running_text AS (PARTITION BY file_id ORDER BY byte_offset, line_id, word_no))
SELECT first_word, second_word, count(*) AS n FROM pairs WHERE second_word IS NOT NULL GROUP BY ALL
"""


def word_count_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find added, removed and changed words, using the shards' partial counts as the baseline."""
    baseline = filter_valid_rows(
        read_table(spark, data_dir, "partial_counts"), partial_count_rejection_reason()
    )
    tokens = words.tokenize(
        read_repartitioned(spark, data_dir, "text_lines").select("line_text")
    )
    return vocabulary.count_diff(tokens.withColumn("n", lit(1)), baseline)


WORD_COUNT_DIFF_SQL = f"""
WITH fresh AS (SELECT word, count(*) AS n FROM {sql.TOKENS} GROUP BY word),
baseline AS (SELECT word, sum(n)::BIGINT AS n FROM {sql.VALID_PARTIAL_COUNTS} GROUP BY word)
SELECT word, coalesce(fresh.n, 0) AS n_fresh, coalesce(baseline.n, 0) AS n_baseline,
       CASE WHEN n_baseline = 0 THEN 'new' WHEN n_fresh = 0 THEN 'gone'
            WHEN n_fresh = n_baseline THEN 'same' ELSE 'changed' END AS verdict
FROM fresh FULL JOIN baseline USING (word) WHERE n_fresh > 0 OR n_baseline > 0
"""
