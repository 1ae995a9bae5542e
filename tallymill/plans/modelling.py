"""Queries backed by a sketch or a fitted model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from tallymill.models import power_laws, sketches
from tallymill.models.attribution import CorpusModel
from tallymill.models.topics import TopicModel
from tallymill.operators.joins import union_by_name
from tallymill.operators.words import tokenize, word_count
from tallymill.plans import sql
from tallymill.session import scratch_path
from tallymill.sources.tables import read_repartitioned, read_table


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per corpus and overall from one stored sketch per corpus."""
    tokens_df = tokenize(read_repartitioned(spark, data_dir, "text_lines"))
    sketches_df = _write_and_reload(
        sketches.build_vocabulary_sketches(tokens_df, ["corpus_id"]),
        "vocabulary-sketches",
    )
    return union_by_name(
        sketches.estimate_vocabulary_sizes(sketches_df, ["corpus_id"]).withColumn(
            "is_total", lit(False)
        ),
        sketches.estimate_vocabulary_sizes(sketches_df, []).withColumn(
            "is_total", lit(True)
        ),
    ).select("is_total", "corpus_id", "n_words", "distinct_estimate")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that make up at least 0.1% of all tokens, without a full word count."""
    return sketches.find_frequent_words(
        tokenize(read_repartitioned(spark, data_dir, "text_lines"))
    )


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stop word's frequency from a stored, fixed-size count-min sketch."""
    count_min = sketches.CountMin()
    tokens_df = tokenize(read_repartitioned(spark, data_dir, "text_lines"))
    sketch_df = _write_and_reload(count_min.build(tokens_df), "count-min")
    return count_min.look_up(sketch_df, read_table(spark, data_dir, "stop_words"))


def zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law (frequency against rank) per corpus to measure word count skew."""
    counts_df = word_count(
        read_repartitioned(spark, data_dir, "text_lines"), by=["corpus_id"]
    )
    return power_laws.zipf_fit(counts_df, ["corpus_id"])


ZIPF_FIT_SQL = f"""
WITH ranked AS (
    SELECT corpus_id, ln(count(*)) AS y,
           ln(row_number() OVER (PARTITION BY corpus_id ORDER BY count(*) DESC)) AS x
    FROM {sql.TOKENS} GROUP BY corpus_id, word)
SELECT corpus_id, count(*) AS n_distinct,
       CASE WHEN min(y) < max(y) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(y) < max(y) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM ranked GROUP BY corpus_id
"""


def convergence_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the rate at which estimation error decreases with sample size, for sizing future runs."""
    return power_laws.convergence_rate_fit(read_table(spark, data_dir, "index_ranges"))


CONVERGENCE_RATE_FIT_SQL = f"""
WITH errors AS (
    SELECT ln(range_size) AS log_size, ln(abs(4 * n_inside / range_size - pi())) AS log_error
    FROM (SELECT range_id, range_size, {sql.TALLY} FROM {sql.RANGE_POINTS} GROUP BY ALL))
SELECT count(*) AS n_ranges,
       CASE WHEN min(log_size) < max(log_size) THEN regr_slope(log_error, log_size) END AS slope,
       CASE WHEN min(log_size) < max(log_size)
            THEN regr_intercept(log_error, log_size) END AS intercept
FROM errors
"""


def corpus_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the corpus of each unlabelled file with a stored naive Bayes model."""
    lines_df = read_repartitioned(spark, data_dir, "text_lines")
    model_path = scratch_path(spark, "corpus-model")
    CorpusModel.train(lines_df).save(model_path)
    return CorpusModel.load(spark, model_path).attribute(
        lines_df.filter(isnull("corpus_id"))
    )


CORPUS_ATTRIBUTION_SQL = f"""
WITH training AS (SELECT * FROM {sql.TOKENS} WHERE corpus_id IS NOT NULL),
priors AS (
    SELECT corpus_id, count(*) / sum(count(*)) OVER () AS prior
    FROM text_lines WHERE corpus_id IS NOT NULL GROUP BY corpus_id),
own AS (
    SELECT corpus_id, word, count(*) / sum(count(*)) OVER (PARTITION BY corpus_id) AS own_share
    FROM training GROUP BY corpus_id, word),
overall AS (SELECT word, count(*) / sum(count(*)) OVER () AS share FROM training GROUP BY word),
unlabelled AS (
    SELECT file_id, word FROM {sql.TOKENS} WHERE corpus_id IS NULL
    UNION ALL SELECT DISTINCT file_id, NULL FROM text_lines WHERE corpus_id IS NULL),
scores AS (
    SELECT file_id, corpus_id,
           ln(prior) + coalesce(fsum(ln((coalesce(own_share, 0) + share) / 2)), 0) AS log_score
    FROM (SELECT *, unnest((SELECT list(corpus_id) FROM priors)) AS corpus_id FROM unlabelled)
    JOIN priors USING (corpus_id)
    LEFT JOIN overall USING (word)
    LEFT JOIN own USING (corpus_id, word)
    GROUP BY file_id, corpus_id, prior)
SELECT * FROM scores
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY round(log_score, 6) DESC, corpus_id) = 1
"""


def word_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-topic model to per-file word counts, excluding stop words.

    Rows of kind ``word`` hold each topic's top ten words, ranked by ``place``, with their
    probability in that topic. Rows of kind ``file`` hold each file's topic distribution, with
    weights that sum to 1.
    """
    lines_df = read_repartitioned(spark, data_dir, "text_lines")
    counts_df = word_count(
        lines_df, by=["file_id"], stop_words=read_table(spark, data_dir, "stop_words")
    )
    topics = TopicModel().fit(counts_df)
    return union_by_name(
        topics.leading_words.withColumn("kind", lit("word")),
        topics.file_mixes.withColumn("kind", lit("file")),
    ).select("kind", "topic", "place", "word", "file_id", "weight")


def _write_and_reload(summary: DataFrame, prefix: str) -> DataFrame:
    """Write a summary to Parquet and read it back, so results depend only on the stored data."""
    path = scratch_path(summary.sparkSession, prefix)
    summary.write.parquet(path)
    return summary.sparkSession.read.schema(summary.schema).parquet(path)
