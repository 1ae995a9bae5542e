"""Predict the most likely corpus for unlabelled files using multinomial naive Bayes.

A word's probability in a corpus is the mean of its relative frequencies in that corpus and in all
training text. The log probability therefore decomposes into a *base*, ln(global frequency / 2),
plus a *lift*, ln(1 + corpus frequency / global frequency). The lift is 0 when a corpus lacks the
word, so the model stores only observed pairs, and scoring joins on word instead of cross joining
files and corpora.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    struct,
    zeroifnull,
)

from tallymill.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from tallymill.operators.tallies import sum_by_key
from tallymill.operators.words import word_count
from tallymill.session import materialize
from tallymill.sources.folders import publishing

SCORE_DECIMALS = 6

# Sentinel token that never occurs in real text. It is added once to every file and to the corpora
# with the highest prior, so those corpora remain candidates for files they share no words with.
ANY_FILE = ""


@dataclass(frozen=True)
class CorpusModel:
    priors: DataFrame
    """``corpus_id, log_prior``"""

    weights: DataFrame
    """``word, corpus_id, weight``: lift terms, plus base terms stored with a null ``corpus_id``."""

    @classmethod
    def train(cls, lines: DataFrame) -> "CorpusModel":
        """Train on lines with a non-null ``corpus_id``, using each corpus's share as its prior."""
        labelled = lines.filter(isnotnull("corpus_id"))
        line_counts = labelled.groupBy("corpus_id").count()
        log_prior = log(col("count") / line_counts.agg(F.sum("count")).scalar())
        priors = materialize(
            line_counts.select("corpus_id", log_prior.alias("log_prior"))
        )

        counts = materialize(word_count(labelled, by=["corpus_id"]))
        corpus_totals = sum_by_key(counts, ["corpus_id"]).withColumnRenamed(
            "n", "n_corpus"
        )
        global_freqs = sum_by_key(counts, ["word"]).select(
            "word", (col("n") / counts.agg(F.sum("n")).scalar()).alias("share")
        )
        corpus_counts = null_safe_join(
            counts, broadcast_if_small(corpus_totals), ["corpus_id"]
        )
        lift = log1p(col("n") / col("n_corpus") / col("share"))
        lifts = null_safe_join(corpus_counts, global_freqs, ["word"]).select(
            "word", "corpus_id", lift.alias("weight")
        )
        bases = global_freqs.select("word", log(col("share") / 2).alias("weight"))
        return cls(priors, union_by_name(lifts, bases, _top_prior_candidates(priors)))

    def save(self, path: str) -> None:
        with publishing(self.priors.sparkSession, path) as staging_path:
            self.priors.write.parquet(f"{staging_path}/priors")
            self.weights.write.parquet(f"{staging_path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CorpusModel":
        priors_reader = spark.read.schema("corpus_id bigint, log_prior double")
        weights_reader = spark.read.schema(
            "word string, corpus_id bigint, weight double"
        )
        return cls(
            priors_reader.parquet(f"{path}/priors"),
            weights_reader.parquet(f"{path}/weights"),
        )

    def attribute(self, lines: DataFrame) -> DataFrame:
        """Return ``file_id, corpus_id, log_score`` with the highest-scoring corpus for each file.

        Out-of-vocabulary words are ignored. Scores are compared to six decimal places, and ties go
        to the smallest ``corpus_id``.
        """
        sentinels = lines.select(
            "file_id", lit(ANY_FILE).alias("word"), lit(1).alias("n")
        )
        counts = union_by_name(word_count(lines, by=["file_id"]), sentinels.distinct())
        evidence = (
            null_safe_join(counts, self.weights, ["word"])
            .groupBy("file_id", "corpus_id")
            .agg(F.sum(col("n") * col("weight")).alias("evidence"))
        )
        evidence = materialize(evidence)
        bases = evidence.filter(isnull("corpus_id")).selectExpr(
            "file_id", "evidence AS base"
        )
        candidates = null_safe_join(
            evidence.join(self.priors, "corpus_id"), bases, ["file_id"], "left"
        )

        log_score = col("log_prior") + zeroifnull("base") + col("evidence")
        negated_score = -F.round(log_score, SCORE_DECIMALS)
        sort_key = struct(negated_score, "corpus_id", log_score.alias("log_score"))
        predictions = candidates.groupBy("file_id").agg(F.min(sort_key).alias("best"))
        return predictions.select("file_id", "best.corpus_id", "best.log_score")


def _top_prior_candidates(priors: DataFrame) -> DataFrame:
    """Return zero-weight sentinel rows for corpora that could rank first on their prior alone.

    Keeps the smallest ``corpus_id`` for each prior within rounding tolerance of the maximum.
    """
    near_max = (
        col("log_prior")
        >= priors.agg(F.max("log_prior")).scalar() - 10**-SCORE_DECIMALS
    )
    return (
        priors.filter(near_max)
        .groupBy("log_prior")
        .agg(F.min("corpus_id").alias("corpus_id"))
        .select(lit(ANY_FILE).alias("word"), "corpus_id", lit(0.0).alias("weight"))
    )
