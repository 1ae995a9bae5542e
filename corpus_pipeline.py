"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last preserve the ``documents`` schema. Intermediate results are checkpointed as Parquet on
shared storage, so losing an executor never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.mixing import mix_sources, compute_sampling_rates
from tallymill.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tallymill.llm.queries import toxicity_model
from tallymill.llm.repeats import drop_repeats
from tallymill.llm.tables import read_corpus_table
from tallymill.llm.toxicity import drop_toxic
from tallymill.sources.scratch import ScratchTables

# About 50 short words: long enough that a licence line does not count as a repeated passage.
MIN_REPEAT_BYTES = 200


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on ``labels`` and drop documents scoring 0.3 or higher."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir), threshold=0.3)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (similarity threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, recompute ``n_chars`` and drop documents left empty."""
    return drop_repeats(docs, MIN_REPEAT_BYTES, length_column="n_chars")


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from a ``benchmark`` item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Weight each source by the square root of its remaining size and shuffle the result."""
    return mix_sources(docs, compute_sampling_rates(docs, temperature=2.0))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, deleting each checkpoint once the next is written."""
    scratch = ScratchTables(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, mixing_stage = (stage for _, stage in STAGES)
    for stage in cleaning_stages:
        docs = scratch.finish(stage(spark, docs, sf_dir))
    return mixing_stage(spark, docs, sf_dir)
