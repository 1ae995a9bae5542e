"""Discover topics in files with a fully distributed topic model.

The model is latent Dirichlet allocation, fitted by expectation maximization on expected counts; see
Asuncion et al., "On Smoothing and Inference for Topic Models" (2009). It uses the full vocabulary,
without pruning or feature hashing. Files are partitioned into blocks and words into shards once,
and neither is reshuffled. In each pass, the shards send their word-topic counts to the blocks, the
blocks refit their files, and the shards aggregate the updated counts. A word that occurs in every
file is therefore shuffled once per block, a word that occurs in one file is not shuffled, and only
one total per topic is collected to the driver.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    lit,
    log,
    pmod,
    posexplode,
    xxhash64,
)

from tallymill.models import topic_blocks
from tallymill.operators.joins import broadcast_if_small, null_safe_join
from tallymill.operators.ordering import top_k_per_group
from tallymill.sources.scratch import ScratchTables

# Target number of (file, word) pairs per task. Larger blocks duplicate fewer words across blocks.
BLOCK_CELLS = 2**22

_MODEL_SCHEMA = "shard int, counts binary, sizes array<double>"
_REPORTS_SCHEMA = f"block int, {_MODEL_SCHEMA}"
_BLOCK_MODEL_SCHEMA = "block int, shard int, is_shared binary, counts binary"
_SHARDS_SCHEMA = (
    "shard int, block int, places binary, n_shared bigint, words array<string>"
)


class _PartitionedFrame:
    """A DataFrame partitioned by a partition id column. Once cached, it is not reshuffled."""

    def __init__(self, df: DataFrame, key: str, n_partitions: int):
        self.rows = df.repartitionById(n_partitions, key)
        self._key, self._n_partitions = key, n_partitions

    def meet(
        self, other: DataFrame, func: Callable[..., pa.Table], schema: str, **kwargs
    ) -> DataFrame:
        """Cogroup with ``other`` on the partition key and apply ``func`` to each pair of groups."""
        other = other.toDF(*other.columns).repartitionById(
            self._n_partitions, self._key
        )
        cogrouped = self.rows.groupBy(self._key).cogroup(other.groupBy(self._key))
        return cogrouped.applyInArrow(
            lambda left, right: func(left, right, **kwargs), schema
        )


@dataclass(frozen=True)
class Topics:
    leading_words: DataFrame
    """``topic, place, word, weight``: each topic's top words and their probabilities in that topic.

    Words are ranked by how strongly they distinguish the topic from the overall text, so globally
    frequent words do not dominate every topic.
    """

    file_mixes: DataFrame
    """``file_id, topic, weight``: positive topic proportions that sum to 1 for each file."""


@dataclass(frozen=True)
class TopicModel:
    """Topic model hyperparameters.

    Each of the ``passes`` over the data refines every file's topic mixture for ``steps`` local
    iterations. The priors are pseudocounts added to each topic in a mixture and to each word in a
    topic. A file with more than ``max_part_words`` distinct words is split into parts, which are
    fitted separately before their counts are summed.
    """

    n_topics: int = 10
    n_leading_words: int = 10
    passes: int = 8
    steps: int = 20
    mix_prior: float = 0.1
    word_prior: float = 0.01
    max_part_words: int = 2**14
    seed: int = 1

    def fit(self, file_counts: DataFrame) -> Topics:
        """Fit the model to per-file word counts with columns ``file_id, word, n``."""
        scratch = ScratchTables(file_counts.sparkSession, "topics")
        counts = scratch.keep(file_counts)
        parallelism = counts.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(math.ceil(counts.count() / BLOCK_CELLS), parallelism)
        packed = scratch.finish(self._pack(counts, n_blocks, scratch))
        updates = packed.filter("shard IS NOT NULL")
        words = _PartitionedFrame(
            updates.select("shard", "block", "words", "n_cells"), "shard", n_blocks
        ).rows
        shards = words.groupBy("shard").applyInArrow(
            topic_blocks.number_shard, _SHARDS_SCHEMA
        )
        shards = scratch.keep(shards)

        chunks = packed.filter("shard IS NULL")
        chunks = chunks.select("block", "file_ids", "lengths", "numbers", "n")
        blocks = _PartitionedFrame(chunks, "block", n_blocks)
        routes = _PartitionedFrame(
            shards.filter("block IS NOT NULL").drop("words"), "shard", n_blocks
        )

        def aggregate_updates(updates: DataFrame, all_words: bool) -> DataFrame:
            updates = updates.select("block", "shard", "counts", "sizes")
            sums = routes.meet(
                updates, topic_blocks.sum_shard, _MODEL_SCHEMA, all_words=all_words
            )
            return scratch.keep(sums)

        def refit(model: DataFrame, func: Callable, schema: str, **kwargs) -> DataFrame:
            model_slices = routes.meet(
                model, topic_blocks.hand_out, _BLOCK_MODEL_SCHEMA
            )
            priors = {"mix_prior": self.mix_prior, "word_prior": self.word_prior}
            sizes = self._topic_sizes(model)
            return blocks.meet(
                model_slices,
                func,
                schema,
                sizes=sizes,
                steps=self.steps,
                **priors | kwargs,
            )

        try:
            for partitioned in (blocks, routes):
                partitioned.rows.cache().count()
            model = aggregate_updates(updates, all_words=True)
            for pass_idx in range(self.passes):
                is_last = pass_idx == self.passes - 1
                updates = refit(
                    model,
                    topic_blocks.counts_by_word,
                    _REPORTS_SCHEMA,
                    all_words=is_last,
                )
                model = aggregate_updates(updates, all_words=is_last)
                scratch.release_all_but(packed, shards, model)
            schema = self._schema(counts, "file_id")
            part_counts = refit(
                model, topic_blocks.counts_by_part, schema, topics=self._columns
            )
            part_counts = scratch.keep(part_counts)
        finally:
            for partitioned in (blocks, routes):
                partitioned.rows.unpersist()
        scratch.release(packed)

        vocabulary = shards.filter("block IS NULL").select("shard", "words")
        words = _PartitionedFrame(vocabulary, "shard", n_blocks).meet(
            model,
            topic_blocks.list_words,
            self._schema(counts, "word"),
            topics=self._columns,
        )
        sizes = self._topic_sizes(model).tolist()
        return Topics(self._leading_words(words, sizes), self._file_mixes(part_counts))

    @property
    def _columns(self) -> list[str]:
        return [f"topic_{topic}" for topic in range(self.n_topics)]

    def _schema(self, file_counts: DataFrame, key: str) -> str:
        """Build a DDL schema with the input's ``key`` column and one count column per topic."""
        topic_fields = (f"{name} double" for name in self._columns)
        return ", ".join([f"{key} {dict(file_counts.dtypes)[key]}", *topic_fields])

    def _pack(
        self, file_counts: DataFrame, n_blocks: int, scratch: ScratchTables
    ) -> DataFrame:
        """Partition the counts into blocks and apply ``pack_block`` to each.

        Each file part is identified by a hash and belongs to exactly one block.
        """
        n_parts = ceil(count("*") / self.max_part_words).alias("n_parts")
        large_files = scratch.keep(
            file_counts.groupBy("file_id").agg(n_parts).filter("n_parts > 1")
        )
        joined = null_safe_join(
            file_counts, broadcast_if_small(large_files), ["file_id"], "left"
        )
        salt = pmod(xxhash64("word"), coalesce("n_parts", lit(1)))
        part_id = xxhash64(lit(self.seed), "file_id", "piece")
        cells = (
            joined.select("file_id", salt.alias("piece"), "word", "n")
            .withColumn("block", pmod(F.hash(part_id), lit(n_blocks)))
            .repartitionById(n_blocks, "block")
            .withColumns(
                {"part": part_id, "shard": pmod(F.hash("word"), lit(n_blocks))}
            )
            .drop("piece")
        )
        schema = (
            f"{_REPORTS_SCHEMA}, words array<string>, n_cells binary, lengths binary, numbers binary, "
            f"n binary, file_ids array<{dict(file_counts.dtypes)['file_id']}>"
        )
        n_topics = self.n_topics
        pack = topic_blocks.pack_block
        return cells.groupBy("block").applyInArrow(
            lambda block: pack(block, n_topics), schema
        )

    def _topic_sizes(self, model: DataFrame) -> np.ndarray:
        sums = (F.sum(col("sizes")[topic]) for topic in range(self.n_topics))
        return (
            np.array([total or 0.0 for total in model.agg(*sums).first()])
            + self.mix_prior
        )

    def _by_topic(self, counts: DataFrame, key: str) -> DataFrame:
        """Unpivot to ``key, topic, n, total``, where ``total`` is the key's sum over all topics."""
        total = sum(map(col, self._columns)).alias("total")
        return counts.select(
            key, posexplode(array(self._columns)).alias("topic", "n"), total
        )

    def _leading_words(self, counts: DataFrame, sizes: list[float]) -> DataFrame:
        weight = col("n") / lit(sizes)[col("topic")]
        words = (
            self._by_topic(counts, "word").filter("n > 0").withColumn("weight", weight)
        )
        # The word's contribution to the topic's KL divergence from the overall word distribution.
        kl_term = col("weight") * log(col("weight") * sum(sizes) / col("total"))
        top = top_k_per_group(
            words, ["topic"], [kl_term.desc(), "word"], self.n_leading_words
        )
        return top.select("topic", "place", "word", "weight")

    def _file_mixes(self, parts: DataFrame) -> DataFrame:
        weight = (col("n") + self.mix_prior) / (
            col("total") + self.n_topics * self.mix_prior
        )
        sums = parts.groupBy("file_id").agg(
            *(F.sum(name).alias(name) for name in self._columns)
        )
        return self._by_topic(sums, "file_id").select(
            "file_id", "topic", weight.alias("weight")
        )
