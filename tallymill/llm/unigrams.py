"""Exact unigram language model for any vocabulary size, used as a baseline for other models.

The most frequent words are broadcast, up to a size limit, and looked up map-side. This keeps hot
keys out of the join, so only each text's rare words are shuffled to join with their counts.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from tallymill.llm.arrays import lengths_to_offsets
from tallymill.llm.rows import (
    iter_chunks,
    limit_arrow_batches,
    pack_row,
    release_memory,
    unpack_row,
    utf8,
)
from tallymill.sources.scratch import ScratchTables

FREQUENT_WORD_BYTES = 2**23

_SMOOTHING = 0.5
_CHUNK_BYTES = 2**22


def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    frequent_word_bytes: int = FREQUENT_WORD_BYTES,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens, n_known, train_tokens, base_score``.

    Text is tokenized into ASCII-lowercased words plus an end token; null text has only the end
    token. Given ``N`` tokens in ``train_docs``, ``V`` of them distinct, a token with training count
    ``c`` is known if ``c > 0`` and adds ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` to the score.
    Duplicate rows are counted and scored separately. ``frequent_word_bytes`` limits the broadcast
    size and does not affect the result.
    """
    limit_arrow_batches(docs.sparkSession)
    scratch = ScratchTables(docs.sparkSession, "unigrams")
    counts = scratch.keep(_count_unigrams(train_docs))
    # Bucket tokens by the bit length of their count, so at most 64 rows are collected.
    magnitude = length(F.bin("n")).alias("magnitude")
    buckets = counts.groupBy(magnitude).agg(
        count("*").alias("n_distinct"),
        F.sum("n").alias("n_tokens"),
        F.sum(length("token") + 12).alias("n_bytes"),
    )
    buckets = sorted(buckets.collect(), reverse=True)
    n_train = sum(b.n_tokens for b in buckets)
    vocab_size = sum(b.n_distinct for b in buckets)
    n_broadcast = np.count_nonzero(
        np.cumsum([b.n_bytes for b in buckets]) <= frequent_word_bytes
    )
    is_frequent = magnitude.isin([b.magnitude for b in buckets[:n_broadcast]])

    rows = pack_row(
        docs, share=_score_frequent_tokens(counts.filter(is_frequent))
    ).select(
        col("row").withField("text", lit("")).alias("row"),
        "share.*",
        monotonically_increasing_id().alias("key"),
    )
    rows = scratch.keep(rows)
    rare = rows.select("key", explode("rare").alias("token"))
    rare = rare.join(counts.filter(~is_frequent).hint("merge"), "token").groupBy("key")
    rare = rare.agg(
        count("*").alias("n_rare"),
        F.sum(log10(1 + col("n") / _SMOOTHING)).alias("rare_gain"),
    )

    oov_log_prob = math.log10(_SMOOTHING / (n_train + _SMOOTHING * (vocab_size + 1)))
    joined = rows.join(rare, "key", "left").fillna(0, ["n_rare", "rare_gain"])
    scores = joined.select(
        "row",
        "n_tokens",
        (col("n_frequent") + col("n_rare")).alias("n_known"),
        lit(n_train).cast("bigint").alias("train_tokens"),
        (col("n_tokens") * oov_log_prob + col("gain") + col("rare_gain")).alias(
            "base_score"
        ),
    )
    return unpack_row(scratch.finish(scores), *scores.columns[1:], without="text")


def _count_unigrams(docs: DataFrame) -> DataFrame:
    """Return ``token, n`` counts, pre-aggregating each chunk before rows are sent to the JVM."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch[0], _CHUNK_BYTES):
                tokens, _ = _tokens(chunk)
                yield pa.record_batch(
                    tokens.value_counts().flatten(), names=["token", "n"]
                )
        release_memory()

    partial_counts = docs.select(utf8().alias("content")).mapInArrow(
        count_partition, "token binary, n bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


def _score_frequent_tokens(frequent_counts: DataFrame) -> Column:
    """Sum the log-probability gain of frequent tokens over unseen ones, and list the other tokens."""
    table = frequent_counts.toArrow()
    gains = np.log10(1 + table["n"].to_numpy() / _SMOOTHING)
    tokens = table["token"].combine_chunks().cast(pa.binary())
    broadcast_vocab = frequent_counts.sparkSession.sparkContext.broadcast(
        (tokens, np.append(gains, 0))
    )

    def score_chunk(texts: pa.Array) -> pa.Array:
        vocab, gains = broadcast_vocab.value
        tokens, doc_idx = _tokens(texts)
        vocab_idx = pc.index_in(tokens, vocab).fill_null(-1).to_numpy()
        n_tokens = np.bincount(doc_idx, minlength=len(texts))
        n_rare = np.bincount(doc_idx[vocab_idx < 0], minlength=len(texts))
        rare = pa.ListArray.from_arrays(
            lengths_to_offsets(n_rare), tokens.filter(vocab_idx < 0)
        )
        columns = (
            n_tokens,
            n_tokens - n_rare,
            np.bincount(doc_idx, gains[vocab_idx]),
            rare,
        )
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "n_frequent", "gain", "rare"]
        )

    @arrow_udf("n_tokens bigint, n_frequent bigint, gain double, rare array<binary>")
    def score_batch(texts: pa.Array) -> pa.Array:
        scores = pa.concat_arrays(
            [score_chunk(chunk) for chunk in iter_chunks(texts, _CHUNK_BYTES)]
        )
        release_memory()
        return scores

    return score_batch(utf8())


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and each token's text index. The end token is an empty string."""
    padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ").view(
        pa.string()
    )
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.ascii_lower(padded))
    )
    return (
        token_lists.flatten().view(pa.binary()),
        token_lists.value_parent_indices().to_numpy(),
    )
