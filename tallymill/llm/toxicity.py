"""Sentence-level toxicity scoring, trained on document labels with multiple-instance learning.

Each sentence's toxicity probability is a logistic function of its cues. A document is toxic if any
sentence is, so its score is the noisy-OR of the sentence probabilities. Fitting this to document
labels alone gives a sentence model that can locate the toxic spans in a document.

A cue is a word or word-prefix feature. Cue weights are non-negative, so benign words cannot dilute
the score of a toxic sentence.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    log,
    octet_length,
    size,
    try_divide,
    when,
    xxhash64,
)

from tallymill.llm.arrays import lengths_to_offsets, offsets_to_row_indices, splitmix64
from tallymill.llm.rows import map_texts, pack_row, unpack_row, valid_text
from tallymill.llm.words import Words, normalize_text
from tallymill.sources.scratch import ScratchTables

# Matches cover the whole text without gaps. The last match is always empty.
_SENTENCE = re.compile(r"[^.!?\n。！？]*[.!?\s。！？]*")
_STEM_BYTES = (4, 6)

_SCORE_SCHEMA = "score double, offences array<struct<start int, end int, score double, sentence string>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    At most ``max_documents`` labelled ids are sampled by hash, and Spark selects their ``max_cues``
    most predictive cues. Only the occurrences of those cues are collected, with documents
    downsampled to stay within roughly ``max_occurrences``. ``penalty`` is the L1 penalty in
    log-likelihood per unit of weight, which drives most weights to zero.

    A cue is "proven", and exempt from the penalty, if at least ``proven_share`` of its documents
    are toxic and its log-likelihood ratio against chance reaches ``proven_evidence``. Toxic terms
    tend to co-occur, so the penalty would otherwise keep only enough of them to explain the labels.
    """

    max_documents: int = 20_000
    max_cues: int = 2_000
    max_occurrences: int = 2_000_000
    penalty: float = 1.0
    steps: int = 400
    proven_share: float = 0.95
    proven_evidence: float = 12.0


class SentenceModel(NamedTuple):
    """Logistic model in which a sentence's log-odds are ``bias`` plus the weights of its cues."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


class Sentences:
    """A batch of texts split into sentences. ``offsets`` delimits each text's sentences."""

    def __init__(self, texts: Sequence[str]):
        by_text = [_SENTENCE.findall(text)[:-1] for text in texts]
        self.texts = [sentence for sentences in by_text for sentence in sentences]
        self.offsets = lengths_to_offsets([len(sentences) for sentences in by_text])
        words = Words([normalize_text(sentence) for sentence in self.texts])
        stems = [
            splitmix64(words.prefixes(n)) * (words.lengths >= n) for n in _STEM_BYTES
        ]
        # One row per word, with 0 where the word is shorter than the stem.
        self._features = np.stack([words.hashes(), *stems], axis=1).view(np.int64)
        self._word_offsets = words.offsets

    def features_by_text(self) -> list[np.ndarray]:
        by_text = np.split(self._features, self._word_offsets[self.offsets[1:]])[:-1]
        return [pd.unique(features[features != 0]) for features in by_text]

    def occurrences(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence, cue) occurrences as two index arrays."""
        cue_idx = pd.Index(cues).get_indexer(self._features.ravel())
        positions = np.flatnonzero(cue_idx >= 0)
        word_idx = positions // self._features.shape[1]
        sentence_idx = np.searchsorted(self._word_offsets, word_idx, "right") - 1
        return np.divmod(
            np.unique(sentence_idx * len(cues) + cue_idx[positions]), max(len(cues), 1)
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SentenceModel:
    """Fit a model to the ``doc_id, text`` rows that have a label in ``doc_id, toxic``.

    Labels containing a null or a value other than 0 or 1 are ignored. Conflicting labels resolve
    to toxic, and texts are deduplicated. Training needs examples of both classes; otherwise the
    returned model predicts nothing as toxic.
    """
    scratch = ScratchTables(docs.sparkSession, "toxicity")
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_documents
    )
    labelled = docs.select("doc_id", valid_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    deduped = (
        labelled.where("text != ''").groupBy("text").agg(F.max("toxic").alias("toxic"))
    )
    examples = scratch.keep(deduped)

    cues, is_unpenalized = _select_features(examples, config)
    weights, bias = np.zeros(0), -np.inf
    if len(cues):
        bags = _collect_bags(examples, cues, config.max_occurrences, scratch)
        weights, bias = _fit_noisy_or(bags, is_unpenalized, config)
    scratch.release_all_but()
    return SentenceModel(cues[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: SentenceModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, ``predicted`` and ``offences``, computed from the ``text`` column alone.

    ``score`` is the probability that any sentence is toxic, and ``predicted`` is 1 if it meets the
    threshold. ``offences`` lists the sentences that meet it individually, or the highest-scoring
    one if only the combined score does, with zero-based ``start`` and exclusive ``end`` character
    offsets. Null or empty text has no sentences and scores 0. Rows are processed independently,
    without a shuffle.
    """

    def score_batch(texts: list[str]) -> list[tuple]:
        sentences = Sentences(texts)
        sentence_idx, cue_idx = sentences.occurrences(model.cues)
        logits = model.bias + np.bincount(
            sentence_idx, model.weights[cue_idx], len(sentences.texts)
        )
        hazards = np.logaddexp(0, logits)
        doc_idx = offsets_to_row_indices(sentences.offsets)
        probs = -np.expm1(-hazards)
        scores = np.abs(np.expm1(-np.bincount(doc_idx, hazards, len(texts))))
        char_offsets = lengths_to_offsets(
            [len(sentence) for sentence in sentences.texts]
        )

        def find_toxic_spans(start: int, end: int) -> list[tuple]:
            span_probs = probs[start:end]
            return [
                (
                    *(char_offsets[i : i + 2] - char_offsets[start]),
                    probs[i],
                    sentences.texts[i],
                )
                for i in start
                + np.flatnonzero(
                    span_probs >= min(threshold, span_probs.max(initial=0))
                )
            ]

        return [
            (score, find_toxic_spans(start, end) if score >= threshold else [])
            for score, (start, end) in zip(scores, pairwise(sentences.offsets))
        ]

    scored = pack_row(
        docs, scored=map_texts(valid_text(), score_batch, _SCORE_SCHEMA)
    ).select("row", "scored.*")
    predictions = scored.withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )
    return unpack_row(predictions, "score", "predicted", "offences")


def drop_toxic(
    docs: DataFrame, model: SentenceModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    scored = score_toxicity(pack_row(docs, text=col("text")), model, threshold)
    return unpack_row(scored.where("predicted = 0"))


def _select_features(
    examples: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with toxic documents, and a mask of the unpenalized ones.

    Each feature's toxic document rate is compared with a length-weighted base rate, since a rare
    word is more likely to appear in a long document regardless of its meaning.
    """
    n_bytes = octet_length("text")
    base_rate = examples.agg(
        try_divide(F.sum(n_bytes * col("toxic")), F.sum(n_bytes))
    ).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    features = map_texts(
        col("text"), lambda t: Sentences(t).features_by_text(), "array<bigint>"
    )
    counts = (
        examples.select("toxic", features.alias("features"))
        .select("toxic", explode("features").alias("cue"))
        .groupBy("cue")
        .agg(F.sum("toxic").alias("n_toxic"), count("*").alias("n"))
    )
    n_toxic = col("n_toxic")
    n_clean = col("n") - col("n_toxic")
    n = col("n")
    clean_term = when(
        n_clean > 0, n_clean * log(n_clean / n / (1 - base_rate))
    ).otherwise(0)
    llr = n_toxic * log(n_toxic / n / base_rate) + clean_term
    candidates = counts.where((n_toxic > 1) & (n_toxic > n * base_rate))
    is_unpenalized = (n_toxic >= config.proven_share * n) & (
        llr >= config.proven_evidence
    )
    top_features = candidates.orderBy(llr.desc(), "cue").limit(config.max_cues)
    cues, unpenalized_mask = (
        top_features.select("cue", is_unpenalized).toArrow().columns
    )
    return cues.to_numpy(), unpenalized_mask.to_numpy()


def _collect_bags(
    examples: DataFrame, cues: np.ndarray, max_occurrences: int, scratch: ScratchTables
) -> pa.Table:
    """Collect ``toxic, n_sentences, sentences, cues`` per sampled example, sorted by text hash."""

    def encode(texts: list[str]) -> list[tuple]:
        sentences = Sentences(texts)
        sentence_idx, cue_idx = sentences.occurrences(cues)
        bounds = pairwise(np.searchsorted(sentence_idx, sentences.offsets))
        return [
            (end - start, sentence_idx[low:high] - start, cue_idx[low:high])
            for (start, end), (low, high) in zip(pairwise(sentences.offsets), bounds)
        ]

    schema = "n_sentences bigint, sentences array<bigint>, cues array<bigint>"
    sample_key = (xxhash64("text") / 2.0**64 + 0.5).alias("lot")
    bags = examples.select(
        "toxic", sample_key, map_texts(col("text"), encode, schema).alias("bag")
    )
    bags = scratch.keep(bags.select("toxic", "lot", "bag.*"))
    n_occurrences = bags.agg(F.sum(size("cues"))).first()[0]
    return (
        bags.where(col("lot") <= max_occurrences / n_occurrences)
        .toArrow()
        .sort_by("lot")
    )


def _fit_noisy_or(
    bags: pa.Table, is_unpenalized: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by maximizing the penalized likelihood with projected Adam.

    A document is clean with probability ``exp(-hazard)``, where the hazard is the summed softplus
    of its sentence logits. Sentences without cues share one logit, so only their count is needed.
    Unpenalized cues are initialized halfway to a logit of 0, so that spuriously correlated words
    do not absorb the signal first.
    """
    is_toxic = bags["toxic"].to_numpy() == 1
    n_sentences = bags["n_sentences"].to_numpy()
    offsets = lengths_to_offsets(n_sentences)
    cue_idx = pc.list_flatten(bags["cues"]).to_numpy()
    doc_starts = np.repeat(offsets[:-1], pc.list_value_length(bags["cues"]).to_numpy())
    global_idx = doc_starts + pc.list_flatten(bags["sentences"]).to_numpy()
    matched_sentences, sentence_idx = np.unique(global_idx, return_inverse=True)
    doc_idx = np.searchsorted(offsets, matched_sentences, "right") - 1
    n_unmatched = n_sentences - np.bincount(doc_idx, minlength=len(is_toxic))
    doc_idx = np.concatenate([doc_idx, np.arange(len(is_toxic))])
    counts = np.concatenate([np.ones(len(matched_sentences)), n_unmatched])

    n_cues = len(is_unpenalized)
    penalties = config.penalty * ~is_unpenalized
    bias = np.log((is_toxic.sum() + 1) / (offsets[-1] + 1))
    params = np.append(-bias / 2 * is_unpenalized, bias)
    mean, variance = np.zeros((2, n_cues + 1))
    for step in range(config.steps):
        logits = params[-1] + np.bincount(sentence_idx, params[cue_idx], len(doc_idx))
        hazards = np.logaddexp(0, logits)
        doc_hazards = np.bincount(doc_idx, hazards * counts).clip(1e-12, 50)
        logit_grads = (
            np.where(is_toxic, -1 / np.expm1(doc_hazards), 1)[doc_idx]
            * np.exp(logits - hazards)
            * counts
        )
        weight_grads = (
            np.bincount(cue_idx, logit_grads[sentence_idx], n_cues) + penalties
        )
        grads = np.append(weight_grads, logit_grads.sum())
        mean += (grads - mean) / 10
        variance += (grads**2 - variance) / min(step + 1, 20)
        params -= 0.5 * (1 - step / config.steps) * mean / np.sqrt(variance + 1e-12)
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])
