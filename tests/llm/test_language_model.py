import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tallymill.llm.context_mixer import code_lengths, encode_texts
from tallymill.llm.language_model import score_texts, slot_bits_for, train_context_model
from tallymill.llm.paged_tables import collect_pages
from tallymill.llm.unigrams import unigram_scores
from tests.llm.samples import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows

VOCABULARY = words(50, "language")
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (None, "Éa\x0bB\x1cc \0"),
    (5, "a A"),
    (5, "a A"),
    (6, " a\ta "),
]


def make_in_vocabulary_text(n_words, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


@pytest.fixture(scope="module")
def training(frame):
    return frame(
        [(n, make_in_vocabulary_text(100, n)) for n in range(200)] + EDGE_CASE_DOCS,
        DOCS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(training):
    return train_context_model(training, slot_bits=14)


def test_held_out_log_loss_is_close_to_entropy(frame, model):
    docs = [
        (1, make_in_vocabulary_text(2000, "unseen")),
        (2, make_text(2000, "foreign")),
    ]
    in_vocab, out_of_vocab = sorted(
        score_texts(frame(docs, DOCS_SCHEMA), model).collect()
    )
    entropy = 2000 * math.log10(len(VOCABULARY))
    assert entropy < -in_vocab.score < 1.15 * entropy
    assert out_of_vocab.bits_per_byte > 4 > 1.1 > in_vocab.bits_per_byte


def test_next_byte_probabilities_sum_to_one(model):
    """Guard against lookahead: the adapted mixer must not see the byte it is about to encode."""
    prefix = make_in_vocabulary_text(60, "start").encode()
    texts = [prefix] + [
        prefix + bytes([byte]) for byte in range(256) if byte != ord("\t")
    ]
    bits = code_lengths(
        encode_texts(texts, model.code, model.slot_bits), model.tables.value
    )
    assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1, abs=1e-3)


def test_mixer_adapts_within_document(model):
    out_of_vocab_text = make_text(300, "strange").encode() + b" "
    encoded = encode_texts(
        [out_of_vocab_text, out_of_vocab_text * 2], model.code, model.slot_bits
    )
    single_bits, repeated_bits = code_lengths(encoded, model.tables.value)
    assert repeated_bits - single_bits < single_bits


def test_training_is_independent_of_partitioning(training, model):
    retrained_model = train_context_model(training.repartition(3), slot_bits=14)
    assert np.array_equal(retrained_model.tables.value, model.tables.value)


def test_table_size_scales_with_corpus_size():
    sizes = [0, 2**28, 2**28 + 2**10, 2**34, 10**14]
    assert [slot_bits_for(n_bytes) for n_bytes in sizes] == [18, 18, 19, 20, 25]


def test_distributed_and_broadcast_scores_match(
    frame, training, model, many_partitions
):
    paged_model = train_context_model(training, slot_bits=14, broadcast_bytes=0)
    assert np.array_equal(
        collect_pages(paged_model.tables, model.tables.value.size),
        model.tables.value.ravel(),
    )
    docs = [
        *EDGE_CASE_DOCS,
        (7, make_in_vocabulary_text(400_000, "several bundles")),
        (8, make_text(500, "foreign")),
    ]
    docs = with_conflicting_columns(frame(docs, DOCS_SCHEMA))
    result_df, expected_df = (
        score_texts(docs, scoring_model) for scoring_model in (paged_model, model)
    )
    assert result_df.dtypes == expected_df.dtypes
    assert_rows(result_df.drop("text"), expected_df.drop("text").collect())
    assert score_texts(docs.limit(0), paged_model).collect() == []


def test_terabyte_scale_tables_stay_distributed(frame):
    docs_df = frame([(1, "to be or not to be"), (2, "be or to not")], DOCS_SCHEMA)
    large_model = train_context_model(docs_df.filter("doc_id = 1"), slot_bits=32)
    assert isinstance(large_model.tables, DataFrame)
    seen, unseen = sorted(score_texts(docs_df, large_model).collect())
    assert seen.bits_per_byte < unseen.bits_per_byte


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_empty_model_scores_eight_bits_per_byte(frame, broadcast_bytes):
    empty_model = train_context_model(frame([], DOCS_SCHEMA), 12, broadcast_bytes)
    scored_df = score_texts(frame(EDGE_CASE_DOCS, DOCS_SCHEMA), empty_model)
    assert_rows(
        scored_df.select("doc_id", "bits_per_byte"),
        [(doc_id, 8.0) for doc_id, _ in EDGE_CASE_DOCS],
    )


def test_handles_edge_case_rows(frame, model):
    docs = [
        *EDGE_CASE_DOCS,
        (7, make_in_vocabulary_text(50_000, "long")),
        (8, make_in_vocabulary_text(50_001, "long")),
        (9, "z" * 300_000),
    ]
    scored_df = score_texts(
        with_conflicting_columns(frame(docs, DOCS_SCHEMA)).coalesce(1), model
    )
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert all(-math.inf < score < 0 for score in scores.values())
    assert [scores[2], scores[3], scores[6]] == pytest.approx(
        [scores[1], scores[1], scores[5]]
    )
    assert scores[8] != scores[7]
    assert_conflicting_columns_preserved(scored_df)


@pytest.mark.parametrize("frequent_word_bytes", [0, 950, 2**20])
def test_unigram_scores_are_exact_for_any_broadcast_size(
    frame, training, frequent_word_bytes
):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(
        token for row in training.collect() for token in tokenize(row.text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    docs = [
        *EDGE_CASE_DOCS,
        (7, f"{make_in_vocabulary_text(30_000, 1)} {make_text(9, 2)}"),
    ]
    expected = []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                score,
            )
        )
    scored_df = unigram_scores(
        with_conflicting_columns(frame(docs, DOCS_SCHEMA)),
        training,
        frequent_word_bytes,
    )
    assert_rows(scored_df.select("doc_id", *scored_df.columns[-4:]), expected)
    assert_conflicting_columns_preserved(scored_df)
