from itertools import combinations

import numpy as np
import pytest

from tallymill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tallymill.llm.shingles import similarity_sketches
from tests.llm.samples import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_text,
    min_component_ids,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows


def brute_force(docs, threshold_percent):
    tokenized_docs = [(text or "").encode().lower().split() for _, text in docs]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}
        for tokens in tokenized_docs
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and 100 * (n_common := len(a & b))
        >= threshold_percent * (len(a) + len(b) - n_common)
    ]
    ids = [doc_id for doc_id, _ in docs]
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for doc_id, shingles, component_id in zip(
            ids, shingle_sets, min_component_ids(ids, edges)
        )
    ]


def make_adversarial_documents():
    """Build similarity chains, a large near-duplicate cluster and documents sharing boilerplate.

    The boilerplate makes unrelated documents collide in the same LSH bucket.
    """
    chain_words = words(200, "chain")
    base_words = words(150, "crowd")
    boilerplate = make_text(70, "boilerplate")
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 7)]
    texts += [
        " ".join([*base_words[:i], f"edit{i}", *base_words[i + 1 :]])
        for i in range(0, 150, 2)
    ]
    texts += [f"{boilerplate} {make_text(1 + seed % 14, seed)}" for seed in range(100)]
    texts += [
        f"{boilerplate} {make_text(12 + n % 2, f'pair {n // 2}')}" for n in range(40)
    ]
    return [((37 * i) % len(texts), text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("broadcast_bytes, tile_shingles", [(0, 1000), (2**20, 2**17)])
def test_near_duplicates_match_brute_force(
    frame, monkeypatch, broadcast_bytes, tile_shingles
):
    monkeypatch.setattr(
        "tallymill.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    docs = make_adversarial_documents()
    # Single-bin bands produce large buckets, where most matching pairs do not include the pivot.
    config = SimilarityConfig(threshold=0.85, band_size=1, tile_shingles=tile_shingles)
    assert_rows(
        find_near_duplicates(frame(docs, DOCS_SCHEMA), config), brute_force(docs, 85)
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(frame):
    boundary_words = words(24, "tie")
    long_text = make_text(60_000, "long")
    docs = [
        *[(1, None), (2, None), (3, ""), (4, " \t\n"), (5, " \t\n")],
        *[
            (6, "Two\x0bWords"),
            (7, " two  words "),
            (8, "É"),
            (9, "é"),
            (10, "two words"),
        ],
        *[
            (11, " ".join(boundary_words)),
            (12, " ".join(boundary_words[:21])),
            (13, " ".join(boundary_words[4:])),
        ],
        *[
            (14, "same row"),
            (14, "same row"),
            (14, "same id"),
            (None, "same id"),
            (None, "alone"),
        ],
        *[
            (15, long_text),
            (16, long_text + " more"),
            (17, "x" * 5000),
            (18, "x" * 4999 + "y"),
            (19, "a " * 99),
        ],
    ]
    docs_df = with_conflicting_columns(frame(docs, DOCS_SCHEMA))
    expected = brute_force(docs, 85)
    assert (12, 17, 11, False) in expected
    assert_rows(
        find_near_duplicates(docs_df, SimilarityConfig(threshold=0.85)), expected
    )


def test_deduplication_keeps_one_row_per_group(frame):
    text = make_text(100, 1)
    other_text = make_text(100, 2)
    docs = [
        (3, text),
        (2, text + " x"),
        (2, text + " x"),
        (None, text),
        (5, other_text),
        (6, None),
        (7, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(frame(docs, DOCS_SCHEMA))
    )
    assert_rows(deduplicated_df.select("doc_id", "text"), [docs[1], *docs[4:]])
    assert_conflicting_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("size", [1, 10, 100, 5000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(
        2**64, size=(200, 4 * size), dtype=np.uint64
    )
    left = similarity_sketches(list(elements[:, : 3 * size]), 128)
    right = similarity_sketches(list(elements[:, size:]), 128)
    assert left.max() < 2**64 - 1
    jaccard_estimates = (left == right).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert jaccard_estimates.std() < 1.15 * (0.25 / 128) ** 0.5


def test_sketches_are_independent_of_batching():
    small = np.arange(3, dtype=np.uint64)
    large = np.arange(9000, dtype=np.uint64)
    batch_sketches = similarity_sketches([large, small[:0], small], 64)
    assert (
        batch_sketches[[0, 2]]
        == [similarity_sketches([elements], 64)[0] for elements in (large, small)]
    ).all()


def test_config_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
