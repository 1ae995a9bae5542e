"""Task-local word shingling, similarity sketches and exact Jaccard comparisons."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from tallymill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    splitmix64,
)
from tallymill.llm.words import Words, fold_case

_EMPTY_BIN = np.uint64(2**64 - 1)
_COLUMNS_PER_BATCH = 2**12


def shingle_set(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return a text's word shingles. Too few words yield one shingle, and no words yield none."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(shingle_size, len(words))))))


def shingle_hashes(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles."""
    words = Words([fold_case(text) for text in texts])
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that a short text produces a single padded shingle.
    starts = lengths_to_offsets(n_words + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[ranges(starts[:-1], n_words)] = words.hashes()
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        hashes = hashes * 0x9FB21C651E98DF25 + padded[shift : shift + len(hashes)]
    n_shingles = np.minimum(n_words, np.maximum(n_words - shingle_size + 1, 1))
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(starts, n_shingles)
    ]


def similarity_sketches(sets: Sequence[np.ndarray], n_bins: int) -> np.ndarray:
    """Return one sketch per set. Two sketches match in a bin with their Jaccard as the probability.

    Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each round hashes
    every element to a bin and a value. A bin keeps the minimum value from the first round that hits
    it, so a set is finished once all its bins are filled, which takes one round for large sets.
    After ``n_bins`` random rounds, each further round assigns all elements to one fixed bin, which
    guarantees that every bin of a non-empty set is filled. Match counts satisfy Chernoff bounds.
    """
    bins = np.full((len(sets), n_bins), _EMPTY_BIN)
    offsets = lengths_to_offsets([len(elements) for elements in sets])
    elements, row_indices = np.concatenate(
        [np.empty(0, np.uint64), *sets]
    ), offsets_to_row_indices(offsets)
    is_unfilled = np.diff(offsets) > 0
    round_bits = (2 * n_bins).bit_length()
    for round_index, salt in enumerate(
        splitmix64(np.arange(2 * n_bins, dtype=np.uint64))
    ):
        if not len(elements):
            break
        hashes = splitmix64(elements ^ salt)
        bin_indices = (
            ((hashes & 0xFFFFFF) * n_bins >> 24).view(np.int64)
            if round_index < n_bins
            else round_index - n_bins
        )
        values = hashes >> round_bits | round_index << (64 - round_bits)
        np.minimum.at(bins.reshape(-1), row_indices * n_bins + bin_indices, values)
        is_unfilled[is_unfilled] = (bins[is_unfilled] == _EMPTY_BIN).any(axis=1)
        active_mask = is_unfilled[row_indices]
        elements, row_indices = elements[active_mask], row_indices[active_mask]
    return bins


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit key per LSH band of each sketch. Keys do not match across bands."""
    n_sets, n_bins = sketches.shape
    salted_hashes = splitmix64(
        sketches ^ splitmix64(np.arange(n_bins, dtype=np.uint64))
    )
    return (
        salted_hashes.reshape(n_sets, n_bands, n_bins // n_bands)
        .sum(axis=2)
        .view(np.int64)
    )


def are_similar(
    left_text: bytes, right_text: bytes, shingle_size: int, threshold: Fraction
) -> bool:
    """Check whether the exact Jaccard similarity of two texts' shingle sets meets the threshold."""
    left = shingle_set(left_text, shingle_size)
    right = shingle_set(right_text, shingle_size)
    intersection_size = len(left & right)
    return intersection_size >= threshold * (len(left) + len(right) - intersection_size)


def similarity_matrix(
    texts: Sequence[bytes], shingle_size: int, threshold: Fraction
) -> np.ndarray:
    """Compute pairwise ``are_similar`` for a few hundred texts using incidence matrix products."""
    shingle_to_id: dict[tuple[bytes, ...], int] = {}
    sets = [
        np.array(
            [
                shingle_to_id.setdefault(shingle, len(shingle_to_id))
                for shingle in shingle_set(text, shingle_size)
            ]
        )
        for text in texts
    ]
    sizes = np.array([len(elements) for elements in sets])
    shingle_ids = np.concatenate(sets)
    row_indices = offsets_to_row_indices(lengths_to_offsets(sizes))
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    blocks, column_indices = np.divmod(
        np.cumsum(is_shared)[shingle_ids[shared_mask]], _COLUMNS_PER_BATCH
    )
    row_indices = row_indices[shared_mask]
    intersection_sizes = np.zeros((len(texts), len(texts)), np.int64)
    for block in np.unique(blocks):
        incidence = np.zeros((len(texts), column_indices.max() + 1), np.float32)
        incidence[row_indices[blocks == block], column_indices[blocks == block]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes * threshold.denominator >= threshold.numerator * (
        sizes[:, None] + sizes - intersection_sizes
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
