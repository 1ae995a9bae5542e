"""NumPy helpers for executor-side code.

A ragged array is one flat array with ``offsets``: row ``i`` is ``offsets[i] : offsets[i + 1]``.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def slices_by_size(sizes: Sequence[int] | np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into one or more slices, each exceeding ``limit`` by at most one element."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def eight_grams(data: bytes) -> np.ndarray:
    """Return a zero-copy view of all 8-byte sliding windows as little-endian integers."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 output function."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs, updating ``labels`` in place to each connected component's lowest index."""
    while True:
        left, right = labels[left], labels[right]
        needs_merge = left != right
        if not needs_merge.any():
            return
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents
