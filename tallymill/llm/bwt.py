"""Burrows-Wheeler transforms (BWTs) of shards, merged by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and
derives longest common prefix (LCP) values from its blocks as in Egidi and Manzini, "Lightweight BWT
and LCP merging via the Gap algorithm" (2017). Both extend the compared prefixes by one symbol per
pass; here a pass can also double the prefix length, so 400 symbols take seven passes.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tallymill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    find_true_runs,
)

# Symbol 0 terminates a shard, 1 terminates any other string, and byte values start at 2.
_FIRST_BYTE = 2
_SYMBOL_BITS = 9
_KEY_BITS = 63


def shard_symbols(strings: Sequence[bytes]) -> np.ndarray:
    """Encode one or more strings as a symbol array, with a terminator after each string."""
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8) + np.uint16(
        _FIRST_BYTE
    )
    symbols[np.cumsum([len(string) + 1 for string in strings]) - 1] = 1
    symbols[-1] = 0
    return symbols


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a shard's suffix array by prefix doubling, re-sorting only the tied suffixes."""
    size, depth = len(symbols), _KEY_BITS // _SYMBOL_BITS
    padded = np.concatenate([symbols, np.zeros(depth, np.int64)])
    keys = sum(
        padded[i : i + size] << _SYMBOL_BITS * (depth - 1 - i) for i in range(depth)
    )
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        key_order = np.argsort(keys)
        order[rows] = suffixes = suffixes[key_order]
        is_boundary = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(rows * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        depth *= 2
    return order


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs by their first ``depth`` symbols.

    Rows are numbered consecutively across shards. Returns the row indices in merged order and a
    lower bound on each row's LCP with the previous row: the last prefix length at which both were
    in the same block. The bound equals ``depth`` if and only if their first ``depth`` symbols match.

    Only the BWTs are read. Each shard's rows are already sorted and keep their relative order, so
    a refinement only merges sorted runs and never re-sorts suffixes.
    """
    shard_offsets = lengths_to_offsets([len(transform) for transform in transforms])
    # The inverse last-to-first (LF) mapping takes a suffix's row to the next suffix's row.
    next_row = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, shard_offsets)
        ]
    )
    first_symbol = np.concatenate(transforms)[next_row].astype(np.int64)
    lcp = np.zeros(len(next_row), np.int32)

    def refine(keys: np.ndarray, prefix_len: int) -> tuple[np.ndarray, np.ndarray]:
        """Update ``lcp`` and return the interleave and block IDs for ``prefix_len`` symbols."""
        interleave = np.argsort(keys, kind="stable")
        is_block_start = np.diff(keys[interleave], prepend=-1) != 0
        np.maximum(lcp, ~is_block_start * np.int32(prefix_len), out=lcp)
        block_ids = np.empty_like(keys)
        block_ids[interleave] = np.cumsum(is_block_start)
        return interleave, block_ids

    keys, key_bits, prefix_len, lookahead = first_symbol, _SYMBOL_BITS, 1, next_row
    for should_double in _doubling_schedule(depth):
        if key_bits + (key_bits if should_double else _SYMBOL_BITS) > _KEY_BITS:
            keys, key_bits = refine(keys, prefix_len)[1], len(keys).bit_length()
        if should_double:
            keys, lookahead = keys << key_bits | keys[lookahead], lookahead[lookahead]
            key_bits, prefix_len = 2 * key_bits, 2 * prefix_len
        else:
            keys, lookahead = (
                keys << _SYMBOL_BITS | first_symbol[lookahead],
                next_row[lookahead],
            )
            key_bits, prefix_len = key_bits + _SYMBOL_BITS, prefix_len + 1
    return refine(keys, prefix_len)[0], lcp


def repeated_windows(
    strings: Sequence[bytes], copies: Sequence[int], window: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find repeated substrings of ``window`` bytes, counting ``strings[i]`` ``copies[i]`` times.

    Returns runs of consecutive start positions as arrays of string index, first start and last
    start. Strings are sharded round-robin, which separates similar adjacent strings and avoids the
    long common prefixes that slow down suffix sorting.
    """
    shards = [
        range(shard, len(strings), n_shards)
        for shard in range(min(n_shards, len(strings)))
    ]
    transforms, positions, n_symbols = [], [], 0
    for string_ids in shards:
        symbols = shard_symbols([strings[i] for i in string_ids])
        suffixes = suffix_array(symbols)
        transforms.append(symbols[suffixes - 1])
        positions.append(suffixes + n_symbols)
        n_symbols += len(symbols)
    interleave, lcp = merge_transforms(transforms, window)
    merged = np.concatenate(positions)[interleave]

    string_order = np.concatenate(shards)
    offsets = lengths_to_offsets([len(strings[i]) + 1 for i in string_order])
    row_ids = offsets_to_row_indices(offsets)
    intervals = np.cumsum(lcp < window)
    occurrences = np.bincount(
        intervals, np.asarray(copies, float)[string_order][row_ids[merged]]
    )
    is_repeated = np.empty(n_symbols, bool)
    is_repeated[merged] = (occurrences > 1)[intervals]
    starts, ends = find_true_runs(
        is_repeated & (np.arange(n_symbols) + window < offsets[1:][row_ids])
    )
    row_ids = row_ids[starts]
    return string_order[row_ids], starts - offsets[row_ids], ends - 1 - offsets[row_ids]


def repeated_hash_windows(
    strings: Sequence[bytes], copies: Sequence[int], window: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run ``repeated_windows`` on strings of 64-bit hashes, measuring window and starts in hashes.

    Each hash is encoded as its rank, using the minimum number of 7-bit digits. The high bit flags
    the first digit, so a window aligned to a hash boundary can only match another aligned window.
    """
    ranks = np.unique(np.frombuffer(b"".join(strings), np.uint64), return_inverse=True)[
        1
    ]
    shifts = np.arange(0, max(int(ranks.max()).bit_length(), 1), 7)
    digits = (ranks[:, None] >> shifts & 0x7F).astype(np.uint8)
    digits[:, 0] |= 0x80
    offsets = lengths_to_offsets([len(string) // 8 for string in strings])
    encoded = [digits[start:end].tobytes() for start, end in pairwise(offsets)]

    width = len(shifts)
    string_ids, first, last = repeated_windows(
        encoded, copies, window * width, n_shards
    )
    first = (first + width - 1) // width
    last = last // width
    has_aligned_start = first <= last
    return (
        string_ids[has_aligned_start],
        first[has_aligned_start],
        last[has_aligned_start],
    )


def _doubling_schedule(length: int) -> list[bool]:
    """Return the steps from 1 to ``length``: True to double, False to increment."""
    steps_by_bit = {"0": [True], "1": [True, False]}
    return [step for bit in f"{length:b}"[1:] for step in steps_by_bit[bit]]
