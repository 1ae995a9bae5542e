"""Executor-side topic model functions that process one block of files or one vocabulary shard.

A cell is the count of one word in one file part. A word is shared if it occurs in multiple cells.
Blocks index their words in shard order, and shards index their shared words first. Once indexed,
blocks and shards exchange only word-by-topic matrices.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_CELLS = 2**14


def pack_block(cells: pa.Table, n_topics: int) -> pa.Table:
    """Pack a block into one row per chunk of whole parts, plus one row per shard.

    Shard rows hold the words and their initial topic counts. All words in a part are initially
    assigned to a single topic, chosen by the part's hash.
    """
    cells = cells.sort_by("part")
    words, codes = _dictionary_encode(cells["word"])
    word_shards = np.empty(len(words), np.int32)
    word_shards[codes] = cells["shard"]
    shard_order = np.argsort(word_shards, kind="stable")
    word_ids = np.argsort(shard_order).astype(np.int32)[codes]
    parts = cells["part"].to_numpy()
    n = cells["n"].to_numpy().astype(np.float32)

    part_starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
    offsets = np.unique(part_starts // _CHUNK_CELLS, return_index=True)[1]
    chunks = {
        "file_ids": _to_list_array(
            cells["file_id"].take(part_starts).combine_chunks(), offsets
        ),
        "lengths": _encode_blobs(
            np.diff(part_starts, append=len(n)).astype(np.int32), offsets
        ),
        "numbers": _encode_blobs(word_ids, part_starts[offsets]),
        "n": _encode_blobs(n, part_starts[offsets]),
    }

    counts = np.zeros((len(words), n_topics))
    np.add.at(
        counts.reshape(-1),
        word_ids * np.int64(n_topics) + parts % n_topics,
        n.astype(float),
    )
    shards, offsets = np.unique(word_shards[shard_order], return_index=True)
    vocabulary = {
        "shard": shards,
        "words": _to_list_array(words.take(shard_order), offsets),
        "n_cells": _encode_blobs(np.bincount(word_ids).astype(np.int32), offsets),
        "counts": _encode_blobs(counts.astype(np.float32), offsets),
        "sizes": list(np.add.reduceat(counts, offsets)),
    }
    rows = pa.concat_tables(
        map(pa.table, (chunks, vocabulary)), promote_options="default"
    )
    return rows.append_column("block", pa.repeat(cells["block"][0], len(rows)))


def number_shard(vocabularies: pa.Table) -> pa.Table:
    """Index a shard's words, returning one row of word indices per block and one vocabulary row."""
    words, codes = _dictionary_encode(pc.list_flatten(vocabularies["words"]))
    n_cells, offsets = _decode_blobs(vocabularies["n_cells"], np.int32)
    is_shared = np.bincount(codes, n_cells) > 1
    order = np.argsort(~is_shared, kind="stable")
    routes = {
        "block": vocabularies["block"],
        "places": _encode_blobs(np.argsort(order).astype(np.int32)[codes], offsets),
        "n_shared": np.full(len(offsets), is_shared.sum(), np.int64),
    }
    vocabulary = {"words": _to_list_array(words.take(order), np.array([0]))}
    rows = pa.concat_tables(
        map(pa.table, (routes, vocabulary)), promote_options="default"
    )
    return rows.append_column("shard", pa.repeat(vocabularies["shard"][0], len(rows)))


def sum_shard(routes: pa.Table, reports: pa.Table, all_words: bool) -> pa.Table:
    """Sum a shard's per-block counts into one row, for all words or only the shared words."""
    routes, reports = routes.sort_by("block"), reports.sort_by("block")
    sizes = np.sum(reports["sizes"].to_pylist(), axis=0)
    word_indices = [_decode_blob(blob, np.int32) for blob in routes["places"]]
    n_words = (
        max(map(np.max, word_indices)) + 1
        if all_words
        else routes["n_shared"][0].as_py()
    )
    totals = np.zeros((n_words, len(sizes)))
    for idx, counts in zip(word_indices, reports["counts"], strict=True):
        totals[idx[idx < n_words]] += _decode_blob(counts, np.float32).reshape(
            -1, len(sizes)
        )
    counts = [_encode_blob(totals.astype(np.float32))]
    return pa.table({"shard": routes["shard"][:1], "counts": counts, "sizes": [sizes]})


def hand_out(routes: pa.Table, model: pa.Table) -> pa.Table:
    """Slice a model shard per block, returning a shared-word mask and those words' topic counts."""
    totals = _decode_model_counts(model)
    n_shared = routes["n_shared"][0].as_py()
    word_indices = [_decode_blob(blob, np.int32) for blob in routes["places"]]
    shared_masks = [
        _encode_blob((idx < n_shared).astype(np.int32)) for idx in word_indices
    ]
    counts = [_encode_blob(totals[idx[idx < n_shared]]) for idx in word_indices]
    names = ["block", "shard", "is_shared", "counts"]
    return pa.table([routes["block"], routes["shard"], shared_masks, counts], names)


def fit_block(
    chunks: pa.Table,
    handed: pa.Table,
    sizes: np.ndarray,
    steps: int,
    mix_prior: float,
    word_prior: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Fit each part's topic mixture, yielding word ids, part offsets and expected counts per chunk.

    ``handed`` holds this block's model slices, as returned by ``hand_out``.
    """
    handed = handed.sort_by("shard")
    is_shared = _decode_blobs(handed["is_shared"], np.int32)[0] > 0
    totals = np.zeros((len(is_shared), len(sizes)), np.float32)
    totals[is_shared] = _decode_blobs(handed["counts"], np.float32)[0].reshape(
        -1, len(sizes)
    )
    for blobs in zip(chunks["lengths"], chunks["numbers"], chunks["n"]):
        lengths, word_ids, n = map(
            _decode_blob, blobs, (np.int32, np.int32, np.float32)
        )
        part_starts = np.cumsum(lengths) - lengths
        counts = totals[word_ids].T.astype(float, order="C")
        # Exclude the part's own share of each word, or rare words would pin it to its topic.
        # This reduces unshared words to zero, so their totals are not needed.
        other_counts = counts * (1 - n / np.maximum(counts.sum(axis=0), n))
        likelihoods = (
            other_counts / sizes[:, None] + word_prior / sizes.mean()
        ).astype(np.float32)
        mixtures = np.ones((len(sizes), len(part_starts)), np.float32)
        for _ in range(steps):
            expected = np.repeat(mixtures, lengths, axis=1)
            expected *= likelihoods
            expected *= n / expected.sum(axis=0)
            mixtures = np.add.reduceat(expected, part_starts, axis=1) + mix_prior
        yield word_ids, part_starts, expected


def counts_by_word(
    chunks: pa.Table, handed: pa.Table, all_words: bool, **settings
) -> pa.Table:
    """Fit a block and return expected counts per shard, for all words or only the shared words."""
    handed = handed.sort_by("shard")
    is_shared, offsets = _decode_blobs(handed["is_shared"], np.int32)
    sums = np.zeros((len(settings["sizes"]), len(is_shared)))
    for word_ids, _, expected in fit_block(chunks, handed, **settings):
        for total, counts in zip(sums, expected.astype(float)):
            np.add.at(total, word_ids, counts)
    selected = np.flatnonzero(is_shared | all_words)
    counts = _encode_blobs(
        sums.T[selected].astype(np.float32), np.searchsorted(selected, offsets)
    )
    sizes = list(np.add.reduceat(sums, offsets, axis=1).T.copy())
    names = ["block", "shard", "counts", "sizes"]
    return pa.table([handed["block"], handed["shard"], counts, sizes], names)


def counts_by_part(
    chunks: pa.Table, handed: pa.Table, topics: list[str], **settings
) -> pa.Table:
    """Fit a block and return each part's ``file_id`` and expected count per topic."""
    results = fit_block(chunks, handed, **settings)
    sums = [
        np.add.reduceat(counts, starts, axis=1, dtype=float)
        for _, starts, counts in results
    ]
    return pa.table(
        [pc.list_flatten(chunks["file_ids"]), *np.hstack(sums)], ["file_id", *topics]
    )


def list_words(vocabulary: pa.Table, model: pa.Table, topics: list[str]) -> pa.Table:
    """Return one row per ``word`` in a shard, with a count column for each topic."""
    counts = _decode_model_counts(model).T.astype(float, order="C")
    return pa.table([pc.list_flatten(vocabulary["words"]), *counts], ["word", *topics])


def _decode_model_counts(model: pa.Table) -> np.ndarray:
    return _decode_blob(model["counts"][0], np.float32).reshape(
        -1, len(model["sizes"][0])
    )


def _dictionary_encode(words: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    encoded = words.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy()


def _to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(offsets, len(values)).astype(np.int32), values
    )


def _encode_blob(values: np.ndarray) -> bytes:
    """Losslessly compress 4-byte values, byte-shuffling them for a better compression ratio."""
    planes = values.ravel().view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(planes).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _decode_blob(blob: pa.Scalar, dtype: type) -> np.ndarray:
    data = blob.as_buffer()
    planes = pa.decompress(
        data[4:], int.from_bytes(data[:4], "little"), "zstd", asbytes=True
    )
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.flatten().view(dtype)


def _encode_blobs(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Split ``values`` at the given start offsets and encode each segment as a blob."""
    return [_encode_blob(segment) for segment in np.split(values, offsets[1:])]


def _decode_blobs(blobs: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode blobs, returning the concatenated values and each blob's start offset."""
    segments = [_decode_blob(blob, dtype) for blob in blobs]
    return np.concatenate(segments), np.cumsum([0, *map(len, segments[:-1])])
