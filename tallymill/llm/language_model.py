"""Score texts with a context-mixing language model trained on a whole corpus.

Training counts the symbols that follow each hashed context, in tables sized to the corpus. Each
task computes partial counts, and Spark aggregates them by page. During scoring, a mixer learns the
weight of each context online, separately for each text.

Small tables are broadcast. Larger ones stay distributed, and each bundle of texts looks up the
cells it needs through a shuffle. Both strategies produce the same scores.

Texts are normalized first: ASCII letters are lowercased, each word is followed by a single space,
and an end marker is appended.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from tallymill.llm import paged_tables
from tallymill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    slices_by_size,
)
from tallymill.llm.context_mixer import (
    END,
    N_CONTEXTS,
    N_DIGITS,
    ByteCode,
    EncodedTexts,
    code_lengths,
    predictions,
    encode_texts,
)
from tallymill.llm.rows import (
    iter_chunks,
    limit_arrow_batches,
    map_texts,
    pack_row,
    unpack_row,
    utf8,
)
from tallymill.operators.joins import broadcast_if_small
from tallymill.sources.scratch import ScratchTables

BROADCAST_TABLE_BYTES = 2**28

_PART_BYTES = 2**17
_ENCODE_BATCH_BYTES = 2**17
_BUNDLE_BYTES = 2**21


class ContextModel(NamedTuple):
    """A trained model: a byte encoding and one table of ``2 ** slot_bits`` slots per context.

    ``tables`` is either a broadcast array or a paged table stored in the shared directory.
    """

    code: ByteCode
    slot_bits: int
    tables: Broadcast | DataFrame


def slot_bits_for(n_bytes: int) -> int:
    """Return the default ``slot_bits`` for a corpus of ``n_bytes`` bytes.

    Tables take 64 MB for up to 256 MB of text and double with every 8x increase in corpus size,
    because the number of distinct short contexts grows roughly as the cube root of that size.
    """
    return max(18, math.ceil((math.log2(max(n_bytes, 1)) + 26) / 3))


def train_context_model(
    docs: DataFrame,
    slot_bits: int | None = None,
    broadcast_bytes: int = BROADCAST_TABLE_BYTES,
) -> ContextModel:
    """Train a model by counting contexts over the full ``text`` of every row.

    The tables take ``2 ** (slot_bits + 8)`` bytes and are sized to the corpus by default. No process
    loads them in full unless they fit in ``broadcast_bytes``, which does not affect the scores.

    A null or empty text contributes only the end marker, and duplicate rows are all counted. A
    model trained on empty input assigns every bit a probability of 0.5.
    """
    if slot_bits is not None and not 12 <= slot_bits <= 40:
        raise ValueError("slot_bits must be from 12 to 40")
    spark = docs.sparkSession
    texts = docs.select(utf8().alias("content"))
    limit_arrow_batches(spark)
    frequencies = _byte_frequencies(texts)
    code = ByteCode(frequencies)
    slot_bits = slot_bits or slot_bits_for(sum(frequencies))
    n_cells = N_CONTEXTS * N_DIGITS << slot_bits
    can_broadcast = 4 * n_cells <= broadcast_bytes

    partial_counts = (_count_dense if can_broadcast else _count_sparse)(
        texts, code, slot_bits
    )
    scratch = ScratchTables(spark, "context-model")
    pages = scratch.keep(paged_tables.sum_partial_counts(partial_counts, predictions))
    if not can_broadcast:
        return ContextModel(code, slot_bits, pages)
    tables = paged_tables.collect_pages(pages, n_cells).reshape(N_CONTEXTS, -1)
    scratch.release(pages)
    return ContextModel(code, slot_bits, spark.sparkContext.broadcast(tables))


def score_texts(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Add ``score``, the log10 probability of the whole ``text``, and its ``bits_per_byte``.

    Byte counts refer to the normalized text including the end marker, so a null or empty text has
    one byte. Scores depend only on the text and the model, so identical texts get identical scores.
    A broadcast model requires no shuffle. To bound memory, the mixer resets every 128 KB of a text.
    """
    score_fn = (
        _score_with_broadcast_tables
        if isinstance(model.tables, Broadcast)
        else _score_with_paged_tables
    )
    bits = col("bits")
    scores = {"score": -bits * math.log10(2), "bits_per_byte": bits / col("n_bytes")}
    return unpack_row(score_fn(docs, model).withColumns(scores), *scores)


def _count_dense(texts: DataFrame, code: ByteCode, slot_bits: int) -> DataFrame:
    """Compute partial counts, with each task holding the full tables in memory."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((N_CONTEXTS, N_DIGITS << slot_bits), np.uint32)
        n_counted = 0
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch["content"])
        ):
            parts, _ = _split_into_parts(chunk.to_pylist())
            for encoded in _encode_in_batches(parts, code, slot_bits):
                if n_counted > 2**31:
                    yield from paged_tables.dense_counts(counts)
                    counts[:], n_counted = 0, 0
                for table, cells in zip(counts, encoded.cells):
                    np.add.at(table, cells, np.uint32(1))
                n_counted += len(encoded.gates)
        if n_counted:
            yield from paged_tables.dense_counts(counts)

    return texts.mapInArrow(count_partition, paged_tables.PARTIAL_COUNTS_SCHEMA)


def _count_sparse(texts: DataFrame, code: ByteCode, slot_bits: int) -> DataFrame:
    """Compute partial counts, with each task holding only one bundle's cells at a time."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parts, _ in _iter_bundles(batch["content"]):
                yield paged_tables.sparse_counts(_all_cells(parts, code, slot_bits))

    return texts.mapInArrow(count_partition, paged_tables.PARTIAL_COUNTS_SCHEMA)


def _score_with_broadcast_tables(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Return ``row, bits, n_bytes`` for each row, using broadcast tables."""
    code, slot_bits, tables = model

    def score_batch(texts: list[bytes]) -> list[tuple[float, int]]:
        parts, text_offsets = _split_into_parts(texts)
        part_bits = [
            code_lengths(encoded, tables.value)
            for encoded in _encode_in_batches(parts, code, slot_bits)
        ]
        bits = np.add.reduceat(np.concatenate(part_bits), text_offsets)
        return list(
            zip(bits, np.add.reduceat([len(part) for part in parts], text_offsets))
        )

    scored = pack_row(
        docs, measured=map_texts(utf8(), score_batch, "bits double, n_bytes bigint")
    )
    return scored.select("row", "measured.*")


def _score_with_paged_tables(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Return ``row, bits, n_bytes`` for each row, using distributed tables.

    Row and bundle IDs are materialized when assigned, so they are stable across task retries.
    """
    code, slot_bits, pages = model

    def build_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parts, text_indices in _iter_bundles(batch["content"]):
                yield pa.record_batch(
                    {"keys": [batch["key"].to_numpy()[text_indices]], "parts": [parts]}
                )

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle_id, parts in zip(batch["bundle"].to_pylist(), batch["parts"]):
                cells = _sorted_unique(_all_cells(parts.as_py(), code, slot_bits))
                yield paged_tables.build_lookup_requests(bundle_id, cells)

    def score_bundle(bundle: pa.Table, lookup_results: pa.Table) -> pa.Table:
        parts = bundle["parts"][0].as_py()
        values = paged_tables.decode_lookup_results(lookup_results)
        cell_index = pd.Index(_sorted_unique(_all_cells(parts, code, slot_bits)))
        bits = []
        for encoded in _encode_in_batches(parts, code, slot_bits):
            positions = [
                cell_index.get_indexer(cells)
                for cells in _global_cell_indices(encoded, slot_bits)
            ]
            bits.append(
                code_lengths(encoded._replace(cells=positions), [values] * N_CONTEXTS)
            )
        keys = bundle["keys"][0].values
        sizes = [len(part) for part in parts]
        return pa.table({"key": keys, "bits": np.concatenate(bits), "n_bytes": sizes})

    scratch = ScratchTables(docs.sparkSession, "context-scores")
    unique_id = monotonically_increasing_id()
    rows = scratch.keep(pack_row(docs, key=unique_id))
    texts = rows.select("key", utf8("row.text").alias("content"))
    bundles = texts.mapInArrow(build_bundles, "keys array<bigint>, parts array<binary>")
    bundles = scratch.keep(bundles.withColumn("bundle", unique_id))
    lookup_results = paged_tables.look_up(
        pages, bundles.mapInArrow(build_requests, paged_tables.REQUESTS_SCHEMA)
    )
    cogrouped = bundles.groupBy("bundle").cogroup(lookup_results.groupBy("bundle"))
    part_scores = cogrouped.applyInArrow(
        score_bundle, "key bigint, bits double, n_bytes bigint"
    )
    totals = (F.sum(name).alias(name) for name in ("bits", "n_bytes"))
    row_scores = scratch.keep(part_scores.groupBy("key").agg(*totals))
    scratch.release(bundles)
    return rows.join(broadcast_if_small(row_scores), "key")


def _byte_frequencies(texts: DataFrame) -> list[int]:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(256, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch["content"])
        ):
            data = b"".join(chunk.to_pylist()).lower()
            counts += np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        yield pa.record_batch({"byte": np.arange(256), "n": counts})

    partial_counts = texts.mapInArrow(count_partition, "byte bigint, n bigint")
    totals = dict(partial_counts.groupBy("byte").sum("n").collect())
    return [totals.get(byte, 0) for byte in range(256)]


def _split_into_parts(texts: Sequence[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Normalize and split texts; return size-limited parts and each text's first part index."""
    normalized = [b" ".join([*text.lower().split(), END]) for text in texts]
    part_starts = [range(0, len(text), _PART_BYTES) for text in normalized]
    parts = [
        text[start : start + _PART_BYTES]
        for text, starts in zip(normalized, part_starts)
        for start in starts
    ]
    return parts, lengths_to_offsets([len(starts) for starts in part_starts])[:-1]


def _encode_in_batches(
    parts: list[bytes], code: ByteCode, slot_bits: int
) -> Iterator[EncodedTexts]:
    groups = slices_by_size([len(part) + 8 for part in parts], _ENCODE_BATCH_BYTES)
    return (encode_texts(parts[group], code, slot_bits) for group in groups)


def _iter_bundles(texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield size-limited bundles of parts, along with the index of each part's source text."""
    parts, text_offsets = _split_into_parts(texts.to_pylist())
    text_indices = offsets_to_row_indices(np.append(text_offsets, len(parts)))
    groups = slices_by_size([len(part) for part in parts], _BUNDLE_BYTES)
    return ((parts[group], text_indices[group]) for group in groups if parts[group])


def _global_cell_indices(encoded: EncodedTexts, slot_bits: int) -> list[np.ndarray]:
    """Convert each context's cell indices to indices into the concatenated tables."""
    return [
        cells + (i * N_DIGITS << slot_bits) for i, cells in enumerate(encoded.cells)
    ]


def _all_cells(parts: list[bytes], code: ByteCode, slot_bits: int) -> np.ndarray:
    batches = _encode_in_batches(parts, code, slot_bits)
    return np.concatenate(
        [
            cells
            for encoded in batches
            for cells in _global_cell_indices(encoded, slot_bits)
        ]
    )


def _sorted_unique(cells: np.ndarray) -> np.ndarray:
    """Return the sorted distinct cell indices. Sorts ``cells`` in place to avoid a large copy."""
    cells.sort()
    return cells[np.append(True, cells[1:] != cells[:-1])]
