"""Distributed arrays of 32-bit cells, stored as ``page, cells`` rows to scale beyond one machine.

Missing pages are treated as all zeros. Tasks deduplicate cell indices within each bundle of work,
so frequently accessed cells do not skew the load on their page.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tallymill.operators.joins import union_by_name

PAGE_CELLS = 2**16

PARTIAL_COUNTS_SCHEMA = "page bigint, places binary, counts binary"
REQUESTS_SCHEMA = "page bigint, places binary, bundle bigint"


def dense_counts(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Convert a dense array of counts to size-limited batches of ``PARTIAL_COUNTS_SCHEMA`` rows."""
    pages = counts.reshape(-1, PAGE_CELLS)
    nonzero_pages = np.flatnonzero(pages.any(axis=1))
    for start in range(0, len(nonzero_pages), 32):
        page_ids = nonzero_pages[start : start + 32]
        null_offsets = pa.nulls(len(page_ids), pa.binary())
        compressed = [_compress_cells(pages[i]) for i in page_ids]
        yield pa.record_batch(
            {"page": page_ids, "places": null_offsets, "counts": compressed}
        )


def sparse_counts(cells: np.ndarray) -> pa.RecordBatch:
    """Count the occurrences of each cell index and return ``PARTIAL_COUNTS_SCHEMA`` rows."""
    unique_cells, counts = np.unique(cells, return_counts=True)
    return pa.record_batch(
        _group_by_page(unique_cells, counts=counts.astype(np.uint32))
    )


def sum_partial_counts(
    partial_counts: DataFrame, finalize: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Sum ``PARTIAL_COUNTS_SCHEMA`` rows by page as int64, then apply ``finalize`` to each page."""

    def sum_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PAGE_CELLS, np.int64)
        for page, offsets, counts in _iter_rows(batches):
            if offsets is None:
                total += _decompress_cells(counts)
            else:
                total[np.frombuffer(offsets, np.uint16)] += np.frombuffer(
                    counts, np.uint32
                )
        yield pa.record_batch(
            {"page": [page], "cells": [_compress_cells(finalize(total))]}
        )

    return partial_counts.groupBy("page").applyInArrow(
        sum_page, "page bigint, cells binary"
    )


def collect_pages(pages: DataFrame, n_cells: int) -> np.ndarray:
    """Collect the full array to the driver. The caller must check that it fits in memory."""
    table = np.zeros((n_cells // PAGE_CELLS, PAGE_CELLS), np.uint32)
    for page, cells in pages.toLocalIterator():
        table[page] = _decompress_cells(cells)
    return table.ravel()


def build_lookup_requests(bundle_id: int, cells: np.ndarray) -> pa.RecordBatch:
    """Build ``REQUESTS_SCHEMA`` rows for a bundle. ``cells`` must be distinct and sorted ascending."""
    columns = _group_by_page(cells)
    return pa.record_batch(
        {**columns, "bundle": np.full(len(columns["page"]), bundle_id)}
    )


def look_up(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``bundle, page, values`` for each ``REQUESTS_SCHEMA`` row, loading one page at a time."""

    def look_up_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        zero_page = np.zeros(PAGE_CELLS, np.uint32)
        page_cache = {}
        for batch in batches:
            results = []
            for page, cells, offsets, bundle_id in _iter_rows([batch]):
                if bundle_id is None:
                    page_cache = {page: _decompress_cells(cells)}
                else:
                    values = page_cache.get(page, zero_page)[
                        np.frombuffer(offsets, np.uint16)
                    ]
                    results.append(
                        {"bundle": bundle_id, "page": page, "values": values.tobytes()}
                    )
            if results:
                yield pa.RecordBatch.from_pylist(results)

    combined = union_by_name(pages, requests).repartition("page")
    ordered = combined.sortWithinPartitions("page", isnotnull("bundle"))
    return ordered.mapInArrow(
        look_up_partition, "bundle bigint, page bigint, values binary"
    )


def decode_lookup_results(results: pa.Table) -> np.ndarray:
    """Decode one bundle's ``look_up`` results into an array ordered by cell index."""
    return np.frombuffer(
        b"".join(results.sort_by("page")["values"].to_pylist()), np.uint32
    )


def _group_by_page(cells: np.ndarray, **extra_columns: np.ndarray) -> dict:
    """Group sorted cell indices into one row per page, with in-page offsets and any extra columns."""
    pages, page_starts = np.unique(cells // PAGE_CELLS, return_index=True)
    columns = {"page": pages}
    for name, values in {
        "places": (cells % PAGE_CELLS).astype(np.uint16),
        **extra_columns,
    }.items():
        columns[name] = [chunk.tobytes() for chunk in np.split(values, page_starts[1:])]
    return columns


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _compress_cells(cells: np.ndarray) -> bytes:
    return zstandard.compress(cells.tobytes(), 1)


def _decompress_cells(cells: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(cells), np.uint32)
