"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A window is a substring of the minimum repeat length. The BWT of a whole corpus would not fit in a
single task, so the suffixes are first partitioned in a way that co-locates identical windows:

1. A window's anchor (its minimizer) is the minimum hash of its n-grams. Consecutive windows with
   the same anchor form a segment. Only segment hashes and positions are shuffled.
2. A segment whose anchor occurs once cannot contain a repeat. Identical segments are deduplicated
   and counted, so even a passage that appears in a third of all documents is sorted only once.
3. Segments are repartitioned by anchor. Each task splits them into shards, builds a BWT per shard,
   merges the BWTs and extracts the repeated intervals from the result.
4. A skewed anchor, with too many distinct segments, is split recursively using longer n-grams.

The result is exact, barring a 128-bit hash collision.

The same algorithm finds repeated passages with a minimum word count, regardless of byte length. In
that case the symbols are 64-bit word hashes instead of bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    isnull,
    lag,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from tallymill.llm.arrays import eight_grams
from tallymill.llm.bwt import repeated_hash_windows, repeated_windows
from tallymill.llm.rows import (
    iter_chunks,
    fingerprint,
    map_texts,
    deduplicate_by_fingerprint,
    pack_row,
    unpack_row,
    utf8,
)
from tallymill.llm.words import Words, fold_case
from tallymill.operators.joins import broadcast_if_small, is_small
from tallymill.session import task_count
from tallymill.sources.scratch import ScratchTables

MAX_ANCHOR_BYTES = 2**20

_MERGE_BYTES = 2**16
_SHARDS_PER_MERGE = 4
_WINDOWS_PER_BATCH = 2**16
_ENCODE_BATCH_SIZE = 2**17
_SEGMENTS_SCHEMA = "array<struct<start int, length int, anchor bigint, segment binary, periodic boolean>>"


class _Unit(NamedTuple):
    """A unit of length (byte or word). ``encode`` converts texts to symbols of ``width`` bytes."""

    name: str
    width: int
    encode: Callable[[list[bytes]], list[bytes]]
    repeated_windows: Callable[..., tuple[np.ndarray, np.ndarray, np.ndarray]]


def _word_hashes(texts: list[bytes]) -> list[bytes]:
    words = Words([fold_case(text) for text in texts])
    hashes = words.hashes()
    return [hashes[start:end].tobytes() for start, end in pairwise(words.offsets)]


_BYTES = _Unit("byte", 1, list, repeated_windows)
_WORDS = _Unit("word", 8, _word_hashes, repeated_hash_windows)


def find_repeats(
    docs: DataFrame,
    min_bytes: int,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Find repeated substrings in ``text`` and add the columns ``spans, kept_bytes, kept_text``.

    ``spans`` lists the maximal byte ranges (zero-based ``start``, exclusive ``end``) covered by
    substrings of ``min_bytes`` UTF-8 bytes that also occur elsewhere, either in the same text
    (possibly overlapping) or in another row. Every occurrence counts, including the first, so all
    copies of a duplicate row are covered. Null is treated as empty text, and texts shorter than
    ``min_bytes`` have no spans.

    ``kept_bytes`` is the content outside the spans. ``kept_text`` is the same content without any
    partial characters left at span boundaries; with no spans it is the original text, even if null.
    ``max_anchor_bytes`` bounds per-task memory and does not affect the result.

    Setting ``min_words`` adds ``passages``, which are reported but not removed: the maximal ranges
    of zero-based word indices covered in the same way by repeats of ``min_words`` words. Words are
    split on ASCII whitespace and compared after ASCII lowercasing.
    """
    rows = _with_spans(docs, min_bytes, max_anchor_bytes)
    added_columns = ["spans", "kept_bytes", "kept_text"]
    if min_words is not None:
        passages = _spans_by_text(docs, _WORDS, min_words, max_anchor_bytes, "passages")
        rows = rows.join(passages, "fingerprint", "left")
        rows = rows.withColumn("passages", coalesce("passages", array()))
        added_columns.append("passages")
    return unpack_row(_with_kept_text(rows), *added_columns)


def drop_repeats(
    docs: DataFrame, min_bytes: int, length_column: str | None = None
) -> DataFrame:
    """Remove repeated spans from ``text`` and write its new length to ``length_column``, if given.

    Rows without repeats are unchanged. Rows left empty by the removal are dropped.
    """
    annotated = _with_kept_text(_with_spans(docs, min_bytes, MAX_ANCHOR_BYTES))
    updated_row = col("row").withField("text", col("kept_text"))
    if length_column:
        length = F.length("kept_text").cast(docs.schema[length_column].dataType)
        updated_row = updated_row.withField(length_column, length)
    has_no_spans = size("spans") == 0
    remaining = annotated.filter(has_no_spans | (col("kept_text") != ""))
    return unpack_row(
        remaining.select(
            when(has_no_spans, col("row")).otherwise(updated_row).alias("row")
        )
    )


def split_into_segments(
    text: bytes, window_size: int, ngram_size: int, symbol_width: int = 1
) -> Iterator[tuple]:
    """Yield ``start, length, anchor, hash, periodic`` for segments that cover each window once.

    Segments are short enough that all their windows share a common overlap. Two windows of a
    segment can be equal only if that overlap recurs in it, which ``periodic`` flags. All positions
    and lengths are measured in symbols of ``symbol_width`` bytes.
    """
    max_windows = window_size - ngram_size + 1
    for chunk_start in range(
        0, len(text) // symbol_width - window_size + 1, _WINDOWS_PER_BATCH
    ):
        chunk = text[
            chunk_start
            * symbol_width : (chunk_start + _WINDOWS_PER_BATCH + window_size - 1)
            * symbol_width
        ]
        anchors = _compute_anchors(chunk, window_size, ngram_size, symbol_width)
        boundaries = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        for run_start, run_end in pairwise([0, *boundaries.tolist(), len(anchors)]):
            for start in range(run_start, run_end, max_windows):
                n_windows = min(max_windows, run_end - start)
                length = n_windows + window_size - 1
                segment = chunk[start * symbol_width : (start + length) * symbol_width]
                overlap = segment[
                    (n_windows - 1) * symbol_width : window_size * symbol_width
                ]
                is_periodic = segment.find(overlap, n_windows * symbol_width) >= 0
                digest = xxhash.xxh3_128_digest(segment)
                yield chunk_start + start, length, anchors.item(
                    start
                ), digest, is_periodic


def _compute_anchors(
    text: bytes, window_size: int, ngram_size: int, symbol_width: int
) -> np.ndarray:
    """Return each window's minimum n-gram hash, computing hashes and minima by range doubling."""
    if symbol_width == 1 and ngram_size >= 8:
        hashes = eight_grams(text) * 0x9E3779B97F4A7C15
        n_covered = 8
    else:
        hashes = np.frombuffer(text, f"u{symbol_width}") * np.uint64(0x9E3779B97F4A7C15)
        n_covered = 1
    while n_covered < ngram_size:
        step = min(n_covered, ngram_size - n_covered)
        prefixes = hashes[:-step]
        hashes = (prefixes ^ prefixes >> 32) * 0xD6E8FEB86659FD93 + hashes[step:]
        n_covered = n_covered + step
    while n_covered < window_size:
        step = min(n_covered - ngram_size + 1, window_size - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes.view(np.int64)


def _with_spans(docs: DataFrame, min_bytes: int, max_anchor_bytes: int) -> DataFrame:
    """Pack the input into a ``row`` struct and join its ``spans``, null if it has no repeats."""
    spans = _spans_by_text(docs, _BYTES, min_bytes, max_anchor_bytes, "spans")
    return pack_row(docs, fingerprint=fingerprint(utf8())).join(
        spans, "fingerprint", "left"
    )


def _spans_by_text(
    docs: DataFrame,
    unit: _Unit,
    window_size: int,
    max_anchor_bytes: int,
    output_column: str,
) -> DataFrame:
    """Return the ``fingerprint`` of each text with repeats, and its spans in ``output_column``."""
    if window_size < 1:
        raise ValueError(f"a repeat must be at least one {unit.name} long")
    scratch = ScratchTables(docs.sparkSession, "repeats")
    texts = docs.filter(octet_length("text") >= window_size).select(
        fingerprint(utf8()).alias("fingerprint"),
        utf8().alias("content"),
        lit(1).alias("copies"),
    )
    runs = _find_repeated_starts(
        texts, unit, window_size, (window_size + 3) // 4, max_anchor_bytes, scratch
    )
    spans = scratch.finish(_maximal_spans(runs, window_size))

    sorted_spans = sort_array(collect_list(struct("start", "end")))
    spans_by_text = spans.groupBy("fingerprint").agg(sorted_spans.alias(output_column))
    return spans_by_text.hint("broadcast" if is_small(spans) else "merge")


def _find_repeated_starts(
    texts: DataFrame,
    unit: _Unit,
    window_size: int,
    ngram_size: int,
    max_anchor_bytes: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return unordered runs of repeated-window start offsets as ``fingerprint, first, last``.

    ``texts`` must have the columns ``fingerprint, content, copies``.
    """
    occurrences = _find_shared_anchor_segments(
        texts, unit, window_size, ngram_size, scratch
    )
    segments = occurrences.groupBy("anchor", "segment").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("fingerprint", "start", "length")).alias("place"),
    )
    segments = scratch.keep(segments.select("anchor", "segment", "copies", "place.*"))
    anchor_sizes = segments.groupBy("anchor").agg(
        (F.sum("length") * unit.width).alias("n_bytes")
    )
    skewed_anchors = anchor_sizes.filter(col("n_bytes") > max_anchor_bytes).select(
        "anchor"
    )

    # Once the n-gram spans the whole window, each anchor has a single segment.
    if ngram_size == window_size or skewed_anchors.count() == 0:
        runs = _merge_by_anchor(_with_content(segments, texts, unit), unit, window_size)
    else:
        skewed_anchors = broadcast_if_small(scratch.keep(skewed_anchors))
        skewed_segments = _with_content(
            segments.join(skewed_anchors, "anchor", "semi"), texts, unit
        )
        skewed_segments = scratch.keep(
            skewed_segments.selectExpr("segment AS fingerprint", "content", "copies")
        )
        next_ngram_size = window_size - (window_size - ngram_size) // 8
        encoded_unit = unit._replace(encode=list)
        skewed_runs = _find_repeated_starts(
            skewed_segments,
            encoded_unit,
            window_size,
            next_ngram_size,
            max_anchor_bytes,
            scratch,
        )
        other_segments = _with_content(
            segments.join(skewed_anchors, "anchor", "anti"), texts, unit
        )
        runs = _merge_by_anchor(other_segments, unit, window_size).union(skewed_runs)
    return occurrences.join(runs.hint("merge"), "segment").selectExpr(
        "fingerprint", "start + first AS first", "start + last AS last"
    )


def _find_shared_anchor_segments(
    texts: DataFrame,
    unit: _Unit,
    window_size: int,
    ngram_size: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the occurrences of segments whose anchor appears more than once."""

    def segment_texts(chunk: list[bytes]) -> list[list[tuple]]:
        return [
            list(split_into_segments(text, window_size, ngram_size, unit.width))
            for text in unit.encode(chunk)
        ]

    segments = map_texts(
        col("content"), segment_texts, _SEGMENTS_SCHEMA, _ENCODE_BATCH_SIZE
    )
    segmented = scratch.keep(
        texts.select("fingerprint", "copies", segments.alias("segments"))
    )
    scratch.size_by(segmented)
    occurrences = segmented.select("fingerprint", "copies", inline("segments"))
    anchor_counts = occurrences.groupBy("anchor").agg(
        expr("sum(copies + int(periodic)) AS n")
    )
    shared_anchors = scratch.keep(anchor_counts.filter("n > 1").select("anchor"))
    candidates = scratch.keep(
        occurrences.join(broadcast_if_small(shared_anchors), "anchor", "semi")
    )
    scratch.release(segmented, shared_anchors)
    return candidates


def _with_content(segments: DataFrame, texts: DataFrame, unit: _Unit) -> DataFrame:
    """Return ``anchor, segment, copies, content``, joining each text once for all its segments."""

    @arrow_udf("array<binary>")
    def extract_segments(
        contents: pa.Array, starts: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        def slice_content(content: bytes, *starts_and_lengths: pa.Scalar) -> pa.Array:
            pairs = zip(*(values.as_py() for values in starts_and_lengths))
            slices = [
                content[start * unit.width : (start + length) * unit.width]
                for start, length in pairs
            ]
            return pa.array([slices], pa.list_(pa.binary()))

        encoded = (
            unit.encode(chunk.to_pylist())
            for chunk in iter_chunks(contents, _ENCODE_BATCH_SIZE)
        )
        rows = zip(chain.from_iterable(encoded), starts, lengths)
        return pa.concat_arrays([slice_content(*row) for row in rows])

    segment_struct = struct("anchor", "segment", "copies", "start", "length")
    segments_by_text = segments.groupBy("fingerprint").agg(
        collect_list(segment_struct).alias("places")
    )
    joined = deduplicate_by_fingerprint(texts.drop("copies"), segments).join(
        segments_by_text, "fingerprint"
    )
    extracted = joined.select(
        "places",
        extract_segments("content", "places.start", "places.length").alias("cut"),
    )
    return extracted.select(inline(arrays_zip("places", "cut"))).selectExpr(
        "places.anchor", "places.segment", "places.copies", "cut AS content"
    )


def _merge_by_anchor(segments: DataFrame, unit: _Unit, window_size: int) -> DataFrame:
    """Merge BWTs by anchor and return the runs of repeated windows as ``segment, first, last``."""

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_anchor(batches):
            _, segment_hashes, copies, contents = zip(*rows)
            segment_indices, first, last = unit.repeated_windows(
                contents, copies, window_size, _SHARDS_PER_MERGE
            )
            columns = [
                pa.array(segment_hashes).take(segment_indices),
                first.astype("i4"),
                last.astype("i4"),
            ]
            yield pa.record_batch(columns, names=["segment", "first", "last"])

    partitioned = segments.repartition(task_count(segments.sparkSession), "anchor")
    sorted_segments = partitioned.sortWithinPartitions("anchor")
    return sorted_segments.mapInArrow(
        merge_partition, "segment binary, first int, last int"
    )


def _batch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rebatch anchor-sorted rows to fit the CPU cache where possible, never splitting an anchor."""
    rows, n_bytes = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if n_bytes >= _MERGE_BYTES and row[0] != rows[-1][0]:
                yield rows
                rows, n_bytes = [], 0
            rows.append(row)
            n_bytes += len(row[-1])
    if rows:
        yield rows


def _maximal_spans(runs: DataFrame, window_size: int) -> DataFrame:
    """Merge overlapping or adjacent windows into ``fingerprint, start, end`` spans."""
    intervals = runs.selectExpr(
        "fingerprint", "first AS start", f"last + {window_size} AS end"
    ).distinct()
    window_spec = Window.partitionBy("fingerprint").orderBy("start")
    is_span_start = col("start") > lag("end", default=-1).over(window_spec)
    flagged = intervals.withColumn("opens", is_span_start)
    with_span_ids = flagged.withColumn("span", count_if("opens").over(window_spec))
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return with_span_ids.groupBy("fingerprint", "span").agg(*bounds).drop("span")


def _with_kept_text(rows: DataFrame) -> DataFrame:
    """Add ``kept_bytes`` and ``kept_text``. Texts without spans are not sent to Python."""

    def split_around_spans(
        contents: pa.Array, spans: pa.Array
    ) -> Iterator[list[bytes]]:
        for content, row_spans in zip(contents.to_pylist(), spans.to_pylist()):
            offsets = [
                0,
                *(offset for span in row_spans or () for offset in span.values()),
                len(content),
            ]
            yield [
                content[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            ]

    @arrow_udf("binary")
    def extract_kept_bytes(contents: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(parts) for parts in split_around_spans(contents, spans)],
            pa.binary(),
        )

    @arrow_udf("string")
    def extract_kept_text(contents: pa.Array, spans: pa.Array) -> pa.Array:
        texts = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in split_around_spans(contents, spans)
        )
        return pa.array(texts, pa.string())

    has_no_spans = isnull("spans")
    content = utf8("row.text")
    udf_args = when(has_no_spans, lit(b"")).otherwise(content), "spans"
    kept_text = extract_kept_text.asNondeterministic()(*udf_args)
    return rows.select(
        *rows.drop("spans").columns,
        coalesce("spans", array()).alias("spans"),
        when(has_no_spans, content)
        .otherwise(extract_kept_bytes(*udf_args))
        .alias("kept_bytes"),
        when(has_no_spans, col("row.text")).otherwise(kept_text).alias("kept_text"),
    )
