import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.bwt import (
    merge_transforms,
    repeated_hash_windows,
    repeated_windows,
    shard_symbols,
    suffix_array,
)
from tallymill.llm.repeats import split_into_segments, drop_repeats, find_repeats
from tests.llm.samples import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows

STRINGS = st.lists(st.sampled_from(b"\x00a\xff"), max_size=40).map(bytes)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def sliding_windows(text, size):
    return [text[offset : offset + size] for offset in range(len(text) - size + 1)]


def brute_force(docs, size):
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(window for text in texts for window in sliding_windows(text, size))
    for (doc_id, _), text in zip(docs, texts):
        covered = bytearray(len(text))
        for offset, window in enumerate(sliding_windows(text, size)):
            if counts[window] > 1:
                covered[offset : offset + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", covered)]
        yield doc_id, spans, bytes(
            byte for byte, is_repeated in zip(text, covered) if not is_repeated
        )


def assert_exact(repeats_df, docs, size):
    actual = [
        (r.doc_id, [tuple(s) for s in r.spans], bytes(r.kept_bytes))
        for r in repeats_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(docs, size), key=repr)


def brute_force_passages(docs, size):
    texts = [tuple((text or "").encode().lower().split()) for _, text in docs]
    counts = Counter(window for text in texts for window in sliding_windows(text, size))
    for (doc_id, _), text in zip(docs, texts):
        covered = bytearray(len(text))
        for offset, window in enumerate(sliding_windows(text, size)):
            if counts[window] > 1:
                covered[offset : offset + size] = b"\1" * size
        yield doc_id, [match.span() for match in re.finditer(b"\1+", covered)]


def assert_exact_passages(repeats_df, docs, size):
    actual = [
        (row.doc_id, [tuple(span) for span in row.passages])
        for row in repeats_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_passages(docs, size), key=repr
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(STRINGS, min_size=1, max_size=3), min_size=1, max_size=4),
    st.integers(1, 50),
)
def test_merge_transforms_matches_global_sort_order(shards, depth):
    transforms, prefixes = [], []
    for symbols in map(shard_symbols, shards):
        suffixes = suffix_array(symbols)
        transforms.append(symbols[suffixes - 1])
        prefixes += [
            symbols.take(offset + np.arange(depth), mode="wrap").tolist()
            for offset in suffixes
        ]
    interleave, lcp_lengths = merge_transforms(transforms, depth)
    merged = [prefixes[row] for row in interleave]
    assert merged == sorted(prefixes)
    for previous, current, lcp in zip(merged, merged[1:], lcp_lengths[1:]):
        assert previous[:lcp] == current[:lcp] and (lcp == depth) == (
            previous == current
        )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(STRINGS, st.sampled_from([1, 1, 1, 2])), min_size=1),
    st.integers(1, 12),
)
def test_repeated_windows_match_brute_force(weighted_strings, size):
    strings, copies = zip(*weighted_strings)
    counts = Counter(
        window
        for string, n in weighted_strings
        for window in sliding_windows(string, size) * n
    )
    runs = zip(*repeated_windows(strings, copies, size, n_shards=3))
    assert sorted(
        (i, offset) for i, first, last in runs for offset in range(first, last + 1)
    ) == [
        (i, offset)
        for i, string in enumerate(strings)
        for offset, window in enumerate(sliding_windows(string, size))
        if counts[window] > 1
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 128, 129]), min_size=1, max_size=30), min_size=1
    ),
    st.sampled_from([1, 200, 17_000]),
    st.integers(1, 6),
)
def test_repeated_hash_windows_match_brute_force(strings, n_distinct, size):
    strings = [*map(tuple, strings), tuple(range(n_distinct))]
    counts = Counter(
        window for string in strings for window in sliding_windows(string, size)
    )
    hashes = [np.array(string, np.uint64).tobytes() for string in strings]
    runs = zip(*repeated_hash_windows(hashes, [1] * len(strings), size, n_shards=3))
    assert sorted(
        (i, offset) for i, first, last in runs for offset in range(first, last + 1)
    ) == [
        (i, offset)
        for i, string in enumerate(strings)
        for offset, window in enumerate(sliding_windows(string, size))
        if counts[window] > 1
    ]


@HYPOTHESIS_SETTINGS
@given(STRINGS, st.integers(1, 10), st.integers(0, 12))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    chunk, gram_size, extra_size
):
    text = chunk * 3
    size = gram_size + extra_size
    anchors = {}
    seen = []
    for start, length, anchor, _, periodic in split_into_segments(
        text, size, gram_size
    ):
        segment_windows = sliding_windows(text[start : start + length], size)
        assert periodic or len(set(segment_windows)) == len(segment_windows)
        assert all(
            anchors.setdefault(window, anchor) == anchor for window in segment_windows
        )
        seen += segment_windows
    assert seen == sliding_windows(text, size)


def test_text_without_repeats_has_unique_anchors():
    segments = split_into_segments(make_text(5000, "unique").encode(), 400, 100)
    assert set(Counter(anchor for _, _, anchor, _, _ in segments).values()) == {1}


def test_repeated_spans_match_brute_force_on_edge_cases(frame):
    passage = make_text(200, "passage")
    long_text = make_text(25_000, "long")
    at_threshold = passage[:400]
    below_threshold = passage[500:899]
    repeated = make_text(80, "twice")
    docs = [
        *[(1, None), (2, ""), (3, "tiny"), (4, "tiny"), (5, "a" * 400), (6, "b" * 401)],
        *[
            (7, f"1{at_threshold}2"),
            (8, f"3{at_threshold}4"),
            (9, f"5{below_threshold}6"),
            (10, f"7{below_threshold}8"),
        ],
        *[
            (11, f"<{repeated}|{repeated}>"),
            (12, "xyz" * 140),
            (13, f"{at_threshold}{repeated}"),
        ],
        *[
            (14, make_text(90, "row")),
            (14, make_text(90, "row")),
            (14, make_text(90, "id")),
            (None, at_threshold),
        ],
        *[
            (15, long_text),
            (16, long_text[65_300:66_000]),
            (17, "é" * 30_000),
            (18, at_threshold[:200]),
        ],
    ]
    repeats_df = find_repeats(with_conflicting_columns(frame(docs, DOCS_SCHEMA)), 400)
    assert_exact(repeats_df, docs, 400)
    assert_conflicting_columns_preserved(repeats_df)


def test_skewed_anchor_is_split_without_losing_repeats(frame, monkeypatch):
    monkeypatch.setattr("tallymill.operators.joins.MAX_BROADCAST_BYTES", 0)
    passage = make_text(8, "everywhere")[:34]
    docs = [
        (n, f"{make_text(5, n % 70)}{passage}{make_text(5, n // 2 + 99)}")
        for n in range(100)
    ]
    assert_exact(
        find_repeats(frame(docs, DOCS_SCHEMA), 40, max_anchor_bytes=300), docs, 40
    )


def test_repeated_passages_match_brute_force_on_edge_cases(frame):
    short_words = [word[:3] for word in words(51, 1)]
    long_doc_words = words(66_000, 2)
    repeated = make_text(51, 3)
    at_threshold = " ".join(short_words)
    below_threshold = make_text(50, 4)
    docs = [
        *[
            (1, None),
            (2, ""),
            (3, " " * 500),
            (4, "a " * 51),
            (5, "b " * 52),
            (6, "é" * 3000),
        ],
        *[
            (7, f"1 {at_threshold} 2"),
            (8, " \r\n\t".join(short_words).upper()),
            (9, f"3{at_threshold} 4"),
        ],
        *[
            (10, f"5 {below_threshold} 6"),
            (11, f"7 {below_threshold} 8"),
            (12, f"< {repeated} | {repeated} >"),
        ],
        *[
            (13, f"{at_threshold} {repeated}"),
            (14, make_text(90, 5)),
            (14, make_text(90, 5)),
            (None, at_threshold),
        ],
        *[
            (15, " ".join(long_doc_words)),
            (16, " ".join(long_doc_words[65_500:65_600])),
            (17, "x y z " * 18),
        ],
    ]
    repeats_df = find_repeats(
        with_conflicting_columns(frame(docs, DOCS_SCHEMA)), 400, min_words=51
    )
    assert_exact_passages(repeats_df, docs, 51)
    assert_exact(repeats_df, docs, 400)
    assert_conflicting_columns_preserved(repeats_df)


def test_skewed_word_anchor_is_split_without_losing_passages(frame, monkeypatch):
    monkeypatch.setattr("tallymill.operators.joins.MAX_BROADCAST_BYTES", 0)
    passage = make_text(7, "everywhere")
    docs = [
        (n, f"{make_text(5, n % 70)} {passage} {make_text(5, n // 2 + 99)}")
        for n in range(99)
    ]
    repeats_df = find_repeats(
        frame(docs, DOCS_SCHEMA), 400, max_anchor_bytes=300, min_words=9
    )
    assert_exact_passages(repeats_df, docs, 9)


def test_drop_repeats_returns_valid_utf8_and_updates_length(frame):
    passage = make_text(20, 1)
    # The accented characters share the bytes adjacent to the passage, so the span splits them.
    docs = [
        (1, f"xé{passage}äy", 0),
        (2, f"zĩ{passage}öw", 0),
        (3, passage, 0),
        (4, None, 9),
    ]
    docs_df = with_conflicting_columns(frame(docs, f"{DOCS_SCHEMA}, spans bigint"))
    deduplicated_df = drop_repeats(docs_df, 50, length_column="spans")
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text", "spans"),
        [(1, "xy", 2), (2, "zw", 2), (4, None, 9)],
    )
