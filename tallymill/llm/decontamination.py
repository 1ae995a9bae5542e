"""Detect documents that contain exact or near-exact copies of benchmark items.

A sliding window of an item's length starts at every word of a document. Windows are embedded by
random walks and hashed into enough LSH tables to reach a target recall, and each collision with an
item is verified by exact edit distance. The item index is sent to the executors, so the documents
are never shuffled as long as all items fit in one index.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
)

from tallymill.llm.cgk import MAX_PASSAGE_WORDS, PassageIndex
from tallymill.llm.rows import (
    fingerprint,
    map_texts,
    pack_row,
    unpack_row,
    utf8,
    valid_text,
)
from tallymill.llm.words import Words, normalize_text
from tallymill.operators.joins import is_small, union_by_name
from tallymill.sources.scratch import ScratchTables

_LEAKS_SCHEMA = "array<struct<item_id bigint, passage int, edits int, end_word int>>"
_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match threshold, target recall and index size for leak detection.

    Words are case-insensitive runs of letters and digits. A passage has leaked if its word-level
    edit distance to some span of a document is at most ``edit_share`` times its length. ``recall``
    is the fraction of leaks found at that many random edits; it is higher with fewer edits, and
    exact matches are always found. ``index_words`` is the total number of passage words per index.
    Each index is sent to every executor.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    index_words: int = 500_000

    def __post_init__(self):
        if not (
            0 <= self.edit_share <= 0.4 and 0 < self.recall < 1 and self.index_words > 0
        ):
            raise ValueError(
                "need an edit share in [0, 0.4], a recall in (0, 1) and index words"
            )


def find_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` columns to ``docs``.

    ``docs`` needs a ``text`` column, and ``items`` needs ``item_id, text``. Items over 64 words are
    split evenly into passages, and a match on any passage counts. Each leak has the ``item_id``,
    the zero-based ``passage`` index, the exact edit distance of the best match found (``edits``),
    and that match's exclusive end offset in the document, in words (``end_word``).

    Null texts and texts without words, on either side, match nothing. Very short items match
    wherever their words occur. Duplicate items count once, and duplicate documents get the same
    result. If the items exceed one index, each additional index costs another scan of ``docs``.
    """
    leak_cols = (
        _find_block_leaks(block, config)
        for block in _iter_passage_blocks(items, config)
    )
    packed_df = pack_row(docs)
    result_df = packed_df.withColumn("leaks", next(leak_cols))

    scratch = ScratchTables(docs.sparkSession, "leaks")
    join_key = fingerprint(utf8("row.text")).alias("fingerprint")
    scan_dfs = (
        packed_df.select(join_key, leak_col.alias("leaks")) for leak_col in leak_cols
    )
    match_dfs = (
        df.select("fingerprint", inline("leaks")).distinct() for df in scan_dfs
    )
    if materialized_dfs := [scratch.keep(df) for df in match_dfs]:
        matches_df = union_by_name(*materialized_dfs)
        leaks_agg = collect_list(struct(matches_df.columns[1:]))
        extra_leaks_df = matches_df.groupBy("fingerprint").agg(leaks_agg.alias("more"))
        extra_leaks_df = extra_leaks_df.hint(
            "broadcast" if is_small(matches_df) else "merge"
        )
        result_df = result_df.select("*", join_key).join(
            extra_leaks_df, "fingerprint", "left"
        )
        result_df = result_df.withColumn(
            "leaks", concat("leaks", coalesce("more", array()))
        )

    output_cols = {"contaminated": size("leaks") > 0, "leaks": sort_array("leaks")}
    return unpack_row(result_df.withColumns(output_cols), "contaminated", "leaks")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, leaving the columns unchanged."""
    flagged_df = find_leaks(pack_row(docs, text=col("text")), items, config)
    return unpack_row(flagged_df.filter("NOT contaminated"))


def _iter_passage_blocks(
    items: DataFrame, config: LeakSearchConfig
) -> Iterator[list[Row]]:
    """Yield one block of ``item_id, passage, words`` rows per index, and always at least one."""

    def split_passages(texts: list[str]) -> list[list[np.ndarray]]:
        words = Words([normalize_text(text) for text in texts])
        item_hashes = np.split(words.hashes().view(np.int64), words.offsets[1:])[:-1]
        counts = [math.ceil(len(hashes) / MAX_PASSAGE_WORDS) for hashes in item_hashes]
        return [
            np.array_split(hashes, n) if n else []
            for hashes, n in zip(item_hashes, counts)
        ]

    hashed_df = items.withColumn(
        "cut", map_texts(valid_text(), split_passages, "array<array<bigint>>")
    )
    passages_df = hashed_df.select(
        "item_id", posexplode("cut").alias("passage", "words")
    ).distinct()
    scratch = ScratchTables(items.sparkSession, "passages")
    passages_df = scratch.keep(passages_df)
    block, n_words = [], 0
    for row in passages_df.toLocalIterator(prefetchPartitions=True):
        if n_words >= config.index_words:
            yield block
            block, n_words = [], 0
        block.append(row)
        n_words += len(row.words)
    scratch.release(passages_df)
    yield block


def _find_block_leaks(block: list[Row], config: LeakSearchConfig) -> Column:
    """Build a column of the block's leaks in ``row.text``. Duplicate passages are indexed once."""
    ids_by_words: dict[tuple[int, ...], list[tuple[int, int]]] = {}
    for item_id, passage, words in block:
        ids_by_words.setdefault(tuple(words), []).append((item_id, passage))
    passages = [np.array(words, np.int64).view(np.uint64) for words in ids_by_words]
    index = PassageIndex(passages, config.edit_share, config.recall)
    source_ids = list(ids_by_words.values())

    def search_texts(texts: list[str]) -> list[list[tuple]]:
        words = Words([normalize_text(text) for text in texts])
        return [
            [
                (*ids, *match)
                for passage, match in matches.items()
                for ids in source_ids[passage]
            ]
            for matches in index.search(words.hashes(), words.offsets)
        ]

    return map_texts(valid_text("row.text"), search_texts, _LEAKS_SCHEMA, _CHUNK_BYTES)
