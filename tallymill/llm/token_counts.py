"""Count byte-pair encoding (BPE) tokens using vectorized merges over ragged arrays of pre-tokens.

Texts are split on whitespace, and each distinct segment in a chunk is tokenized once. Segments go
through the tokenizer file's own normalizer and pre-tokenizer, so both steps match the
``tokenizers`` library on every Unicode character. Merges run here without materializing tokens.
"""

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallymill.llm.arrays import lengths_to_offsets, slices_by_size
from tallymill.llm.rows import map_texts, valid_text
from tallymill.operators.joins import MAX_BROADCAST_BYTES

_CHUNK_BYTES = 2**23
_SYMBOLS_PER_BATCH = 2**17


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the number of byte-level BPE tokens in the full ``text``.

    ``tokenizer_file`` uses the ``tokenizers`` JSON format and is only needed on the driver. No
    special tokens are added and there is no truncation or padding. A special token that appears in
    the text counts as one token. Null or empty text has zero tokens, and invalid UTF-8 bytes count
    as U+FFFD. Rows are processed independently, without a shuffle.
    """
    path = Path(tokenizer_file)
    if path.stat().st_size > MAX_BROADCAST_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    counter = TokenCounter(path.read_text("utf-8"))
    counts = map_texts(
        valid_text().cast("binary"), counter.count, "bigint", _CHUNK_BYTES
    )
    return docs.withColumn("n_tokens", counts)


class MergeTable:
    """BPE merge rules, given as ``left, right, merged`` symbol ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._no_rank = len(merges)

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the symbol count of each non-empty sequence after applying all possible merges.

        Each iteration merges all occurrences of each sequence's lowest-ranked pair. Ranks are only
        recomputed next to a merge, and finished sequences are dropped from the arrays.
        """
        counts = lengths.copy()
        active = np.arange(len(lengths))
        # Terminate each sequence with a sentinel that never merges.
        symbols = np.insert(symbols, np.cumsum(lengths), -1)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active):
            sizes = counts[active] + 1
            starts = lengths_to_offsets(sizes)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, sizes)
            keep_mask = target_ranks != self._no_rank
            positions = _drop_overlaps(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            counts[active] -= np.diff(
                np.searchsorted(positions, starts), append=len(positions)
            )
            active = active[min_ranks != self._no_rank]

            symbols[positions] = self._merged[ranks[positions]]
            ranks[positions], keep_mask[positions + 1] = -1, False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            positions = np.flatnonzero(ranks < 0)
            for left in (positions - 1, positions):
                ranks[left] = self._ranks(symbols[left], symbols[left + 1])
        return counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, self._no_rank, ranks)


class TokenCounter:
    """Counts the tokens a tokenizer would produce, given its JSON definition."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer.to_str())
        _validate_tokenizer(config)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )

        model = config["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        )
        alphabet = ByteLevel.alphabet()
        self._inner, self._final = np.zeros((2, max(map(ord, alphabet)) + 1), np.int64)
        for char in alphabet:
            self._inner[ord(char)], self._final[ord(char)] = (
                vocab[char],
                vocab[char + suffix],
            )

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        segments, offsets = _split_before_whitespace(texts)
        encoded = segments.dictionary_encode()
        distinct = encoded.dictionary.to_pylist()
        batches = slices_by_size(
            [len(segment) for segment in distinct], _SYMBOLS_PER_BATCH
        )
        counts = np.concatenate(
            [self._count_pieces(distinct[batch]) for batch in batches]
        )
        return np.diff(lengths_to_offsets(counts[encoded.indices.to_numpy()])[offsets])

    def _count_pieces(self, segments: Sequence[str]) -> np.ndarray:
        normalize = self._normalizer.normalize_str if self._normalizer else str
        pre_tokens, offsets, n_specials = [], [0], []
        for segment in segments:
            parts = self._specials.split(segment)
            for part in parts:
                splits = self._pre_tokenizer.pre_tokenize_str(normalize(part))
                pre_tokens += [pre_token for pre_token, _ in splits]
            offsets.append(len(pre_tokens))
            n_specials.append(len(parts) - 1)

        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        lengths = np.array([len(pre_token) for pre_token in pre_tokens], np.int64)
        symbols = self._inner[code_points]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._final[code_points[last_indices]]
        counts = self._merges.surviving_symbols(symbols, lengths)
        return np.diff(lengths_to_offsets(counts)[offsets]) + np.array(
            n_specials, np.int64
        )


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other merge position in each consecutive run, as in "aaaa", from the left."""
    run_starts = np.maximum.accumulate(positions * (np.diff(positions, prepend=-2) > 1))
    return positions[(positions - run_starts) & 1 == 0]


def _split_before_whitespace(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at pre-token boundaries, returning the segments and each text's segment offsets.

    Splits occur before ASCII whitespace that follows a visible ASCII character or a character
    from U+00C0 to U+07FF, a range that contains no whitespace.
    """
    data = b"".join(texts)
    codes = np.frombuffer(b"  " + data, np.uint8)
    current = codes[2:]
    previous = codes[1:-1]
    lead = codes[:-2]
    is_space = (current == 32) | ((current >= 9) & (current <= 13))
    ends_word = ((previous > 32) & (previous < 127)) | ((lead >= 0xC3) & (lead <= 0xDF))
    is_boundary = np.append(is_space & ends_word, True)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, text_offsets)


def _validate_tokenizer(config: dict) -> None:
    """Raise ``ValueError`` for tokenizer configurations that would produce incorrect counts."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "add_prefix_space",
    )
    unsupported += ("single_word", "lstrip", "rstrip", "normalized")
    sections = [model, last_step, *config["added_tokens"]]
    if enabled := [
        option
        for option in unsupported
        if any(section.get(option) for section in sections)
    ]:
        raise ValueError(f"unsupported tokenizer options: {', '.join(enabled)}")
