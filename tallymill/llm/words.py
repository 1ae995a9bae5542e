"""Tokenize batches of text into ragged arrays of word hashes, without a Python object per word."""

import re
import unicodedata
from collections.abc import Sequence

import numpy as np
import xxhash

from tallymill.llm.arrays import (
    eight_grams,
    lengths_to_offsets,
    splitmix64,
    find_true_runs,
)

SPACE = ord(" ")

_ALL_BYTES = bytes(range(256)).lower()
_FOLD_CASE = re.sub(rb"[\x09-\x0d]", b" ", _ALL_BYTES)
_FOLD_PUNCTUATION = re.sub(rb"[^a-z0-9\x80-\xff]", b" ", _ALL_BYTES)
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
# Kana and Han characters, which are written without spaces.
_CJK_CHARS = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 32


def fold_case(text: bytes) -> bytes:
    """Lowercase ASCII letters and replace whitespace bytes (0x09-0x0D) with spaces."""
    return text.translate(_FOLD_CASE)


def normalize_text(text: str) -> bytes:
    """Case-fold text and reduce it to space-separated words of Unicode letters and digits."""
    if not text.isascii():
        text = _NON_ASCII_PUNCTUATION.sub(
            " ", unicodedata.normalize("NFKC", text).casefold()
        )
        text = _CJK_CHARS.sub(r" \g<0> ", text)
    return text.encode().translate(_FOLD_PUNCTUATION)


class Words:
    """A batch of texts tokenized on spaces. ``offsets`` delimits the words of each text."""

    def __init__(self, texts: Sequence[bytes]):
        self._data = b" ".join([*texts, b" " * 8])
        self._starts, ends = find_true_runs(
            np.frombuffer(self._data, np.uint8) != SPACE
        )
        self.lengths = ends - self._starts
        self.offsets = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` (at most eight) of each word, packed into an integer."""
        return self._read(self._starts, np.minimum(self.lengths, n_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = splitmix64(
            self.prefixes(8) + self.lengths.view(np.uint64) * 0xD6E8FEB86659FD93
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining = self.lengths[pending] - offset
            next_bytes = self._read(
                self._starts[pending] + offset, np.minimum(remaining, 8)
            )
            hashes[pending] = splitmix64(hashes[pending] ^ next_bytes)
            pending = pending[remaining > 8]
        for word_idx, start, length in zip(
            pending, self._starts[pending], self.lengths[pending]
        ):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self._data[start : start + length]
            )
        return hashes

    def _read(self, starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return eight_grams(self._data)[starts] & _LOW_BYTE_MASKS[n_bytes]
