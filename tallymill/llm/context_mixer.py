"""Logistic context mixing inside a task, after Mahoney, "Adaptive Weighing of Context Models for
Lossless Data Compression" (2005).

Each byte is spelled as hexadecimal digits of a Huffman code, mostly one, and each digit is four
binary decisions. A context is hashed to a slot that holds the counts of the 16 digits, so one
lookup predicts four bits.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallymill.llm.arrays import eight_grams, lengths_to_offsets
from tallymill.llm.words import SPACE

# The last two, four and six bytes, and the word so far.
N_CONTEXTS = 4
N_DIGITS = 16

# Neither byte can be part of a word. The first ends a text; the second is never coded.
END = b"\n"
_PAD_BYTE = b"\t"

_N_GATES = 8
_N_CONFIDENCE_LEVELS = 8
_INITIAL_WEIGHT = 0.27
_LEARNING_RATE = 0.06
_INITIAL_ACCUMULATOR = 400.0


class ByteCode:
    """A Huffman code with 16 digits for the 256 bytes, given how often each occurs."""

    def __init__(self, frequencies: Sequence[int]):
        spellings: list[list[tuple[int, int]]] = [[] for _ in frequencies]
        heap = [(frequency + 1, [byte]) for byte, frequency in enumerate(frequencies)]
        heapq.heapify(heap)
        while len(heap) > 1:
            branches = [heapq.heappop(heap) for _ in range(N_DIGITS)]
            for digit, (_, members) in enumerate(branches):
                for byte in members:
                    spellings[byte].insert(0, (len(heap), digit))
            weights, groups = zip(*branches)
            heapq.heappush(
                heap, (sum(weights), [byte for group in groups for byte in group])
            )
        spellings[ord(_PAD_BYTE)] = []
        self.lengths = np.array([len(spelling) for spelling in spellings])
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        # For each digit, the node of the code's tree at which it is chosen; the root is 0.
        self.nodes, self.digits = np.array(
            [one for all_ in spellings for one in all_], np.uint64
        ).T


class EncodedTexts(NamedTuple):
    """Some texts as one ragged array of digits, with their table cells and mixer gates."""

    cells: list[np.ndarray]
    gates: np.ndarray
    offsets: np.ndarray


def encode_texts(
    texts: Sequence[bytes], code: ByteCode, slot_bits: int
) -> EncodedTexts:
    """Find, for each context, the cell that each digit of the texts falls in."""
    data = (_PAD_BYTE * 8).join([b"", *texts, b""])
    padded = np.frombuffer(data, np.uint8)
    symbols = padded[8:].astype(np.intp)
    lengths = code.lengths.take(symbols)
    firsts = lengths_to_offsets(lengths)
    owners = np.repeat(np.arange(len(symbols)), lengths)
    entries = (code.starts.take(symbols) - firsts[:-1]).take(owners)
    entries += np.arange(len(owners))
    salts = (code.nodes * 0xBF58476D1CE4E5B9).take(entries)
    digits = code.digits.take(entries)

    history = eight_grams(data).take(owners)
    depths = _positions_in_words(padded).take(owners)
    # A word's context holds the byte before the word too, and at most eight bytes.
    cells = [history >> 48, history >> 32, history >> 16, history >> (56 - 8 * depths)]
    for cell in cells:
        cell += salts
        cell *= 0x9E3779B97F4A7C15
        cell >>= 64 - slot_bits
        cell <<= 4
        cell += digits
    text_starts = np.minimum(
        lengths_to_offsets([len(text) + 8 for text in texts]), len(symbols)
    )
    return EncodedTexts(
        [cell.view(np.int64) for cell in cells], depths, firsts[text_starts]
    )


def predictions(counts: np.ndarray) -> np.ndarray:
    """For each cell of digit counts, the log-odds of the digit's four bits in 1/16ths, as one word.

    A bit's odds are the smoothed count of the digits that agree with the cell's up to that bit,
    against that of the digits which differ first at that bit. An empty slot has no opinion.
    """
    odds = np.empty((len(counts), 4), np.int8)
    for bit in reversed(range(4)):
        sides = counts.reshape(-1, 2)
        logs = np.log(sides.astype(np.float32) + np.float32(0.3))
        rounded = np.rint(16 * (logs - logs[:, ::-1])).clip(-127, 127)
        odds[:, bit] = np.repeat(rounded.ravel(), 8 >> bit)
        counts = sides[:, 0] + sides[:, 1]
    return odds.view(np.uint32).ravel()


def code_lengths(digits: EncodedTexts, tables: Sequence[np.ndarray]) -> np.ndarray:
    """The bits that each text takes, given one table of ``predictions`` per context.

    The mixer sums the contexts' log-odds with weights that the place in the word selects. A last
    stage rescales the sum by a gain that its own certainty selects. Each text has its own weights
    and gains, and they learn online, from the digits that were already coded only: after every
    block they take an AdaGrad step down the gradient of its code length. Blocks grow as the steps
    shrink, and all texts advance together.
    """
    n_texts = len(digits.offsets) - 1
    sizes = np.diff(digits.offsets)
    # A last digit without opinions pads the blocks. It teaches nothing.
    opinions = np.zeros((N_CONTEXTS, digits.offsets[-1] + 1), np.uint32)
    for row, table, cells in zip(opinions, tables, digits.cells):
        table.take(cells, out=row[:-1], mode="clip")
    all_gates = np.append(digits.gates, np.uint8(0))

    texts = np.argsort(-sizes, kind="stable")
    weights = np.full((N_CONTEXTS, n_texts, _N_GATES), _INITIAL_WEIGHT, np.float32)
    gains = np.ones(n_texts * _N_CONFIDENCE_LEVELS, np.float32)
    weight_inertia = np.full_like(weights, _INITIAL_ACCUMULATOR)
    gain_inertia = np.full_like(gains, _INITIAL_ACCUMULATOR)
    bits, done = np.zeros(n_texts), 0
    while n_active := np.count_nonzero(sizes > done):
        texts = texts[:n_active]
        lanes = np.arange(n_active)[:, None]
        steps = done + np.arange(min(max(done // 4, 64), 4096))
        is_padding = steps >= sizes[texts, None]
        at = np.where(is_padding, -1, digits.offsets[texts, None] + steps)
        done += len(steps)

        # The axes are context, bit, text and digit.
        packed = opinions.take(at, axis=1)[..., None].view(np.int8)
        inputs = packed.transpose(0, 3, 1, 2).astype(np.float32, order="C")
        gates = lanes * _N_GATES + all_gates.take(at)
        chosen = (weights.reshape(N_CONTEXTS, -1) / 16).take(gates, axis=1, mode="wrap")
        mixed = np.einsum("cbtd,ctd->btd", inputs, chosen)
        certainty = np.abs(mixed).clip(0, _N_CONFIDENCE_LEVELS - 1).astype(np.int32)
        certainty = certainty + lanes * _N_CONFIDENCE_LEVELS
        against = (-gains).take(certainty, mode="wrap")
        against *= mixed
        # One over the probability of each bit, computed in place.
        rarity = np.exp(against.clip(-12, 12, out=against), out=against)
        rarity += 1
        bits[texts] += (np.log2(rarity.prod(axis=0)) * ~is_padding).sum(
            axis=1, dtype=float
        )

        errors = 1 - 1 / rarity
        pulls = np.einsum("cbtd,btd->ctd", inputs, errors)
        slopes = [
            np.bincount(gates.ravel(), one.ravel(), n_active * _N_GATES)
            for one in pulls
        ]
        slopes = np.reshape(slopes, (N_CONTEXTS, n_active, _N_GATES)) / 16
        # A gate also learns from what the others have seen.
        slopes += slopes.sum(axis=2, keepdims=True) / 2
        _adagrad_update(weights[:, :n_active], weight_inertia[:, :n_active], slopes)
        slopes = np.bincount(certainty.ravel(), (errors * mixed).ravel(), len(gains))
        _adagrad_update(gains, gain_inertia, slopes)
    return bits


def _positions_in_words(padded: np.ndarray) -> np.ndarray:
    """For each byte after the first eight, how many of its word lie before it, up to seven."""
    in_word = ((padded != SPACE) & (padded != ord(_PAD_BYTE))).view(np.uint8)
    depths = np.zeros_like(in_word[8:])
    unbroken = np.ones_like(in_word[8:])
    for back in range(1, _N_GATES):
        unbroken &= in_word[8 - back : -back]
        depths += unbroken
    return depths


def _adagrad_update(
    values: np.ndarray, inertia: np.ndarray, slopes: np.ndarray
) -> None:
    inertia += slopes**2
    values += _LEARNING_RATE * slopes / np.sqrt(inertia)
