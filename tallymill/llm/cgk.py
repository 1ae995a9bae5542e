"""Find passages within a few word edits inside a task, by a random-walk embedding and LSH.

The embedding is that of Chakraborty, Goldenberg and Koucky, "Streaming algorithms for embedding and
computing edit distance in the low distance regime" (2016). A walk writes the word it stands on, and
a hash of that word and the step decides whether it moves on. Walks over similar passages drift
apart at an edit and soon fall back in step, so few edits give a small Hamming distance. Sampling
positions of the output is then a locality-sensitive hash, as in Zhang and Zhang's EmbedJoin (2017).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np

from tallymill.llm.arrays import lengths_to_offsets, ranges, slices_by_size

MAX_PASSAGE_WORDS = 64

_WALKS_PER_SEED = 8
_TABLES_PER_WALK = 4
_SAMPLED_POSITIONS = 4
_SCREEN_BITS = 20
_KEYS_PER_BATCH = 2**18


class WalkHash:
    """Hash tables for windows of one length. Each seed adds some walks and their sampled steps."""

    def __init__(self, length: int, seeds: Sequence[int]):
        # A walk moves on every second step, so little is left to see after twice the length.
        steps = 2 * length
        shape = (_WALKS_PER_SEED, _TABLES_PER_WALK, _SAMPLED_POSITIONS)
        sources = [np.random.default_rng([length, seed]) for seed in seeds]
        self._coins = 1 | np.hstack(
            [
                source.integers(2**32, size=(steps, shape[0]), dtype=np.uint32)
                for source in sources
            ]
        )
        self._sampled = np.vstack(
            [source.integers(steps, size=shape) for source in sources]
        )
        # One position of each table is one at which no walk can have left its window yet.
        self._sampled[:, :, 0] //= 2
        self._factors = np.vstack(
            [source.integers(2**64, size=shape, dtype=np.uint64) for source in sources]
        )
        self.n_tables = len(seeds) * _WALKS_PER_SEED * _TABLES_PER_WALK

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """What the walks write, by step, walk and window. A walk that has finished writes 0."""
        n_windows, length = windows.shape
        tape = np.zeros((n_windows, length + 1), np.uint32)
        tape[:, :length] = windows >> 32 | 1
        heads = np.tile(np.arange(n_windows) * (length + 1), (self._coins.shape[1], 1))
        written = np.empty((*self._coins.shape, n_windows), np.uint32)
        for step, coins in enumerate(self._coins):
            written[step] = tape.take(heads)
            heads += written[step] * coins[:, None] >> 31
        return written

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Each window's key in each table, by table and window."""
        walks = np.arange(len(self._sampled))[:, None, None]
        keys = np.empty((self.n_tables, len(windows)), np.uint64)
        for part in slices_by_size(
            np.full(len(windows), self.n_tables), _KEYS_PER_BATCH
        ):
            sampled = (
                self.embed(windows[part])[self._sampled, walks]
                * self._factors[..., None]
            )
            keys[:, part] = sampled.sum(axis=2).reshape(self.n_tables, -1)
        return keys


def calibrate_hash(length: int, edits: int, recall: float) -> WalkHash:
    """As many tables as it takes to find a share ``recall`` of passages with so many edits.

    The theory's bounds are far too loose for this, so tables are added until few enough of some
    simulated passages are missed. The search does better, since neighbouring windows collide too.
    """
    trials = int(5 / (1 - recall))
    originals, edited = _simulate_leaks(length, edits, trials)
    for seed in count():
        tables = WalkHash(length, [seed])
        missed = (tables.keys(originals) != tables.keys(edited)).all(axis=0)
        originals = originals[missed]
        edited = edited[missed]
        if len(originals) <= trials * (1 - recall) / 2:
            return WalkHash(length, range(seed + 1))


def find_best_substring_match(
    passage: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """The least edit distance from a passage to any stretch of a text, and where that first ends.

    This is the bit-parallel form of the dynamic program, by Myers (1999).
    """
    places: dict[int, int] = defaultdict(int)
    for place, word in enumerate(passage):
        places[word] |= 1 << place
    everything = (1 << len(passage)) - 1
    last = len(passage) - 1
    rises = everything
    falls = 0
    distance = len(passage)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        equal = places.get(word, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        grows = falls | ~(diagonal | rises)
        shrinks = rises & diagonal
        distance += (grows >> last & 1) - (shrinks >> last & 1)
        rises = (shrinks << 1 | ~(diagonal | grows << 1)) & everything
        falls = grows << 1 & diagonal & everything
        best = min(best, (distance, end))
    return best


class PassageIndex:
    """Passages of word hashes, each of at most ``MAX_PASSAGE_WORDS``, ready to be searched for."""

    def __init__(
        self, passages: Sequence[np.ndarray], edit_share: float, recall: float
    ):
        self._passages = list(passages)
        self._edit_share = edit_share
        # For each slot of word pairs, a bit for each length of passage that has such a pair.
        self._screen = np.zeros(2**_SCREEN_BITS, np.uint64)
        self._tables: dict[int, tuple[WalkHash, np.ndarray, np.ndarray]] = {}
        lengths = np.array([len(passage) for passage in passages])
        for length in np.unique(lengths).tolist():
            members = np.flatnonzero(lengths == length).astype(np.int32)
            words = np.stack([passages[member] for member in members])
            self._screen[_hash_word_pairs(words)] |= 1 << (length - 1)
            tables = calibrate_hash(length, self._max_edits(length), recall)
            keys = tables.keys(words).ravel()
            order = np.argsort(keys)
            self._tables[length] = tables, keys[order], members[order % len(members)]

    def search(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> list[dict[int, tuple[int, int]]]:
        """For each text of a ragged array, the passages in it, with their edits and end."""
        # Zeros part the texts, so that a window may overhang one but never reaches the next.
        gap = 2 * MAX_PASSAGE_WORDS
        n_words = np.diff(offsets)
        starts = lengths_to_offsets(n_words + gap) + gap
        spaced = np.zeros(starts[-1], np.uint64)
        spaced[ranges(starts[:-1], n_words)] = words
        marks = self._screen[_hash_word_pairs(spaced)] * (spaced[1:] != 0)
        marked = np.flatnonzero(marks)
        marks = marks[marked]

        found: list[dict[int, tuple[int, int]]] = [{} for _ in n_words]
        for length in self._tables:
            edits = self._max_edits(length)
            pairs = marked[marks & 1 << (length - 1) != 0]
            windows = _find_candidate_windows(pairs, length, edits, len(spaced))
            for passage, first, last in self._collisions(spaced, windows, length):
                text = np.searchsorted(starts, first + length, "right") - 1
                begin = max(first - edits, starts[text])
                end = min(last + length + 2 * edits, starts[text] + n_words[text])
                stretch = spaced[begin:end].tolist()
                distance, reach = find_best_substring_match(
                    self._passages[passage].tolist(), stretch
                )
                if distance <= edits:
                    match = distance, int(begin + reach - starts[text])
                    found[text][passage] = min(match, found[text].get(passage, match))
        return found

    def _collisions(
        self, words: np.ndarray, windows: np.ndarray, length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Passages, each with the first and last of nearby windows that share a key with it."""
        tables, known, passages = self._tables[length]
        step = max(1, _KEYS_PER_BATCH // tables.n_tables)
        for done in range(0, len(windows), step):
            starts = windows[done : done + step]
            keys = tables.keys(words[starts[:, None] + np.arange(length)]).T.ravel()
            low = np.searchsorted(known, keys)
            hits = np.flatnonzero(known.take(low, mode="clip") == keys)
            low = low[hits]
            at = starts[hits // tables.n_tables]
            sizes = np.searchsorted(known, keys[hits], "right") - low
            for part in slices_by_size(sizes, 4 * _KEYS_PER_BATCH):
                partners = passages[ranges(low[part], sizes[part])].astype(np.int64)
                pairs = np.unique(
                    partners * len(words) + np.repeat(at[part], sizes[part])
                )
                for run in np.split(
                    pairs, np.flatnonzero(np.diff(pairs) >= length) + 1
                ):
                    if len(run):
                        passage, first = divmod(run.item(0), len(words))
                        yield passage, first, run.item(-1) % len(words)

    def _max_edits(self, length: int) -> int:
        return int(length * self._edit_share + 1e-9)


def _hash_word_pairs(words: np.ndarray) -> np.ndarray:
    pairs = words[..., :-1] * 0x9FB21C651E98DF25 + words[..., 1:]
    return (pairs >> (64 - _SCREEN_BITS)).view(np.int64)


def _find_candidate_windows(
    pairs: np.ndarray, length: int, edits: int, n_words: int
) -> np.ndarray:
    """The starts of the windows that are worth embedding, given where known word pairs start.

    An edit spoils at most two of a passage's word pairs, so no match is lost by this.
    """
    needed = length - 1 - 2 * edits
    if needed < 1:
        return np.arange(n_words - length + 1)
    earliest = pairs[needed - 1 :] - (length - 2)
    latest = pairs[: len(earliest)]
    fits = earliest <= latest
    return np.unique(ranges(earliest[fits], (latest - earliest + 1)[fits]))


def _simulate_leaks(
    length: int, edits: int, trials: int
) -> tuple[np.ndarray, np.ndarray]:
    """Random passages, and windows over them after random replacements, insertions and removals."""
    source = np.random.default_rng([length, edits, trials])
    edited = source.integers(2**64, size=(trials, length + edits), dtype=np.uint64)
    originals = edited[:, :length]
    rows = np.arange(trials)
    columns = np.arange(length + edits)
    for _ in range(edits):
        place = source.integers(length, size=trials)
        shift = source.integers(-1, 2, size=trials)
        origins = columns + shift[:, None] * (columns >= place[:, None])
        edited = edited[rows[:, None], origins % len(columns)]
        new = rows[shift < 1]
        edited[new, place[new]] = source.integers(2**64, size=len(new), dtype=np.uint64)
    return originals, edited[:, :length]
