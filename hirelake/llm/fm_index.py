"""An FM-index (Ferragina and Manzini, FOCS 2000) over the token ids of one corpus shard.

It stores the Burrows-Wheeler transform in a wavelet tree, along with a sampled suffix array. All query methods are
vectorised, with one array element per query.
"""

import numpy as np

from hirelake.llm.arrays import lengths_to_offsets

SAMPLE_EVERY = 16


class FmIndex:
    """Phrase index over a sequence of positive integers. Search time depends on the phrases, not the text length."""

    def __init__(self, symbols: np.ndarray, sample_every: int = SAMPLE_EVERY):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._rows = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range matching each phrase ``symbols[end - length : end]``.

        Uses backward search, stopping early for any phrase whose range becomes empty.
        """
        ranges = np.stack(
            [np.zeros(len(ends), np.int64), np.full(len(ends), self._rows)]
        )
        pending = np.arange(len(ends))
        for offset in range(1, int(lengths.max(initial=0)) + 1):
            pending = pending[
                (lengths[pending] >= offset) & (ranges[0, pending] < ranges[1, pending])
            ]
            ranges[:, pending] = self._transform.rank(
                symbols[ends[pending] - offset], ranges[:, pending]
            )
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row, following the LF-mapping until a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_place(rows[~is_sampled])
            steps = steps + 1
        return positions


class WaveletTree:
    """Wavelet tree with each level's nodes concatenated into one bit vector (Claude and Navarro, SPIRE 2012).

    The root tests the least significant bit, so the leaves are in sorted order. Descending the tree therefore adds the
    number of smaller symbols to a rank implicitly, which is the sum that an FM-index needs.
    """

    def __init__(self, symbols: np.ndarray):
        self._size, self._levels = len(symbols), []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(_RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller symbols plus its own occurrences before the given position."""
        for bit, level in enumerate(self._levels):
            positions = level.descend(symbols & (1 << bit) != 0, positions)
        return np.where(symbols >> len(self._levels) > 0, self._size, positions)

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return the ``rank`` of the symbol stored at each position (the LF-mapping)."""
        for level in self._levels:
            positions = level.descend(level.at(positions), positions)
        return positions


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, flags: np.ndarray):
        packed = np.packbits(flags, bitorder="little")
        self._words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(flags) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & _bit_mask(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & (_bit_mask(positions) - 1)
        )

    def descend(self, is_set: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where entries with a clear bit precede those with a set bit."""
        ones = self.rank(positions)
        return np.where(is_set, self._zeros + ones, positions - ones)


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (positions & 63).astype(np.uint64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel.

    The first pass sorts by as many symbols as fit into one integer. Later passes sort only the suffixes still tied.
    """
    size = len(text)
    bits = max(int(text.max()).bit_length(), 1)
    width, keys = 63 // bits, np.zeros(size, np.int64)
    for offset in range(width):
        keys = keys << bits | np.roll(text, -offset)
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(tied):
        by_key = np.argsort(keys)
        order[tied] = suffixes = order[tied[by_key]]
        is_first = np.diff(keys[by_key], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_first)
        tied = tied[~(is_first & np.roll(is_first, -1))]
        keys = rank[order[tied]] * size + rank[(order[tied] + width) % size]
        width *= 2
    return order
