"""A compressed full-text index (FM-index) over token ID sequences, with vectorized multi-pattern search.

The index stores the Burrows-Wheeler transform in a bit-packed wavelet tree instead of the text or its suffix array
(Ferragina and Manzini, 2000). Matching statistics are computed by backward search, falling back to the parent LCP
interval on a mismatch (Ohlebusch, Gog and Kügel, 2010). Symbols are positive; 0 is a terminator and never matches.
"""

import numpy as np

from fillbook.llm.words import counts_to_offsets, concat_ranges

# Start positions per lane. Long patterns are split into overlapping chunks (lanes) that are searched in lockstep.
_LANE_STARTS = 192


class WaveletTree:
    """A wavelet tree with one bit vector per level, lowest bit first (the layout of Claude and Navarro, 2012)."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_one = (symbols >> level & 1).astype(bool)
            words = np.packbits(
                np.append(is_one, np.zeros(64 - len(is_one) % 64, bool)),
                bitorder="little",
            ).view("<u8")
            ones_before = counts_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self._levels.append(
                (words, ones_before, len(symbols) - int(ones_before[-1]))
            )
            symbols = np.concatenate([symbols[~is_one], symbols[is_one]])

    @property
    def nbytes(self) -> int:
        return sum(
            words.nbytes + ones_before.nbytes for words, ones_before, _ in self._levels
        )

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of smaller symbols plus the symbol's occurrences before the position."""
        for level, (words, ones_before, n_zeros) in enumerate(self._levels):
            word_idx = positions >> 6
            low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
            rank1 = ones_before[word_idx] + np.bitwise_count(words[word_idx] & low_mask)
            positions = np.where(
                symbols >> level & 1, n_zeros + rank1, positions - rank1
            )
        return positions


class FMIndex:
    """An FM-index over zero-terminated ``text`` that finds matches of up to ``depth`` symbols.

    ``source_ids`` has one ID per position. The index stores the minimum ID for each substring of ``depth`` symbols.
    """

    def __init__(self, text: np.ndarray, source_ids: np.ndarray, depth: int):
        suffixes, lcp = build_suffix_array(text, depth)
        self._size = len(text)
        self._depth = depth
        self._common = lcp
        self.transform = WaveletTree(text[suffixes - 1])
        self._enclosing = _nearest_smaller(lcp)
        run_offsets = np.flatnonzero(lcp < depth)
        min_ids = np.minimum.reduceat(source_ids[suffixes], run_offsets[:-1]).astype(
            np.min_scalar_type(source_ids.max())
        )
        self._least_owner = np.repeat(min_ids, np.diff(run_offsets))

    def matching_statistics(
        self, pattern: np.ndarray, shortest: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and minimum source ID of the longest match starting at each position.

        Lengths are capped at ``depth``, and the source ID is only valid for matches of that length. Symbols missing
        from the indexed text must be encoded as 0. Zero-delimited segments with fewer than ``shortest`` symbols are
        skipped and get length 0.
        """
        lengths, rows = np.zeros((2, len(pattern)), np.int32)
        first, last, pos = self._lanes(pattern, shortest)
        match_len = np.zeros_like(pos)
        interval = np.repeat([[0], [self._size]], len(pos), axis=1)
        while len(pos):
            extended = self.transform.sorted_place(pattern[pos], interval)
            is_match = extended[0] < extended[1]
            boundary = np.where(
                self._common[interval[0]] >= self._common[interval[1]], *interval
            )
            interval = np.where(is_match, extended, self._enclosing[:, boundary])
            match_len = np.where(is_match, match_len + 1, self._common[boundary])
            done = is_match & (pos <= last)
            lengths[pos[done]], rows[pos[done]] = match_len[done], interval[0, done]
            pos = pos - is_match
            if not (active := pos >= first).all():
                first = first[active]
                last = last[active]
                pos = pos[active]
                match_len = match_len[active]
                interval = interval[:, active]
        return np.minimum(lengths, self._depth), self._least_owner[rows]

    def _lanes(
        self, pattern: np.ndarray, shortest: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each lane's first and last output positions and the position where its backward search starts."""
        starts, ends = (
            np.flatnonzero(np.diff(pattern > 0, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        n_lanes = np.where(
            ends - starts >= shortest, -((starts - ends) // _LANE_STARTS), 0
        )
        first = np.repeat(starts, n_lanes) + _LANE_STARTS * concat_ranges(0, n_lanes)
        end = np.repeat(ends, n_lanes)
        last = first + _LANE_STARTS - 1
        return first, last, np.minimum(last + self._depth, end) - 1


def build_suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with its longest common prefix (LCP) array.

    Each LCP value compares a suffix with the previous one and is capped at ``depth``. The LCP array has an extra
    trailing 0.
    """
    size = len(text)
    keys = np.where(text == 0, np.arange(size) - size, text)
    suffixes = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    ranks_by_span, span = {}, 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied][order], keys[order]
        is_first = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes[tied]] = np.maximum.accumulate(tied * is_first)
        if span <= depth:
            ranks_by_span[span] = rank.astype(np.int32)
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        keys = rank[suffixes[tied]] * size + rank[suffixes[tied] + span]
        span *= 2

    lcp = np.zeros(size - 1, np.int64)
    for span, ranks in reversed(ranks_by_span.items()):
        lcp += span * (ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp])
    return suffixes, np.pad(np.minimum(lcp, depth), 1).astype(np.min_scalar_type(depth))


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """Return the indices of the previous and next smaller values. Zeros map to the first and last index."""
    nearest = np.repeat(
        np.array([[0], [len(values) - 1]], np.int32), len(values), axis=1
    )
    smaller_positions = np.arange(len(values))
    for value in np.flatnonzero(np.bincount(values))[:0:-1]:
        is_equal = values[smaller_positions] == value
        positions = smaller_positions[is_equal]
        smaller_positions = smaller_positions[~is_equal]
        next_idx = np.searchsorted(smaller_positions, positions)
        nearest[:, positions] = (
            smaller_positions[next_idx - 1],
            smaller_positions[next_idx],
        )
    return nearest
