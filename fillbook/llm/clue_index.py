"""An inverted index that finds passages with enough of a target's words or n-grams in the surrounding window."""

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd

from fillbook.llm.latent_space import STRIDE, Passages
from fillbook.llm.words import (
    Words,
    counts_to_offsets,
    distinct,
    counts_to_group_ids,
    concat_ranges,
    dense_rank_hashes,
    sequence_hashes,
)

_HIT_BATCH_SIZE = 1 << 18
_MAX_POSITIONS = 1 << 32


class NgramFilter(NamedTuple):
    """Requires ``needed`` n-grams of ``words`` within word offsets ``[-before, after)`` of a passage's start."""

    target: int
    words: list[int]
    needed: int
    before: int
    after: int


class NgramFilterIndex:
    """Index of filters whose n-grams are ``ngram_size`` words long. Every occurrence of an n-gram in a text counts."""

    def __init__(self, filters: Sequence[NgramFilter], ngram_size: int):
        fields = [
            (spec.target, len(spec.words), spec.needed, spec.before, spec.after)
            for spec in filters
        ]
        self._targets, sizes, self._needed, self._before, self._after = (
            np.array(fields, np.int64).reshape(-1, 5).T
        )
        hashes = np.fromiter(
            chain.from_iterable(spec.words for spec in filters), np.uint64
        )
        n_ngrams = np.maximum(sizes - ngram_size + 1, 0)
        ngrams, self._codes = dense_rank_hashes(
            _hash_ngrams(hashes, ngram_size)[
                concat_ranges(counts_to_offsets(sizes)[:-1], n_ngrams)
            ]
        )
        self._runs = pd.Index(ngrams)
        self._length = ngram_size
        self._owners = counts_to_group_ids(n_ngrams)
        self._bounds = counts_to_offsets(n_ngrams)

    def search(
        self, words: Words, hashes: np.ndarray, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (passage, target) pairs where the passage matches a filter of the target, in bounded batches."""
        passage_bounds = np.searchsorted(passages.texts, np.arange(len(words.bounds)))
        for hits in self._hits(hashes):
            filter_ids = hits // _MAX_POSITIONS
            last_hits = np.minimum(
                np.arange(len(hits)) + self._needed[filter_ids] - 1, len(hits)
            )
            spans = (
                np.append(hits, len(self._targets) * _MAX_POSITIONS)[last_hits]
                - hits
                + self._length
            )
            in_window = spans <= (self._before + self._after)[filter_ids]
            filter_ids = filter_ids[in_window]
            positions = hits[in_window] % _MAX_POSITIONS
            spans = spans[in_window]

            text_ids = np.searchsorted(words.bounds, positions, "right") - 1
            offsets = positions - words.bounds[text_ids]
            bases = passage_bounds[text_ids]
            starts = bases + np.maximum(
                -((self._after[filter_ids] - offsets - spans) // STRIDE), 0
            )
            ends = np.minimum(
                bases + (offsets + self._before[filter_ids]) // STRIDE + 1,
                passage_bounds[text_ids + 1],
            )
            counts = np.maximum(ends - starts, 0) * (
                offsets + spans <= words.counts[text_ids]
            )
            pairs = distinct(
                concat_ranges(starts, counts) * _MAX_POSITIONS
                + np.repeat(self._targets[filter_ids], counts)
            )
            yield np.divmod(pairs, _MAX_POSITIONS)

    def _hits(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted n-gram hits as ``filter_id * _MAX_POSITIONS + position``. No filter is split across batches."""
        codes = self._runs.get_indexer(_hash_ngrams(hashes, self._length))
        positions = np.flatnonzero(codes >= 0)
        codes, positions = np.divmod(
            np.sort(codes[positions] * _MAX_POSITIONS + positions), _MAX_POSITIONS
        )
        occurrences = np.bincount(codes, minlength=len(self._runs))
        starts = counts_to_offsets(occurrences)[self._codes]
        counts = occurrences[self._codes]
        batch_ids = counts_to_offsets(counts)[self._bounds[:-1]] // _HIT_BATCH_SIZE
        batch_bounds = self._bounds[
            np.flatnonzero(np.diff(batch_ids, prepend=-1, append=-1))
        ]
        for batch in map(slice, batch_bounds, batch_bounds[1:]):
            filter_ids = np.repeat(self._owners[batch], counts[batch])
            yield np.sort(
                filter_ids * _MAX_POSITIONS
                + positions[concat_ranges(starts[batch], counts[batch])]
            )


def _hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    return (
        hashes if n == 1 else sequence_hashes(hashes, np.arange(len(hashes) - n + 1), n)
    )
