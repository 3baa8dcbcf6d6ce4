"""Pigeonhole signatures that similar sets are guaranteed to share (Deng et al., "An Efficient Partition Based Method
for Exact Set Similarity Joins", 2015), and an exact similarity join that uses them within one block of sets.

Sets are grouped into size bands, and each band hash-partitions the token universe into its own number of segments. Two
sets that meet the threshold differ in at most H tokens. If H + 1 units are allocated across the segments, zero to two
each, then in some segment the sets differ by fewer tokens than it has units. With one unit their subsets in that
segment are equal; with two they are equal after at most one deletion. Each set is therefore indexed by its subsets and
their one-deletion neighbours, and probes for smaller sets in the segments with the shortest posting lists.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fillbook.llm.words import (
    Words,
    counts_to_offsets,
    distinct,
    counts_to_group_ids,
    concat_ranges,
    dense_rank_hashes,
    mix64,
    sequence_hashes,
)

# Distinguishes a one-deletion signature from the signature of a full subset with the same tokens.
_DELETION_SALT = np.uint64(0xD1B54A32D192ED03)


class TokenSets(NamedTuple):
    """Sets of hashed tokens, stored as one flat array plus the size of each set."""

    tokens: np.ndarray
    sizes: np.ndarray


class Signatures(NamedTuple):
    """Hashed signatures, each paired with the index of the set or unit that owns it."""

    keys: np.ndarray
    owners: np.ndarray

    def by_owner(self, n_owners: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys sorted by owner, and each owner's offsets into them."""
        return self.keys[np.argsort(self.owners, kind="stable")], counts_to_offsets(
            np.bincount(self.owners, minlength=n_owners)
        )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> TokenSets:
    """Return the distinct hashed shingles of ``shingle_size`` words in each ASCII-lowercased text.

    A shorter text produces a single shingle, and a blank text produces none.
    """
    words = Words(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_size)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    tokens = sequence_hashes(
        words.hashes(),
        concat_ranges(words.bounds[:-1], counts),
        np.repeat(lengths, counts),
    )
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        tokens[start:end].sort()
    is_first_occurrence = tokens != np.roll(tokens, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return TokenSets(
        tokens[is_first_occurrence],
        np.diff(counts_to_offsets(is_first_occurrence)[offsets]),
    )


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity in percent, with derived bounds computed in exact integer arithmetic."""

    percent: int

    def is_met(self, overlap, size, other_size):
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def max_difference(self, size, other_size):
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def band_tops(self, max_size: int) -> np.ndarray:
        """Return the upper bound of each size band. A set's smaller matches are in its own band or the previous one."""
        upper_bounds = [100 // self.percent]
        while upper_bounds[-1] < max_size:
            upper_bounds.append((upper_bounds[-1] + 1) * 100 // self.percent)
        return np.array(upper_bounds)

    def segments(self, upper_bounds: np.ndarray) -> np.ndarray:
        """Return each band's segment count, sized for 1.5x the units any probe needs so costly ones can be skipped."""
        return (
            3
            * (
                self.max_difference(upper_bounds, upper_bounds * 100 // self.percent)
                + 1
            )
            + 3
        ) // 4


class Segmentation:
    """Sets partitioned into their band's segments, with hashes of all subsets and their one-deletion neighbours."""

    def __init__(
        self,
        sets: TokenSets,
        members: np.ndarray,
        upper_bounds: np.ndarray,
        threshold: JaccardThreshold,
    ):
        sizes = sets.sizes[members]
        segment_counts = threshold.segments(upper_bounds)
        tokens = sets.tokens[
            concat_ranges(counts_to_offsets(sets.sizes)[members], sizes)
        ]
        local_segment_ids = (
            tokens % np.repeat(segment_counts, sizes).astype(np.uint64)
        ).astype(np.int64)
        self.member_of_segment = counts_to_group_ids(segment_counts)
        self.segment_of_token = (
            np.repeat(counts_to_offsets(segment_counts)[:-1], sizes) + local_segment_ids
        )
        self.subsets = mix64(concat_ranges(upper_bounds << 32, segment_counts))
        np.add.at(self.subsets, self.segment_of_token, tokens)
        self.deletions = self.subsets[self.segment_of_token] - tokens


def build_index_signatures(sets: TokenSets, threshold: JaccardThreshold) -> Signatures:
    """Build the inverted index signatures for each set in its own size band."""
    upper_bounds = threshold.band_tops(sets.sizes.max())
    segments = Segmentation(
        sets,
        np.arange(len(sets.sizes)),
        upper_bounds[np.searchsorted(upper_bounds, sets.sizes)],
        threshold,
    )
    owners = np.concatenate(
        [
            segments.member_of_segment,
            segments.member_of_segment[segments.segment_of_token],
        ]
    )
    return Signatures(
        np.concatenate([segments.subsets, segments.deletions ^ _DELETION_SALT]), owners
    )


class ProbeCandidates:
    """Candidate probe ``keys`` for finding each set's smaller matches. :meth:`cheapest` selects a sufficient subset."""

    def __init__(self, sets: TokenSets, threshold: JaccardThreshold):
        upper_bounds = threshold.band_tops(sets.sizes.max())
        sizes = sets.sizes
        min_band, max_band = np.searchsorted(
            upper_bounds, [-(-sizes * threshold.percent // 100), sizes]
        )
        members = counts_to_group_ids(max_band - min_band + 1)
        probe_bounds = upper_bounds[concat_ranges(min_band, max_band - min_band + 1)]
        segments = Segmentation(sets, members, probe_bounds, threshold)
        first_units = 2 * np.arange(len(segments.subsets))
        self.keys = np.concatenate(
            [segments.subsets, segments.subsets ^ _DELETION_SALT, segments.deletions]
        )
        self._unit_of_key = np.concatenate(
            [first_units, first_units + 1, 2 * segments.segment_of_token + 1]
        )
        self._probe_of_unit = np.repeat(segments.member_of_segment, 2)
        self._finds_itself = (probe_bounds >= sizes[members])[
            segments.member_of_segment
        ]
        self._needed = (
            threshold.max_difference(
                sizes[members], np.minimum(sizes[members], probe_bounds)
            )
            + 1
        )
        self._members = members

    def cheapest(self, posting_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Allocate units greedily by posting count. Return the indices of the keys to probe and of their sets."""
        costs = np.bincount(self._unit_of_key, posting_counts).reshape(-1, 2)
        costs[:, 0] -= self._finds_itself
        # A segment's second unit requires its first, so it must never sort before it.
        order = np.lexsort(
            (np.maximum.accumulate(costs, axis=1).ravel(), self._probe_of_unit)
        )
        is_allocated = np.zeros(costs.size, bool)
        is_allocated[
            order[
                concat_ranges(
                    counts_to_offsets(np.bincount(self._probe_of_unit))[:-1],
                    self._needed,
                )
            ]
        ] = True
        key_indices = np.flatnonzero(
            (is_allocated & (costs.ravel() > 0))[self._unit_of_key]
            & (posting_counts > 0)
        )
        return (
            key_indices,
            self._members[self._probe_of_unit[self._unit_of_key[key_indices]]],
        )


class CandidateVerifier:
    """Exact Jaccard verification of candidates found by probing an inverted index over some of the ``sets``.

    ``ranks`` breaks ties between sets of equal size, ``max_overlaps`` bounds each set's overlap with any other, and
    ``component_ids`` identifies the connected components that are already known.
    """

    def __init__(
        self,
        sets: TokenSets,
        index: Signatures,
        threshold: JaccardThreshold,
        ranks: np.ndarray,
        max_overlaps: np.ndarray,
        component_ids: np.ndarray,
    ):
        order = np.argsort(index.keys)
        self._keys = index.keys[order]
        self._holders = index.owners[order]
        vocabulary, self._tokens = dense_rank_hashes(sets.tokens)
        self._is_in_probe = np.zeros(len(vocabulary), bool)
        self._sizes = sets.sizes
        self._bounds = counts_to_offsets(sets.sizes)
        self._threshold = threshold
        self._shared = max_overlaps
        self._order = np.argsort(np.lexsort((ranks, sets.sizes)))
        _, first_indices, inverse = np.unique(
            component_ids, return_index=True, return_inverse=True
        )
        self._parents = first_indices[inverse]

    def roots(self, members: np.ndarray) -> np.ndarray:
        """Return the union-find root of each member, applying path compression."""
        roots = self._parents[members]
        while ((parents := self._parents[roots]) != roots).any():
            roots = parents
        self._parents[members] = roots
        return roots

    def all_links(self, member: int, keys: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield ``(match, overlap)`` for every smaller match of ``member`` indexed under one of ``keys``."""
        yield from zip(*self._verified(member, self._candidates(member, keys)))

    def spanning_links(
        self, member: int, keys: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Like :meth:`all_links`, but yield only one match from each other component and merge that component.

        Skipping already connected candidates means that a clique of duplicates takes linear time.
        """
        candidates = self._candidates(member, keys)
        batch_size = 4
        (root,) = self.roots(np.array([member]))
        while len(candidates := candidates[self.roots(candidates) != root]):
            matches, overlaps = self._verified(member, candidates[:batch_size])
            merged_roots, first_indices = np.unique(
                self.roots(matches), return_index=True
            )
            yield from zip(matches[first_indices], overlaps[first_indices])
            merged_roots = np.append(merged_roots, root)
            self._parents[merged_roots] = root = merged_roots.min()
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size

    def _candidates(self, member: int, keys: np.ndarray) -> np.ndarray:
        """Return the sets that could match ``member``, ordered by fewest unshared tokens."""
        starts, ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        candidates = distinct(self._holders[concat_ranges(starts, ends - starts)])
        max_overlaps = np.minimum(self._shared[candidates], self._shared[member])
        can_match = self._threshold.is_met(
            max_overlaps, self._sizes[member], self._sizes[candidates]
        )
        candidates = candidates[
            can_match & (self._order[candidates] < self._order[member])
        ]
        return candidates[
            np.argsort(
                self._sizes[candidates] - self._shared[candidates], kind="stable"
            )
        ]

    def _verified(
        self, member: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probe_tokens = self._tokens[self._bounds[member] : self._bounds[member + 1]]
        sizes = self._sizes[candidates]
        self._is_in_probe[probe_tokens] = True
        hits = self._is_in_probe[
            self._tokens[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._is_in_probe[probe_tokens] = False
        overlaps = np.add.reduceat(hits, counts_to_offsets(sizes)[:-1], dtype=np.int64)
        is_match = self._threshold.is_met(overlaps, len(probe_tokens), sizes)
        return candidates[is_match], overlaps[is_match]
