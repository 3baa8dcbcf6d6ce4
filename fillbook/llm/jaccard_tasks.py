"""Executor-side tasks of the Jaccard join, which process text batches, shingle buckets and blocks of sets."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from fillbook.llm.exchange import (
    build_count_requests,
    assign_buckets,
    pack_by_bucket,
    pack,
    unpack_count_responses,
    align_schemas,
    unpack,
)
from fillbook.llm.pigeonhole import (
    CandidateVerifier,
    ProbeCandidates,
    TokenSets,
    Signatures,
    JaccardThreshold,
    build_index_signatures,
    build_shingle_sets,
)
from fillbook.llm.words import (
    counts_to_offsets,
    get_buffer_and_offsets,
    counts_to_group_ids,
    dense_rank_hashes,
    mix64,
    split_batches_by_bytes,
)

# Fixed weight added to each set's shingle count when sizing blocks. Bounds the number of tiny sets per block.
SET_OVERHEAD = 16
_PROBE_BATCH_SHINGLES = 500_000
_NO_POSITION = np.iinfo(np.uint16).max
# ``handle`` is the batch hash plus the text's position. Only the text's key record sets ``owner``, its key prefix.
_SHARED_COUNT_DTYPE = np.dtype(
    [(name, np.uint64) for name in ("handle", "owner", "shared", "top")]
)


@dataclass(frozen=True)
class JoinTasks:
    """Join tasks for ``width``-word shingles. Only spanning links are emitted unless ``wants_all_links`` is set."""

    width: int
    threshold: JaccardThreshold
    wants_all_links: bool = False

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold.percent <= 100:
            raise ValueError(
                "the width must be positive, and the similarity between 1 and 100 percent"
            )

    def measure(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            sizes = build_shingle_sets(batch["text"], self.width).sizes
            yield batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes)
            )

    def deal_shingles(
        self, batches: Iterable[pa.RecordBatch], n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Hash-partition shingles into buckets, using six bytes each: a fingerprint and the text's batch position.

        A shingle shared by several texts in a batch is emitted once, without a position, regardless of its frequency.
        Its contribution to those texts' shared counts is aggregated map-side.
        """
        for batch in split_batches_by_bytes(batches, 4 << 20):
            key_prefixes, first_indices = np.unique(
                unpack(batch["text_key"], np.uint64)[::2], return_index=True
            )
            tokens, sizes = build_shingle_sets(
                batch["text"].take(first_indices), self.width
            )
            batch_hash = mix64(key_prefixes).sum(keepdims=True)
            positions = counts_to_group_ids(sizes).view(np.uint64)
            codes, unique_tokens = pd.factorize(tokens)
            is_shared = (np.bincount(codes) > 1)[codes]
            position_by_code = np.empty(len(unique_tokens), np.uint16)
            position_by_code[codes] = np.where(is_shared, _NO_POSITION, positions)
            bucket_ids = assign_buckets(unique_tokens, n_buckets)
            fingerprints = unique_tokens.astype(np.uint32)
            shared_codes = codes[is_shared]
            shingles = pack_by_bucket(
                bucket_ids, prints=fingerprints, places=position_by_code
            )
            shingles = shingles.append_column(
                "base", pa.array(batch_hash.view(np.int64).repeat(len(shingles)))
            )

            key_records = np.zeros(len(key_prefixes), _SHARED_COUNT_DTYPE)
            key_records["handle"], key_records["owner"] = (
                batch_hash + np.arange(len(key_prefixes), dtype=np.uint64),
                key_prefixes,
            )
            counts = _build_shared_counts(
                batch_hash + positions[is_shared],
                fingerprints[shared_codes],
                bucket_ids[shared_codes],
            )
            yield from align_schemas(
                _pack_shared_counts(np.concatenate([key_records, counts]), n_buckets),
                shingles,
            )

    def shingle(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            tokens, sizes = build_shingle_sets(batch["text"], self.width)
            yield batch.drop_columns("text").append_column(
                "shingles", pack(tokens, counts_to_offsets(sizes))
            )

    def ask_postings(self, block: pa.Table, n_buckets: int) -> pa.Table:
        sets = _unpack_sets(block)
        index = build_index_signatures(sets, self.threshold)
        candidates = ProbeCandidates(sets, self.threshold)
        keys, ranks = dense_rank_hashes(np.concatenate([index.keys, candidates.keys]))
        posting_counts = np.bincount(ranks[: len(index.keys)], minlength=len(keys))
        return pa.table(
            build_count_requests(
                block["block"][0].as_py(), keys, posting_counts, n_buckets
            )
        )

    def match_at_home(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Select each set's probes, match sets within the block, and list the signatures for cross-block matching."""
        sets = _unpack_sets(block)
        nodes = block["node"].to_numpy()
        index = build_index_signatures(sets, self.threshold)
        candidates = ProbeCandidates(sets, self.threshold)
        index_ranks, candidate_ranks = np.split(
            dense_rank_hashes(np.concatenate([index.keys, candidates.keys]))[1],
            [len(index.keys)],
        )
        posting_counts, is_requested_remotely = unpack_count_responses(responses)
        selected, set_ids = candidates.cheapest(posting_counts[candidate_ranks])
        probes = Signatures(candidates.keys[selected], set_ids)
        verifier = CandidateVerifier(
            sets, index, self.threshold, nodes, block["shared"].to_numpy(), nodes
        )
        links = self._links(
            verifier, range(len(nodes)), *probes.by_owner(len(nodes)), nodes
        )

        is_indexed_remotely = (
            posting_counts > np.bincount(index_ranks, minlength=len(posting_counts))
        )[candidate_ranks[selected]]
        remote_probes = Signatures(
            *(array[is_indexed_remotely] for array in probes)
        ).by_owner(len(nodes))
        exported_keys = Signatures(
            *(array[is_requested_remotely[index_ranks]] for array in index)
        ).by_owner(len(nodes))
        groups = (
            nodes
            if self.wants_all_links
            else nodes[verifier.roots(np.arange(len(nodes)))]
        )
        columns = {
            "local_group": groups,
            "probes": pack(*remote_probes),
            "wanted": _to_list_array(*remote_probes),
            "held": _to_list_array(*exported_keys),
        }
        return pa.table(
            {**dict(zip(block.column_names, block.columns)), **columns, **links}
        )

    def match_visitors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Match sets routed from other blocks (probe side) against each block's own sets (build side).

        A block's build rows must come first. Probe rows are streamed, so there can be any number of them.
        """
        current_block = None
        build_batches = []
        index = None
        for batch in batches:
            chunk_ids = (
                np.cumsum(batch["size"].to_numpy() + SET_OVERHEAD)
                // _PROBE_BATCH_SHINGLES
            )
            offsets = np.flatnonzero(
                np.diff(
                    [batch["block"].to_numpy(), chunk_ids], prepend=-1, append=-1
                ).any(axis=0)
            )
            for chunk in (
                batch.slice(start, end - start)
                for start, end in zip(offsets, offsets[1:])
            ):
                if chunk["block"][0] != current_block:
                    current_block = chunk["block"][0]
                    build_batches = []
                    index = None
                n_build_rows = chunk["resides"].true_count
                build_batches += [chunk[:n_build_rows]] if n_build_rows else []
                if n_build_rows < len(chunk):
                    index = index or build_index_signatures(
                        _unpack_sets(pa.Table.from_batches(build_batches)),
                        self.threshold,
                    )
                    yield self._receive(build_batches, index, chunk[n_build_rows:])

    def _receive(
        self,
        build_batches: list[pa.RecordBatch],
        index: Signatures,
        probe_batch: pa.RecordBatch,
    ) -> pa.RecordBatch:
        combined = pa.Table.from_batches([*build_batches, probe_batch])
        nodes, shared_counts, groups = (
            combined[name].to_numpy() for name in ("node", "shared", "local_group")
        )
        verifier = CandidateVerifier(
            _unpack_sets(combined), index, self.threshold, nodes, shared_counts, groups
        )
        probes, offsets = get_buffer_and_offsets(probe_batch["probes"])
        set_ids = range(len(combined) - len(probe_batch), len(combined))
        links = self._links(
            verifier, set_ids, np.frombuffer(probes, np.uint64), offsets // 8, groups
        )
        return pa.record_batch({"local_group": probe_batch["local_group"], **links})

    def _links(
        self,
        verifier: CandidateVerifier,
        set_ids: range,
        keys: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> dict:
        """Probe the index with each set's keys and return the ``labels`` and overlap sizes of its matches."""
        find_links = (
            verifier.all_links if self.wants_all_links else verifier.spanning_links
        )
        links_per_set = [
            list(find_links(set_id, keys[start:end])) if start < end else []
            for set_id, start, end in zip(set_ids, offsets, offsets[1:])
        ]
        match_ids, overlaps = (
            np.array([link for links in links_per_set for link in links], np.int64)
            .reshape(-1, 2)
            .T
        )
        link_offsets = counts_to_offsets([len(links) for links in links_per_set])
        return {
            "partners": _to_list_array(labels[match_ids], link_offsets),
            "overlaps": _to_list_array(overlaps, link_offsets),
        }


def count_shared_shingles(bucket: pa.Table, n_buckets: int) -> pa.Table:
    """Count each text's shingles that occur in another text. Collisions only overcount, which is safe for pruning."""
    buffer, offsets = get_buffer_and_offsets(bucket["prints"])
    fingerprints = np.frombuffer(buffer, np.uint32)
    positions = unpack(bucket["places"], np.uint16)
    handles = (
        bucket["base"]
        .fill_null(0)
        .to_numpy()
        .view(np.uint64)
        .repeat(np.diff(offsets) // 4)
        + positions
    )
    is_shared = pd.Index(fingerprints).duplicated(keep=False) & (
        positions != _NO_POSITION
    )
    counts = _build_shared_counts(
        handles[is_shared], fingerprints[is_shared], bucket["bucket"][0].as_py()
    )
    return pa.table(
        _pack_shared_counts(
            np.concatenate([counts, unpack(bucket["tallies"], _SHARED_COUNT_DTYPE)]),
            n_buckets,
        )
    )


def add_tallies(bucket: pa.Table) -> pa.Table:
    """Merge partial counts into each text's key prefix, ``shared`` shingle count and maximum shared hash (``top``)."""
    totals = _merge_shared_counts(unpack(bucket["tallies"], _SHARED_COUNT_DTYPE))
    key_prefixes = pack(totals["owner"], np.arange(len(totals) + 1))
    return pa.table(
        {
            "owner": key_prefixes,
            **{name: totals[name].astype(np.int64) for name in ("shared", "top")},
        }
    )


def _build_shared_counts(
    handles: np.ndarray, fingerprints: np.ndarray, bucket_ids: np.ndarray | int
) -> np.ndarray:
    counts = np.zeros(len(handles), _SHARED_COUNT_DTYPE)
    counts["handle"], counts["shared"] = handles, 1
    counts["top"] = fingerprints.astype(np.uint64) << np.uint64(32) | np.uint64(
        bucket_ids
    )
    return counts


def _merge_shared_counts(counts: np.ndarray) -> np.ndarray:
    codes, handles = pd.factorize(counts["handle"])
    merged = np.zeros(len(handles), _SHARED_COUNT_DTYPE)
    merged["handle"] = handles
    for name, ufunc in (("owner", np.maximum), ("shared", np.add), ("top", np.maximum)):
        ufunc.at(merged[name], codes, counts[name])
    return merged


def _pack_shared_counts(counts: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    merged = _merge_shared_counts(counts)
    return pack_by_bucket(assign_buckets(merged["handle"], n_buckets), tallies=merged)


def _unpack_sets(table: pa.Table) -> TokenSets:
    return TokenSets(unpack(table["shingles"], np.uint64), table["size"].to_numpy())


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int64))
