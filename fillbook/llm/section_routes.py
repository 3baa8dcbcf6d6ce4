"""Find candidate sections that share a word window with an earlier document, without locating the exact matches.

Each window is shuffled to its bucket as eight bytes: a fingerprint and its section's index within the batch. Each
bucket emits match groups (the ``company`` column), which are sets of sections that share a fingerprint. The windows of
a passage mostly produce the same group, so few distinct memberships remain to be joined back to document ids.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fillbook.llm.corpus import compute_corpus_size, store
from fillbook.llm.exchange import (
    bucket_count,
    assign_buckets,
    pack_by_bucket,
    align_schemas,
    unpack,
)
from fillbook.llm.words import (
    Words,
    get_buffer_and_offsets,
    counts_to_group_ids,
    concat_ranges,
    mix64,
    sequence_hashes,
    split_batches_by_bytes,
)
from fillbook.operators.joins import lookup

SECTION_WINDOWS = 512
# A section key is the text key with the section's index within the text stored in these low bits.
SECTION_MASK = (1 << 22) - 1

_BYTES_PER_WORD = 5
_MAX_SECTIONS_PER_BATCH = 1 << 16
# A handle is the batch hash plus the section's index within the batch.
_SECTION_DTYPE = np.dtype(
    [("handle", np.uint64), ("doc_id", np.int64), ("section", np.int64)]
)
_MEMBER_DTYPE = np.dtype([("company", np.uint64), ("handle", np.uint64)])


def find_candidate_section_pairs(
    texts: DataFrame, window_size: int
) -> tuple[DataFrame, int]:
    """Return candidate pairs as ``(doc_id, section, source_id, source_section)`` rows, along with the row count.

    Every window that a section shares with a lower-id document appears in one of that section's sources.
    """
    n_buckets = bucket_count(compute_corpus_size(texts).text_bytes / _BYTES_PER_WORD)
    schema = "bucket long, sections binary, members binary"
    bucketed = texts.mapInArrow(
        lambda batches: _partition_sections(batches, window_size, n_buckets),
        f"{schema}, windows binary, base long",
    )
    match_groups = bucketed.groupBy("bucket").applyInArrow(
        lambda bucket: _emit_group_members(bucket, n_buckets), schema
    )
    members, _ = store(
        match_groups.groupBy("bucket").applyInArrow(
            _resolve_group_members, "company long, doc_id long, section long"
        )
    )
    sources = members.groupBy("company").agg(
        F.min(struct("doc_id", "section")).alias("source")
    )
    matches = lookup(
        members, sources, "company", "inner", also=col("doc_id") > col("source.doc_id")
    )
    pairs = matches.select("doc_id", "section", "source.*").toDF(
        "doc_id", "section", "source_id", "source_section"
    )
    return store(pairs.distinct())


def _partition_sections(
    batches: Iterable[pa.RecordBatch], window_size: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into sections and bucket their windows, up to ``_MAX_SECTIONS_PER_BATCH`` sections at a time."""
    for batch in split_batches_by_bytes(batches, 4 << 20):
        # Skip duplicate rows, which would only produce the same windows again.
        doc_ids = batch["doc_id"].to_numpy()
        text_keys = batch["text_key"].to_numpy()
        is_first = ~pd.MultiIndex.from_arrays([doc_ids, text_keys]).duplicated()
        words = Words(batch["text"])
        hashes = words.hashes()
        n_windows = np.maximum(words.counts - window_size + 1, 0) * is_first
        n_sections = -(-n_windows // SECTION_WINDOWS)
        row_indices = counts_to_group_ids(n_sections)
        section_numbers = concat_ranges(0, n_sections)
        for start in range(0, len(row_indices), _MAX_SECTIONS_PER_BATCH):
            chunk_rows = row_indices[start : start + _MAX_SECTIONS_PER_BATCH]
            chunk_sections = section_numbers[start : start + _MAX_SECTIONS_PER_BATCH]
            window_counts = np.minimum(
                n_windows[chunk_rows] - chunk_sections * SECTION_WINDOWS,
                SECTION_WINDOWS,
            )
            fingerprints = sequence_hashes(
                hashes,
                concat_ranges(
                    words.bounds[chunk_rows] + chunk_sections * SECTION_WINDOWS,
                    window_counts,
                ),
                window_size,
            )
            yield from _partition_windows(
                fingerprints,
                counts_to_group_ids(window_counts),
                doc_ids[chunk_rows],
                text_keys[chunk_rows] | chunk_sections,
                n_buckets,
            )


def _partition_windows(
    fingerprints: np.ndarray,
    section_indices: np.ndarray,
    doc_ids: np.ndarray,
    section_keys: np.ndarray,
    n_buckets: int,
) -> list[pa.RecordBatch]:
    """Emit the batch's sections and local match groups, and bucket each window only for its lowest id in the batch."""
    batch_hash = sequence_hashes(
        mix64(doc_ids) ^ section_keys.view(np.uint64), np.zeros(1, int), len(doc_ids)
    )
    handles = batch_hash + np.arange(len(doc_ids), dtype=np.uint64)
    owner_bucket = _owner_bucket(batch_hash, n_buckets)
    codes, uniques = pd.factorize(fingerprints)
    members, _ = _find_match_groups(codes, handles[section_indices])
    min_doc_ids = np.full(len(uniques), doc_ids.max())
    window_doc_ids = doc_ids[section_indices]
    np.minimum.at(min_doc_ids, codes, window_doc_ids)
    is_earliest = window_doc_ids == min_doc_ids[codes]
    encoded_windows = fingerprints[is_earliest] * np.uint64(
        _MAX_SECTIONS_PER_BATCH
    ) + section_indices[is_earliest].view(np.uint64)
    windows = pack_by_bucket(
        assign_buckets(fingerprints[is_earliest], n_buckets), windows=encoded_windows
    )
    return align_schemas(
        pack_by_bucket(
            owner_bucket.repeat(len(doc_ids)),
            sections=np.rec.fromarrays(
                [handles, doc_ids, section_keys], dtype=_SECTION_DTYPE
            ),
        ),
        pack_by_bucket(owner_bucket.repeat(len(members)), members=members),
        windows.append_column(
            "base", pa.array(batch_hash.view(np.int64).repeat(len(windows)))
        ),
    )


def _emit_group_members(bucket: pa.Table, n_buckets: int) -> pa.Table:
    """Route match group members to their batch's owner bucket, passing existing section and member rows through."""
    buffer, offsets = get_buffer_and_offsets(bucket["windows"])
    fingerprints, section_indices = np.divmod(
        np.frombuffer(buffer, np.uint64), np.uint64(_MAX_SECTIONS_PER_BATCH)
    )
    batch_hashes = (
        bucket["base"]
        .fill_null(0)
        .to_numpy()
        .view(np.uint64)
        .repeat(np.diff(offsets) // 8)
    )
    members, member_indices = _find_match_groups(
        pd.factorize(fingerprints)[0], batch_hashes + section_indices
    )
    packed_members = pack_by_bucket(
        _owner_bucket(batch_hashes[member_indices], n_buckets), members=members
    )
    passthrough = bucket.select(["bucket", "sections", "members"]).filter(
        bucket["base"].is_null()
    )
    return pa.concat_tables(
        [passthrough, pa.table(packed_members)], promote_options="default"
    )


def _resolve_group_members(bucket: pa.Table) -> pa.Table:
    sections = pd.DataFrame(unpack(bucket["sections"], _SECTION_DTYPE)).drop_duplicates(
        "handle"
    )
    members = (
        pd.DataFrame(unpack(bucket["members"], _MEMBER_DTYPE))
        .drop_duplicates()
        .merge(sections, on="handle")
    )
    return pa.table(
        {
            name: members[name].to_numpy().view(np.int64)
            for name in ("company", "doc_id", "section")
        }
    )


def _find_match_groups(
    codes: np.ndarray, handles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group the handles that share a code, and return the distinct group members with an input index for each."""
    indices = np.flatnonzero((np.bincount(codes) > 1)[codes])
    group_hashes = np.zeros(len(codes), np.uint64)
    np.add.at(group_hashes, codes[indices], mix64(handles[indices]))
    indices = indices[
        ~pd.Index(mix64(group_hashes[codes[indices]]) + handles[indices]).duplicated()
    ]
    return (
        np.rec.fromarrays(
            [group_hashes[codes[indices]], handles[indices]], dtype=_MEMBER_DTYPE
        ),
        indices,
    )


def _owner_bucket(batch_hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return assign_buckets(mix64(batch_hashes), n_buckets)
