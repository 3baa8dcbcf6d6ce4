"""Substring deduplication: remove long passages that appear in an earlier document, using one FM-index per shard.

Documents are split into overlapping sections. Querying every shard's index with every section would take quadratic
time, so fingerprints first identify candidate section pairs without locating the exact matches. Source sections,
which hold the earlier occurrences, are indexed in shards of bounded size. The other sections query only the relevant
shards, and the matching statistics, computed on the words rather than their hashes, give the spans to remove.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    isnotnull,
    lit,
    pmod,
    size,
    stack,
    struct,
    xxhash64,
)

from fillbook.llm.corpus import (
    join_lookup,
    select_doc_columns,
    compute_partition_counts,
    store,
)
from fillbook.llm.fm_index import FMIndex
from fillbook.llm.section_routes import (
    SECTION_MASK,
    SECTION_WINDOWS,
    find_candidate_section_pairs,
)
from fillbook.llm.words import (
    Words,
    counts_to_offsets,
    counts_to_group_ids,
    split_batches_by_bytes,
)
from fillbook.operators.joins import lookup

# Index adjacent sections together so that a long duplicate passage spans few shards.
_SECTIONS_PER_GROUP = 32


def find_duplicate_spans(
    docs: DataFrame, window_size: int = 50, shard_sections: int = 1024
) -> DataFrame:
    """Return the word spans ``[start, end)`` that duplicate text from a document with a lower id.

    Every word in a span is part of ``window_size`` consecutive words that also appear in such a document. Spans may
    overlap. ``text_key``, a hash of the text, distinguishes rows that share a ``doc_id``.
    """
    if window_size < 1:
        raise ValueError("the window must hold at least one word")
    texts = _with_text_key(docs).filter(isnotnull("doc_id"))
    assignments, n_assignments = _assign_sections_to_shards(
        *find_candidate_section_pairs(texts, window_size), shard_sections
    )
    candidate_docs = join_lookup(
        texts, assignments, n_assignments, ["doc_id", "text_key"], "inner"
    )
    schema = "shard long, indexed boolean, doc_id long, text_key long, start long, text binary"
    shards = (
        candidate_docs.mapInArrow(
            lambda batches: _split_sections(batches, window_size), schema
        )
        .distinct()
        .groupBy("shard")
    )
    return shards.applyInArrow(
        lambda shard: _search_shard(shard, window_size),
        "doc_id long, text_key long, start long, end long",
    )


def remove_duplicate_spans(
    docs: DataFrame, window_size: int = 50, shard_sections: int = 1024
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans`.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for every row, with the remaining words
    joined by single spaces. Windows are matched against the original input, and long texts are not truncated.

    Null or empty text becomes an empty string. Duplicates within a document or between rows with the same id (including
    duplicate rows) are kept, since neither is earlier. Rows with a null id are excluded from both sides of the match.
    Other columns are ignored, and empty input produces an empty result.
    """
    spans = find_duplicate_spans(docs, window_size, shard_sections)
    spans_by_doc, n_spans = store(
        spans.groupBy("doc_id", "text_key").agg(
            collect_set(struct("start", "end")).alias("spans")
        ),
        size("spans"),
    )
    docs_with_spans = join_lookup(
        _with_text_key(docs), spans_by_doc, n_spans, ["doc_id", "text_key"], "left"
    )
    return docs_with_spans.mapInArrow(
        _remove_spans, "doc_id long, n_words long, n_removed long, text string"
    )


def _with_text_key(docs: DataFrame) -> DataFrame:
    return select_doc_columns(docs).withColumn(
        "text_key", xxhash64("text").bitwiseAND(~SECTION_MASK)
    )


def _assign_sections_to_shards(
    pairs: DataFrame, n_pairs: int, shard_sections: int
) -> tuple[DataFrame, int]:
    """Return each document's ``(section, shard, indexed)`` assignments, along with their total count.

    ``indexed`` is true for source sections and false for query sections. A shard with too many queries is salted:
    its index is built several times, and each replica serves a subset of the queries.
    """
    n_shards = n_pairs // shard_sections + 1
    section_group = col("source_section") - pmod(
        "source_section", lit(_SECTIONS_PER_GROUP)
    )
    pairs = pairs.withColumn(
        "home", pmod(xxhash64("source_id", section_group), lit(n_shards))
    )
    pairs = lookup(
        pairs,
        compute_partition_counts(pairs, "home", lit(1), 2 * shard_sections),
        "home",
        "inner",
    )
    shard = col("home") + n_shards * pmod(xxhash64("doc_id", "section"), "parts")
    stacked_sections = stack(
        lit(2),
        "doc_id",
        "section",
        lit(False),
        "source_id",
        "source_section",
        lit(True),
    )
    assignments = pairs.select(
        shard.alias("shard"), stacked_sections.alias("id", "section", "indexed")
    ).distinct()
    assignment_list = collect_list(struct("section", "shard", "indexed")).alias(
        "errands"
    )
    text_key = col("section").bitwiseAND(~SECTION_MASK).alias("text_key")
    return store(
        assignments.groupBy(col("id").alias("doc_id"), text_key).agg(assignment_list),
        size("errands"),
    )


def _split_sections(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        words, row_indices = (
            Words(batch["text"]),
            pc.list_parent_indices(batch["errands"]).to_numpy(),
        )
        section, shard, indexed = batch["errands"].flatten().flatten()
        start = (section.to_numpy() & SECTION_MASK) * SECTION_WINDOWS
        start_in_batch = words.bounds[row_indices] + start
        end_in_batch = np.minimum(
            start_in_batch + SECTION_WINDOWS + window_size - 1,
            words.bounds[row_indices + 1],
        )
        texts = [
            words.data[words.starts[lo] : words.ends[hi - 1]]
            for lo, hi in zip(start_in_batch, end_in_batch)
        ]
        key_columns = {
            name: batch[name].take(row_indices) for name in ("doc_id", "text_key")
        }
        yield pa.record_batch(
            {
                "shard": shard,
                "indexed": indexed,
                **key_columns,
                "start": start,
                "text": texts,
            }
        )


def _search_shard(shard: pa.Table, window_size: int) -> pa.Table:
    """Index the shard's source sections and return the query spans that match an earlier document."""
    sources = shard.filter(shard["indexed"]).sort_by("doc_id")
    queries = shard.filter(pc.invert(shard["indexed"]))
    source_words = Words(sources["text"])
    query_words = Words(queries["text"])
    vocabulary = source_words.strings().dictionary_encode()
    index = FMIndex(
        _encode_symbols(vocabulary.indices, source_words),
        counts_to_group_ids(source_words.counts + 1),
        window_size,
    )

    pattern = _encode_symbols(
        pc.index_in(query_words.strings(), vocabulary.dictionary), query_words
    )
    match_lengths, earliest_sources = index.matching_statistics(
        pattern, shortest=window_size
    )
    query_rows = counts_to_group_ids(query_words.counts + 1)
    is_earlier = (
        sources["doc_id"].to_numpy()[earliest_sources]
        < queries["doc_id"].to_numpy()[query_rows]
    )
    is_duplicate = (match_lengths >= window_size) & is_earlier
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    span_rows = query_rows[run_starts]
    offsets = (
        queries["start"].to_numpy()[span_rows]
        - counts_to_offsets(query_words.counts + 1)[span_rows]
    )
    spans = (
        queries.select(["doc_id", "text_key"])
        .take(span_rows)
        .append_column("start", pa.array(run_starts + offsets))
    )
    return spans.append_column("end", pa.array(run_ends + offsets + window_size - 1))


def _encode_symbols(word_ids: pa.Array, words: Words) -> np.ndarray:
    """Encode words as 1-based ids, using 0 for unknown words and as a separator after each text."""
    return np.insert(word_ids.fill_null(-1).to_numpy() + 1, words.bounds[1:], 0)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        words = Words(batch["text"])
        doc_offsets = words.bounds[pc.list_parent_indices(batch["spans"]).to_numpy()]
        span_bounds = (
            bound.to_numpy() + doc_offsets
            for bound in batch["spans"].flatten().flatten()
        )
        start_counts, end_counts = (
            np.bincount(bound, minlength=len(words) + 1) for bound in span_bounds
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        output_offsets = counts_to_offsets(keep_mask)[words.bounds]
        remaining_words = pa.LargeListArray.from_arrays(
            output_offsets, words.strings().filter(keep_mask)
        )
        text = (
            pc.binary_join(remaining_words, pa.scalar(b" ", pa.large_binary()))
            .cast(pa.binary())
            .view(pa.string())
        )
        n_removed = words.counts - np.diff(output_offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "text": text,
            }
        )
