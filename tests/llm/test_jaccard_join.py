"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from fillbook.llm.corpus_queries import near_duplicates
from fillbook.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from fillbook.llm.pigeonhole import (
    ProbeCandidates,
    TokenSets,
    JaccardThreshold,
    build_index_signatures,
)
from fillbook.llm.words import mix64
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    make_arrow_documents,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
    split_words,
)


def make_near_duplicate_clusters() -> list[tuple]:
    """Build varied-length texts with near-threshold copies, a transitive chain, a large cluster and a shared prefix."""
    rng, texts = random.Random(5), []
    for seed, length in enumerate(
        [1, 3, 5, 6, 7, 8, 9, 12, 17, 25, 40, 64, 100, 180, 400]
    ):
        original = generate_text(seed, length)
        texts += [
            original,
            original.upper(),
            *(apply_random_edits(original, n, 1 + n * length // 120) for n in range(7)),
        ]
        texts += [
            " ".join(original.split()[: length - n_dropped])
            for n_dropped in (1, length // 5, length // 4)
        ]
    chain_words = generate_text(50, 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    texts += [
        apply_random_edits(generate_text(51, 120), seed, seed % 7)
        for seed in range(150)
    ]
    texts += [
        f"{generate_text(52, 60)} {generate_text(seed, seed - 96)}"
        for seed in range(100, 130)
    ]
    return list(zip(rng.sample(range(900), len(texts)), texts))


@given(
    st.integers(1, 120),
    st.integers(0, 20),
    st.integers(0, 20),
    st.sampled_from([40, 75, 90, 100]),
    st.randoms(),
)
@settings(deadline=None, max_examples=400)
def test_similar_sets_share_signature_regardless_of_costs(
    overlap, probe_only, index_only, percent, rng
):
    probe_only, index_only, threshold = (
        max(probe_only, index_only),
        min(probe_only, index_only),
        JaccardThreshold(percent),
    )
    tokens = mix64(np.arange(overlap + probe_only + index_only) + rng.getrandbits(40))
    larger, smaller = (
        TokenSets(part, np.array([len(part)]))
        for part in (tokens[: probe_only + overlap], tokens[probe_only:])
    )
    if threshold.is_met(overlap, overlap + probe_only, overlap + index_only):
        candidates = ProbeCandidates(larger, threshold)
        selected, _ = candidates.cheapest(
            np.random.default_rng(rng.getrandbits(20)).integers(
                2, 50, len(candidates.keys)
            )
        )
        assert np.isin(
            candidates.keys[selected], build_index_signatures(smaller, threshold).keys
        ).any()


def test_allocation_avoids_segments_with_long_posting_lists():
    candidates = ProbeCandidates(
        TokenSets(mix64(np.arange(200)), np.array([200])), JaccardThreshold(75)
    )
    posting_counts = np.full(len(candidates.keys), 2)
    posting_counts[:3] = 10**6
    assert candidates.cheapest(posting_counts)[0].min() >= 3


def test_groups_match_reference_sql_when_duplicates_span_many_blocks(spark, as_if_huge):
    rows = make_near_duplicate_clusters() + make_edge_case_rows()
    groups = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), block_shingles=1000
    )
    assert_same_rows(
        groups.collect(),
        run_reference_sql("near_duplicates", make_arrow_documents(rows)),
    )


def test_sample_data_matches_reference_sql(spark, sample_folder):
    expected = run_reference_sql(
        "near_duplicates", pq.read_table(f"{sample_folder}/documents.parquet")
    )
    assert_same_rows(near_duplicates(spark, sample_folder).collect(), expected)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    shingles = {}
    for text, doc_id in {
        text: doc_id
        for doc_id, text in sorted(make_near_duplicate_clusters(), reverse=True)
        if text
    }.items():
        words = split_words(text.lower())
        shingles[doc_id] = {
            tuple(words[start : start + 3]) for start in range(max(len(words) - 2, 1))
        }
    similarities = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    ]
    pairs = find_similar_pairs(
        documents(spark, make_near_duplicate_clusters()),
        width=3,
        percent=50,
        block_shingles=1500,
    )
    assert_same_rows(pairs.collect(), [pair for pair in similarities if pair[2] >= 0.5])


def test_deduplication_keeps_one_row_per_group(spark):
    first = generate_text(1, 8)
    second = generate_text(2, 60)
    third = generate_text(3, 60)
    text_at_threshold = first.rsplit(" ", 1)[0]
    expected = [
        (1, first),
        (4, second),
        (4, third),
        (None, generate_text(4, 9)),
        (8, None),
        (9, None),
        (10, " "),
    ]
    duplicates = [
        (2, text_at_threshold),
        (None, first),
        (4, second),
        (5, apply_random_edits(second, 1, 1)),
        (8, None),
    ]
    docs = with_conflicting_columns(documents(spark, expected + duplicates))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated.select("doc_id", "text")), expected
    )
