"""Tests comparing the FM-index with naive search, and substring deduplication with its reference SQL."""

import random
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from fillbook.llm.corpus_queries import repeated_passages
from fillbook.llm.fm_index import FMIndex
from fillbook.llm.substring_dedup import remove_duplicate_spans
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    make_arrow_documents,
    documents,
    make_edge_case_rows,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)

SYMBOLS = st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 3, 4]), min_size=1, max_size=60)


@given(SYMBOLS, SYMBOLS, st.integers(1, 9), st.sampled_from([1, 20]))
@settings(deadline=None, max_examples=150)
def test_matching_statistics_agree_with_naive_search(text, pattern, depth, repeats):
    text, pattern = [*text, 0], [
        symbol if symbol in text else 0 for symbol in pattern
    ] * repeats
    index = FMIndex(np.array(text), np.arange(len(text)), depth)
    for start, (length, owner) in enumerate(
        zip(*index.matching_statistics(np.array(pattern)))
    ):
        window = bytes(pattern[start : start + depth]).split(b"\0")[0]
        assert length == max(
            size for size in range(len(window) + 1) if window[:size] in bytes(text)
        )
        assert length < depth or owner == bytes(text).index(window)


def test_bwt_uses_less_than_two_bytes_per_word():
    text = np.append(np.random.default_rng(0).integers(1, 1000, 50_000), 0)
    assert FMIndex(text, np.zeros_like(text), 50).transform.nbytes < 2 * len(text)


def test_removes_only_shared_spans_of_at_least_50_words(spark):
    passage = generate_text(1, 50).split()
    texts = {
        3: ["start", *passage, "end"],
        1: passage,
        2: ["other", *passage[1:]],
        0: generate_text(2, 60).split() * 2,
    }
    deduped_df = remove_duplicate_spans(
        documents(
            spark, [(doc_id, "\n ".join(words)) for doc_id, words in texts.items()]
        )
    )
    expected = [
        (doc_id, len(words), 0, " ".join(words))
        for doc_id, words in texts.items()
        if doc_id != 3
    ]
    assert_same_rows(deduped_df.collect(), [*expected, (3, 52, 50, "start end")])


def test_dedup_matches_reference_sql_with_overlapping_spans_and_skew(spark, as_if_huge):
    rng = random.Random(2)
    word_pool = generate_text(7, 2500).split() + ["la"] * 120

    def sample_span() -> str:
        start = rng.randrange(len(word_pool))
        return " ".join(
            word_pool[start : start + rng.choice([20, 49, 50, 51, 130, 700])]
        )

    texts = [
        f" {generate_text(seed, seed % 3)} ".join(
            sample_span() for _ in range(rng.randrange(1, 4))
        )
        for seed in range(120)
    ]
    texts += [
        f"{generate_text(seed, 5)} {generate_text(8, 70)} {generate_text(seed + 1, 9)}"
        for seed in range(200, 270)
    ]
    rows = [*zip(rng.sample(range(800), len(texts)), texts), *make_edge_case_rows()]
    deduped_rows = remove_duplicate_spans(
        with_conflicting_columns(documents(spark, rows)), shard_sections=24
    ).collect()
    digests = [
        (*row[:3], sha256(row.text.encode()).hexdigest()) for row in deduped_rows
    ]
    assert_same_rows(
        digests, run_reference_sql("repeated_passages", make_arrow_documents(rows))
    )


def test_dedup_matches_reference_sql_on_sample_data(spark, sample_folder):
    expected = run_reference_sql(
        "repeated_passages", pq.read_table(f"{sample_folder}/documents.parquet")
    )
    assert_same_rows(repeated_passages(spark, sample_folder).collect(), expected)
