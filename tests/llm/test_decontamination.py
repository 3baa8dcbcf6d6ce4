"""Tests for benchmark contamination detection. All questions and answers are synthetic."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from fillbook.llm import decontamination
from fillbook.llm.corpus import read_table
from fillbook.llm.corpus_queries import benchmark_contamination
from fillbook.llm.decontamination import (
    IndexOptions,
    LeakRules,
    drop_contaminated,
    find_contamination,
    lcs_length,
)
from fillbook.llm.latent_space import STRIDE, LatentSpace, Passages, compute_idf
from fillbook.llm.words import Words
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_benchmark(spark, texts):
    return documents(spark, enumerate(texts)).select(
        col("doc_id").alias("item_id"), "text"
    )


def hidden(seed: int, passage: str) -> str:
    return f"{generate_text(5000 + seed, seed % 90)} {passage} {generate_text(9000 + seed, seed % 70)}"


@given(st.text("abc", max_size=12), st.text("abcd", max_size=12))
@settings(deadline=None)
def test_lcs_length_matches_recursive_reference(first, second):
    @cache
    def reference_lcs(a: str, b: str) -> int:
        if not a or not b:
            return 0
        return (
            1 + reference_lcs(a[1:], b[1:])
            if a[0] == b[0]
            else max(reference_lcs(a[1:], b), reference_lcs(a, b[1:]))
        )

    assert lcs_length(first, second) == reference_lcs(first, second)


def test_passages_cover_every_word():
    words = Words(
        pa.array([generate_text(0, length) for length in (0, 1, 32, 33, 48, 49)])
    )
    passages = Passages(words, words.hashes())
    assert np.bincount(passages.texts).tolist() == [0, 1, 1, 2, 2, 3]
    assert passages.starts[-1] + 2 * STRIDE >= 49


def test_latent_space_clusters_cooccurring_words(spark):
    rng = random.Random(1)
    topics = [generate_text(seed, 30).split() for seed in range(4)]
    texts = documents(
        spark, enumerate(" ".join(rng.sample(topic, 10)) for topic in topics * 60)
    ).select("text")
    words = Words.plain(
        pa.array(
            [" ".join(half) for topic in topics for half in (topic[:15], topic[15:])]
        )
    )
    halves, (idf, _) = Passages(words, words.hashes()), compute_idf(texts)
    vectors = LatentSpace(
        halves, idf, texts.withColumn("weight", lit(1.0)), rank=4, passes=3, seed=0
    ).embed(halves)
    assert vectors @ vectors.T == pytest.approx(
        np.kron(np.eye(4), np.ones((2, 2))), abs=0.15
    )


def test_latent_space_matches_exact_svd_of_all_passages(spark):
    # Randomized SVD is exact only if its basis (rank + 10 vectors) spans all terms. This test has twelve terms.
    rng = random.Random(3)
    topics = [[f"t{topic}w{n}" for n in range(4)] for topic in range(4)]
    sizes = [0, 1, 16, 33, 70_000, *range(20, 80)]
    rows = [
        (" ".join(rng.choices(topics[n % 3] * 4 + topics[n % 4], k=n)), 1 / (n + 1))
        for n in sizes
    ]
    vocab, words = (
        Words.plain(pa.array(texts))
        for texts in (sum(topics[:3], []), [text for text, _ in set(rows)])
    )
    terms = Passages(vocab, vocab.hashes())
    passages = Passages(words, words.hashes())
    texts = spark.createDataFrame(
        rows + rows[:9], "text string, weight double"
    ).repartition(2)
    idf, _ = compute_idf(texts)
    vectors = LatentSpace(terms, idf, texts, rank=3, passes=2, seed=0).embed(terms)

    windows = np.hstack(
        [passages.terms[passages.rows], passages.terms[passages.rows + 1]]
    )
    scales = np.array([weight for _, weight in set(rows)])[passages.texts] / (
        idf[windows] ** 2
    ).sum(axis=1)
    matrix = np.stack(
        [
            (windows == term).sum(axis=1) * idf[term] * np.sqrt(scales)
            for term in terms.terms[::2, 0]
        ]
    )
    expected = np.linalg.svd(matrix, full_matrices=False)[0][:, :3]
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    assert vectors @ vectors.T == pytest.approx(expected @ expected.T, abs=1e-5)


def test_latent_space_is_fitted_on_every_text_of_large_corpus(spark, monkeypatch):
    def record_fit(benchmark, idf, texts, *options):
        text_counts.append(texts.count())
        return LatentSpace(benchmark, idf, texts, *options)

    text_counts = []
    monkeypatch.setattr(decontamination, "LatentSpace", record_fit)
    docs = spark.range(200, numPartitions=2).selectExpr(
        "id AS doc_id", "repeat(id || ' ', 10000) AS text"
    )
    assert (
        drop_contaminated(docs, make_benchmark(spark, [generate_text(1, 25)])).count()
        == 200
    )
    assert text_counts == [201]


def test_detects_copies_and_edits_with_far_more_items_than_dimensions(
    spark, as_if_huge
):
    items = [generate_text(seed, 15 + seed % 45) for seed in range(1200)]
    copies = [hidden(seed, items[seed].upper().replace(",", "")) for seed in range(150)]
    edits = [
        hidden(
            seed, apply_random_edits(items[seed], seed, len(items[seed].split()) // 5)
        )
        for seed in range(150, 300)
    ]
    clean = [
        hidden(seed, " ".join(items[seed].split()[:6])) for seed in range(300, 600)
    ]
    docs = documents(spark, enumerate(copies + edits + clean))
    options = IndexOptions(block_bytes=250_000)
    matches = (
        find_contamination(docs, make_benchmark(spark, items), options=options)
        .filter("contaminated")
        .collect()
    )
    assert all(row.item_id == row.doc_id < 300 for row in matches)
    assert sum(row.lcs_share == 1 for row in matches if row.doc_id < 150) == 150
    assert sum(row.doc_id >= 150 for row in matches) >= 0.95 * 150


def test_detects_all_short_items_and_ngram_overlaps_in_full_block(spark):
    def extract_ngrams(text: str, lengths) -> set[tuple]:
        words = text.replace(",", "").replace(".", "").split()
        return {
            tuple(words[start : start + n])
            for n in lengths
            for start in range(len(words) - n + 1)
        }

    items = [
        generate_text(20_000 + seed, 6 + seed % 9 if seed < 900 else 15 + seed % 45)
        for seed in range(6300)
    ]
    assert 0.9 < sum(map(len, items)) / IndexOptions().block_bytes < 1
    excerpts = [" ".join(item.split()[1:14]) for item in items[900:990]]
    texts = [
        hidden(seed, passage)
        for seed, passage in enumerate(items[:180] + excerpts + [""] * 50)
    ]
    for seed, passage in enumerate(items[:900] + excerpts):
        padding = " ".join(
            "x" * (seed % 2) + word
            for word in generate_text(40_000 + seed, 32 + seed % 17).split()
        )
        texts.append(f"{padding} {passage} {padding}")
    item_ngrams = set().union(
        *(extract_ngrams(item, [min(len(item.split()), 13)]) for item in items)
    )
    expected = {
        doc_id
        for doc_id, text in enumerate(texts)
        if extract_ngrams(text, range(6, 14)) & item_ngrams
    }
    actual = find_contamination(
        documents(spark, enumerate(texts)), make_benchmark(spark, items)
    ).filter("contaminated")
    actual = {row.doc_id for row in actual.collect()}
    assert len(actual) == 1260 and actual == expected


def test_contamination_matches_brute_force_comparison(spark):
    rng = random.Random(2)
    vocabulary = generate_text(2, 300).split()

    def sample_zipf(n_words: int) -> list[str]:
        return rng.choices(vocabulary, [1 / rank for rank in range(1, 301)], k=n_words)

    items = [
        (n, sample_zipf(rng.choice([5, 6, 8, 12, 20, 40, 70, 150])), sample_zipf(n % 5))
        for n in range(60)
    ]
    texts = []
    for seed, (_, words, answer) in enumerate(items * 5):
        start = rng.randrange(len(words))
        reworded = apply_random_edits(" ".join(words), seed, len(words) // 3).split()
        interleaved = [
            word
            for item_word in words
            for word in (item_word, *sample_zipf(rng.randrange(12)))
        ]
        shuffled = (
            rng.sample(words, len(words) * 2 // 3)
            + sample_zipf(rng.randrange(50))
            + (answer or words[-3:])
        )
        passage = rng.choice(
            [words[start : start + 13], reworded, interleaved, shuffled]
        )
        texts.append(
            " ".join(sample_zipf(seed % 70) + passage + sample_zipf(seed % 40))
        )
    rows = [(n, " ".join(words), " ".join(answer)) for n, words, answer in items]
    inputs = documents(spark, enumerate(texts)), spark.createDataFrame(
        rows, "item_id long, text string, answer string"
    )
    actual, expected = (
        find_contamination(*inputs, rules)
        .filter("contaminated")
        .drop("cosine")
        .collect()
        for rules in (LeakRules(), LeakRules(min_cosine=-2))
    )
    assert 100 < len(expected) == len(actual) < len(texts)
    assert_same_rows(actual, expected)


def test_flags_long_item_excerpt_and_reordered_question_only_with_answer(spark):
    question = "Which harbour town did the cartographer Ilsa Brandt reach after crossing the Vennic marshes in winter?"
    reworded = "In winter, after crossing the Vennic marshes, cartographer Ilsa Brandt came to the harbour town"
    items = [
        (1, question, "Port Elder"),
        (2, generate_text(2, 600), None),
        (3, "Yes.", None),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    passages = [
        f"{reworded} of Port Elder.",
        reworded,
        " ".join(items[1][1].split()[300:330]),
        "Yes.",
    ]
    docs = documents(
        spark,
        [
            (doc_id, hidden(40 + doc_id, passage))
            for doc_id, passage in enumerate(passages)
        ],
    )
    actual = find_contamination(docs, benchmark).select(
        "doc_id", "item_id", "answer_found"
    )
    assert_same_rows(
        actual.collect(),
        [(0, 1, True), (1, None, None), (2, 2, False), (3, None, None)],
    )


def test_keeps_edge_case_rows_and_drops_leaks_even_at_end_of_long_text(spark):
    item = generate_text(1, 25)
    contaminated_rows = [
        (931, item),
        (None, hidden(3, item)),
        *[(7, f"{generate_text(7, 40_000)} {item}")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + contaminated_rows)
    )
    clean_docs = drop_contaminated(
        docs, make_benchmark(spark, [item, item, None, "", "?!"])
    )
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text", "source").collect(), make_edge_case_rows()
    )


def test_empty_benchmark_flags_no_documents(spark):
    (row,) = find_contamination(
        documents(spark, [(1, generate_text(1, 50))]), make_benchmark(spark, [])
    ).collect()
    assert not row.contaminated


def test_sample_data_matches_substring_search(spark, sample_folder):
    def read_normalized_texts(table: str) -> dict[int, bytes]:
        rows = read_table(spark, sample_folder, table).collect()
        return {
            row[0]: b" ".join(Words.plain(pa.array([row.text])).strings().to_pylist())
            for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    matches = (
        benchmark_contamination(spark, sample_folder).filter("contaminated").collect()
    )
    assert {row.doc_id for row in matches if row.lcs_share == 1} == expected != set()
    assert all(row.lcs_share > 0.8 for row in matches)
