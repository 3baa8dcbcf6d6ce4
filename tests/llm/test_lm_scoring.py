"""Tests for attention model numerics and corpus-level language model scoring."""

import math
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fillbook.llm.attention import (
    AttentionModel,
    ModelConfig,
    Trainer,
    iter_window_batches,
)
from fillbook.llm.corpus import in_fold
from fillbook.llm.lm_scoring import score_documents
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    make_arrow_documents,
    documents,
    make_edge_case_rows,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)

MODEL_SHAPE = ModelConfig(width=6, window=8, overlap=3, classes=4, batch_windows=16)
END = 6


@pytest.fixture
def model() -> AttentionModel:
    model = AttentionModel(
        np.arange(1, 8), [bytes([token_id]) for token_id in range(7)], MODEL_SHAPE
    )
    model.weights = np.random.default_rng(1).normal(0, 0.5, model.weights.size)
    return model


@pytest.fixture(scope="module")
def ranks_file(tokenizer_folder) -> str:
    return f"{tokenizer_folder}/byte_bpe_multi_50k.tiktoken"


def log_probability(model: AttentionModel, *texts: list[int]) -> np.ndarray:
    tokens = np.array([token for text in texts for token in (*text, END)])
    return model.log_probabilities(tokens, np.array([len(text) + 1 for text in texts]))


def test_overlapping_windows_count_each_token_once_with_context():
    lengths = np.array([1, 3, 8, 9, 13, 14, 200])
    counted_tokens = []
    for batch in iter_window_batches(
        np.arange(lengths.sum()), lengths, MODEL_SHAPE, MODEL_SHAPE.overlap
    ):
        counted_tokens += batch.targets[batch.counted].tolist()
        starts = (lengths.cumsum() - lengths)[batch.texts]
        assert (
            (batch.targets[:, 0] == starts)
            | (batch.counted.argmax(axis=1) == MODEL_SHAPE.overlap)
        ).all()
    positions = np.concatenate([np.arange(length) for length in lengths])
    assert counted_tokens == sorted(
        range(lengths.sum()), key=lambda token: positions[token] >= MODEL_SHAPE.window
    )


@pytest.mark.parametrize(
    "size", [1, 6], ids=["ordinary weights", "weights that overflow a plain softmax"]
)
def test_continuation_probabilities_sum_to_prefix_probability(model, size):
    model.weights *= size

    def probability(text: list[int]) -> float:
        return math.exp(
            model.log_probabilities(np.array([*text, END]), np.array([len(text), 1]))[0]
        )

    for prefix in ([2], [1, 4, 0, 3, 3, 5, 2, 1, 0, 4, 4]):
        assert sum(
            probability([*prefix, token]) for token in range(7)
        ) == pytest.approx(probability(prefix), rel=1e-9, abs=0)


def test_score_is_independent_of_other_texts_in_batch(model):
    text = [1, 2, 3, 4, 5] * 5
    assert log_probability(model, [0] * 99, text, [])[1] == pytest.approx(
        log_probability(model, text)[0]
    )


def test_gradients_match_finite_differences(model):
    text = [1, 4, 4, 0, 3]
    (batch,) = iter_window_batches(
        np.array([*text, END]), np.array([6]), MODEL_SHAPE, 0
    )
    dense_grad, embedding_rows, sparse_grad = model.gradients(
        model.parts(model.weights), batch
    )
    analytic_grad = np.append(
        dense_grad, np.zeros(model.weights.size - len(dense_grad))
    )
    model.parts(analytic_grad)["embeddings"][embedding_rows] = sparse_grad

    def loss(weights: np.ndarray) -> float:
        model.weights = weights
        return -log_probability(model, text)[0]

    base_weights = model.weights
    numeric_grad = [
        (loss(base_weights + step) - loss(base_weights - step)) / 2e-6
        for step in np.eye(base_weights.size) * 1e-6
    ]
    assert analytic_grad == pytest.approx(numeric_grad, abs=1e-6)


def test_attention_learns_dependency_beyond_previous_token():
    rng = np.random.default_rng(0)
    texts = np.full((6000, 5), [0, 4, 5, 0, END])
    texts[:, 0] = texts[:, 3] = rng.integers(0, 4, len(texts))
    config = ModelConfig(window=8, overlap=2, classes=7, batch_windows=16)
    model = AttentionModel(
        np.ones(7, int), [bytes([token_id]) for token_id in range(7)], config
    )
    trainer = Trainer(model, 0.01)
    trainer.learn(texts.ravel(), np.full(len(texts), 5), rng)
    model.weights = trainer.weights
    match_prob, mismatch_prob = np.exp(
        log_probability(model, [2, 4, 5, 2], [2, 4, 5, 1])
    )
    assert match_prob > 0.15 and mismatch_prob < 0.01


def test_baseline_matches_reference_sql_and_edge_cases_are_scored(
    spark, as_if_huge, ranks_file
):
    rows = [
        (doc_id, generate_text(doc_id, doc_id).title()) for doc_id in range(100)
    ] + make_edge_case_rows()
    held_out = [
        doc_id
        for doc_id, *_ in rows
        if doc_id is not None and crc32(str(doc_id).encode()) % 5 == 1
    ]
    macro = f"CREATE MACRO is_held_out(id) AS coalesce(id IN {tuple(held_out)}, false)"
    scored = score_documents(
        with_conflicting_columns(documents(spark, rows)), in_fold(5, 1), ranks_file
    ).collect()
    assert_same_rows(
        (row[:6] for row in scored),
        run_reference_sql("word_frequency_scores", make_arrow_documents(rows), macro),
    )
    assert all(
        -math.inf < row.score < 0 and row.n_subwords >= row.n_tokens for row in scored
    )


def test_held_out_texts_outscore_shuffled_copies_and_do_not_leak_into_training(
    spark, ranks_file
):
    rng = random.Random(0)
    slots = [
        ["the", "a"],
        ["red", "old", "big"],
        ["cat", "dog", "man"],
        ["runs", "sits", "eats"],
        ["here.", "now."],
    ]
    texts = [
        [rng.choice(slot) for _ in range(40) for slot in slots] for _ in range(2020)
    ]
    texts += [rng.sample(words, len(words)) for words in texts[2000:]] + [
        ["unseen"] * 20_000,
        ["absent"] * 20_000,
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    scored = (
        score_documents(docs, col("doc_id") >= 2000, ranks_file)
        .filter("held_out")
        .orderBy("doc_id")
        .collect()
    )
    for original, shuffled in zip(scored[:20], scored[20:40]):
        assert original.base_score == pytest.approx(shuffled.base_score)
        assert original.score > original.base_score > shuffled.score
    assert all(
        row.n_known == 1 and row.score / row.n_subwords < -4 for row in scored[40:]
    )


def test_subword_distribution_is_uniform_without_training_data(spark, ranks_file):
    (row,) = score_documents(
        documents(spark, [(1, "some words")]), lit(True), ranks_file
    ).collect()
    assert (row.train_tokens, row.base_score) == (0, 0)
    assert row.score == pytest.approx(-row.n_subwords * math.log10(50_257), rel=1e-5)
