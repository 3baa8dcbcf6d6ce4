"""Tests for the weakly supervised toxicity classifier. All abusive text is synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from fillbook.llm.corpus import in_fold, read_table
from fillbook.llm.corpus_queries import toxicity_scores
from fillbook.llm.label_model import LabelModel
from fillbook.llm.toxicity import TrainingOptions, score_toxicity, train_classifier
from fillbook.llm.toxicity_voters import LabelingFunctions
from fillbook.llm.words import Words
from tests.llm.texts import (
    VOCABULARY,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_label_model_recovers_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.25
    rates = [
        (0.8, 0.05),
        (0.6, 0.02),
        (0.7, 0.2),
        (0.5, 0.01),
        (0.75, 0.03),
        (0.65, 0.04),
        (0.3, 0.3),
    ]
    independent_votes = [
        rng.random(len(y_true)) < np.where(y_true, tpr, fpr) for tpr, fpr in rates
    ]
    votes = np.column_stack(
        [*independent_votes, independent_votes[2] ^ (rng.random(len(y_true)) < 0.05)]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), patterns.mean(axis=1)
    )
    assert model.parents[7] == 2 or model.parents[2] == 7
    assert model.prior[1] == pytest.approx(0.25, abs=0.02)
    assert model.precisions(patterns, counts) == pytest.approx(
        y_true @ votes.astype(int) / votes.sum(axis=0), abs=0.04
    )
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true)
        > np.mean((votes.mean(axis=1) >= 0.5) == y_true) + 0.01
    )


def test_labeling_functions_match_whole_words_ignoring_case_and_punctuation():
    labeling_functions = LabelingFunctions({})
    texts = pa.array(
        ["You're such an IDIOT, moron! Shut up.", "The skill of a classic", None]
    )
    toxic_votes, benign_votes, null_text_votes = labeling_functions.vote(
        texts, Words.plain(texts)
    )
    assert {"insults_twice", "personal_attack", "hostile_order"} <= set(
        np.array(labeling_functions.names)[toxic_votes]
    )
    assert not benign_votes.any() and not null_text_votes.any()


def test_classifier_generalizes_beyond_labeling_functions_without_labels(
    spark, as_if_huge
):
    rng = random.Random(0)
    insults = ["idiot", "stupid", "worthless", "moron", "bastard", "scum"]
    toxic_texts = [
        f"{generate_text(n, 40)} {' '.join(rng.sample(insults, 2))} {'grobnak ' * (n % 4)}"
        for n in range(120)
    ]
    probe_texts = [
        f"{generate_text(1, 30)} Grobnak, grobnak!",
        f"{generate_text(2, 30_000)} stupid idiot",
    ]
    rows = [
        *enumerate(
            probe_texts + toxic_texts + [generate_text(n, 45) for n in range(200, 800)]
        ),
        *make_edge_case_rows(),
    ]
    scored = score_toxicity(with_conflicting_columns(documents(spark, rows))).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.score >= 0.3} == set(range(122))


def test_learns_terms_too_rare_for_sample_but_not_terms_from_one_duplicated_text(spark):
    rng = random.Random(0)
    insults = ["idiot", "stupid", "worthless", "moron", "bastard", "scum"]
    rare_terms = [f"q{i:03}grobnak" for i in range(20)]
    toxic_texts = [
        f"{generate_text(n, 40)} {' '.join(rng.sample(insults, 3))} {rare_terms[n % 20]}"
        for n in range(140)
    ]
    duplicates = [f"{generate_text(150, 40)} stupid idiot teapot"] * 12
    docs = documents(
        spark,
        enumerate(
            [
                *rare_terms,
                "teapot",
                *toxic_texts,
                *duplicates,
                *(generate_text(n, 45) for n in range(200, 1600)),
            ]
        ),
    )
    scores = dict(
        score_toxicity(docs, options=TrainingOptions(unlabelled_rows=100))
        .filter("doc_id <= 20")
        .collect()
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.3} == set(
        range(20)
    )


def test_all_predictive_terms_get_positive_weights_in_large_lexicon(spark):
    toxic_terms = [f"q{word}" for word in VOCABULARY[:2500]]
    toxic_texts = [
        f"{generate_text(n, 5)} {' '.join(toxic_terms[n % 50 :: 50])}"
        for n in range(300)
    ]
    docs = documents(
        spark, enumerate(toxic_texts + [generate_text(n, 10) for n in range(300, 1800)])
    )
    classifier = train_classifier(
        docs, docs.select("doc_id", (col("doc_id") < 300).cast("int").alias("toxic"))
    )
    positive_terms = classifier.lexicon.terms[classifier.weights > 0]
    assert np.isin(
        Words.plain(pa.array(toxic_terms)).hashes(), positive_terms
    ).sum() == len(toxic_terms)


def test_held_out_recall_and_precision_exceed_thresholds(spark, large_folder):
    labelled_df = toxicity_scores(spark, large_folder).join(
        read_table(spark, large_folder, "labels"), "doc_id"
    )
    confusion_matrix = {
        row[:2]: row[2]
        for row in labelled_df.filter("held_out")
        .groupBy("toxic", "predicted")
        .count()
        .collect()
    }
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix.get((1, 0), 0)
    )
    assert confusion_matrix[1, 1] > 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix.get((0, 1), 0)
    )


def test_held_out_labels_do_not_affect_scores(spark, sample_folder, tmp_path):
    flipped_label = when(in_fold(4, 2), 1 - col("toxic")).otherwise(col("toxic"))
    read_table(spark, sample_folder, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, sample_folder, "documents").select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    baseline_df, flipped_df = (
        toxicity_scores(spark, folder).select("doc_id", "score")
        for folder in (sample_folder, tmp_path)
    )
    assert dict(flipped_df.collect()) == pytest.approx(dict(baseline_df.collect()))
