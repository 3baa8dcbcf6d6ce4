"""Toxicity scoring with weak supervision (Ratner et al., "Data Programming", 2016).

1. Labeling functions based on word lists and regexes vote on every document. Labels, if provided, are used to mine
   additional lexicons of informative words and stems.
2. A generative label model estimates the accuracies and dependencies of the labeling functions from the vote patterns
   of the whole corpus. It converts each document's votes into a probabilistic label.
3. A logistic regression over words and stems is trained on these labels, so it also learns terms that no labeling
   function covers. The final score comes from this classifier alone and depends only on the text.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    log,
    rint,
)

from fillbook.llm.corpus import (
    join_lookup,
    digest,
    select_doc_columns,
    store,
    deterministic_uniform,
)
from fillbook.llm.label_model import LabelModel, sigmoid
from fillbook.llm.toxicity_voters import (
    STEM_BYTES,
    Lexicon,
    LabelingFunctions,
    iter_term_hashes,
)
from fillbook.llm.words import Words, distinct, split_batches_by_bytes
from fillbook.operators.frames import create_empty_df, union_all
from fillbook.operators.joins import lookup

# A term is informative if most texts containing it are toxic, with a log-likelihood ratio of at least 8 over chance.
_MIN_PRECISION, _MIN_EVIDENCE = 0.7, 8.0
_COUNT_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class TrainingOptions:
    """Lexicons are mined from at most about ``labelled_rows`` rows. Votes and terms are counted over all documents,
    and every informative term is kept. The classifier is fitted on the labelled rows, about ``unlabelled_rows``
    additional rows, and about ``rows_per_term`` texts per informative term (all of its texts for rarer terms).
    """

    labelled_rows: int = 30_000
    unlabelled_rows: int = 20_000
    rows_per_term: int = 50
    penalty: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityClassifier:
    """Logistic regression on log-scaled term counts."""

    lexicon: Lexicon
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score as having no known terms."""

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            batches = split_batches_by_bytes([pa.record_batch({"text": texts})])
            logits = [self._log_odds(Words.plain(batch["text"])) for batch in batches]
            return pa.array(sigmoid(np.concatenate([[], *logits])))

        return probability(text)

    def _log_odds(self, words: Words) -> np.ndarray:
        rows, term_ids, values = _features(self.lexicon, words)
        return self.intercept + np.bincount(
            rows, self.weights[term_ids] * values, len(words.counts)
        )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, using the model from :func:`train_classifier`.

    Texts are never truncated, identical texts get the same score, and null or empty texts score as harmless. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input gives an empty result.
    """
    return select_doc_columns(docs).select(
        "doc_id", train_classifier(docs, labels, options).score("text").alias("score")
    )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> ToxicityClassifier:
    """Train a classifier on ``docs``, with optional ``labels`` mapping ``doc_id`` to ``toxic`` (1 or 0).

    Null labels are ignored. If labels conflict for an id or a text, the toxic label takes precedence.
    """
    texts = select_doc_columns(docs)
    labels = (
        create_empty_df(docs.sparkSession, "doc_id long, toxic int")
        if labels is None
        else labels
    )
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
    labels = labels.agg(F.max(col("toxic").cast("double")).alias("label"))
    sample = _sample_training_texts(texts, labels, options)
    labelled = sample.where(isnotnull("label"))

    mined = _select_informative_terms(
        labelled.withColumn("share", lit(1.0)),
        lambda batch, _: batch["label"].to_numpy(),
    )
    lfs = LabelingFunctions(
        {
            f"mined_{stem}": mined.term[mined.stem == stem].to_numpy()
            for stem in (0, *STEM_BYTES)
        }
    )
    label_model = _fit_label_model(lfs, union_all([texts.select("text"), labelled]))

    def compute_soft_labels(batch: pa.RecordBatch, words: Words) -> np.ndarray:
        gold_labels = batch["label"].to_numpy(zero_copy_only=False)
        return np.where(
            np.isnan(gold_labels),
            label_model.posterior(lfs.vote(batch["text"], words)),
            gold_labels,
        )

    corpus = _with_weights_and_labels(texts, labels)
    informative_terms = _select_informative_terms(corpus, compute_soft_labels)
    lexicon = Lexicon(np.concatenate([lfs.lexicon.terms, informative_terms.term]))
    sample = _deduplicate_texts(
        union_all([sample, _sample_term_examples(corpus, informative_terms, options)])
    )
    return _fit_classifier(sample, lexicon, lfs, compute_soft_labels, options.penalty)


_TargetFn = Callable[[pa.RecordBatch, Words], np.ndarray]


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, options: TrainingOptions
) -> DataFrame:
    """Return a bounded sample of distinct texts with a nullable ``label``."""
    seed = lit(options.seed)
    sampled_labels, count = store(
        labels.where(
            deterministic_uniform(seed, "doc_id") * labels.count()
            < options.labelled_rows
        )
    )
    is_sampled = isnotnull("label") | (
        deterministic_uniform(seed, "text") * texts.count() < options.unlabelled_rows
    )
    return _deduplicate_texts(
        join_lookup(texts, sampled_labels, count, "doc_id", "left").where(is_sampled)
    )


def _deduplicate_texts(df: DataFrame) -> DataFrame:
    return store(df.groupBy("text").agg(F.max("label").alias("label")))[0]


def _with_weights_and_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach each text's nullable ``label`` and a ``share`` weight that sums to 1 across its duplicates."""
    keyed = texts.withColumn("text_key", digest(coalesce("text", lit(""))))
    by_text = lookup(keyed.drop("text"), labels, "doc_id").groupBy("text_key")
    stats = by_text.agg(
        (1 / F.count("*")).alias("share"), F.max("label").alias("label")
    )
    stats, count = store(stats.where("share < 1 or label is not null"))
    return (
        join_lookup(keyed, stats, count, "text_key", "left")
        .select("text", "label", "share")
        .fillna({"share": 1.0})
    )


def _select_informative_terms(texts: DataFrame, target_fn: _TargetFn) -> pd.DataFrame:
    """Select terms that predict the target by a likelihood-ratio test, with ``stem`` length and ``texts`` count."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, 4 << 20):
            words = Words.plain(batch["text"])
            weights = batch["share"].to_numpy()
            targets = weights * target_fn(batch, words)
            text_ids = words.owners()
            yield pa.record_batch(
                {
                    "stem": [-1],
                    "term": [0],
                    "texts": [weights.sum()],
                    "toxic": [targets.sum()],
                }
            )
            for stem, terms in iter_term_hashes(words) if len(words) else ():
                codes, vocab = pd.factorize(terms)
                codes, rows = np.divmod(
                    distinct(codes * len(batch) + text_ids), len(batch)
                )
                counts = {
                    "texts": np.bincount(codes, weights[rows]),
                    "toxic": np.bincount(codes, targets[rows]),
                }
                yield pa.record_batch(
                    {
                        "stem": np.full(len(vocab), stem),
                        "term": vocab.view(np.int64),
                        **counts,
                    }
                )

    schema = "stem long, term long, texts double, toxic double"
    by_term = texts.mapInArrow(
        lambda batches: _merge_term_counts(count_terms(batches)), schema
    ).groupBy("stem", "term")
    n_texts = F.sum("texts")
    term_stats = by_term.agg(
        rint(n_texts).alias("texts"), (F.sum("toxic") / n_texts).alias("precision")
    )
    precision = least("precision", lit(1.0))
    is_total_row = col("stem") < 0
    candidates, _ = store(
        term_stats.where(
            is_total_row | ((precision >= _MIN_PRECISION - 1e-9) & (col("texts") > 2))
        )
    )
    prior = float(
        np.clip(
            candidates.where(is_total_row).agg(F.max(precision)).first()[0] or 0,
            1e-6,
            1 - 1e-6,
        )
    )
    kl_divergence = sum(
        p * log(p / q + 1e-12)
        for p, q in ((precision, prior), (1 - precision, 1 - prior))
    )
    llr = col("texts") * kl_divergence
    selected = (
        candidates.where(~is_total_row & (precision > prior) & (llr >= _MIN_EVIDENCE))
        .toArrow()
        .to_pandas()
    )
    return selected.assign(term=selected.term.to_numpy().view(np.uint64)).sort_values(
        "term"
    )


def _merge_term_counts(
    partial_counts: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's term counts in bounded chunks to reduce the rows sent from Python to the JVM."""

    def sum_by_term(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_term = pa.Table.from_batches(batches).group_by(
            ["stem", "term"], use_threads=False
        )
        sums = by_term.aggregate([("texts", "sum"), ("toxic", "sum")])
        return sums.rename_columns(
            {"texts_sum": "texts", "toxic_sum": "toxic"}
        ).to_batches()

    buffer, n_rows = [], 0
    for batch in partial_counts:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _COUNT_BATCH_SIZE:
            yield from sum_by_term(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield from sum_by_term(buffer)


def _sample_term_examples(
    corpus: DataFrame, term_stats: pd.DataFrame, options: TrainingOptions
) -> DataFrame:
    """Sample texts for every informative term, since a term missing from the training set gets no weight."""
    lexicon = Lexicon(term_stats.term.to_numpy())
    rates = options.rows_per_term / term_stats.texts.to_numpy()

    def sample_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            rows, term_ids, _ = _features(lexicon, Words.plain(batch["text"]))
            yield batch.select(["text", "label"]).take(
                distinct(rows[batch["draw"].to_numpy()[rows] < rates[term_ids]])
            )

    candidates = corpus.select(
        "text", "label", deterministic_uniform(lit(options.seed), "text").alias("draw")
    )
    return candidates.mapInArrow(sample_batches, "text string, label double")


def _fit_label_model(lfs: LabelingFunctions, texts: DataFrame) -> LabelModel:
    """Fit the label model on vote patterns counted in Spark. Their number is bounded by ``lfs``, not corpus size."""
    bit_masks = 1 << np.arange(len(lfs.names))

    def encode_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            votes = lfs.vote(batch["text"], Words.plain(batch["text"]))
            yield pa.record_batch(
                {"pattern": votes @ bit_masks, "label": batch["label"]}
            )

    histogram = (
        texts.mapInArrow(encode_votes, "pattern long, label double")
        .groupBy("pattern", "label")
        .count()
        .toArrow()
    )
    patterns, labels, counts = (
        column.to_numpy()
        for column in histogram.sort_by("label").sort_by("pattern").columns
    )
    votes = patterns[:, None] & bit_masks > 0
    return LabelModel.fit(
        votes, counts, labels, guesses=np.clip(votes.sum(axis=1) / 8, 0.01, 0.99)
    )


def _features(
    lexicon: Lexicon, words: Words, exclude: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse COO features as (sorted rows, columns, values), skipping the word positions in ``exclude``."""
    positions, term_ids = lexicon.hits(words)
    rows = np.searchsorted(words.bounds, positions, "right") - 1
    flat_idx, counts = np.unique(
        (rows * len(lexicon.terms) + term_ids)[~np.isin(positions, exclude)],
        return_counts=True,
    )
    return *np.divmod(flat_idx, len(lexicon.terms)), np.log2(1 + counts)


def _build_training_batch(
    features: tuple[np.ndarray, ...], targets: np.ndarray
) -> pa.RecordBatch:
    rows, *columns = features
    offsets = np.searchsorted(rows, np.arange(len(targets) + 1)).astype(np.int32)
    term_ids, values = (pa.ListArray.from_arrays(offsets, column) for column in columns)
    return pa.record_batch({"terms": term_ids, "values": values, "target": targets})


def _fit_classifier(
    sample: DataFrame,
    lexicon: Lexicon,
    lfs: LabelingFunctions,
    target_fn: _TargetFn,
    penalty: float,
) -> ToxicityClassifier:
    """Fit the classifier, adding copies of texts with the ``lfs`` terms masked so it generalizes beyond those terms."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = Words.plain(batch["text"])
            targets, (lf_hits, _) = target_fn(batch, words), lfs.lexicon.hits(words)
            full, masked = (
                _build_training_batch(_features(lexicon, words, exclude), targets)
                for exclude in ((), lf_hits)
            )
            n_terms, n_remaining = (
                pc.list_value_length(examples["terms"]).to_numpy()
                for examples in (full, masked)
            )
            yield from (
                full,
                masked.filter((0 < n_remaining) & (n_remaining < n_terms)),
            )

    featurized = sample.mapInArrow(
        featurize, "terms array<long>, values array<double>, target double"
    )
    by_features = featurized.groupBy("terms", "values")
    examples = by_features.agg(
        F.count("*").alias("texts"), F.sum("target").alias("toxic")
    ).toArrow()
    rows = pc.list_parent_indices(examples["terms"]).to_numpy()
    term_ids, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "values")
    )
    n_texts = examples["texts"].to_numpy()
    n_toxic = examples["toxic"].to_numpy()

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            n_texts
            * sigmoid(
                weights[-1]
                + np.bincount(rows, weights[term_ids] * values, len(n_texts))
            )
            - n_toxic
        )
        return (
            np.append(
                np.bincount(term_ids, errors[rows] * values, len(weights) - 1),
                errors.sum(),
            )
            + penalty * weights
        )

    weights = _minimize_adagrad(compute_gradient, len(lexicon.terms) + 1)
    return ToxicityClassifier(lexicon, weights[:-1], weights[-1])


def _minimize_adagrad(
    gradient_fn: Callable[[np.ndarray], np.ndarray], n_weights: int, steps: int = 400
) -> np.ndarray:
    """Run Adagrad, keeping all weights but the last (the intercept) non-negative so added words never lower a score."""
    weights = np.zeros(n_weights)
    sum_squared_gradients = np.full(n_weights, 1e-9)
    for _ in range(steps):
        gradient = gradient_fn(weights)
        sum_squared_gradients += gradient**2
        weights -= gradient / np.sqrt(sum_squared_gradients)
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights
