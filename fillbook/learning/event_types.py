"""Naive Bayes classification of risk events from their free-text descriptions, using count tables.

The set of types is unbounded, so neither it nor the vocabulary is collected to the driver. Scoring uses joins.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    when,
)

from fillbook.functions.calendar import start_of_day
from fillbook.operators.frames import union_all
from fillbook.operators.joins import lookup
from fillbook.sources.scratch import materialize

# Matches runs of letters. Scripts written without spaces are tokenized by character.
_WORD_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[\p{L}\p{M}]+"
# Sentinel token added to every description. Its count for a type is that type's number of training examples.
_PRIOR_TOKEN = ""
_SMOOTHING = 0.1


def train_type_model(examples: DataFrame) -> DataFrame:
    """Train a naive Bayes model with one row per observed ``word`` and ``predicted_type`` pair.

    A type's log score is its ``log_prior``, plus ``unseen`` for each in-vocabulary word in the text, plus ``gain`` for
    each of those words observed with that type. The majority class also has a fallback row that matches any text.
    """
    words = examples.select(
        col("event_type").alias("predicted_type"),
        explode(_distinct_words()).alias("word"),
    )
    counts = materialize(words.groupBy("word", "predicted_type").count())
    is_word = col("word") != _PRIOR_TOKEN
    vocab_size = counts.filter(is_word).select("word").distinct().count()
    class_stats = counts.groupBy("predicted_type").agg(
        log(F.sum(when(~is_word, col("count")))).alias("log_prior"),
        (
            -log(
                F.sum(col("count") * is_word.cast("int")) / _SMOOTHING
                + max(vocab_size, 1)
            )
        ).alias("unseen"),
    )
    gains = counts.filter(is_word).withColumn("gain", log1p(col("count") / _SMOOTHING))
    majority_class = (
        counts.filter(~is_word).orderBy(desc("count"), "predicted_type").limit(1)
    )
    entries = union_all([gains, majority_class.withColumn("gain", lit(0.0))]).drop(
        "count"
    )
    return materialize(lookup(entries, class_stats, "predicted_type"))


def predict_types(events: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_type`` and ``confidence``, normalized over the types that share a word with the ``description``.

    Descriptions with the same set of words are scored once. Both columns are null if the model is empty.
    """
    hashed = events.withColumn("wording", sha2(array_join(_distinct_words(), " "), 256))
    word_sets = hashed.select("wording", _distinct_words().alias("words")).distinct()
    words = word_sets.select("wording", explode("words").alias("word"))
    matches = lookup(words, model, "word", "inner")
    in_vocab_counts = (
        lookup(words, model.select("word").distinct(), "word", "left_semi")
        .groupBy("wording")
        .count()
    )
    candidates = matches.groupBy(
        "wording", "predicted_type", "log_prior", "unseen"
    ).agg(F.sum("gain").alias("gain"))
    score = F.round(
        col("log_prior") + (col("count") - 1) * col("unseen") + col("gain"), 9
    )
    scored = materialize(
        candidates.join(in_vocab_counts, "wording").select(
            "wording", "predicted_type", score.alias("score")
        )
    )
    best = scored.groupBy("wording").agg(
        F.max(struct("score", "predicted_type")).alias("best")
    )
    grouped = scored.join(best, "wording").groupBy(
        "wording", col("best.predicted_type").alias("predicted_type")
    )
    confidence = 1 / F.sum(exp(col("score") - col("best.score")))
    return lookup(hashed, grouped.agg(confidence.alias("confidence")), "wording").drop(
        "wording"
    )


def classify_event_descriptions(events: DataFrame, train_before: date) -> DataFrame:
    """Train on labelled events before ``train_before``, and classify all other events that have a description."""
    with_text = events.filter(col("description") != "")
    is_training = (col("event_occurred_at") < start_of_day(train_before)) & (
        col("event_type") != ""
    )
    training = with_text.filter(is_training)
    holdout = with_text.filter(~is_training.eqNullSafe(True))
    predictions = predict_types(holdout, train_type_model(training))
    return predictions.select(
        "event_id", "event_occurred_at", "event_type", "predicted_type", "confidence"
    )


def _distinct_words() -> Column:
    """Return the description's distinct words and the prior token. Deduplicating keeps repeated filler from dominating."""
    tokens = regexp_extract_all(lower("description"), lit(_WORD_PATTERN), 0)
    return sort_array(array_union(tokens, lit([_PRIOR_TOKEN])))
