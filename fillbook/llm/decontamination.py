"""Detect documents that contain a benchmark item, verbatim or paraphrased.

Each document passage is embedded in a latent semantic space and compared with the benchmark passages by cosine
similarity. Candidates are verified by comparing the surrounding words with the item: longest common subsequence,
n-gram overlap, and presence of the item's answer. Surrounding text can dilute the similarity of a short leak, so an
exact inverted index adds every passage with enough of an item's words to satisfy one of these rules. The result is
equivalent to a brute-force comparison of every passage with every item. The benchmark is processed in blocks of
bounded size, and document texts are never shuffled.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from fillbook.llm.clue_index import NgramFilter, NgramFilterIndex
from fillbook.llm.corpus import (
    compute_corpus_size,
    select_doc_columns,
    row_key,
    store,
    exclude_rows,
)
from fillbook.llm.latent_space import STRIDE, LatentSpace, Passages, compute_idf
from fillbook.llm.words import Words, split_batches_by_bytes
from fillbook.operators.frames import create_empty_df, union_all
from fillbook.operators.joins import lookup

# Longer items are compared one excerpt at a time, so a partial copy counts as a leak.
_EXCERPT_WORDS = 64
# If an item has no answer, its last words are used instead, as in a completion task.
_CLOSING_WORDS = 3
# Search margin, in words, on each side of the excerpt position implied by a passage.
_SLACK_WORDS = 2 * STRIDE
# Assume an excerpt's most common words match, up to this fraction of a rule's threshold. Affects performance only.
_ASSUMED_MATCH_SHARE = 0.6
_COSINE_BATCH_SIZE = 1 << 20
# The cosine search and the n-gram filters often yield the same pair, so verification results are cached.
_MATCH_CACHE_SIZE = 1 << 16
_LEAK_SCHEMA = "row_key binary, item_id long, lcs_share double, answer_found boolean, cosine double"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for selecting candidate passages and classifying them as leaks.

    A candidate is a leak if it contains ``min_lcs_share`` of the item's words in order, or ``min_run_words``
    consecutive words, or both the answer and ``min_term_share`` of the item's TF-IDF weight in any order. At least
    ``min_words`` shared words are always required, so an item as short as "Yes." never matches. Any passage that could
    be a leak is a candidate, even below ``min_cosine``.
    """

    min_cosine: float = 0.5
    min_lcs_share: float = 0.7
    min_run_words: int = 13
    min_term_share: float = 0.55
    min_words: int = 6


@dataclass(frozen=True)
class IndexOptions:
    """Index settings. One latent space is fitted per ``block_bytes`` of benchmark, on that block and the full corpus."""

    rank: int = 128
    passes: int = 3
    block_bytes: int = 2 << 20
    seed: int = 0


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    options: IndexOptions = IndexOptions(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``contaminated`` flag, with the best-matching item and match metrics, if any.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Case and ASCII punctuation are ignored. Texts are
    never truncated; null or empty texts on either side match nothing. Ties are broken by the lowest item id.
    Duplicate rows and null ids are preserved, and other columns are ignored. An empty benchmark flags no documents,
    and an empty corpus gives an empty result.
    """
    evidence = struct("item_id", "lcs_share", "answer_found", "cosine")
    best_match = min_by(evidence, struct(-col("lcs_share"), evidence)).alias("leak")
    leaks = (
        _find_leaks(docs, benchmark, rules, options).groupBy("row_key").agg(best_match)
    )
    keyed_df = docs.select(col("doc_id").cast("long"), row_key().alias("row_key"))
    return lookup(keyed_df, leaks, "row_key").select(
        "doc_id", isnotnull("leak").alias("contaminated"), "leak.*"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    options: IndexOptions = IndexOptions(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_rows(docs, _find_leaks(docs, benchmark, rules, options))


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules, options: IndexOptions
) -> DataFrame:
    texts = select_doc_columns(docs).select(row_key().alias("row_key"), "text")
    corpus = texts.select("text")
    idf, _ = compute_idf(corpus)
    sizes = corpus.select(
        xxhash64("text"), octet_length("text").alias("bytes")
    ).distinct()
    corpus_bytes = sizes.agg(F.sum("bytes")).first()[0] or 1

    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    ).distinct()
    n_blocks = compute_corpus_size(items).text_bytes // options.block_bytes + 1
    leak_dfs = [create_empty_df(docs.sparkSession, _LEAK_SCHEMA)]
    for block_id in range(n_blocks):
        block_df = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        block = BenchmarkBlock(block_df.toArrow().sort_by("item_id"), idf)
        if len(block.passages.rows):
            # Cap the corpus weight at the benchmark's, or the most common words would dominate the latent space.
            weight = min(block.text_bytes / corpus_bytes, 1.0)
            weighted = [
                block_df.withColumn("weight", lit(1.0)),
                corpus.withColumn("weight", lit(weight)),
            ]
            space = LatentSpace(
                block.passages,
                idf,
                union_all(weighted),
                options.rank,
                options.passes,
                options.seed,
            )
            leak_dfs.append(
                store(
                    texts.mapInArrow(
                        _LeakSearcher(block, space, rules).run, _LEAK_SCHEMA
                    )
                )[0]
            )
    return union_all(leak_dfs)


class Excerpt(NamedTuple):
    """A window of an item's words around one of its passages. ``lead`` is the passage's offset in the window."""

    item: int
    lead: int
    words: list[int]
    weights: dict[int, float]
    answer: list[int]


class BenchmarkBlock:
    """A block of benchmark items, tokenized and split into passages."""

    def __init__(self, items: pa.Table, idf: np.ndarray):
        words = Words.plain(items["text"])
        answers = Words.plain(items["answer"])
        self.item_ids = items["item_id"].to_pylist()
        self.text_bytes = len(words.data)
        self._hashes = words.hashes()
        self._bounds = words.bounds
        self._answers = np.split(answers.hashes(), answers.bounds[1:-1])
        self.passages = Passages(words, self._hashes)
        weights = idf[self.passages.terms]
        self._weights = weights[weights > 0]

    def excerpt(self, passage_id: int) -> Excerpt:
        item = int(self.passages.texts[passage_id])
        item_start, item_end = self._bounds[item : item + 2]
        passage_start = item_start + self.passages.starts[passage_id]
        start = max(min(passage_start - STRIDE, item_end - _EXCERPT_WORDS), item_start)
        span = slice(start, min(start + _EXCERPT_WORDS, item_end))
        words = self._hashes[span].tolist()
        answer = self._answers[item].tolist() or words[-_CLOSING_WORDS:]
        return Excerpt(
            item,
            int(passage_start - start),
            words,
            dict(zip(words, self._weights[span].tolist())),
            answer,
        )


class _LeakSearcher:
    """Matches all document passages against one benchmark block on the executors."""

    def __init__(self, benchmark: BenchmarkBlock, space: LatentSpace, rules: LeakRules):
        self._benchmark = benchmark
        self._space = space
        self._rules = rules
        self._targets = space.embed(benchmark.passages).T
        filters_by_size = defaultdict(list)
        for target in range(len(benchmark.passages.rows)):
            excerpt = benchmark.excerpt(target)
            margins = (
                excerpt.lead + _SLACK_WORDS,
                len(excerpt.words) - excerpt.lead + _SLACK_WORDS,
            )
            for words, ngram_size, min_matches in _iter_ngram_requirements(
                excerpt, rules
            ):
                filters_by_size[ngram_size].append(
                    NgramFilter(target, words, min_matches, *margins)
                )
        self._indexes = [
            NgramFilterIndex(filters, ngram_size)
            for ngram_size, filters in filters_by_size.items()
        ]

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_excerpt = lru_cache(4096)(self._benchmark.excerpt)
        for batch in split_batches_by_bytes(batches):
            words = Words.plain(batch["text"])
            hashes = words.hashes()
            best_by_row = {}
            match_cache = {}
            for row, passage_start, target, cosine in self._candidates(words, hashes):
                excerpt = get_excerpt(target)
                cache_key = (row, passage_start, target)
                if cache_key not in match_cache:
                    if len(match_cache) == _MATCH_CACHE_SIZE:
                        match_cache.clear()
                    start = passage_start - excerpt.lead
                    text = hashes[words.bounds[row] : words.bounds[row + 1]]
                    window = text[
                        max(start - _SLACK_WORDS, 0) : start
                        + len(excerpt.words)
                        + _SLACK_WORDS
                    ].tolist()
                    match_cache[cache_key] = self._verify(excerpt, window)
                if evidence := match_cache[cache_key]:
                    leak = (evidence[0], -excerpt.item, evidence[1], cosine)
                    best_by_row[row] = max(best_by_row.get(row, leak), leak)
            if best_by_row:
                lcs_shares, negated_items, answer_flags, cosines = zip(
                    *best_by_row.values()
                )
                item_ids = pa.array(
                    [self._benchmark.item_ids[-item] for item in negated_items],
                    pa.int64(),
                )
                columns = [
                    batch["row_key"].take(list(best_by_row)),
                    item_ids,
                    lcs_shares,
                    answer_flags,
                    cosines,
                ]
                yield pa.record_batch(
                    columns,
                    names=[field.split()[0] for field in _LEAK_SCHEMA.split(", ")],
                )

    def _candidates(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield ``(text index, passage start, benchmark passage, cosine similarity)`` for each candidate pair."""
        passages = Passages(words, hashes)
        vectors = self._space.embed(passages)
        hits = (
            pairs
            for index in self._indexes
            for pairs in index.search(words, hashes, passages)
        )
        for passage_ids, targets, cosines in chain(
            self._close_pairs(vectors), self._with_cosines(hits, vectors)
        ):
            columns = (
                passages.texts[passage_ids],
                passages.starts[passage_ids],
                targets,
                cosines,
            )
            yield from zip(*(column.tolist() for column in columns))

    def _close_pairs(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        eligible_ids = np.flatnonzero(
            np.einsum("ij,ij->i", vectors, vectors)
            >= max(self._rules.min_cosine, 0) ** 2
        )
        for batch in np.array_split(
            eligible_ids,
            len(eligible_ids) * self._targets.shape[1] // _COSINE_BATCH_SIZE + 1,
        ):
            cosines = (vectors[batch] @ self._targets).ravel()
            matches = np.flatnonzero(cosines >= self._rules.min_cosine)
            rows, targets = np.divmod(matches, self._targets.shape[1])
            yield batch[rows], targets, cosines[matches]

    def _with_cosines(
        self, pairs: Iterable[tuple], vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in map(np.array, pairs):
            for rows, targets in np.array_split(
                batch, batch.size * vectors.shape[1] // _COSINE_BATCH_SIZE + 1, axis=1
            ):
                yield rows, targets, np.einsum(
                    "ij,ij->i", vectors[rows], self._targets.T[targets]
                )

    def _verify(self, excerpt: Excerpt, window: list[int]) -> tuple[float, bool] | None:
        """Return ``(lcs_share, answer_found)`` if ``window`` leaks the excerpt, otherwise ``None``."""
        rules = self._rules
        shared = excerpt.weights.keys() & window
        n_shared = sum(map(shared.__contains__, excerpt.words))
        if n_shared < rules.min_words:
            return None
        lcs_len = lcs_length(excerpt.words, window)
        has_terms = sum(map(excerpt.weights.get, shared)) >= rules.min_term_share * sum(
            excerpt.weights.values()
        )
        is_leak = (
            lcs_len >= max(rules.min_lcs_share * len(excerpt.words), rules.min_words)
            or (
                lcs_len >= rules.min_run_words
                and _has_common_ngram(excerpt.words, window, rules.min_run_words)
            )
            or (
                has_terms
                and _has_common_ngram(excerpt.answer, window, len(excerpt.answer))
            )
        )
        if not is_leak:
            return None
        return lcs_len / len(excerpt.words), _has_common_ngram(
            excerpt.answer, window, len(excerpt.answer)
        )


def _iter_ngram_requirements(
    excerpt: Excerpt, rules: LeakRules
) -> Iterator[tuple[list[int], int, int]]:
    """Yield a necessary condition for each leak rule as ``(words, n-gram size, minimum matches)``."""
    if len(excerpt.words) < rules.min_words:
        return
    words_by_idf = sorted(excerpt.weights, key=excerpt.weights.get)

    def require_rare_words(
        weights: Mapping[int, float], threshold: float
    ) -> tuple[list[int], int, int]:
        n_assumed = bisect_left(
            list(accumulate(map(weights.get, words_by_idf))),
            _ASSUMED_MATCH_SHARE * threshold,
        )
        rare_words = words_by_idf[n_assumed:]
        remaining = threshold - sum(map(weights.get, words_by_idf[:n_assumed]))
        upper_bounds = list(
            accumulate(sorted(map(weights.get, rare_words), reverse=True))
        )
        return rare_words, 1, bisect_left(upper_bounds, remaining - 1e-9) + 1

    yield require_rare_words(
        Counter(excerpt.words),
        max(rules.min_lcs_share * len(excerpt.words), rules.min_words),
    )
    yield excerpt.words, rules.min_run_words, 1
    # The last rule requires both the answer and the terms, so either is a valid filter. Short answers may be too common.
    if len(excerpt.answer) >= _CLOSING_WORDS:
        yield excerpt.answer[-_CLOSING_WORDS:], _CLOSING_WORDS, 1
    else:
        yield require_rare_words(
            excerpt.weights, rules.min_term_share * sum(excerpt.weights.values())
        )


def lcs_length(first: Sequence, second: Sequence) -> int:
    """Return the longest common subsequence length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    position_masks: dict = {}
    for position, value in enumerate(first):
        position_masks[value] = position_masks.get(value, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for matches in filter(None, map(position_masks.get, second)):
        row = ((row + (row & matches)) | (row & ~matches)) & full_mask
    return len(first) - row.bit_count()


def _has_common_ngram(first: list, second: list, n: int) -> bool:
    first_ngrams, second_ngrams = (
        zip(*(words[shift:] for shift in range(n))) for words in (first, second)
    )
    return not set(first_ngrams).isdisjoint(second_ngrams)
