"""Latent semantic analysis (LSA) for benchmark passages, using a distributed randomized SVD of a TF-IDF matrix.

A passage is a sliding window of 32 words with a stride of 16. Only benchmark terms get a column, since no other term
can increase similarity to the benchmark; out-of-vocabulary terms still contribute to a passage's norm. The SVD uses
randomized subspace iteration (Halko, Martinsson and Tropp, 2011) over all passages, which are materialized once as one
column index per word. Each task multiplies its passages by a tall-skinny matrix, and only the sum of these products
(one row per term) is collected to the driver.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from fillbook.llm.corpus import store
from fillbook.llm.exchange import SLICE_SCHEMA, pack, pack_slices, sum_slices, unpack
from fillbook.llm.words import (
    Words,
    counts_to_offsets,
    distinct,
    counts_to_group_ids,
    concat_ranges,
    split_batches_by_bytes,
)

STRIDE = 16
_TERM_BITS = 20
_NUM_TERMS = 1 << _TERM_BITS
# Cap the IDF so that a passage leaked into many documents is not outweighed by the rarer words around it.
_MAX_IDF = 5.0
_OVERSAMPLING = 10
_STRIDE_BATCH_SIZE = 64
_STRIDES_PER_PRODUCT = 1 << 12
_MATRIX_SCHEMA = "row_hash long, columns binary, scales binary"


class Passages:
    """Sliding windows over a batch of texts. Passage ``i`` spans rows ``rows[i]`` and ``rows[i] + 1`` of ``terms``."""

    def __init__(self, words: Words, hashes: np.ndarray):
        counts = np.where(
            words.counts > 0, np.maximum(-(-words.counts // STRIDE) - 1, 1), 0
        )
        self.first_rows = row_offsets = counts_to_offsets(counts + (counts > 0))
        self.terms = np.full((row_offsets[-1], STRIDE), _NUM_TERMS)
        self.terms.ravel()[concat_ranges(STRIDE * row_offsets[:-1], words.counts)] = (
            _to_term_ids(hashes)
        )
        self.rows = concat_ranges(row_offsets[:-1], counts)
        self.texts = counts_to_group_ids(counts)
        self.starts = STRIDE * concat_ranges(0, counts)


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the IDF of each hashed term over ``texts``, with a trailing 0 for padding, and the total word count."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_TERMS + 2)
        for batch in split_batches_by_bytes(batches):
            words = Words.plain(batch["text"])
            np.add.at(
                counts,
                distinct(words.owners() << _TERM_BITS | _to_term_ids(words.hashes()))
                % _NUM_TERMS,
                1.0,
            )
            counts[_NUM_TERMS:] += len(batch), len(words)
        yield pack_slices(counts)

    counts, (n_texts, n_words) = np.split(
        sum_slices(
            texts.mapInArrow(count_doc_frequencies, SLICE_SCHEMA), _NUM_TERMS + 2
        ),
        [_NUM_TERMS],
    )
    idf = np.minimum(1 + np.log((n_texts + 1) / (counts + 1)), _MAX_IDF)
    return np.append(idf, 0).astype(np.float32), int(n_words)


class LatentSpace:
    """The span of the leading singular vectors of all passages in ``texts``, over the ``benchmark`` vocabulary.

    ``texts`` must have a ``text`` column and a ``weight`` column, which applies to every passage in the row. Rows are
    deduplicated on all columns.
    """

    def __init__(
        self,
        benchmark: Passages,
        idf: np.ndarray,
        texts: DataFrame,
        rank: int,
        passes: int,
        seed: int,
    ):
        vocab = np.setdiff1d(benchmark.terms, [_NUM_TERMS])
        self._idf, self._unknown = idf, len(vocab)
        self._columns = np.full(
            _NUM_TERMS + 1, self._unknown, np.min_scalar_type(self._unknown)
        )
        self._columns[vocab] = np.arange(len(vocab))

        hashed_df = texts.select(
            xxhash64(*texts.columns).alias("row_hash"), "text", "weight"
        )
        matrix_df, _ = store(
            hashed_df.mapInArrow(self._matrix_rows, _MATRIX_SCHEMA).distinct()
        )
        product = np.random.default_rng(seed).standard_normal(
            (len(vocab), rank + _OVERSAMPLING)
        )
        for _ in range(passes):
            basis = np.linalg.qr(product)[0] * idf[vocab, None]
            products_df = matrix_df.mapInArrow(
                partial(self._gram_product, basis=_with_zero_row(basis)), SLICE_SCHEMA
            )
            product = sum_slices(products_df, basis.shape) * idf[vocab, None]
        left_vectors, singular_values, _ = np.linalg.svd(product, full_matrices=False)
        vectors = left_vectors[
            :,
            : min(rank, np.count_nonzero(singular_values > 1e-6 * singular_values[0])),
        ]
        # Renormalize to unit length: truncation shrinks rare terms the most, although they are the most informative.
        self._vectors = _with_zero_row(
            vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        )

    def embed(self, passages: Passages) -> np.ndarray:
        """Return a normalized embedding for each passage. Out-of-vocabulary terms reduce its norm below 1."""
        columns = self._columns[passages.terms]
        weights = self._idf[passages.terms]
        vectors = _sum_per_passage(
            passages, _weighted_sums(self._vectors, columns, weights)
        )
        oov_squared_norms = _sum_per_passage(
            passages, (weights**2 * (columns == self._unknown)).sum(axis=1)
        )
        return (
            vectors
            / np.sqrt(
                np.einsum("ij,ij->i", vectors, vectors) + oov_squared_norms + 1e-12
            )[:, None]
        )

    def _matrix_rows(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode each text as column indices and per-stride scales (row weight / squared norm of the passage)."""
        for batch in split_batches_by_bytes(batches):
            words = Words.plain(batch["text"])
            passages = Passages(words, words.hashes())
            weights = self._idf.take(passages.terms)
            scales = np.zeros(len(passages.terms), np.float32)
            squared_norms = _sum_per_passage(
                passages, np.einsum("ij,ij->i", weights, weights)
            )
            scales[passages.rows] = (
                batch["weight"].to_numpy()[passages.texts] / squared_norms
            )
            columns = pack(
                self._columns.take(passages.terms).ravel(), STRIDE * passages.first_rows
            )
            yield pa.record_batch(
                {
                    "row_hash": batch["row_hash"],
                    "columns": columns,
                    "scales": pack(scales, passages.first_rows),
                }
            )

    def _gram_product(
        self, batches: Iterable[pa.RecordBatch], basis: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Compute ``A.T @ diag(scales) @ A @ basis``, where ``A`` is the partition's passage-term count matrix."""
        product = np.zeros(basis.shape)
        for batch in batches:
            all_columns = unpack(batch["columns"], self._columns.dtype).reshape(
                -1, STRIDE
            )
            scales = unpack(batch["scales"], np.float32)[:-1]
            for start in range(0, len(scales), _STRIDES_PER_PRODUCT):
                columns = all_columns[start : start + _STRIDES_PER_PRODUCT + 1]
                sums = _weighted_sums(
                    basis, columns, np.ones(columns.shape, np.float32)
                )
                # No passage starts at a text's last stride. Its scale is 0, which masks windows that span two texts.
                projected = np.zeros((len(sums) + 2, sums.shape[1]), np.float32)
                np.add(sums[:-1], sums[1:], out=projected[1:-2])
                projected[1:-2] *= scales[start : start + _STRIDES_PER_PRODUCT, None]
                _accumulate_term_vectors(
                    product, columns, projected[:-1] + projected[1:]
                )
        yield pack_slices(product[:-1])


def _accumulate_term_vectors(
    product: np.ndarray, columns: np.ndarray, stride_vectors: np.ndarray
) -> None:
    """Scatter-add each stride's vector to the ``product`` rows of its in-vocabulary words.

    The last row of ``stride_vectors`` must be zero, as it is used for padding.
    """
    positions = np.flatnonzero(columns != len(product) - 1)
    terms = columns.take(positions)
    counts = np.bincount(terms, minlength=len(product))
    # Pack each term's strides into fixed-width rows, which are much faster to sum than individual entries.
    row_counts = -(-counts // STRIDE)
    offsets = counts_to_offsets(row_counts)
    strides = np.full((offsets[-1], STRIDE), len(stride_vectors) - 1)
    strides.ravel()[concat_ranges(STRIDE * offsets[:-1], counts)] = (
        positions[np.argsort(terms, kind="stable")] // STRIDE
    )
    sums = _weighted_sums(stride_vectors, strides, np.ones(strides.shape, np.float32))
    for n_rows in distinct(row_counts[row_counts > 0]):
        term_indices = np.flatnonzero(row_counts == n_rows)
        product[term_indices] += sums.take(
            offsets[term_indices, None] + np.arange(n_rows), axis=0
        ).sum(axis=1)


def _to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _TERM_BITS)).view(np.int64)


def _with_zero_row(matrix: np.ndarray) -> np.ndarray:
    return np.pad(matrix, ((0, 1), (0, 0))).astype(np.float32, order="C")


def _sum_per_passage(passages: Passages, stride_values: np.ndarray) -> np.ndarray:
    return stride_values[passages.rows] + stride_values[passages.rows + 1]


def _weighted_sums(
    vectors: np.ndarray, indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    sums = np.empty((len(indices), 1, vectors.shape[1]), np.float32)
    for start in range(0, len(indices), _STRIDE_BATCH_SIZE):
        chunk = slice(start, start + _STRIDE_BATCH_SIZE)
        np.matmul(
            weights[chunk, None], vectors.take(indices[chunk], axis=0), out=sums[chunk]
        )
    return sums[:, 0]
