"""Document scoring with a self-attention language model trained on the corpus, and with a unigram baseline.

The corpus is read once and materialized as dictionary-encoded blocks. Each block holds its distinct words with their
subword ids, and its texts as indices into that dictionary. The blocks are reused for corpus-wide word counts, one epoch
over all training documents, and scoring. Tasks train on their own blocks, and weights are averaged after each pass.
"""

import base64
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from fillbook.llm.attention import AttentionModel, ModelConfig, Trainer
from fillbook.llm.corpus import select_doc_columns, store
from fillbook.llm.exchange import (
    COUNT_REQUEST_SCHEMA,
    SLICE_SCHEMA,
    aggregate_count_requests,
    build_count_requests,
    bucket_count,
    unpack_count_responses,
    pack_slices,
    sum_slices,
)
from fillbook.llm.words import (
    Words,
    counts_to_offsets,
    get_buffer_and_offsets,
    concat_ranges,
    dense_rank_hashes,
    split_batches_by_bytes,
)

_BLOCK_BYTES = 6 << 20
_LEARNING_RATE = 0.01
_END_KEY = np.uint64(0)
# A block's arrays have one entry per text, per token, or per distinct word. Word 0 is the end-of-text token.
_ARRAY_DTYPES = {
    "held_out": bool,
    "lengths": np.int32,
    "codes": np.int32,
    "keys": np.uint64,
    "train_counts": np.int32,
    "subword_counts": np.int32,
    "subwords": np.int32,
}
_TEXT_ARRAYS = ["held_out", "lengths", "codes", "subword_counts", "subwords"]
_BLOCK_SCHEMA = "doc_ids array<long>, n_keys long, train_tokens long, " + ", ".join(
    f"{n} binary" for n in _ARRAY_DTYPES
)
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
    "n_subwords long"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    ranks_file: str,
    config: ModelConfig = ModelConfig(),
    passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row.

    Tokens are ASCII-lowercased words plus an end-of-text token. ``n_known`` of a text's ``n_tokens`` occur among the
    ``train_tokens``. ``base_score`` is the text's log10 probability under a unigram model with add-0.5 smoothing.
    ``score`` is the log10 probability of its ``n_subwords`` under the attention model. ``ranks_file`` is a tiktoken
    vocabulary. The attention model depends slightly on the input partitioning; the other columns do not.

    A null or empty text has only the end-of-text token. Long texts are not truncated, and identical texts get the same
    score. Duplicate rows are counted and returned each time, null ids are preserved, and a null ``held_out`` is treated
    as false. Without training rows, the subword distribution is uniform. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    subword_vocab = read_subwords(ranks_file)
    texts_df = select_doc_columns(
        docs, coalesce(held_out, lit(False)).alias("held_out")
    )
    encoded_df = texts_df.mapInArrow(
        lambda batches: _encode_blocks(batches, subword_vocab), _BLOCK_SCHEMA
    )
    blocks_df, n_keys = store(
        encoded_df.withColumn("block", monotonically_increasing_id()), col("n_keys")
    )
    word_counts_df, vocab_size = _count_words(blocks_df, bucket_count(n_keys))
    train_tokens = blocks_df.agg(F.sum("train_tokens")).first()[0] or 0
    model = _train(blocks_df, [*subword_vocab, b""], config, passes, seed)

    def score_block(rows: pa.Table, count_responses: pa.Table) -> pa.Table:
        (block,) = _iter_blocks(rows.to_batches())
        counts, _ = unpack_count_responses(count_responses)
        word_scores = np.log10((counts + 0.5) / (train_tokens + 0.5 * (vocab_size + 1)))
        starts = counts_to_offsets(block["lengths"])[:-1]
        subwords, lengths = _gather_subwords(block, np.arange(len(starts)))
        return pa.table(
            {
                "doc_id": pc.list_flatten(rows["doc_ids"]),
                "held_out": block["held_out"],
                "n_tokens": block["lengths"].astype(np.int64),
                "n_known": np.add.reduceat(
                    (counts > 0)[block["codes"]], starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(starts), train_tokens),
                "base_score": np.add.reduceat(word_scores[block["codes"]], starts),
                "score": model.log_probabilities(subwords, lengths) / np.log(10),
                "n_subwords": lengths,
            }
        )

    scoring_df = blocks_df.select("block", "doc_ids", *_TEXT_ARRAYS)
    return (
        scoring_df.groupBy("block")
        .cogroup(word_counts_df.groupBy("block"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )


def read_subwords(ranks_file: str) -> list[bytes]:
    """Read the subwords of a tiktoken vocabulary, ordered by id."""
    entries = sorted(
        map(bytes.split, Path(ranks_file).read_bytes().splitlines()),
        key=lambda entry: int(entry[1]),
    )
    return [base64.b64decode(encoded_subword) for encoded_subword, _ in entries]


def _count_words(blocks_df: DataFrame, n_buckets: int) -> tuple[DataFrame, int]:
    """Return the corpus-wide training counts of each block's words, and the training vocabulary size."""

    def request_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            yield build_count_requests(
                block["block"], block["keys"], block["train_counts"], n_buckets
            )

    requests_df = blocks_df.select("block", "keys", "train_counts").mapInArrow(
        request_counts, COUNT_REQUEST_SCHEMA
    )
    return store(aggregate_count_requests(requests_df), col("counted_keys"))


def _train(
    blocks_df: DataFrame,
    subword_vocab: list[bytes],
    config: ModelConfig,
    passes: int,
    seed: int,
) -> AttentionModel:
    """Train for one epoch, with each pass covering an equal share of every block's training texts."""
    vocab_size = len(subword_vocab)

    def count_subwords(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size)
        for block in _iter_blocks(batches):
            counts += np.bincount(
                block["subwords"],
                np.repeat(block["train_counts"], block["subword_counts"]),
                vocab_size,
            )
        yield pack_slices(counts)

    def train_partition(
        batches: Iterable[pa.RecordBatch], pass_index: int
    ) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(model, _LEARNING_RATE * (1 - pass_index / passes))
        for block in _iter_blocks(batches):
            text_indices = np.flatnonzero(~block["held_out"])[pass_index::passes]
            trainer.learn(
                *_gather_subwords(block, text_indices),
                np.random.default_rng([seed, pass_index, block["block"]]),
            )
        if trainer.tokens:
            yield pack_slices(
                trainer.tokens * np.append(trainer.weights - model.weights, 1.0)
            )

    counts_df = blocks_df.select(
        "block", "train_counts", "subword_counts", "subwords"
    ).mapInArrow(count_subwords, SLICE_SCHEMA)
    model = AttentionModel(
        sum_slices(counts_df, vocab_size).astype(np.int64), subword_vocab, config, seed
    )
    for pass_index in range(passes):
        deltas_df = blocks_df.select("block", *_TEXT_ARRAYS).mapInArrow(
            partial(train_partition, pass_index=pass_index), SLICE_SCHEMA
        )
        deltas = sum_slices(deltas_df, model.weights.size + 1)
        model.weights += deltas[:-1] / max(deltas[-1], 1)
    return model


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], subword_vocab: list[bytes]
) -> Iterator[pa.RecordBatch]:
    """Encode every few megabytes of text as one block, tokenizing each distinct word once per block."""
    ranks = {subword: rank for rank, subword in enumerate(subword_vocab)}
    # BPE merging takes quadratic time, so very long words are tokenized in chunks.
    encoding = tiktoken.Encoding(
        "words", pat_str=" ?[^ ]{1,64}", mergeable_ranks=ranks, special_tokens={}
    )
    subword_sizes = np.array(list(map(len, subword_vocab)))
    eot_id = len(subword_vocab)
    for batch in split_batches_by_bytes(batches, _BLOCK_BYTES):
        words = Words(pc.ascii_lower(batch["text"]))
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        keys, codes = dense_rank_hashes(np.append(words.hashes(), _END_KEY))
        positions = np.empty(len(keys), np.int64)
        positions[codes] = np.arange(len(codes))
        buffer, offsets = get_buffer_and_offsets(
            pc.binary_replace_slice(words.strings().take(positions[1:]), 0, 0, b" ")
        )
        subwords = encoding.encode_to_numpy(
            buffer.to_pybytes().decode(), disallowed_special=()
        )
        codes = np.insert(codes[:-1], words.bounds[1:], 0)
        arrays = {
            "held_out": held_out,
            "lengths": words.counts + 1,
            "codes": codes,
            "keys": keys,
            "train_counts": np.bincount(
                codes[~np.repeat(held_out, words.counts + 1)], minlength=len(keys)
            ),
            "subword_counts": np.diff(
                np.searchsorted(counts_to_offsets(subword_sizes[subwords]), offsets),
                prepend=-1,
            ),
            "subwords": np.append(eot_id, subwords),
        }
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "n_keys": [len(keys)],
                "train_tokens": [arrays["train_counts"].sum()],
                **{
                    name: [zstandard.compress(arrays[name].astype(dtype), 1)]
                    for name, dtype in _ARRAY_DTYPES.items()
                },
            }
        )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each block's id and the decompressed arrays for the selected columns."""
    for batch in batches:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            buffers = {
                name: batch[name][row].as_buffer()
                for name in _ARRAY_DTYPES
                if name in batch.column_names
            }
            arrays = {
                name: np.frombuffer(zstandard.decompress(data), _ARRAY_DTYPES[name])
                for name, data in buffers.items()
            }
            yield {"block": block_id, **arrays}


def _gather_subwords(
    block: dict, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated subword ids of the selected texts in a block, and the subword count of each text."""
    lengths = block["lengths"][text_indices]
    codes = block["codes"][
        concat_ranges(counts_to_offsets(block["lengths"])[text_indices], lengths)
    ]
    offsets = counts_to_offsets(block["subword_counts"]).astype(np.int32)
    subwords = pa.ListArray.from_arrays(offsets, block["subwords"]).take(codes)
    return subwords.values.to_numpy(), np.diff(
        subwords.offsets.to_numpy()[counts_to_offsets(lengths)]
    ).astype(np.int64)
