"""Vectorized tokenization of text batches into numpy arrays, avoiding Python loops in tasks."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
# Per-row overhead added to the text size, so the byte limit also bounds the number of rows in a batch.
_ROW_BYTES = 128
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of texts tokenized on separator bytes. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans the word indices ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
    ):
        empty, space = pa.array([b"", b" "], pa.large_binary())
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        content, offsets = get_buffer_and_offsets(padded)
        self.data = b"".join([b" ", content, b" " * 8])
        is_word_byte = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self._edges, offsets + 1) // 2
        self.counts = np.diff(self.bounds)

    @classmethod
    def plain(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Lowercase and split on whitespace and ASCII punctuation, for matching that ignores case and punctuation."""
        return cls(pc.utf8_lower(texts), WHITESPACE + string.punctuation.encode())

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return counts_to_group_ids(self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(self._edges, len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix`` bytes."""
        lengths = (
            self.ends - self.starts
            if prefix is None
            else np.minimum(self.ends - self.starts, prefix)
        )
        hashes = mix64(self._eight_bytes(self.starts, lengths)) + lengths.view(
            np.uint64
        )
        long_word_ids = np.flatnonzero(lengths > 8)
        if len(long_word_ids):
            n_extra_blocks = (lengths[long_word_ids] - 1) // 8
            word_ids = np.repeat(long_word_ids, n_extra_blocks)
            block_offsets = 8 * concat_ranges(1, n_extra_blocks)
            blocks = self._eight_bytes(
                self.starts[word_ids] + block_offsets, lengths[word_ids] - block_offsets
            )
            block_hashes = mix64(
                blocks + block_offsets.view(np.uint64) * np.uint64(_ODD_MULTIPLIER)
            )
            hashes[long_word_ids] += np.add.reduceat(
                block_hashes, counts_to_offsets(n_extra_blocks)[:-1]
            )
        return mix64(hashes)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers that diffuses every input bit."""
    mixed = values.view(np.uint64) + np.uint64(_ODD_MULTIPLIER)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return an order-sensitive rolling hash of each ``hashes[start:start + length]``, in constant time per slice."""
    base = _ODD_MULTIPLIER
    inverse = pow(_ODD_MULTIPLIER, -1, 1 << 64)
    powers, inverse_powers = (
        np.full(len(hashes), factor, np.uint64).cumprod() for factor in (base, inverse)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to a group id per element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than ``np.unique``."""
    ordered = np.sort(values)
    return (
        ordered[np.append(True, ordered[1:] != ordered[:-1])]
        if len(ordered)
        else ordered
    )


def dense_rank_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the zero-based dense rank of each input hash."""
    codes, uniques = pd.factorize(hashes)
    order = np.argsort(uniques)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return uniques[order], ranks[codes]


def get_buffer_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Buffer, np.ndarray]:
    """Return the values as one contiguous byte buffer, along with their offsets into it."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return pa.py_buffer(b""), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``max_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        slice_ids = counts_to_offsets(sizes)[:-1] // max_bytes
        boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)
