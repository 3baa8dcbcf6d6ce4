"""Helpers for shuffling numpy arrays as packed binary rows.

One row per word or shingle would be several times larger than the text itself. Instead, each task partitions its
entries into buckets and emits one row per bucket, with the entries stored contiguously in binary columns.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from fillbook.llm.words import get_buffer_and_offsets

# Target number of entries per bucket. The bucket count scales with the data, which keeps per-task memory bounded.
BUCKET_ENTRIES = 1 << 20
COUNT_REQUEST_SCHEMA = "bucket long, keys binary, counts binary, block long"
SLICE_SCHEMA = "first long, values binary"
_SLICE_SIZE = 1 << 15


def bucket_count(n_entries: float) -> int:
    """Return the number of buckets needed for ``n_entries`` entries."""
    return int(n_entries // BUCKET_ENTRIES) + 1


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each hash to a bucket by its upper 32 bits. Sorted hashes give sorted bucket ids."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.min_scalar_type(buckets)
    )


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive ``bounds`` into one binary value."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(column: pa.Array | pa.ChunkedArray, dtype: type | np.dtype) -> np.ndarray:
    """Unpack a binary column into a single flat array of ``dtype``."""
    return np.frombuffer(get_buffer_and_offsets(column)[0], dtype)


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per ``bucket``, packing that bucket's entries of each column into a binary value."""
    order = np.argsort(buckets, kind="stable")
    sorted_buckets = buckets[order].astype(np.int64)
    bounds = np.flatnonzero(np.diff(sorted_buckets, prepend=-1, append=-2))
    packed = {name: pack(values[order], bounds) for name, values in columns.items()}
    return pa.record_batch({"bucket": sorted_buckets[bounds[:-1]], **packed})


def align_schemas(*batches: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Unify the schemas of ``batches`` so they can share a shuffle. Columns are ordered by first appearance."""
    return pa.concat_tables(
        map(pa.table, batches), promote_options="default"
    ).to_batches()


def build_count_requests(
    block: int, keys: np.ndarray, counts: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack a block's local counts of its sorted, distinct ``keys`` into rows for :func:`aggregate_count_requests`."""
    requests = pack_by_bucket(
        assign_buckets(keys, buckets), keys=keys, counts=counts.astype(np.int32)
    )
    return requests.append_column(
        "block", pa.array(np.full(len(requests), block, np.int64))
    )


def aggregate_count_requests(requests_df: DataFrame) -> DataFrame:
    """Sum each key's counts across all blocks and return the totals for each requesting block.

    A block sends each key once, regardless of its frequency, so hot keys do not skew their buckets.
    ``counted_keys`` sums to the number of keys with a positive total.
    """

    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        key_buffer, offsets = get_buffer_and_offsets(requests["keys"])
        codes, _ = pd.factorize(np.frombuffer(key_buffer, np.uint64))
        totals = np.bincount(codes, unpack(requests["counts"], np.int32)).astype(
            np.int64
        )
        return pa.table(
            {
                "block": requests["block"],
                "bucket": requests["bucket"],
                "totals": pack(totals[codes], offsets // 8),
                "elsewhere": pack((np.bincount(codes) > 1)[codes], offsets // 8),
                "counted_keys": np.where(
                    np.arange(len(requests)) == 0, np.count_nonzero(totals), 0
                ),
            }
        )

    schema = (
        "block long, bucket long, totals binary, elsewhere binary, counted_keys long"
    )
    return requests_df.groupBy("bucket").applyInArrow(aggregate_bucket, schema)


def unpack_count_responses(responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the global count of each key a block requested, and whether another block also requested it."""
    responses = responses.sort_by("bucket")
    return unpack(responses["totals"], np.int64), unpack(responses["elsewhere"], bool)


def pack_slices(partial: np.ndarray) -> pa.RecordBatch:
    """Pack a task's fixed-size array of partial sums into rows for :func:`sum_slices`."""
    starts = np.arange(0, partial.size, _SLICE_SIZE)
    values = pack(partial.astype(np.float64).ravel(), np.append(starts, partial.size))
    return pa.record_batch({"first": starts, "values": values})


def sum_slices(partials_df: DataFrame, shape: int | tuple[int, ...]) -> np.ndarray:
    """Sum the partial arrays of all tasks. Slices are reduced on the executors, and only the result is collected."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch["first"].to_pylist(), batch["values"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    values.as_buffer(), np.float64
                )
        for start, values in sums.items():
            yield pa.record_batch({"first": [start], "values": [values.tobytes()]})

    total = np.zeros(shape).ravel()
    for start, values in (
        partials_df.repartition("first")
        .mapInArrow(sum_partition, SLICE_SCHEMA)
        .collect()
    ):
        total[start : start + _SLICE_SIZE] = np.frombuffer(values, np.float64)
    return total.reshape(shape)
