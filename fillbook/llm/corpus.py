"""Spark helpers shared by the text operators for reading, measuring, sampling, materializing and joining."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
    xxhash64,
)

from fillbook.operators.joins import lookup
from fillbook.session import configured
from fillbook.sources.scratch import materialize_with_metrics

# Maximum number of fixed-width entries to broadcast; larger tables use a shuffle join.
BROADCAST_ENTRIES_SETTING = "spark.fillbook.broadcastEntries"
_DEFAULT_MAX_BROADCAST_ENTRIES = 400_000
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}


class CorpusSize(NamedTuple):
    rows: int
    text_bytes: int


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_doc_columns(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def row_key() -> Column:
    """Return a 16-byte key that identifies documents even with null or duplicate ids. Duplicate rows share a key."""
    prefix = coalesce(col("doc_id").cast("long").cast("string"), lit(""))
    return digest(concat_ws(":", prefix, col("text").cast("string")))


def digest(text: Column) -> Column:
    """Return a 128-bit hash of ``text``. The collision risk is negligible even across billions of texts."""
    return unhex(substring(sha2(text, 256), 1, 32))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def deterministic_uniform(*keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) derived only from ``keys``, so it is stable across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def compute_corpus_size(docs: DataFrame) -> CorpusSize:
    """Return the document count and total text size in bytes."""
    row_count, text_bytes = docs.agg(F.count("*"), F.sum(octet_length("text"))).first()
    return CorpusSize(row_count, text_bytes or 0)


def store(df: DataFrame, size_col: Column | None = None) -> tuple[DataFrame, int]:
    """Materialize ``df`` in the shared checkpoint folder and return it with the sum of ``size_col`` (or its row count).

    Upstream shuffles are not needed once a table is materialized, so Spark is told to clean up their files immediately.
    The Arrow batch size is capped because tasks process only a few megabytes of text at a time.
    """
    with configured(df.sparkSession, _MATERIALIZE_CONF):
        stored_df, metrics = materialize_with_metrics(
            df, total=F.count("*") if size_col is None else F.sum(size_col)
        )
    return stored_df, metrics["total"] or 0


def join_lookup(
    docs: DataFrame,
    table: DataFrame,
    n_entries: int,
    keys: str | Sequence[str],
    how: str,
) -> DataFrame:
    """Join ``docs`` to a lookup table. If ``n_entries`` is small enough, broadcast it to avoid shuffling the texts."""
    max_entries = int(
        docs.sparkSession.conf.get(
            BROADCAST_ENTRIES_SETTING, str(_DEFAULT_MAX_BROADCAST_ENTRIES)
        )
    )
    return lookup(
        docs, broadcast(table) if n_entries <= max_entries else table, keys, how
    )


def compute_partition_counts(
    df: DataFrame, group_col: str, weight: Column, target_weight: int
) -> DataFrame:
    """Return the partition count (``parts``) per group that keeps each partition near or below ``target_weight``."""
    return df.groupBy(group_col).agg(ceil(F.sum(weight) / target_weight).alias("parts"))


def exclude_rows(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_df`` on :func:`row_key`, preserving all document columns."""
    keys, count = store(excluded_df.select("row_key").distinct())
    keyed_df = docs.select(struct("*").alias("row"), row_key().alias("row_key"))
    return join_lookup(keyed_df, keys, count, "row_key", "left_anti").select("row.*")
