"""Persisted table of staged trades, with upserts for fills, cancellations, corrections and late-arriving trades."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    width_bucket,
)

from fillbook.functions.calendar import seconds_since_epoch, week_start
from fillbook.models.staging import clean_trades
from fillbook.operators.joins import lookup
from fillbook.sources.scratch import materialize, materialize_with_count
from fillbook.sources.tables import KeyedTable

# Reads the merged trades, pruning partitions by a DataFrame of ``trade_week`` or ``user_id`` values.
PartitionReader = Callable[[DataFrame], DataFrame]

# Refreshes a derived table, given a PartitionReader and the old and new rows of the trades changed by a merge.
RefreshCallback = Callable[[PartitionReader, DataFrame], None]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest cleaned update per trade by ``received_at``, breaking ties by highest ``update_id``."""
    cleaned = clean_trades(updates, "update_id", "received_at")
    value_cols = [
        name
        for name in cleaned.columns
        if name not in ("trade_id", "update_id", "received_at")
    ]
    latest = cleaned.groupBy("trade_id").agg(
        F.max(struct("received_at", "update_id", *value_cols)).alias("last")
    )
    return latest.select("trade_id", "last.*").select(cleaned.columns)


def split_into_batches(updates: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split updates into ``num_batches`` equal-width intervals of arrival time, oldest first."""
    seconds = seconds_since_epoch(col("received_at"))
    start, end = updates.agg(
        coalesce(F.min(seconds), lit(0)), coalesce(F.max(seconds), lit(0))
    ).first()
    bucket = width_bucket(seconds, lit(start), lit(end + 1), num_batches)
    return (
        updates.filter(bucket == batch_id) for batch_id in range(1, num_batches + 1)
    )


class TradeStore:
    """Cleaned trades, partitioned by week and bucketed by user.

    Each row records the last update applied to it, and only a newer update can replace it.
    Merges are therefore idempotent, and batches may arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        layout = {
            "partition_by": "trade_week",
            "bucket_by": "user_id",
            "rebalance": False,
        }
        self.table = KeyedTable(spark, path, key=["trade_id"], **layout)

    def load(self, trades: DataFrame) -> None:
        """Overwrite the table with a full load of cleaned trades."""
        null_metadata = {
            "update_id": lit(None).cast("bigint"),
            "received_at": lit(None).cast("timestamp_ntz"),
        }
        self.table.replace(_with_trade_week(trades.withColumns(null_metadata)))

    def read(self) -> DataFrame:
        """Return the cleaned trades with their ``update_id``, which is null if the trade was never updated."""
        return self.table.read().drop("received_at", "trade_week")

    def merge(
        self, updates: DataFrame, dependents: Sequence[RefreshCallback] = ()
    ) -> int:
        """Upsert a batch of raw updates, and return the number of trades changed.

        A newer update replaces all rows with its ``trade_id``. The ``dependents`` are refreshed before
        the trades are committed, so a crash in between leaves the batch unapplied and a retry
        refreshes them again.

        Updates do not identify the partition of the stored trade, so the ``trade_id`` column is scanned
        to find the matching weeks. Full rows are read only from those partitions.
        """
        candidates = materialize(_with_trade_week(get_latest_updates(updates)))
        trade_ids = candidates.select("trade_id")
        weeks = lookup(
            self.table.read().select("trade_id", "trade_week"),
            trade_ids,
            "trade_id",
            "left_semi",
        )
        existing = materialize(
            lookup(self.table.read(near=weeks), trade_ids, "trade_id", "left_semi")
        )
        version = struct("received_at", "update_id")
        applied_versions = existing.filter(isnotnull("update_id")).select(
            "trade_id", version.alias("applied")
        )
        is_newer = isnull("applied") | (version > col("applied"))
        newer_updates = (
            candidates.join(applied_versions, "trade_id", "left")
            .filter(is_newer)
            .drop("applied")
        )
        changes, num_changed = materialize_with_count(newer_updates)
        if num_changed == 0:
            return 0

        def read_merged_partitions(keys: DataFrame) -> DataFrame:
            return (
                self.table.read(near=keys)
                .join(changes, "trade_id", "left_anti")
                .unionByName(changes)
            )

        for refresh in dependents:
            refresh(
                read_merged_partitions,
                existing.join(changes, "trade_id", "left_semi").unionByName(changes),
            )
        self.table.upsert(changes)
        return num_changed


def _with_trade_week(trades: DataFrame) -> DataFrame:
    return trades.withColumn("trade_week", week_start("traded_at"))
