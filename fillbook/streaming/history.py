"""Streaming jobs that compare incoming rows with individual historical rows of any age.

Without a watermark, Spark's built-in deduplication, joins and session windows would keep every row in
the state store indefinitely. These jobs have no streaming state. They keep their history in tables
partitioned by day and key bucket, and each micro-batch reads only the partitions it affects.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_date,
    when,
    xxhash64,
)

from fillbook.functions.calendar import time_bucket
from fillbook.functions.money import sum_or_zero
from fillbook.models.staging import (
    clean_trades,
    clean_transactions,
    filter_filled_trades,
    settlements,
)
from fillbook.operators.frames import union_all
from fillbook.operators.joins import lookup
from fillbook.sources.scratch import materialize, materialize_with_count, scratch_scope
from fillbook.sources.tables import KeyedTable, Table
from fillbook.streaming.job import StreamingJob

# Approximate number of fills per salted join block, for one trade ID and time slot.
_BLOCK_FILLS = 64


class DistinctTradeStream(StreamingJob):
    """Cleans and deduplicates raw trades from an at-least-once feed, storing each distinct row once."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.trades = Table(
            spark, f"{folder}/trades", partition_by="day", bucket_by="trade_id"
        )

    def transform(self, trades: DataFrame) -> DataFrame:
        return clean_trades(trades).withColumn("day", to_date("traded_at"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.trades.append(
            _deduplicate_against_history(batch_df, self.trades), batch_id
        )

    def result(self) -> DataFrame:
        return self.trades.read().drop("day")


class OrderStateStream(StreamingJob):
    """Maintains the latest state of each amended order from out-of-order and possibly duplicated updates.

    Each update ID is stored once, partitioned by the day it was first received; redelivered updates are identical.
    """

    _SEQUENCE = ["received_at", "update_id"]
    _STATE = ["user_id", "quantity", "price", "status"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = Table(
            spark, f"{folder}/seen", partition_by="day", bucket_by="update_id"
        )
        self.orders = KeyedTable(
            spark, f"{folder}/orders", key=["trade_id"], bucket_by="trade_id"
        )

    def transform(self, updates: DataFrame) -> DataFrame:
        day = to_date("received_at").alias("day")
        return clean_trades(updates, *self._SEQUENCE).select(
            "trade_id", *self._SEQUENCE, *self._STATE, day
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_ids = _deduplicate_against_history(
            batch_df.select("update_id", "trade_id", "day"), self.seen
        )
        first_update = struct(*self._SEQUENCE, "status")
        last_update = struct(*self._SEQUENCE, *self._STATE)
        dfs = [
            batch_df.select(
                "trade_id", first_update.alias("first"), last_update.alias("last")
            ),
            new_ids.select("trade_id", lit(1).alias("update_count")),
        ]
        if self.orders.exists:
            dfs.append(_read_rows_with_matching_ids(batch_df, self.orders))
        agg_funcs = {"first": F.min, "last": F.max, "update_count": F.sum}
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        # Commit the IDs last: after a crash between the writes, a replay still treats them as new and skips the upsert.
        self.orders.upsert(
            union_all(dfs).groupBy("trade_id").agg(*agg_exprs), batch=batch_id
        )
        self.seen.append(new_ids, batch_id)

    def result(self) -> DataFrame:
        latest_cols = (
            f"last.{name}" for name in ("update_id", "received_at", *self._STATE)
        )
        return self.orders.read().selectExpr(
            "trade_id", *latest_cols, "first.status AS first_status", "update_count"
        )


class SettlementStream(StreamingJob):
    """Matches fills with the settlements that follow them ``within`` a deadline; an unmatched fill is overdue.

    A fill is stored as overdue until a matching settlement arrives. The two may arrive in either order.
    """

    _KEY = ["trade_id", "fill_day"]

    def __init__(
        self, spark: SparkSession, folder: str, within: timedelta = timedelta(hours=1)
    ):
        if not timedelta(seconds=1) <= within <= timedelta(weeks=1):
            raise ValueError(
                "the settlement deadline must be between a second and a week"
            )
        super().__init__(spark, folder)
        self.within = within
        table_options = {
            "partition_by": "fill_day",
            "bucket_by": "trade_id",
            "compression": "zstd",
        }
        self.legs = Table(spark, f"{folder}/legs", **table_options)
        self.matches = KeyedTable(
            spark, f"{folder}/matches", key=self._KEY, **table_options
        )

    def transform(self, trades: DataFrame, transactions: DataFrame) -> DataFrame:
        fills_df = filter_filled_trades(clean_trades(trades)).select(
            "trade_id", "user_id", "traded_at", to_date("traded_at").alias("fill_day")
        )
        # Replicate each settlement to every day on which its fill could have occurred.
        fill_day = _explode_date_range(
            col("transacted_at") - lit(self.within), col("transacted_at")
        ).alias("fill_day")
        settlements_df = settlements(clean_transactions(transactions)).select(
            "trade_id", "transaction_id", "transacted_at", "amount", fill_day
        )
        return union_all([fills_df, settlements_df]).dropna(subset=["fill_day"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.legs.append(batch_df, batch_id)
        candidate_legs = self.legs.read(near=batch_df)
        keys = batch_df.select(self._KEY).distinct()
        with scratch_scope(self.spark):
            self.matches.upsert(self._match(candidate_legs, keys), batch=batch_id)

    def result(self) -> DataFrame:
        return self.matches.read().drop("fill_day")

    def _match(self, legs: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the matched and overdue fills for ``keys``. Only skewed keys incur the cost of a salted join."""
        key_counts = legs.groupBy(self._KEY).count()
        skewed_keys, num_skewed = materialize_with_count(
            key_counts.filter(col("count") > _BLOCK_FILLS).select(self._KEY)
        )
        if num_skewed:
            skewed_legs = materialize(
                lookup(
                    legs,
                    skewed_keys.join(keys, self._KEY, "left_semi"),
                    self._KEY,
                    "left_semi",
                )
            )
            non_skewed_legs = lookup(legs, skewed_keys, self._KEY, "left_anti")
            joined_df = union_all(
                [
                    self._pair_by_key(non_skewed_legs, keys),
                    self._pair_in_blocks(skewed_legs),
                ]
            )
        else:
            joined_df = self._pair_by_key(legs, keys)
        return joined_df.select(
            *(
                "trade_id",
                "user_id",
                "traded_at",
                "transaction_id",
                "transacted_at",
                "amount",
            ),
            isnull("transacted_at").alias("overdue"),
            "fill_day",
        )

    def _is_in_time(self) -> Column:
        return col("transacted_at").between(
            col("traded_at"), col("traded_at") + lit(self.within)
        )

    def _pair_by_key(self, legs: DataFrame, keys: DataFrame) -> DataFrame:
        """Left join fills to settlements. All three joins share a partitioning, so a leg is shuffled at most once."""
        fills_df = legs.dropna(subset=["traded_at"]).select(
            *self._KEY, "user_id", "traded_at"
        )
        settlements_df = legs.dropna(subset=["transacted_at"]).drop(
            "user_id", "traded_at"
        )
        fills_df, settlements_df = (
            df.join(keys, self._KEY, "left_semi") for df in (fills_df, settlements_df)
        )
        key_conditions = [
            col(f"fills.{name}") == col(f"paid.{name}") for name in self._KEY
        ]
        joined_df = fills_df.alias("fills").join(
            settlements_df.alias("paid"), [*key_conditions, self._is_in_time()], "left"
        )
        return joined_df.select("fills.*", "transaction_id", "transacted_at", "amount")

    def _pair_in_blocks(self, legs: DataFrame) -> DataFrame:
        """Join on key and time slot, so that rows of a skewed key are only compared with rows close in time.

        Slots that are still skewed are salted into blocks to distribute the join across tasks.
        """
        traded_at = col("traded_at")
        transacted_at = col("transacted_at")
        slot_key = [*self._KEY, "slot"]
        fills_df = legs.dropna(subset=["traded_at"]).withColumn(
            "slot", time_bucket(traded_at, self.within)
        )
        skewed_slots = (
            fills_df.groupBy(slot_key)
            .agg(ceil(count("*") / _BLOCK_FILLS).alias("blocks"))
            .filter("blocks > 1")
        )
        num_blocks = coalesce("blocks", lit(1))

        # Identical fills would all hash to the same salt, so count them and split them into numbered chunks.
        fill_counts = fills_df.groupBy(*slot_key, "user_id", "traded_at").count()
        fill_chunks = fill_counts.withColumn(
            "rest", explode(sequence("count", lit(1), lit(-_BLOCK_FILLS)))
        )
        salted_fills = lookup(fill_chunks, skewed_slots, slot_key).select(
            *slot_key,
            "user_id",
            "traded_at",
            pmod(xxhash64("user_id", "traded_at", "rest"), num_blocks).alias("block"),
            explode(sequence(lit(1), least("rest", lit(_BLOCK_FILLS)))),
        )
        slot = time_bucket(transacted_at, self.within)
        settlements_df = legs.dropna(subset=["transacted_at"]).drop(
            "user_id", "traded_at"
        )
        salted_settlements = lookup(
            settlements_df.withColumn("slot", explode(array(slot, slot - 1))),
            skewed_slots,
            slot_key,
        )
        salted_settlements = salted_settlements.withColumn(
            "block", explode(sequence(lit(0), num_blocks - 1))
        )
        return lookup(
            salted_fills,
            salted_settlements,
            [*slot_key, "block"],
            also=self._is_in_time(),
        )


class SessionStream(StreamingJob):
    """Groups each account's orders into sessions that end after more than ``gap`` of inactivity.

    A late order extends its session and may merge two stored sessions. A session is stored in every
    day partition it spans, so an order only needs to look up sessions in its own or an adjacent day.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self.gap = gap
        key = ["user_id", "first_order_at", "day"]
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", key, partition_by="day", bucket_by="user_id"
        )

    def transform(self, trades: DataFrame) -> DataFrame:
        is_fill = col("status") == "filled"
        return (
            clean_trades(trades)
            .dropna(subset=["user_id", "traded_at"])
            .select(
                "user_id",
                col("traded_at").alias("first_order_at"),
                col("traded_at").alias("last_order_at"),
                lit(1).alias("order_count"),
                is_fill.cast("int").alias("fills"),
                (col("status") == "cancelled").cast("int").alias("cancellations"),
                when(is_fill, col("notional_value")).alias("filled_notional"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Orders in the same gap-sized time bucket always share a session. Pre-aggregating leaves at most one row
        # per account and bucket, so window partitions are bounded by the time range rather than the order count.
        partial_sessions = _merge_sessions(
            batch_df, time_bucket(col("first_order_at"), self.gap)
        )
        with scratch_scope(self.spark):
            existing_dfs = (
                [materialize(self._stored_near(batch_df))]
                if self.sessions.exists
                else []
            )
            merged_df, *replaced_dfs = map(
                _explode_sessions_by_day,
                [
                    self._merge(union_all([partial_sessions, *existing_dfs])),
                    *existing_dfs,
                ],
            )
            self.sessions.upsert(merged_df, *replaced_dfs, batch=batch_id)

    def result(self) -> DataFrame:
        return (
            self.sessions.read()
            .filter(col("day") == to_date("first_order_at"))
            .drop("day")
        )

    def _stored_near(self, orders: DataFrame) -> DataFrame:
        """Return the stored sessions within ``gap`` of the time range of the new orders, per account and day."""
        since = col("first_order_at") - lit(self.gap)
        until = col("last_order_at") + lit(self.gap)
        orders_by_day = orders.withColumn(
            "day", _explode_date_range(since, until)
        ).groupBy("user_id", "day")
        time_ranges = orders_by_day.agg(
            F.min(since).alias("since"), F.max(until).alias("until")
        )
        overlaps = (col("last_order_at") >= col("since")) & (
            col("first_order_at") <= col("until")
        )
        matched_df = lookup(
            self.sessions.read(near=time_ranges),
            time_ranges,
            ["user_id", "day"],
            "left_semi",
            also=overlaps,
        )
        return matched_df.drop("day").distinct()

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy(
            "first_order_at", "last_order_at"
        )
        session_expiry = F.max("last_order_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        ) + lit(self.gap)
        flagged_df = partial_sessions.withColumn(
            "starts_session", col("first_order_at") > session_expiry
        )
        sessionized_df = flagged_df.withColumn(
            "session", count_if("starts_session").over(user_window)
        )
        return _merge_sessions(sessionized_df, col("session"))


def _merge_sessions(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate partial sessions into one row per account and ``group_key``."""
    sum_cols = ("order_count", "fills", "cancellations", "filled_notional")
    merged_df = partial_sessions.groupBy("user_id", group_key.alias("group")).agg(
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"),
        *(sum_or_zero(name).alias(name) for name in sum_cols),
    )
    return merged_df.drop("group")


def _explode_date_range(start: Column, end: Column) -> Column:
    return explode(sequence(to_date(start), to_date(end)))


def _explode_sessions_by_day(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(
        "day", _explode_date_range(col("first_order_at"), col("last_order_at"))
    )


def _read_rows_with_matching_ids(df: DataFrame, table: Table | KeyedTable) -> DataFrame:
    """Read the rows of the affected partitions whose ID appears in ``df``. They are not shuffled if ``df`` is small."""
    return lookup(
        table.read(near=df),
        df.select(table.bucket_by).distinct(),
        table.bucket_by,
        "left_semi",
    )


def _deduplicate_against_history(df: DataFrame, history: Table) -> DataFrame:
    """Return the distinct rows of ``df`` not in ``history``. Duplicates are combined map-side, before the shuffle."""
    flagged_dfs = [df.withColumn("is_new", lit(True))]
    if history.exists:
        flagged_dfs.append(
            _read_rows_with_matching_ids(df, history).withColumn("is_new", lit(False))
        )
    distinct_df = (
        union_all(flagged_dfs)
        .groupBy(df.columns)
        .agg(bool_and("is_new").alias("is_new"))
    )
    return distinct_df.filter("is_new").drop("is_new")
