"""Data marts refreshed incrementally by recomputing only the rows affected by trade changes.

Affected days and customers are recomputed from their trades rather than updated with deltas, because
min/max values and distinct counts cannot otherwise be corrected for a cancelled fill.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, to_date, when

from fillbook.functions.calendar import is_in_days
from fillbook.functions.rules import SEGMENTS, DEFAULT_RULES, Rules, grade_rank
from fillbook.incremental.trades import PartitionReader, get_latest_updates
from fillbook.models.book import Book
from fillbook.models.customers import aggregate_cash_and_risk, build_mart_from_totals
from fillbook.models.staging import filter_filled_trades
from fillbook.models.volume import trading_volume
from fillbook.operators.frames import collect_distinct_dates, union_all
from fillbook.operators.joins import lookup
from fillbook.sources.scratch import materialize
from fillbook.sources.tables import KeyedTable, Table


class DailyVolumeMart:
    """Daily trading volume mart, partitioned by trade date."""

    def __init__(self, book: Book, path: str):
        self.book = book
        self.table = Table(
            book.instruments.sparkSession, path, partition_by="trade_date"
        )

    def build(self) -> None:
        """Build and write all date partitions."""
        self.table.replace(self.book.trading_volume)

    def refresh(
        self, read_partitions: PartitionReader, changed_trades: DataFrame
    ) -> None:
        """Overwrite the date partitions where a changed trade was or is a fill. Reads only the affected weeks."""
        changed_fills = filter_filled_trades(changed_trades)
        if affected_dates := collect_distinct_dates(
            changed_fills, to_date("traded_at")
        ):
            week_fills = filter_filled_trades(
                read_partitions(changed_fills.select("trade_week"))
            )
            fills = week_fills.filter(is_in_days(to_date("traded_at"), affected_dates))
            self.table.replace(
                trading_volume(fills, self.book.instruments), partitions=affected_dates
            )


class CustomerMart:
    """Customer mart, keyed by ``user_id``.

    Users and their cash and risk totals are unaffected by trade updates and stored alongside with the same bucketing.
    """

    def __init__(self, book: Book, path: str):
        self.book = book
        spark = book.users.sparkSession
        self.table = KeyedTable(spark, f"{path}/mart", key=["user_id"])
        self.users, self.totals = (
            Table(spark, f"{path}/{name}", bucket_by="user_id")
            for name in ("users", "totals")
        )

    def build(self) -> None:
        """Build and write the mart and its supporting tables for all customers."""
        self.users.replace(self.book.users)
        self.totals.replace(
            aggregate_cash_and_risk(self.book.transactions, self.book.risk_events)
        )
        self.table.replace(
            build_mart_from_totals(
                self.book.fills, self.users.read(), self.totals.read(), self.book.rules
            )
        )

    def refresh(
        self, read_partitions: PartitionReader, changed_trades: DataFrame
    ) -> None:
        """Upsert customers with a changed trade that was or is a fill, and delete those with no remaining fills.

        Reads only the affected customers' buckets and does not scan transactions or risk events.
        """
        affected_ids = materialize(
            filter_filled_trades(changed_trades).select("user_id").dropna().distinct()
        )
        static_inputs = (
            table.read(near=affected_ids) for table in (self.users, self.totals)
        )
        inputs = (filter_filled_trades(read_partitions(affected_ids)), *static_inputs)
        filtered_inputs = (
            lookup(df, affected_ids, "user_id", "left_semi") for df in inputs
        )
        self.table.upsert(
            build_mart_from_totals(*filtered_inputs, self.book.rules),
            removed=affected_ids,
        )


def find_segment_changes(
    trades: DataFrame,
    updates: DataFrame,
    users: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return customers in ``users`` whose value segment would change if ``updates`` were merged into ``trades``.

    ``movement`` is 'entered', 'left', 'up' or 'down'. Old and new totals are aggregated in a single pass
    by flagging each fill as present before the merge, after it, or both.
    """
    latest = get_latest_updates(updates)
    updated_ids = latest.select("trade_id", lit(False).alias("in_new"))
    existing = lookup(filter_filled_trades(trades), updated_ids, "trade_id").fillna(
        {"in_new": True}
    )
    fills = union_all(
        [
            existing.withColumn("in_old", lit(True)),
            filter_filled_trades(latest).withColumn("in_new", lit(True)),
        ]
    )

    def sum_notional(state: str):
        return F.sum(when(col(f"in_{state}"), col("notional_value")))

    states = ("old", "new")
    segments = fills.groupBy("user_id").agg(
        *(
            when(bool_or(f"in_{s}"), rules.customer_segment(sum_notional(s))).alias(
                f"{s}_segment"
            )
            for s in states
        ),
        *(sum_notional(state).alias(f"{state}_notional") for state in states),
    )
    old_segment = col("old_segment")
    new_segment = col("new_segment")
    movement = (
        when(old_segment.isNull(), "entered")
        .when(new_segment.isNull(), "left")
        .when(
            grade_rank(new_segment, SEGMENTS) < grade_rank(old_segment, SEGMENTS), "up"
        )
        .otherwise("down")
    )
    segment_changes = segments.filter(~old_segment.eqNullSafe(new_segment)).withColumn(
        "movement", movement
    )
    return segment_changes.join(users.select("user_id").distinct(), "user_id")
