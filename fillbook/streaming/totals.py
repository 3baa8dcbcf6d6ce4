"""Running totals per instrument and customer.

Each job runs a stateful aggregation, with one state store entry per key and partial aggregation before the
shuffle, and upserts only the keys changed by a micro-batch. Static tables are joined after the aggregation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit

from fillbook.functions.money import round_money
from fillbook.functions.rules import DEFAULT_RULES, Rules
from fillbook.models.risk import (
    SCORE_INPUT_COLUMNS,
    count_risk_events,
    aggregate_user_fills,
)
from fillbook.models.staging import (
    clean_risk_events,
    clean_trades,
    filter_filled_trades,
)
from fillbook.models.volume import aggregate_daily_totals, join_instrument_details
from fillbook.sources.tables import KeyedTable, Table
from fillbook.streaming.job import AggregatingJob


class VolumeStream(AggregatingJob):
    """Aggregate daily volume from a stream of raw trades. Late trades update their trade date, however old."""

    def __init__(self, spark: SparkSession, folder: str, instruments: DataFrame):
        super().__init__(spark, folder)
        self.instruments = instruments
        self.volume = KeyedTable(
            spark, f"{folder}/volume", key=["trade_date", "instrument_id"]
        )

    def transform(self, trades: DataFrame) -> DataFrame:
        return aggregate_daily_totals(filter_filled_trades(clean_trades(trades)))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.volume.upsert(
            join_instrument_details(batch_df, self.instruments), batch=batch_id
        )

    def result(self) -> DataFrame:
        return self.volume.read()


class SegmentStream(AggregatingJob):
    """Track each known customer's fill count, notional and value segment from a stream of raw trades."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        users: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self.known_users = users.select("user_id").distinct()
        self.rules = rules
        self.customers = KeyedTable(spark, f"{folder}/customers", key=["user_id"])

    def transform(self, trades: DataFrame) -> DataFrame:
        return aggregate_user_fills(filter_filled_trades(clean_trades(trades))).select(
            "user_id",
            "fills",
            round_money("notional").alias("total_notional"),
            self.rules.customer_segment(col("notional")).alias("customer_segment"),
            "last_trade_at",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.customers.upsert(
            batch_df.join(self.known_users, "user_id"), batch=batch_id
        )

    def result(self) -> DataFrame:
        return self.customers.read()


class RiskAlertStream(AggregatingJob):
    """Track each known customer's tier and score from raw risk events, and alert once when they become critical."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        users: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self.known_users = users.select("user_id").distinct()
        self.rules = rules
        self.scores = KeyedTable(spark, f"{folder}/scores", key=["user_id"])
        self.alerts = Table(spark, f"{folder}/alerts")

    def transform(self, events: DataFrame) -> DataFrame:
        high, medium, low, flags = map(col, SCORE_INPUT_COLUMNS)
        return count_risk_events(clean_risk_events(events), "user_id").withColumns(
            {
                "risk_tier": self.rules.risk_tier(high, medium, flags),
                "risk_score": self.rules.risk_score(high, medium, low, flags),
            }
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        scores_df = batch_df.join(self.known_users, "user_id")
        self.scores.upsert(scores_df, batch=batch_id)
        critical_df = scores_df.filter(col("risk_tier") == "critical")
        if self.alerts.exists:
            critical_df = critical_df.join(self.alerts.read(), "user_id", "left_anti")
        self.alerts.append(
            critical_df.withColumns(
                {"batch": lit(batch_id), "raised_at": current_timestamp()}
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        alert_counts = (
            self.alerts.read().groupBy("user_id").agg(count("*").alias("alerts"))
        )
        return (
            self.scores.read()
            .join(alert_counts, "user_id", "left")
            .fillna({"alerts": 0})
        )
