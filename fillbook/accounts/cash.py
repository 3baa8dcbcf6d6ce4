"""Cash balances, monthly statements and settlement reconciliation."""

from collections.abc import Collection
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date, when

from fillbook.functions.calendar import month_start
from fillbook.functions.money import (
    MONEY_TYPE,
    NOTIONAL_TYPE,
    round_money,
    sum_or_zero,
    zero_if_null,
)
from fillbook.models.staging import settlements
from fillbook.operators.frames import union_all
from fillbook.sources.tables import Table


def daily_cash_balances(fills: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute net cash flow, running balance and running minimum balance per account and active day.

    Cash is booked at fill time, so settlements contribute only their fee. Flows are aggregated to one
    row per account and day before the window is applied, regardless of the number of fills.
    """
    side = col("trade_type")
    txn_type = col("transaction_type")
    notional = col("notional_value")
    amount = col("amount")
    fill_flows = fills.select(
        "user_id",
        to_date("traded_at").alias("balance_date"),
        when(side == "sell", notional).when(side == "buy", -notional).alias("flow"),
    )
    signed_amount = when(txn_type == "deposit", amount).when(
        txn_type.isin("withdrawal", "fee"), -amount
    )
    txn_flows = transactions.select(
        "user_id",
        to_date("transacted_at").alias("balance_date"),
        (zero_if_null(signed_amount) - zero_if_null("fee"))
        .cast(NOTIONAL_TYPE)
        .alias("flow"),
    )
    keys = ["user_id", "balance_date"]
    daily = (
        union_all([fill_flows, txn_flows])
        .dropna(subset=keys)
        .groupBy(keys)
        .agg(sum_or_zero("flow").alias("net_flow"))
    )
    window = (
        Window.partitionBy("user_id")
        .orderBy("balance_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balances = daily.withColumn("balance", F.sum("net_flow").over(window))
    return balances.withColumn("lowest_balance", F.min("balance").over(window))


def build_monthly_statements(
    fills: DataFrame, transactions: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate trades, deposits, withdrawals and fees per active month for each customer in ``users``."""
    side = col("trade_type")
    txn_type = col("transaction_type")
    fill_activity = fills.select(
        "user_id",
        month_start("traded_at").alias("month_start"),
        lit(True).alias("is_fill"),
        when(side == "buy", col("notional_value")).alias("bought_value"),
        when(side == "sell", col("notional_value")).alias("sold_value"),
    )
    txn_activity = transactions.select(
        "user_id",
        month_start("transacted_at").alias("month_start"),
        when(txn_type == "deposit", col("amount")).alias("deposits"),
        when(txn_type == "withdrawal", col("amount")).alias("withdrawals"),
        col("fee").alias("fees_paid"),
    )
    amount_columns = (
        "bought_value",
        "sold_value",
        "deposits",
        "withdrawals",
        "fees_paid",
    )
    activity = union_all([fill_activity, txn_activity]).dropna(subset=["month_start"])
    statements = activity.groupBy("user_id", "month_start").agg(
        count("is_fill").alias("fills"),
        *(round_money(sum_or_zero(name)).alias(name) for name in amount_columns)
    )
    return statements.join(users.select("user_id").distinct(), "user_id")


def write_statements(
    statements: DataFrame, path: str, months: Collection[date] | None = None
) -> Table:
    """Write statements partitioned by month. If ``months`` is given, overwrite only those partitions."""
    table = Table(statements.sparkSession, path, partition_by="month_start")
    table.replace(statements, partitions=months)
    return table


def reconcile_settlements(
    fills: DataFrame, transactions: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Compare filled and settled amounts per trade id and classify any reconciliation breaks.

    Uses a union and a single aggregation instead of a full outer join, so each side is shuffled once
    and skewed keys are partially aggregated before the shuffle.
    """
    legs = union_all(
        [
            fills.select("trade_id", lit(True).alias("is_fill"), "notional_value"),
            settlements(transactions).select(
                "trade_id", lit(False).alias("is_fill"), "amount"
            ),
        ]
    )
    totals = legs.groupBy("trade_id").agg(
        count_if("is_fill").alias("fills"),
        count_if(~col("is_fill")).alias("settlements"),
        round_money(F.sum("notional_value")).alias("expected_amount"),
        F.sum("amount").cast(MONEY_TYPE).alias("settled_amount"),
    )
    difference = col("settled_amount") - col("expected_amount")
    outcome = (
        when(col("fills") == 0, "no_fill")
        .when(col("fills") > 1, "repeated_fill")
        .when(col("settlements") == 0, "unsettled")
        .when(difference.isNull(), "unpriced")
        .when(F.abs(difference) <= lit(tolerance), "matched")
        .otherwise("amount_break")
    )
    return totals.withColumns({"difference": difference, "outcome": outcome})
