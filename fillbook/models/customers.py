"""Trading activity, cash totals and value segment per customer.

Each fact table is aggregated to one row per user before joining, so high-volume accounts do not
skew the joins and the aggregates can be joined without an additional shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fillbook.functions.calendar import days_between, refresh_timestamp
from fillbook.functions.money import (
    MONEY_TYPE,
    exact_subtract,
    exact_multiply,
    mean_money,
    safe_divide,
    round_money,
    sum_where,
    zero_if_null,
)
from fillbook.functions.rules import DEFAULT_RULES, Rules
from fillbook.models.risk import count_risk_events
from fillbook.operators.joins import lookup

_PROFILE_COLUMNS = [
    "user_id",
    "name",
    "email",
    "country",
    "account_type",
    "risk_profile",
]
_COUNT_COLUMNS = ["total_trades", "total_buys", "total_sells", "distinct_instruments"]
_AMOUNT_COLUMNS = ["total_notional", "total_bought_value", "total_sold_value"]


def customer_activity(
    fills: DataFrame, users: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return unrounded totals per distinct profile for known users with at least one fill.

    ``total_trades`` counts distinct trade ids, while buys, sells and values include every fill row,
    multiplied by the number of identical user rows. ``net_pnl_estimate`` is net cash flow (sold
    minus bought) and ignores fees and open positions.
    """
    return _join_user_profiles(
        _aggregate_user_totals(fills, transactions), users
    ).select(
        *_PROFILE_COLUMNS,
        *_COUNT_COLUMNS,
        *_AMOUNT_COLUMNS,
        safe_divide(col("total_notional"), col("priced_fills")).alias("avg_trade_size"),
        "first_trade_at",
        "last_trade_at",
        "total_fees_paid",
        "total_deposits",
        "total_settlements",
        "net_pnl_estimate",
        "trading_days_span",
    )


def customer_mart(
    fills: DataFrame,
    users: DataFrame,
    transactions: DataFrame,
    events: DataFrame,
    rules: Rules = DEFAULT_RULES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return :func:`customer_activity` rounded to cents, without email, plus risk counts and a value segment.

    Segmentation uses the unrounded notional: 399999.995 is reported as 400000.00 but is below the whale threshold.
    """
    totals = _aggregate_user_totals(fills, transactions).join(
        count_risk_events(events, "user_id"), "user_id", "left"
    )
    return _build_mart_rows(totals, users, rules, as_of)


def aggregate_cash_and_risk(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate transactions and risk events per user for the customer mart."""
    return aggregate_user_transactions(transactions).join(
        count_risk_events(events, "user_id"), "user_id", "full"
    )


def build_mart_from_totals(
    fills: DataFrame, users: DataFrame, totals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build :func:`customer_mart` from the stored output of :func:`aggregate_cash_and_risk`."""
    return _build_mart_rows(
        aggregate_user_trading(fills).join(totals, "user_id", "left"),
        users,
        rules,
        None,
    )


def _build_mart_rows(
    totals: DataFrame, users: DataFrame, rules: Rules, as_of: datetime | None
) -> DataFrame:
    return _join_user_profiles(totals, users).select(
        *(name for name in _PROFILE_COLUMNS if name != "email"),
        *_COUNT_COLUMNS,
        *(round_money(name).alias(name) for name in _AMOUNT_COLUMNS),
        mean_money(col("total_notional"), col("priced_fills")).alias("avg_trade_size"),
        round_money("net_pnl_estimate").alias("net_pnl_estimate"),
        "total_fees_paid",
        "total_deposits",
        "first_trade_at",
        "last_trade_at",
        "trading_days_span",
        zero_if_null("total_events").alias("total_risk_events"),
        zero_if_null("high_events").alias("high_risk_events"),
        zero_if_null("medium_events").alias("medium_risk_events"),
        rules.customer_segment(col("total_notional")).alias("customer_segment"),
        refresh_timestamp(as_of).alias("refreshed_at"),
    )


def aggregate_user_trading(fills: DataFrame) -> DataFrame:
    """Aggregate trading totals per user id.

    Distinct counts are computed separately from the sums. A single aggregation would shuffle a full
    set of decimal sums for every trade; this way, the trade-level shuffle carries only two ids.
    """
    is_buy = col("trade_type") == "buy"
    is_sell = col("trade_type") == "sell"
    totals = fills.groupBy("user_id").agg(
        count_if(is_buy).alias("total_buys"),
        count_if(is_sell).alias("total_sells"),
        F.sum("notional_value").alias("total_notional"),
        sum_where("notional_value", is_buy).alias("total_bought_value"),
        sum_where("notional_value", is_sell).alias("total_sold_value"),
        count("notional_value").alias("priced_fills"),
        F.min("traded_at").alias("first_trade_at"),
        F.max("traded_at").alias("last_trade_at"),
    )
    ids = fills.selectExpr(
        "user_id", "stack(2, true, trade_id, false, instrument_id) AS (is_trade, id)"
    )
    distinct_counts = (
        ids.dropna()
        .distinct()
        .groupBy("user_id")
        .agg(
            count_if("is_trade").alias("total_trades"),
            count_if(~col("is_trade")).alias("distinct_instruments"),
        )
    )
    return totals.join(distinct_counts, "user_id", "left").fillna(
        0, ["total_trades", "distinct_instruments"]
    )


def aggregate_user_transactions(transactions: DataFrame) -> DataFrame:
    """Aggregate fees (across all transaction types), deposit amounts and settlement counts per user id."""
    transaction_type = col("transaction_type")
    return transactions.groupBy("user_id").agg(
        F.sum("fee").alias("total_fees_paid"),
        sum_where("amount", transaction_type == "deposit").alias("total_deposits"),
        count_if(transaction_type == "trade_settlement").alias("total_settlements"),
    )


def _aggregate_user_totals(fills: DataFrame, transactions: DataFrame) -> DataFrame:
    return aggregate_user_trading(fills).join(
        aggregate_user_transactions(transactions), "user_id", "left"
    )


def _join_user_profiles(totals: DataFrame, users: DataFrame) -> DataFrame:
    """Join per-user totals to each distinct user profile and derive the remaining measures."""
    profiles = users.groupBy(*_PROFILE_COLUMNS).agg(count("*").alias("copies"))
    joined = lookup(profiles, totals, "user_id", "inner")
    return joined.withColumns(_scale_by_duplicate_count(col("copies"))).withColumns(
        {
            "total_fees_paid": zero_if_null("total_fees_paid").cast(MONEY_TYPE),
            "total_deposits": zero_if_null("total_deposits").cast(MONEY_TYPE),
            "total_settlements": zero_if_null("total_settlements"),
            "net_pnl_estimate": exact_subtract(
                col("total_sold_value"), col("total_bought_value")
            ),
            "trading_days_span": days_between("first_trade_at", "last_trade_at"),
        }
    )


def _scale_by_duplicate_count(duplicate_count: Column) -> dict[str, Column]:
    """Return expressions that multiply fill totals by the number of identical user rows."""
    counts = {
        name: col(name) * duplicate_count
        for name in ("total_buys", "total_sells", "priced_fills")
    }
    return counts | {
        name: exact_multiply(col(name), duplicate_count) for name in _AMOUNT_COLUMNS
    }
