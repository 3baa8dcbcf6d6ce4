"""Trading and fee totals by period and category.

Facts are pre-aggregated by user before joining user attributes. Dimensions are deduplicated to the
minimum non-null attribute per key, so every order and transaction is counted exactly once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    isnotnull,
    when,
)

from fillbook.functions.calendar import month_start, week_start
from fillbook.functions.money import MONEY_TYPE, safe_divide, sum_or_zero
from fillbook.models.staging import deduplicate_dimension
from fillbook.operators.joins import lookup
from fillbook.schemas import CATEGORIES


def volume_rollup(trading_volume: DataFrame) -> DataFrame:
    """Aggregate trading volume by month, asset class and currency, including all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (month = 4, asset class = 2, currency = 1),
    which distinguishes a subtotal from a null dimension value.
    """
    dimensions = ["month_start", "instrument_type", "currency"]
    count_columns = ["total_trades", "buy_count", "sell_count"]
    sum_exprs = [F.sum(name).alias(name) for name in (*count_columns, "total_notional")]
    with_month = trading_volume.withColumn("month_start", month_start("trade_date"))
    monthly = with_month.groupBy(*dimensions, "instrument_id").agg(*sum_exprs)
    totals = monthly.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rollup_level"),
        count_distinct("instrument_id").alias("instruments"),
        *sum_exprs,
    )
    return totals.select(
        "rollup_level", *dimensions, *count_columns, "instruments", "total_notional"
    )


def order_fill_rates(
    trades: DataFrame, users: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compute order status counts and fill rates by month, account type and asset class."""
    status = col("status")
    count_columns = [f"{name}_count" for name in CATEGORIES["status"]]
    enriched_trades = lookup(
        trades,
        deduplicate_dimension(instruments, "instrument_id", "instrument_type"),
        "instrument_id",
    )
    per_user = enriched_trades.groupBy(
        "user_id", month_start("traded_at").alias("month_start"), "instrument_type"
    ).agg(
        count("*").alias("order_count"),
        *(
            count_if(status == name).alias(f"{name}_count")
            for name in CATEGORIES["status"]
        ),
        F.sum(when(status == "pending", col("notional_value"))).alias(
            "pending_notional"
        ),
    )
    with_account_type = per_user.join(
        deduplicate_dimension(users, "user_id", "account_type"), "user_id", "left"
    )
    total_orders = F.sum("order_count")
    return with_account_type.groupBy(
        "month_start", "account_type", "instrument_type"
    ).agg(
        total_orders.alias("order_count"),
        *(F.sum(name).alias(name) for name in count_columns),
        (total_orders - sum(map(F.sum, count_columns))).alias("other_count"),
        safe_divide(F.sum("filled_count"), total_orders).alias("fill_rate"),
        sum_or_zero("pending_notional").alias("pending_notional"),
    )


def count_weekly_traders(
    fills: DataFrame, users: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Count fills, active traders and new traders by week, declared risk profile and asset class.

    A trader counts as new in the first week they trade that asset class.
    """
    with_week = fills.dropna(subset=["traded_at"]).withColumn(
        "week_start", week_start("traded_at")
    )
    enriched_fills = lookup(
        with_week,
        deduplicate_dimension(instruments, "instrument_id", "instrument_type"),
        "instrument_id",
        "inner",
    )
    user_weeks = enriched_fills.groupBy("user_id", "instrument_type", "week_start").agg(
        count("*").alias("fills")
    )
    with_risk_profile = user_weeks.join(
        deduplicate_dimension(users, "user_id", "risk_profile"), "user_id"
    ).withColumn(
        "first_week",
        F.min("week_start").over(Window.partitionBy("user_id", "instrument_type")),
    )
    return with_risk_profile.groupBy(
        "week_start", "risk_profile", "instrument_type"
    ).agg(
        F.sum("fills").alias("fills"),
        count("*").alias("traders"),
        count_if(col("week_start") == col("first_week")).alias("new_traders"),
    )


def fee_revenue(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate transaction amounts and fee revenue by month, account type and transaction type."""
    with_month = transactions.withColumn("month_start", month_start("transacted_at"))
    per_user = with_month.groupBy("user_id", "month_start", "transaction_type").agg(
        count("*").alias("transactions"),
        bool_or(col("fee") > 0).alias("paid"),
        F.sum("amount").alias("amount"),
        F.sum("fee").alias("fee"),
    )
    with_account_type = per_user.join(
        deduplicate_dimension(users, "user_id", "account_type"), "user_id", "left"
    )
    total_amount = sum_or_zero("amount").cast(MONEY_TYPE)
    total_fees = sum_or_zero("fee").cast(MONEY_TYPE)
    return with_account_type.groupBy(
        "month_start", "account_type", "transaction_type"
    ).agg(
        F.sum("transactions").alias("transaction_count"),
        count_if(col("paid") & isnotnull("user_id")).alias("paying_users"),
        total_amount.alias("total_amount"),
        total_fees.alias("total_fees"),
        (10_000 * safe_divide(total_fees, total_amount)).alias("fee_basis_points"),
    )
