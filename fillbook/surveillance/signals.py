"""Surveillance signals derived from trade data and reconciled with the risk events that monitoring reported."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    lag,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from fillbook.accounts.positions import (
    POSITION_KEY_COLUMNS,
    filter_position_fills,
    signed_amount,
)
from fillbook.functions.money import (
    exact_multiply,
    exact_notional,
    safe_divide,
    round_money,
    sum_or_zero,
)
from fillbook.markets.prices import priced_fills
from fillbook.operators.frames import union_all
from fillbook.operators.running import (
    as_of_join,
    with_trailing_totals,
    with_running_aggregates,
)
from fillbook.schemas import QUANTITY_TYPE
from fillbook.sources.scratch import materialize


def detect_rapid_trading(
    fills: DataFrame,
    events: DataFrame,
    lookback: timedelta = timedelta(minutes=10),
    min_fills: int = 5,
) -> DataFrame:
    """Return account-days with at least ``min_fills`` fills in a ``lookback`` window ending at one of the day's fills.

    ``reported`` indicates whether monitoring raised a 'rapid_trading' event for that account and day.
    """
    ticks = (
        fills.select("user_id", "traded_at")
        .dropna()
        .groupBy("user_id", "traded_at")
        .count()
    )
    bursts = with_trailing_totals(
        ticks,
        ticks.withColumnRenamed("count", "burst"),
        ["user_id"],
        "traded_at",
        lookback,
    )
    daily = (
        bursts.filter(col("burst") >= min_fills)
        .groupBy("user_id", to_date("traded_at").alias("trade_date"))
        .agg(
            F.sum("count").alias("rapid_fills"),
            F.max("burst").alias("peak_burst"),
            F.min("traded_at").alias("first_rapid_at"),
        )
    )
    return _with_reported_flag(
        daily, events, "rapid_trading", ["user_id", "trade_date"]
    )


def large_position_signals(
    fills: DataFrame, events: DataFrame, limit: int = 100_000
) -> DataFrame:
    """Return each period in which an account's long or short exposure to one instrument exceeded ``limit``.

    A position is valued whenever the account trades it, at the highest price for that timestamp. ``reported``
    indicates whether monitoring raised a 'large_position' event for the account on the day the breach began.
    """
    ticks = filter_position_fills(fills).groupBy(*POSITION_KEY_COLUMNS, "traded_at")
    ticks = materialize(
        ticks.agg(
            F.sum(signed_amount(col("quantity"))).alias("change"),
            F.max("price").alias("price"),
        )
    )
    positions = with_running_aggregates(
        ticks, POSITION_KEY_COLUMNS, ["traded_at"], sums={"held": col("change")}
    )
    exposures = materialize(
        positions.withColumn("exposure", exact_notional(F.abs("held"), col("price")))
    )
    # Gaps and islands: a breach's rows and the row that ends it have the same count of earlier within-limit rows.
    within_limit = col("exposure") <= limit
    traded_at = col("traded_at")
    numbered = with_running_aggregates(
        exposures,
        POSITION_KEY_COLUMNS,
        ["traded_at"],
        sums={"calm": within_limit.cast("int")},
    )
    periods = numbered.groupBy(
        *POSITION_KEY_COLUMNS, (col("calm") - within_limit.cast("int")).alias("period")
    ).agg(
        F.min(when(~within_limit, traded_at)).alias("started_at"),
        F.max(when(within_limit, traded_at)).alias("ended_at"),
        round_money(F.max("exposure")).alias("peak_exposure"),
    )
    breaches = periods.drop("period").dropna(subset="started_at")
    dated_breaches = breaches.withColumn("trade_date", to_date("started_at"))
    flagged = _with_reported_flag(
        dated_breaches, events, "large_position", ["user_id", "trade_date"]
    )
    return flagged.select(*breaches.columns, "reported")


def concentration_signals(positions: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the share of each account's gross exposure held in its largest position.

    ``concentration_index`` sums the squared shares of all positions (the Herfindahl index), and
    ``reported`` indicates whether monitoring ever raised a 'concentration_risk' event for the account.
    """
    exposure = F.abs("market_value")
    per_user = (
        positions.filter(exposure > 0)
        .groupBy("user_id")
        .agg(
            count("*").alias("position_count"),
            F.sum(exposure).alias("gross_exposure"),
            min_by("instrument_id", struct(-exposure, "instrument_id")).alias(
                "top_instrument_id"
            ),
            F.max(exposure).alias("top_exposure"),
            F.sum(F.pow(exposure, 2)).alias("squares"),
        )
    )
    gross_exposure = col("gross_exposure")
    top_exposure = col("top_exposure")
    metrics = per_user.select(
        "user_id",
        "position_count",
        gross_exposure,
        "top_instrument_id",
        safe_divide(top_exposure, gross_exposure).alias("top_share"),
        (col("squares") / F.pow(gross_exposure, 2)).alias("concentration_index"),
        (top_exposure > gross_exposure - top_exposure).alias("concentrated"),
    )
    return _with_reported_flag(metrics, events, "concentration_risk", ["user_id"])


def quick_reversals(
    fills: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return sales made within ``max_gap`` of the account's latest purchase of the same instrument."""
    join_keys = ["user_id", "instrument_id"]
    user_fills = priced_fills(fills).dropna(subset=["user_id"])
    sales = user_fills.filter(col("trade_type") == "sell").select(
        *join_keys, "traded_at", "trade_id", "price", "quantity"
    )
    purchases = user_fills.filter(col("trade_type") == "buy").select(
        *join_keys,
        "traded_at",
        col("trade_id").alias("buy_trade_id"),
        col("price").alias("buy_price"),
        col("quantity").alias("buy_quantity"),
        col("traded_at").alias("bought_at"),
    )
    joined = as_of_join(sales, purchases, join_keys, "traded_at")
    return joined.filter(col("traded_at") <= col("bought_at") + lit(max_gap)).select(
        *join_keys,
        col("trade_id").alias("sell_trade_id"),
        col("traded_at").alias("sold_at"),
        "buy_trade_id",
        "bought_at",
        (col("quantity") == col("buy_quantity")).alias("same_quantity"),
        (col("price") - col("buy_price")).cast(QUANTITY_TYPE).alias("price_change"),
    )


def detect_dormant_reactivations(
    fills: DataFrame, events: DataFrame, min_inactive_days: int = 45
) -> DataFrame:
    """Return the days on which an account resumed trading after at least ``min_inactive_days`` without a fill.

    ``size_ratio`` compares the day's notional with the mean of the account's earlier trading days, since an
    account takeover tends to produce unusually large trades. ``reported`` indicates whether monitoring raised a
    'dormant_wakeup' event that day.
    """
    dated_fills = fills.select(
        "user_id", to_date("traded_at").alias("trade_date"), "notional_value"
    )
    daily = (
        dated_fills.dropna(subset=["user_id", "trade_date"])
        .groupBy("user_id", "trade_date")
        .agg(count("*").alias("fills"), sum_or_zero("notional_value").alias("notional"))
    )
    user_window = Window.partitionBy("user_id").orderBy("trade_date")
    prior_avg_notional = avg("notional").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    metrics = daily.withColumns(
        {
            "quiet_days": datediff("trade_date", lag("trade_date").over(user_window))
            - 1,
            "size_ratio": safe_divide(col("notional"), prior_avg_notional),
        }
    )
    reactivations = metrics.filter(col("quiet_days") >= min_inactive_days)
    return _with_reported_flag(
        reactivations, events, "dormant_wakeup", ["user_id", "trade_date"]
    )


def detect_pass_through_withdrawals(
    transactions: DataFrame,
    fills: DataFrame,
    lookback: timedelta = timedelta(days=7),
    max_traded_percent: int = 10,
) -> DataFrame:
    """Return withdrawals of recently deposited funds with little or no trading, a sign of layering.

    The withdrawal must be between 50% and 100% of the deposits in the preceding ``lookback`` window, and the
    account's traded notional in that window must not exceed ``max_traded_percent`` of those deposits.
    """
    transaction_type = col("transaction_type")
    amount = col("amount")
    positive_txns = transactions.filter(amount > 0)
    deposits = positive_txns.filter(transaction_type == "deposit").select(
        "user_id", "transacted_at", amount.alias("deposited")
    )
    trades = fills.select("user_id", "traded_at", F.abs("notional_value")).toDF(
        "user_id", "transacted_at", "traded"
    )
    withdrawals = positive_txns.filter(transaction_type == "withdrawal").select(
        "transaction_id", "user_id", "transacted_at", "amount"
    )
    totals = with_trailing_totals(
        withdrawals,
        union_all([deposits, trades]),
        ["user_id"],
        "transacted_at",
        lookback,
    )

    deposited = col("deposited")
    is_low_turnover = exact_multiply(col("traded"), lit(100)) <= exact_multiply(
        deposited, lit(max_traded_percent)
    )
    suspicious = totals.filter(deposited.between(amount, 2 * amount) & is_low_turnover)
    return suspicious.withColumns(
        {name: round_money(name) for name in ("deposited", "traded")}
    )


def _with_reported_flag(
    signals: DataFrame, events: DataFrame, event_type: str, join_keys: list[str]
) -> DataFrame:
    dated_events = events.withColumn("trade_date", to_date("event_occurred_at"))
    reported_keys = (
        dated_events.filter(col("event_type") == event_type)
        .select(*join_keys)
        .distinct()
    )
    return signals.join(
        reported_keys.withColumn("reported", lit(True)), join_keys, "left"
    ).fillna({"reported": False})
