"""Daily price bars and derived metrics.

Window functions here run over one row per instrument and day, so partition size is bounded by the
number of days regardless of trading volume.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lag,
    lit,
    stddev_samp,
    struct,
    to_date,
    unix_date,
)

from fillbook.functions.money import TOTAL_QUANTITY_TYPE, safe_divide, relative_change
from fillbook.operators.correlation import compute_series_correlation
from fillbook.operators.joins import lookup
from fillbook.operators.median import exact_median

_INSTRUMENT_DAY = ["instrument_id", "trade_date"]


def priced_fills(fills: DataFrame) -> DataFrame:
    """Return fills valid for pricing: those with an instrument, a timestamp, and positive price and quantity."""
    return fills.dropna(subset=["instrument_id", "traded_at"]).filter(
        (col("price") > 0) & (col("quantity") > 0)
    )


def daily_price_bars(fills: DataFrame) -> DataFrame:
    """Compute OHLC prices and VWAP per instrument and day in a single aggregation.

    Fills are ordered by timestamp, then trade id, then price, so the result is independent of input order.
    """
    tick = struct("traded_at", "trade_id", "price")
    by_day = priced_fills(fills).groupBy(
        "instrument_id", to_date("traded_at").alias("trade_date")
    )
    return by_day.agg(
        F.min(tick)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(tick)["price"].alias("close_price"),
        count("*").alias("fills"),
        F.sum("quantity").cast(TOTAL_QUANTITY_TYPE).alias("volume"),
        safe_divide(F.sum("notional_value"), F.sum("quantity")).alias("vwap"),
    )


def get_last_prices(fills: DataFrame) -> DataFrame:
    """Return each instrument's latest close as ``last_price``."""
    tick = struct("traded_at", "trade_id", "price")
    return (
        priced_fills(fills)
        .groupBy("instrument_id")
        .agg(F.max(tick)["price"].alias("last_price"))
    )


def rolling_volatility(bars: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute bar-to-bar returns, their standard deviation over ``window_size`` bars, and drawdown from peak close."""
    window = Window.partitionBy("instrument_id").orderBy("trade_date")
    close = col("close_price")
    peak = F.max(close).over(window.rowsBetween(Window.unboundedPreceding, 0))
    with_returns = bars.withColumn(
        "previous_close", lag(close).over(window)
    ).withColumns(
        {"daily_return": relative_change(close, col("previous_close")), "peak": peak}
    )
    return with_returns.select(
        *_INSTRUMENT_DAY,
        close,
        "daily_return",
        stddev_samp("daily_return")
        .over(window.rowsBetween(1 - window_size, 0))
        .alias("volatility"),
        safe_divide(col("peak") - close, col("peak")).alias("drawdown"),
    )


def compute_return_correlation(bars: DataFrame, min_common_days: int = 5) -> DataFrame:
    """Compute the Pearson correlation of day-on-day returns for instrument pairs with enough overlapping days."""
    window = Window.partitionBy("instrument_id").orderBy("trade_date")
    with_previous = bars.withColumn(
        "previous", lag(struct("trade_date", "close_price")).over(window)
    )
    returns = with_previous.filter(
        datediff("trade_date", "previous.trade_date") == 1
    ).select(
        col("instrument_id").alias("series"),
        unix_date("trade_date").alias("step"),
        relative_change(col("close_price"), col("previous.close_price")).alias("value"),
    )
    correlations = compute_series_correlation(returns, min_common_days)
    return correlations.toDF(
        "instrument_a", "instrument_b", "common_days", "correlation"
    )


def detect_off_market_fills(
    fills: DataFrame, tolerance: Decimal = Decimal("0.1"), min_fills: int = 3
) -> DataFrame:
    """Return fills whose relative deviation from the instrument's exact daily median price exceeds ``tolerance``.

    Days with fewer than ``min_fills`` prices are skipped because they have no reliable reference price.
    """
    valid_fills = fills.dropna(subset=["instrument_id", "traded_at"]).filter(
        col("price") > 0
    )
    valid_fills = valid_fills.withColumn("trade_date", to_date("traded_at"))
    medians = exact_median(valid_fills, _INSTRUMENT_DAY, "price").filter(
        col("count") >= min_fills
    )
    median = col("median")
    price_diff = col("price") - median
    joined = lookup(
        valid_fills,
        medians.withColumn("median", median.cast("decimal(19,9)")),
        _INSTRUMENT_DAY,
        "inner",
    )
    return joined.filter(F.abs(price_diff) > median * lit(tolerance)).select(
        "trade_id",
        "user_id",
        "instrument_id",
        "traded_at",
        "price",
        median.cast("double").alias("median_price"),
        safe_divide(price_diff, median).alias("deviation"),
    )
