"""Trading volume and participation per instrument, using sketches where exact aggregation would be expensive."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    unix_date,
    xxhash64,
)

from fillbook.functions.calendar import month_start
from fillbook.functions.money import exact_multiply, safe_divide
from fillbook.models.staging import deduplicate_dimension
from fillbook.operators.joins import lookup


def detect_volume_spikes(
    fills: DataFrame, lookback_days: int = 28, min_days: int = 7, factor: int = 3
) -> DataFrame:
    """Return days on which an instrument's notional exceeds ``factor`` times its mean over the prior ``lookback_days``.

    Only days with fills count towards the mean, and at least ``min_days`` of them are required.
    """
    valid_fills = fills.dropna(
        subset=["instrument_id", "traded_at", "quantity", "price"]
    )
    daily = valid_fills.groupBy(
        "instrument_id", to_date("traded_at").alias("trade_date")
    ).agg(F.sum("notional_value").alias("total_notional"))
    lookback_window = _day_range_window(-lookback_days, -1)
    total = col("total_notional")
    baseline_days = col("baseline_days")
    baseline_total = col("baseline_total")
    with_baseline = daily.withColumns(
        {
            "baseline_days": count("*").over(lookback_window),
            "baseline_total": F.sum(total).over(lookback_window),
        }
    )
    # Cross-multiply so that rounding cannot misclassify a day exactly on the threshold.
    is_spike = exact_multiply(total, baseline_days) > exact_multiply(
        baseline_total, lit(factor)
    )
    baseline = safe_divide(baseline_total, baseline_days)
    return with_baseline.filter(
        (baseline_days >= min_days) & (baseline_total > 0) & is_spike
    ).select(
        "instrument_id",
        "trade_date",
        total,
        baseline_days,
        baseline.alias("baseline_notional"),
        safe_divide(total, baseline).alias("spike_ratio"),
    )


def daily_trader_sketches(fills: DataFrame, log2_entries: int = 12) -> DataFrame:
    """Compute the fill count and a theta sketch of distinct traders per instrument and day.

    A sketch holds fewer than ``2 * 2**log2_entries`` hashes. It is exact below that cardinality, has a
    relative error of about ``2**(-log2_entries / 2)`` above it, and ignores duplicates.
    """
    valid_fills = fills.dropna(subset=["user_id", "instrument_id", "traded_at"])
    # Hash the ids first because the sketch would skip an empty string.
    trader_sketch = theta_sketch_agg(xxhash64("user_id"), log2_entries)
    return valid_fills.groupBy(
        "instrument_id", to_date("traded_at").alias("trade_date")
    ).agg(count("*").alias("fills"), trader_sketch.alias("traders"))


def estimate_rolling_traders(
    sketches: DataFrame, window_days: int = 30, log2_entries: int = 12
) -> DataFrame:
    """Compute fill counts and approximate distinct traders over a trailing window, using only the daily sketches."""
    window = _day_range_window(1 - window_days, 0)
    approx_traders = theta_sketch_estimate(
        theta_union_agg("traders", log2_entries).over(window)
    )
    return sketches.select(
        "instrument_id",
        "trade_date",
        F.sum("fills").over(window).alias("window_fills"),
        approx_traders.alias("approx_traders"),
    )


def estimate_trade_size_quantiles(
    fills: DataFrame, instruments: DataFrame, accuracy: int = 5_000
) -> DataFrame:
    """Estimate p50, p90 and p99 notional per asset class and month, with a rank error of 1/``accuracy``."""
    trade_sizes = fills.dropna(subset=["traded_at", "quantity", "price"]).select(
        "instrument_id",
        month_start("traded_at").alias("month_start"),
        col("notional_value").cast("double").alias("size"),
    )
    enriched = lookup(
        trade_sizes,
        deduplicate_dimension(instruments, "instrument_id", "instrument_type"),
        "instrument_id",
    )
    quantiles = percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return enriched.groupBy("instrument_type", "month_start").agg(
        count("*").alias("fills"),
        *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
    )


def find_heavy_traders(
    fills: DataFrame, min_share: float = 0.05, tolerance: float = 0.01
) -> DataFrame:
    """Return all accounts with at least ``min_share`` of an instrument's fills, none below ``min_share - tolerance``.

    Uses one frequent-items sketch per instrument to avoid shuffling per-account counts. With m counters,
    the error is at most 3.5/m of the fills; m is chosen to keep that under half the tolerance.
    """
    k = math.ceil(1 / (min_share - tolerance))
    n_counters = math.ceil(3.5 / (tolerance / 2))
    valid_fills = fills.dropna(subset=["user_id", "instrument_id"])
    top_k = valid_fills.groupBy("instrument_id").agg(
        count("*").alias("instrument_fills"),
        call_function("approx_top_k", col("user_id"), lit(k), lit(n_counters)).alias(
            "leaders"
        ),
    )
    candidates = top_k.select(
        "instrument_id",
        inline("leaders").alias("user_id", "approx_fills"),
        "instrument_fills",
    )
    return candidates.filter(
        col("approx_fills") >= (min_share - tolerance / 2) * col("instrument_fills")
    )


def _day_range_window(start: int, end: int):
    """Return a per-instrument range window from ``start`` to ``end`` days relative to the current row."""
    return (
        Window.partitionBy("instrument_id")
        .orderBy(unix_date("trade_date"))
        .rangeBetween(start, end)
    )
