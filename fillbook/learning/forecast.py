"""Daily fill count forecasts per instrument."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    to_date,
    when,
)

from fillbook.functions.money import sum_where, zero_if_null
from fillbook.sources.scratch import materialize

_WEEKDAYS = range(7)
_BASELINE_DAYS = 28
_MIN_TREND_WEEKS = 4


def forecast_volume(
    fills: DataFrame,
    start: date,
    days: int = 14,
    half_life_weeks: float = 8,
    prior_fills: float = 100,
    additive: bool = False,
) -> DataFrame:
    """Forecast fills for ``days`` days from ``start``, alongside a flat four-week baseline and the actual counts.

    The forecast is the product of the instrument's weekly level, market growth and a weekday share,
    all fitted on the weeks before ``start`` with weights that halve every ``half_life_weeks``. Each
    instrument's weekday shares are smoothed towards the market's with a pseudocount of ``prior_fills``,
    which stabilizes low-volume instruments while letting high-volume ones keep their own seasonality.

    Forecasts are medians by default, minimizing absolute error per row. Summing medians underestimates
    low-volume instruments, so set ``additive`` to get means that can be summed for capacity planning.
    """
    dated = fills.select("instrument_id", to_date("traded_at").alias("day")).dropna()
    daily = materialize(
        dated.groupBy("instrument_id", "day").agg(count("*").alias("fills"))
    )

    decay = 0.5 ** (1 / half_life_weeks)
    age_days = datediff(lit(start), "day")
    week = floor((age_days - 1) / 7)
    weighted = col("fills") * F.pow(lit(decay), week)
    by_weekday = array(
        *(sum_where(weighted, F.weekday("day") == weekday) for weekday in _WEEKDAYS)
    )
    history = daily.filter(age_days > 0)
    market = (
        history.groupBy(week.alias("week"))
        .agg(F.sum("fills").alias("fills"), by_weekday.alias("days"))
        .collect()
    )
    weekday_totals = sum(
        (np.array(row.days) for row in market), np.zeros(len(_WEEKDAYS))
    )
    market_shares = lit((weekday_totals / (weekday_totals.sum() or 1)).tolist())
    growth = _estimate_market_growth(
        {row.week: row.fills for row in market}, decay, weeks_ahead=(1 + days / 7) / 2
    )

    fitted = history.groupBy("instrument_id").agg(
        by_weekday.alias("by_weekday"),
        F.sum(weighted).alias("weighted_fills"),
        ((1 - F.pow(lit(decay), F.max(week) + 1)) / (1 - decay)).alias(
            "weighted_weeks"
        ),
        (sum_where("fills", age_days <= _BASELINE_DAYS) / _BASELINE_DAYS).alias(
            "baseline_fills"
        ),
    )
    future = fitted.withColumn(
        "day", explode(sequence(lit(start), lit(start + timedelta(days=days - 1))))
    )
    weekday = F.weekday("day")
    total = col("weighted_fills")
    share = (col("by_weekday")[weekday] + prior_fills * market_shares[weekday]) / (
        total + prior_fills
    )
    mean = total / col("weighted_weeks") * growth * share
    return future.join(daily, ["instrument_id", "day"], "left").select(
        "instrument_id",
        col("day").alias("forecast_date"),
        zero_if_null("fills").alias("actual_fills"),
        "baseline_fills",
        (mean if additive else _poisson_median(mean)).alias("predicted_fills"),
    )


def _estimate_market_growth(
    fills_by_week: dict[int, int], decay: float, weeks_ahead: float
) -> float:
    """Extrapolate a weighted linear trend of weekly totals by ``weeks_ahead``, and divide by their weighted mean.

    Week 0 is the most recent, and the oldest week is excluded as it may be incomplete. The result is
    clipped to [0.5, 2] so that a short or noisy history cannot produce an extreme forecast.
    """
    ages = np.arange(max(fills_by_week, default=0))
    totals = np.array([fills_by_week.get(age, 0) for age in ages])
    weights = decay**ages
    if len(ages) < _MIN_TREND_WEEKS or not totals @ weights:
        return 1.0
    trend = np.polyval(
        np.polyfit(ages, totals, deg=1, w=np.sqrt(weights)), -weeks_ahead
    )
    return float(np.clip(trend / np.average(totals, weights=weights), 0.5, 2))


def _poisson_median(mean: Column) -> Column:
    """Approximate the median of a Poisson distribution, which minimizes expected absolute error."""
    return (
        when(mean > 0.5, floor(mean + 1 / 3 - 0.02 / mean)).otherwise(0).cast("double")
    )
