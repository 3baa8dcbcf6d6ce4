"""Currency conversion of trading totals, using exchange rates derived from the platform's own fills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, left, length, lit, when

from fillbook.functions.money import sum_or_zero, sum_where
from fillbook.models.staging import deduplicate_dimension
from fillbook.operators.frames import union_all
from fillbook.operators.joins import lookup
from fillbook.operators.running import as_of_join
from fillbook.sources.scratch import materialize


def get_exchange_rates(fills: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the USD ``rate`` per ``currency`` and timestamp: the highest fill price of a pair such as CHF/USD."""
    usd_pairs = instruments.filter(
        (col("instrument_type") == "forex") & col("symbol").endswith("/USD")
    ).select(
        "instrument_id",
        left("symbol", length("symbol") - len("/USD")).alias("currency"),
    )
    fx_fills = lookup(
        fills.filter(col("price") > 0), usd_pairs.distinct(), "instrument_id", "inner"
    )
    return fx_fills.groupBy("currency", "traded_at").agg(F.max("price").alias("rate"))


def usd_notional_by_customer(fills: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute each account's USD notional using the latest exchange rate at or before each fill.

    Fills missing a currency, rate, quantity or price are counted as unconverted. No inverse
    or cross rates are derived. USD fills are aggregated directly and skip the as-of join.
    """
    currencies = deduplicate_dimension(instruments, "instrument_id", "currency")
    enriched = lookup(fills.dropna(subset=["user_id"]), currencies, "instrument_id")
    is_usd = col("currency").eqNullSafe("USD")
    amounts = enriched.groupBy(
        "user_id", "currency", when(~is_usd, col("traded_at")).alias("traded_at")
    ).agg(
        count("*").alias("fills"),
        count("notional_value").alias("priced_fills"),
        F.sum("notional_value").cast("double").alias("notional"),
    )
    amounts = materialize(amounts)
    rates = materialize(get_exchange_rates(fills, instruments))
    non_usd_amounts = as_of_join(
        amounts.filter(~is_usd), rates, ["currency"], "traded_at"
    )
    amounts_with_rates = union_all(
        [amounts.filter(is_usd).withColumn("rate", lit(1)), non_usd_amounts]
    )
    return amounts_with_rates.groupBy("user_id").agg(
        F.sum("fills").alias("fills"),
        (F.sum("fills") - sum_where("priced_fills", isnotnull("rate"))).alias(
            "unconverted_fills"
        ),
        sum_or_zero(col("notional") * col("rate")).alias("usd_notional"),
    )
