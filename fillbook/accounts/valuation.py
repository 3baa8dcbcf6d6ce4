"""Daily mark-to-market account valuation and one-day value at risk (VaR).

Each instrument's prices are collected into a single array, bounded in size by the number of trading days. Each
position is therefore joined once and only then exploded into daily rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_max,
    array_min,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    flatten,
    lag,
    lead,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_date,
    try_divide,
)

from fillbook.accounts.positions import (
    POSITION_KEY_COLUMNS,
    filter_position_fills,
    signed_amount,
)
from fillbook.functions.money import (
    exact_subtract,
    exact_notional,
    round_money,
    zero_if_null,
)
from fillbook.markets.prices import daily_price_bars
from fillbook.operators.frames import collect_distinct_dates
from fillbook.operators.joins import lookup
from fillbook.sources.scratch import materialize

# Maximum number of closing prices (instruments x days) to broadcast. Larger inputs use a shuffle join.
BROADCAST_CLOSES_SETTING = "spark.fillbook.broadcastCloses"
_DEFAULT_MAX_BROADCAST_CLOSES = 4_000_000
# Aggregating and sorting this many output rows takes about 150 MB, so a task should not spill.
_ACCOUNT_DAYS_PER_TASK = 400_000


def daily_account_valuation(fills: DataFrame) -> DataFrame:
    """Compute each account's positions, exposure and P&L at the close of every trading day since its first fill.

    Positions are valued at the instrument's latest closing price, even if it is stale. Fees are ignored.
    """
    bars = materialize(
        daily_price_bars(fills).select("instrument_id", "trade_date", "close_price")
    )
    calendar = sorted(collect_distinct_dates(bars, "trade_date"))
    days = lit(calendar).cast("array<date>")

    def with_day_span(df: DataFrame, *keys: str) -> DataFrame:
        """Add the 1-based trading day index (``day``) and the number of trading days the row is valid (``lasts``)."""
        next_day = lead("day").over(Window.partitionBy(*keys).orderBy("trade_date"))
        indexed = df.withColumn(
            "day", array_position(days, col("trade_date")).cast("int")
        )
        return indexed.withColumn(
            "lasts", coalesce(next_day, size(days) + 1) - col("day")
        )

    price_span = struct(
        "day", array_repeat("close_price", col("lasts")).alias("closes")
    )
    price_spans = sort_array(collect_list(price_span))
    prices = with_day_span(bars, "instrument_id").groupBy("instrument_id")
    prices = prices.agg(
        F.min("day").alias("first_day"), flatten(price_spans["closes"]).alias("closes")
    )

    def with_close_prices(deltas: DataFrame, prices: DataFrame) -> DataFrame:
        """Return the running quantity and cost after each position change, with daily ``closes`` until the next."""
        window = Window.partitionBy(*POSITION_KEY_COLUMNS).orderBy("trade_date")
        positions = with_day_span(deltas, *POSITION_KEY_COLUMNS).withColumns(
            {
                "held": F.sum("quantity").over(window),
                "cost": F.sum("notional_value").over(window),
            }
        )
        closes = F.slice("closes", col("day") - col("first_day") + 1, "lasts").alias(
            "closes"
        )
        return lookup(positions, prices, "instrument_id", "inner").select(
            "user_id", "day", "held", "cost", closes
        )

    deltas = filter_position_fills(fills).groupBy(
        *POSITION_KEY_COLUMNS, to_date("traded_at").alias("trade_date")
    )
    deltas = deltas.agg(
        *(
            F.sum(signed_amount(col(name))).alias(name)
            for name in ("quantity", "notional_value")
        )
    )
    # An account has at most one row per instrument and day, so it is safe to repartition by account before the
    # explode. No further shuffle is needed.
    spark = fills.sparkSession
    account_days = _estimate_distinct_keys(fills, "user_id") * len(calendar)
    num_partitions = max(
        account_days // _ACCOUNT_DAYS_PER_TASK + 1,
        spark.sparkContext.defaultParallelism,
    )
    broadcast_threshold = int(
        spark.conf.get(BROADCAST_CLOSES_SETTING, str(_DEFAULT_MAX_BROADCAST_CLOSES))
    )
    if (
        _estimate_distinct_keys(bars, "instrument_id") * len(calendar)
        <= broadcast_threshold
    ):
        priced = with_close_prices(
            deltas.repartition(num_partitions, "user_id"), broadcast(prices)
        )
    else:
        priced = with_close_prices(deltas, prices).repartition(
            num_partitions, "user_id"
        )
    exploded = priced.select(
        "user_id", "day", "held", "cost", posexplode("closes").alias("step", "close")
    )
    # Direct multiplication is also exact, and much faster, when the quantity fits in decimal(18,8).
    direct_product = col("held").try_cast("decimal(18,8)") * col("close")
    valued = exploded.withColumn(
        "value", coalesce(direct_product, exact_notional(col("held"), col("close")))
    )
    accounts = valued.groupBy(
        "user_id", element_at(days, col("day") + col("step")).alias("valuation_date")
    ).agg(
        count_if(col("held") != 0).alias("position_count"),
        F.sum("value").alias("market_value"),
        F.sum(F.abs("value")).alias("gross_exposure"),
        exact_subtract(F.sum("value"), F.sum("cost")).alias("total_pnl"),
    )
    previous_pnl = zero_if_null(
        lag("total_pnl").over(Window.partitionBy("user_id").orderBy("valuation_date"))
    )
    unrounded = accounts.withColumn(
        "daily_pnl", exact_subtract(col("total_pnl"), previous_pnl)
    )
    return unrounded.withColumns(
        {name: round_money(name) for name in unrounded.columns[3:]}
    )


def value_at_risk(
    positions: DataFrame, returns: DataFrame, confidence_percent: int = 95
) -> DataFrame:
    """Compute each account's one-day VaR by historical simulation, using each day's ``daily_return`` as a scenario.

    The tail is the worst ``100 - confidence_percent`` percent of scenarios, rounded up. ``value_at_risk`` is the
    smallest tail loss and ``expected_shortfall`` is the mean tail loss. Missing returns are treated as zero.
    """
    history = materialize(
        returns.select("instrument_id", "trade_date", "daily_return").dropna()
    )
    num_scenarios = len(collect_distinct_dates(history, "trade_date"))
    tail_size = -(-num_scenarios * (100 - confidence_percent) // 100)
    series = history.groupBy("instrument_id").agg(
        collect_list(struct("trade_date", "daily_return")).alias("moves")
    )
    # An account has at most one position per instrument, so it is safe to repartition by account before the explode.
    exposures = lookup(positions, series, "instrument_id").repartition("user_id")
    exploded = exposures.select(
        "user_id", "market_value", posexplode_outer("moves").alias("number", "move")
    )
    scenario_losses = exploded.groupBy("user_id", "move.trade_date").agg(
        count_if(zero_if_null("number") == 0).alias("positions"),
        (0 - F.sum(col("market_value") * col("move.daily_return"))).alias("loss"),
    )
    zero_losses = array_repeat(lit(0.0), (num_scenarios - count("loss")).cast("int"))
    tail_losses = F.slice(
        sort_array(concat(collect_list("loss"), zero_losses), asc=False), 1, tail_size
    )
    return scenario_losses.groupBy("user_id").agg(
        F.sum("positions").alias("position_count"),
        lit(num_scenarios).cast("bigint").alias("scenario_count"),
        array_min(tail_losses).alias("value_at_risk"),
        _mean(tail_losses).alias("expected_shortfall"),
        array_max(tail_losses).alias("worst_loss"),
    )


def _estimate_distinct_keys(df: DataFrame, key: str) -> int:
    """Estimate the distinct key count for partition sizing and join selection. Does not affect results."""
    return df.agg(approx_count_distinct(key)).first()[0]


def _mean(values: Column) -> Column:
    return try_divide(
        aggregate(values, lit(0.0), lambda total, value: total + value), size(values)
    )
