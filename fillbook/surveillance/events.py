"""Risk event analysis: related trades, risk tier changes and audit sampling."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from fillbook.functions.calendar import month_start
from fillbook.functions.rules import DEFAULT_RULES, Rules
from fillbook.models.risk import SCORE_INPUT_COLUMNS, count_risk_events
from fillbook.models.staging import deduplicate_dimension
from fillbook.operators.joins import join_null_safe, lookup
from fillbook.operators.ranking import top_n_per_group
from fillbook.operators.running import with_trailing_totals, with_running_aggregates
from fillbook.sources.scratch import materialize


def risk_events_by_asset_class(
    events: DataFrame, trades: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Aggregate events by the asset class of the referenced trade, counting each event once.

    ``link`` holds the match status: 'no_trade', 'unknown_trade', 'other_user' if the trade
    belongs to a different user, or 'linked'. Only linked events have an asset class.
    """
    referenced_trades = lookup(
        trades, events.select("trade_id").distinct(), "trade_id", "left_semi"
    )
    enriched_trades = lookup(
        referenced_trades,
        deduplicate_dimension(instruments, "instrument_id", "instrument_type"),
        "instrument_id",
    )
    asset_classes = enriched_trades.groupBy("trade_id", "user_id").agg(
        F.min("instrument_type").alias("instrument_type")
    )
    user_trades = materialize(asset_classes).withColumn("is_own", lit(True))
    known_trades = user_trades.select(
        "trade_id", lit(True).alias("is_known")
    ).distinct()
    enriched_events = lookup(
        lookup(events, known_trades, "trade_id"), user_trades, ["trade_id", "user_id"]
    )
    link_status = (
        when(isnull("trade_id"), "no_trade")
        .when(isnull("is_known"), "unknown_trade")
        .when(isnull("is_own"), "other_user")
        .otherwise("linked")
    )
    return enriched_events.groupBy(
        link_status.alias("link"), "instrument_type", "event_type"
    ).agg(
        count("*").alias("event_count"),
        count_if(col("severity") == "high").alias("high_events"),
        count_distinct("user_id").alias("flagged_users"),
    )


def with_pre_event_trading(
    events: DataFrame, fills: DataFrame, lookback: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Add the customer's fill totals over the ``lookback`` window ending at each event, and their last prior fill time."""
    fill_metrics = fills.select(
        "user_id",
        col("traded_at").alias("event_occurred_at"),
        lit(1).alias("window_fills"),
        col("notional_value").alias("window_notional"),
    )
    event_details = events.select(
        "event_id", "user_id", "severity", "event_occurred_at"
    )
    return with_trailing_totals(
        event_details,
        fill_metrics,
        ["user_id"],
        "event_occurred_at",
        lookback,
        latest_time="last_fill_at",
    )


def risk_tier_changes(
    events: DataFrame, users: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each known customer's tier at their first event and at every later tier increase.

    Events with the same timestamp are applied together.
    """
    count_columns = ["total_events", *SCORE_INPUT_COLUMNS]
    event_counts = count_risk_events(
        events.dropna(subset=["user_id", "event_occurred_at"]),
        "user_id",
        "event_occurred_at",
    )
    running_totals = with_running_aggregates(
        event_counts,
        ["user_id"],
        ["event_occurred_at"],
        sums={f"all_{c}": col(c) for c in count_columns},
    )

    total, high, medium, low, flags = (col(f"all_{name}") for name in count_columns)
    prev_total, prev_high, prev_medium, _, prev_flags = (
        col(f"all_{c}") - col(c) for c in count_columns
    )
    tier_history = running_totals.select(
        "user_id",
        col("event_occurred_at").alias("changed_at"),
        when(prev_total > 0, rules.risk_tier(prev_high, prev_medium, prev_flags)).alias(
            "previous_tier"
        ),
        rules.risk_tier(high, medium, flags).alias("risk_tier"),
        rules.risk_score(high, medium, low, flags).alias("risk_score"),
        total.alias("events_so_far"),
    )
    changes = tier_history.filter(~col("previous_tier").eqNullSafe(col("risk_tier")))
    return changes.join(users.select("user_id").distinct(), "user_id")


def audit_sample(events: DataFrame, per_stratum: int = 25, seed: int = 0) -> DataFrame:
    """Return a random sample of event ids, stratified by month and severity, with sampling weights.

    Each id belongs to the stratum of its earliest row. Selecting the ids with the lowest seeded
    hashes makes the sample uniform and deterministic regardless of row order or task retries.
    """
    earliest = F.min(struct("event_occurred_at", isnull("severity"), "severity"))
    population = (
        events.dropna(subset=["event_occurred_at"])
        .groupBy("event_id")
        .agg(
            month_start(earliest["event_occurred_at"]).alias("month_start"),
            earliest["severity"].alias("severity"),
        )
    )
    stratum_keys = ["month_start", "severity"]
    hash_order = [xxhash64(lit(seed), "event_id"), col("event_id")]
    sample_df = top_n_per_group(
        population, stratum_keys, hash_order, per_stratum, "draw"
    ).drop("draw")
    stratum_size = count("*")
    sample_size = least(count("*"), lit(per_stratum))
    strata_df = population.groupBy(stratum_keys).agg(
        stratum_size.alias("stratum_size"),
        sample_size.alias("sample_size"),
        (stratum_size / sample_size).alias("weight"),
    )
    return join_null_safe(sample_df, strata_df, stratum_keys)
