"""Risk event counts, risk tier and risk score per customer."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from fillbook.functions.calendar import refresh_timestamp
from fillbook.functions.money import round_money, zero_if_null
from fillbook.functions.rules import DEFAULT_RULES, Rules
from fillbook.operators.joins import lookup

_PROFILE_COLUMNS = ["user_id", "name", "country", "account_type", "risk_profile"]
_SEVERITIES = ("high", "medium", "low")

# Event types with a dedicated count column in the mart, in addition to compliance flags.
_COUNTED_EVENT_TYPES = ("large_position", "rapid_trading", "concentration_risk")

SCORE_INPUT_COLUMNS = ["high_events", "medium_events", "low_events", "compliance_flags"]


def count_risk_events(events: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute ``total_events`` and the tier and score inputs per ``keys``. Supports batch and streaming input."""
    return events.groupBy(*keys).agg(*_event_count_exprs())


def aggregate_user_fills(fills: DataFrame) -> DataFrame:
    """Aggregate fill count, exact notional and latest fill time per user id. Supports batch and streaming input."""
    return fills.groupBy("user_id").agg(
        count("*").alias("fills"),
        F.sum("notional_value").alias("notional"),
        F.max("traded_at").alias("last_trade_at"),
    )


def risk_mart(
    events: DataFrame,
    users: DataFrame,
    fills: DataFrame,
    rules: Rules = DEFAULT_RULES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return event counts, trading totals, tier and score per distinct profile for known users with events.

    Users without events are omitted rather than rated 'low'. Event counts are multiplied by the number
    of identical user rows; trading totals are not. Both fact tables are aggregated per user before joining.
    """
    event_totals = events.groupBy("user_id").agg(
        *_event_count_exprs(),
        *(
            count_if(col("event_type") == event_type).alias(f"{event_type}_flags")
            for event_type in _COUNTED_EVENT_TYPES
        ),
        count_distinct("event_type").alias("distinct_event_types"),
        F.min("event_occurred_at").alias("first_risk_event_at"),
        F.max("event_occurred_at").alias("last_risk_event_at"),
    )
    flag_cols = [f"{event_type}_flags" for event_type in _COUNTED_EVENT_TYPES]
    scaled_counts = {
        name: col(name) * col("copies")
        for name in ("total_events", *SCORE_INPUT_COLUMNS, *flag_cols)
    }
    profiles = users.groupBy(*_PROFILE_COLUMNS).agg(count("*").alias("copies"))
    totals = event_totals.join(aggregate_user_fills(fills), "user_id", "left")
    joined = lookup(profiles, totals, "user_id", "inner").withColumns(scaled_counts)

    high, medium, low, flags = map(col, SCORE_INPUT_COLUMNS)
    return joined.select(
        *_PROFILE_COLUMNS,
        col("total_events").alias("total_risk_events"),
        *(
            col(f"{severity}_events").alias(f"{severity}_severity_events")
            for severity in _SEVERITIES
        ),
        "distinct_event_types",
        "compliance_flags",
        *flag_cols,
        "first_risk_event_at",
        "last_risk_event_at",
        round_money(zero_if_null("notional")).alias("user_total_notional"),
        zero_if_null("fills").alias("user_total_trades"),
        rules.risk_tier(high, medium, flags).alias("risk_tier"),
        rules.risk_score(high, medium, low, flags).alias("risk_score"),
        refresh_timestamp(as_of).alias("refreshed_at"),
    )


def _event_count_exprs() -> list[Column]:
    return [
        count("*").alias("total_events"),
        *(
            count_if(col("severity") == severity).alias(f"{severity}_events")
            for severity in _SEVERITIES
        ),
        count_if(col("event_type") == "compliance_flag").alias("compliance_flags"),
    ]
