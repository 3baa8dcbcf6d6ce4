"""Customer and instrument rankings.

Each ranking sorts by one metric, descending with nulls first, so customers with no priced trades stand
out. Ties are broken by the remaining columns, ascending with nulls last, to keep the order deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first

from fillbook.models.volume import aggregate_symbol_volume
from fillbook.operators.ranking import add_global_row_number, top_n

POSITION_COLUMN = "list_position"

# Schemas of the three summary sections, excluding the leading position column.
CUSTOMER_ENTRY_SCHEMA = {
    "user_id": "string",
    "name": "string",
    "country": "string",
    "account_type": "string",
    "risk_profile": "string",
    "total_trades": "bigint",
    "total_notional": "decimal(38,2)",
    "avg_trade_size": "decimal(38,2)",
    "net_pnl_estimate": "decimal(38,2)",
    "total_fees_paid": "decimal(38,2)",
    "customer_segment": "string",
    "total_risk_events": "bigint",
    "high_risk_events": "bigint",
    "trading_days_span": "int",
}
RISK_ENTRY_SCHEMA = {
    "user_id": "string",
    "name": "string",
    "country": "string",
    "risk_profile": "string",
    "total_risk_events": "bigint",
    "high_severity_events": "bigint",
    "compliance_flags": "bigint",
    "rapid_trading_flags": "bigint",
    "concentration_risk_flags": "bigint",
    "risk_tier": "string",
    "risk_score": "bigint",
    "last_risk_event_at": "timestamp_ntz",
    "user_total_notional": "decimal(38,2)",
}
INSTRUMENT_ENTRY_SCHEMA = {
    "symbol": "string",
    "instrument_type": "string",
    "total_trades": "bigint",
    "total_notional": "decimal(38,16)",
    "avg_price": "double",
}


def top_customers(customer_mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` customers by rounded notional."""
    entries = customer_mart.select(*CUSTOMER_ENTRY_SCHEMA)
    return top_n(
        entries, _descending_by("total_notional", entries), count, POSITION_COLUMN
    )


def top_instruments(trading_volume: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` symbols by notional, grouping instruments by symbol and type."""
    entries = aggregate_symbol_volume(trading_volume)
    return top_n(
        entries, _descending_by("total_notional", entries), count, POSITION_COLUMN
    )


def risk_ranking(risk_mart: DataFrame) -> DataFrame:
    """Rank all flagged customers by risk score."""
    return _rank_by(risk_mart.select(*RISK_ENTRY_SCHEMA), "risk_score")


def customers_by_notional(customer_mart: DataFrame) -> DataFrame:
    """Rank the full customer mart by rounded notional."""
    return _rank_by(customer_mart, "total_notional")


def risk_by_event_count(risk_mart: DataFrame) -> DataFrame:
    """Rank the full risk mart by event count."""
    return _rank_by(risk_mart, "total_risk_events")


def _rank_by(df: DataFrame, metric: str) -> DataFrame:
    return add_global_row_number(df, _descending_by(metric, df), POSITION_COLUMN)


def _descending_by(metric: str, df: DataFrame) -> list[Column]:
    return [
        desc_nulls_first(metric),
        *(asc_nulls_last(name) for name in df.columns if name != metric),
    ]
