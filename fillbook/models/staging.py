"""Row-level cleaning of the raw tables.

Rows with a null id are dropped. Cleaning never deduplicates rows or modifies their ids: duplicates
and whitespace-padded ids pass through so that the data quality checks can report them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim

from fillbook.functions.text import blank_to_null, normalize_lower, normalize_upper
from fillbook.schemas import (
    INSTRUMENTS,
    RISK_EVENTS,
    TRADES,
    TRANSACTIONS,
    USERS,
    Entity,
)


def _cast_and_drop_null_ids(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Drop rows with a null id and cast mismatched columns to their declared types."""
    actual_types = dict(raw_df.dtypes)
    casts = {
        f.name: col(f.name).cast(f.type)
        for f in entity.fields
        if actual_types[f.name] != f.type
    }
    return raw_df.filter(col(entity.columns[0]).isNotNull()).withColumns(casts)


def clean_users(raw_df: DataFrame) -> DataFrame:
    """Return customer accounts with normalized text columns."""
    return _cast_and_drop_null_ids(raw_df, USERS).select(
        "user_id",
        trim("name").alias("name"),
        normalize_lower("email").alias("email"),
        normalize_upper("country").alias("country"),
        normalize_lower("account_type").alias("account_type"),
        normalize_lower("risk_profile").alias("risk_profile"),
        "created_at",
    )


def clean_instruments(raw_df: DataFrame) -> DataFrame:
    """Return instruments with normalized symbols, types and currencies."""
    return _cast_and_drop_null_ids(raw_df, INSTRUMENTS).select(
        "instrument_id",
        normalize_upper("symbol").alias("symbol"),
        trim("name").alias("instrument_name"),
        normalize_lower("instrument_type").alias("instrument_type"),
        normalize_upper("currency").alias("currency"),
    )


def clean_trades(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return orders of any status with their exact notional value, keeping ``passthrough_cols`` unchanged."""
    return _cast_and_drop_null_ids(raw_df, TRADES).select(
        "trade_id",
        "user_id",
        "instrument_id",
        normalize_lower("trade_type").alias("trade_type"),
        "quantity",
        "price",
        (col("quantity") * col("price")).alias("notional_value"),
        col("trade_timestamp").alias("traded_at"),
        normalize_lower("status").alias("status"),
        *passthrough_cols,
    )


def clean_transactions(raw_df: DataFrame) -> DataFrame:
    """Return transactions with a normalized type and blank ``trade_id`` values converted to null."""
    return _cast_and_drop_null_ids(raw_df, TRANSACTIONS).select(
        "transaction_id",
        "user_id",
        blank_to_null("trade_id").alias("trade_id"),
        "amount",
        "fee",
        normalize_lower("transaction_type").alias("transaction_type"),
        col("transaction_timestamp").alias("transacted_at"),
    )


def clean_risk_events(raw_df: DataFrame) -> DataFrame:
    """Return risk events with normalized type and severity, and blank ``trade_id`` values converted to null."""
    return _cast_and_drop_null_ids(raw_df, RISK_EVENTS).select(
        "event_id",
        "user_id",
        blank_to_null("trade_id").alias("trade_id"),
        normalize_lower("event_type").alias("event_type"),
        normalize_lower("severity").alias("severity"),
        col("event_timestamp").alias("event_occurred_at"),
        trim("description").alias("description"),
    )


def filter_filled_trades(trades: DataFrame) -> DataFrame:
    """Filter cleaned trades to executed orders (*fills*). All trading metrics are based on fills only."""
    return trades.filter(col("status") == "filled")


def settlements(transactions: DataFrame) -> DataFrame:
    """Filter cleaned transactions to trade settlements with a non-null ``trade_id``."""
    return transactions.filter(
        (col("transaction_type") == "trade_settlement") & col("trade_id").isNotNull()
    )


def deduplicate_dimension(dimension: DataFrame, key: str, attribute: str) -> DataFrame:
    """Return one row per key with its minimum non-null ``attribute``, to prevent join fan-out."""
    return dimension.groupBy(key).agg(F.min(attribute).alias(attribute))
