"""Validate orders against the staged trade checks and quarantine those that fail."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    when,
)

from fillbook.functions.text import normalize_lower
from fillbook.operators.joins import lookup
from fillbook.schemas import CATEGORIES, TRADES
from fillbook.sources.scratch import materialize
from fillbook.sources.warehouse import Warehouse

ACCEPTED_TABLE = "accepted_trades"
QUARANTINE_TABLE = "quarantined_trades"


def validate_trades(
    raw_trades_df: DataFrame, users_df: DataFrame, instruments_df: DataFrame
) -> DataFrame:
    """Return every raw order with a ``verdict``: 'accepted', or the first applicable rejection reason.

    The reasons are 'missing_value', 'unlisted_value', 'unknown_user', 'unknown_instrument' and
    'repeated_id'. Among otherwise valid rows with the same ID, only the latest is accepted.
    """
    categorical_cols = ("trade_type", "status")
    trades_df = raw_trades_df.withColumns(
        {name: normalize_lower(name) for name in categorical_cols}
    )
    for parent_df, join_key in (
        (users_df, "user_id"),
        (instruments_df, "instrument_id"),
    ):
        trades_df = lookup(
            trades_df,
            parent_df.select(join_key, lit(True).alias(f"known_{join_key}")).distinct(),
            join_key,
        )

    is_null = array(*(isnull(name) for name in TRADES.columns))
    is_allowed = array(
        *(col(name).isin(*CATEGORIES[name]) for name in categorical_cols)
    )
    rejection_reason = (
        when(array_contains(is_null, True), "missing_value")
        .when(array_contains(is_allowed, False), "unlisted_value")
        .when(isnull("known_user_id"), "unknown_user")
        .when(isnull("known_instrument_id"), "unknown_instrument")
    )
    # Most rows are valid and have a unique ID. Only the remaining rows are shuffled and sorted.
    duplicate_ids_df = (
        raw_trades_df.groupBy("trade_id")
        .agg((count("*") > 1).alias("is_repeated"))
        .filter("is_repeated")
    )
    flagged_df = lookup(
        trades_df.withColumn("verdict", rejection_reason),
        materialize(duplicate_ids_df),
        "trade_id",
    )
    is_clean = isnull("verdict") & isnull("is_repeated")
    clean_df, suspect_df = (
        flagged_df.filter(condition).select(*TRADES.columns, "verdict")
        for condition in (is_clean, ~is_clean)
    )
    resolved_df = materialize(
        _flag_duplicates(suspect_df).fillna({"verdict": "accepted"})
    )
    return clean_df.withColumn("verdict", lit("accepted")).unionByName(resolved_df)


def split_trades(validated_df: DataFrame, warehouse: Warehouse) -> None:
    """Write the output of :func:`validate_trades` to the accepted and quarantine tables, replacing both together."""
    is_accepted = col("verdict") == "accepted"
    warehouse.store(
        "quality",
        {
            ACCEPTED_TABLE: validated_df.filter(is_accepted),
            QUARANTINE_TABLE: validated_df.filter(~is_accepted),
        },
    )


def _flag_duplicates(trades_df: DataFrame) -> DataFrame:
    """Flag duplicates in two stages, leaving a null verdict only on the latest valid row per ID.

    Rows are first ranked within their input partition, and only the top rows are ranked globally. This
    avoids skew even when an ID has millions of duplicates. The partition ID is stable across task retries.
    """
    tiebreaker_cols = [
        name for name in TRADES.columns if name not in ("trade_id", "trade_timestamp")
    ]
    sort_order = [
        asc_nulls_first("verdict"),
        desc("trade_timestamp"),
        *map(desc, tiebreaker_cols),
    ]

    def flag_within_group(group: Column) -> Column:
        row_number = F.row_number().over(
            Window.partitionBy("trade_id", group).orderBy(*sort_order)
        )
        return coalesce("verdict", when(row_number > 1, "repeated_id"))

    first_pass_df = trades_df.withColumn("heat", spark_partition_id()).withColumn(
        "verdict", flag_within_group(col("heat"))
    )
    return first_pass_df.withColumn(
        "verdict", flag_within_group(when(isnotnull("verdict"), col("heat")))
    ).drop("heat")
