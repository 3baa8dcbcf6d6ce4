"""Slowly changing dimension (SCD Type 2) of account settings, and point-in-time trading volume by profile."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from fillbook.functions.calendar import month_start
from fillbook.functions.text import normalize_lower
from fillbook.operators.frames import union_all
from fillbook.operators.joins import lookup
from fillbook.operators.ranking import top_n_per_group
from fillbook.sources.tables import KeyedTable

_TRACKED_COLUMNS = ["risk_profile", "account_type"]


def build_profile_history(extracts: DataFrame) -> DataFrame:
    """Return one row per user and settings version, valid from its first extract until the next version starts.

    Differences in case or surrounding whitespace are ignored. Reverting to earlier values creates a new
    version. If a user is missing from an extract, their current version stays open.
    """
    return _assign_versions(_normalize_extracts(extracts))


class ProfileHistory:
    """Incrementally maintained :func:`build_profile_history` table. Extracts must be merged oldest first."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, key=["user_id", "version_no"])

    def merge(self, extracts: DataFrame) -> None:
        """Close the versions superseded by ``extracts`` and insert the new ones. Unchanged users are not rewritten."""
        if not self.table.exists:
            self.table.replace(build_profile_history(extracts))
            return
        current = (
            self.table.read()
            .filter("is_current")
            .select("user_id", "valid_from", *_TRACKED_COLUMNS, "version_no")
        )
        current_start = F.max(when(isnotnull("version_no"), col("valid_from"))).over(
            Window.partitionBy("user_id")
        )
        timeline = union_all([current, _normalize_extracts(extracts)]).withColumn(
            "since", current_start
        )
        is_new = isnull("since") | (col("valid_from") > col("since"))
        versions = _assign_versions(
            timeline.filter(isnotnull("version_no") | is_new), "since"
        )
        self.table.upsert(versions.filter(is_new | ~col("is_current")).drop("since"))


def aggregate_volume_by_profile(fills: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate monthly trading volume by the customer's risk profile at the time of each fill."""
    traded_at = col("traded_at")
    is_effective = (col("valid_from") <= traded_at) & (
        col("is_current") | (traded_at < col("valid_to"))
    )
    enriched = lookup(
        fills.dropna(subset=["traded_at"]), history, "user_id", also=is_effective
    )
    return enriched.groupBy(
        month_start("traded_at").alias("month_start"),
        isnotnull("version_no").alias("has_version"),
        "risk_profile",
    ).agg(
        count("*").alias("fills"),
        count_distinct("user_id").alias("traders"),
        F.sum("notional_value").alias("total_notional"),
    )


def _normalize_extracts(extracts: DataFrame) -> DataFrame:
    """Normalize and deduplicate to one row per user and extract, bounding each user's rows by the extract count."""
    normalized = extracts.dropna(subset=["user_id"]).select(
        "user_id",
        col("extracted_at").alias("valid_from"),
        *(normalize_lower(name).alias(name) for name in _TRACKED_COLUMNS),
    )
    deduped = top_n_per_group(
        normalized,
        ["user_id", "valid_from"],
        [*map(asc_nulls_last, _TRACKED_COLUMNS)],
        1,
        "place",
    )
    return deduped.drop("place").withColumn("version_no", lit(None).cast("int"))


def _assign_versions(snapshots: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Assign a version to each change per user, continuing from the first row's ``version_no`` if it is set."""
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    settings = struct(*_TRACKED_COLUMNS)
    is_change = ~settings.eqNullSafe(lag(settings).over(user_window))
    changes = snapshots.withColumn("is_change", is_change).filter("is_change")
    first_version = coalesce(first("version_no").over(user_window), lit(1))
    valid_to = lead("valid_from").over(user_window)
    return changes.select(
        "user_id",
        (first_version + row_number().over(user_window) - 1).alias("version_no"),
        *_TRACKED_COLUMNS,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *passthrough_cols,
    )
