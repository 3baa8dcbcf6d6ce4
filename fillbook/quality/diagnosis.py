"""Diagnostics for tracing failed checks and mismatched totals back to the raw data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    isnull,
    lag,
    lead,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    stack,
    struct,
    to_date,
    trim,
    unix_date,
    upper,
    weekday,
    when,
)

from fillbook.functions.money import exact_multiply, sum_or_zero, zero_if_null
from fillbook.operators.frames import create_literal_df, union_all
from fillbook.sources.scratch import materialize


def reconcile_notional(
    fills_df: DataFrame, parent_df: DataFrame, join_key: str, model_df: DataFrame
) -> DataFrame:
    """Return one row reconciling a model's total notional with that of the fills.

    The model joins fills to ``parent_df`` on ``join_key``. Unmatched fills are *dropped*, and fills
    with multiple matches fan out into *extra* rows, so model = fills - dropped + extra.
    """
    key_totals_df = fills_df.groupBy(join_key).agg(
        F.count("*").alias("fills"), F.sum("notional_value").alias("notional")
    )
    joined_df = key_totals_df.join(
        parent_df.groupBy(join_key).agg(F.count("*").alias("parents")), join_key, "left"
    )
    is_dropped = isnull("parents")
    extra_matches = col("parents") - 1
    return union_all([joined_df, model_df.select("total_notional")]).agg(
        sum_or_zero("fills").alias("fills"),
        sum_or_zero(when(is_dropped, col("fills"))).alias("dropped_fills"),
        sum_or_zero(col("fills") * extra_matches).alias("extra_fills"),
        sum_or_zero("notional").alias("fill_notional"),
        sum_or_zero(when(is_dropped, col("notional"))).alias("dropped_notional"),
        sum_or_zero(exact_multiply(col("notional"), extra_matches)).alias(
            "extra_notional"
        ),
        sum_or_zero("total_notional").alias("model_notional"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile nulls, exact cardinality, skew and padding for every column of every table.

    Each table is scanned once. Value counts are partially aggregated before the shuffle, so even the most
    frequent value shuffles one row per task. ``padded_count`` and ``max_length`` are null for non-string columns.
    """
    columns = [
        {"table_name": table, "column_name": name, "is_text": dtype == "string"}
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    columns = [
        {"slot": column_id, **column} for column_id, column in enumerate(columns)
    ]

    def unpivot_table(table: str) -> DataFrame:
        table_cols = [
            (c["slot"], col(c["column_name"]).cast("string"))
            for c in columns
            if c["table_name"] == table
        ]
        stack_args = [
            arg for column_id, value in table_cols for arg in (lit(column_id), value)
        ]
        return tables[table].select(
            stack(lit(len(table_cols)), *stack_args).alias("slot", "value")
        )

    value, count = col("value"), col("count")
    value_counts_df = (
        union_all(map(unpivot_table, tables)).groupBy("slot", "value").count()
    )
    stats_df = value_counts_df.groupBy("slot").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.max(when(value.isNotNull(), count)).alias("top_value_count"),
        F.sum(when(value != trim(value), count)).alias("padded_count"),
        F.max(length(value)).alias("max_length"),
    )
    schema = "slot int, table_name string, column_name string, is_text boolean"
    profile_df = create_literal_df(value_counts_df.sparkSession, columns, schema).join(
        stats_df, "slot", "left"
    )
    return profile_df.select(
        "table_name",
        "column_name",
        *(
            zero_if_null(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count", "top_value_count")
        ),
        when(col("is_text"), zero_if_null("padded_count")).alias("padded_count"),
        when(col("is_text"), col("max_length")).alias("max_length"),
    )


def find_repairable_foreign_keys(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Find orphaned foreign keys that match exactly one parent key when case and whitespace are ignored.

    The pipeline never normalizes IDs, so these are the relationship failures that can be fixed upstream by rule.
    """

    def normalize_id(column: str) -> Column:
        return upper(regexp_replace(column, r"[\s\p{Z}]", "")).alias("loose_id")

    candidates_df = parent_df.groupBy(normalize_id(join_key)).agg(
        F.min(join_key).alias("suggested_value"), F.max(join_key).alias("other")
    )
    unambiguous_df = candidates_df.filter(col("suggested_value") == col("other"))
    key_counts_df = child_df.groupBy(col(join_key).alias("field_value")).agg(
        F.count("*").alias("occurrences")
    )
    matched_df = key_counts_df.select("*", normalize_id("field_value")).join(
        unambiguous_df, "loose_id"
    )
    repairable_df = matched_df.filter(col("field_value") != col("suggested_value"))
    return repairable_df.select("field_value", "suggested_value", "occurrences")


def check_feed_health(
    feeds: Mapping[str, DataFrame],
    baseline_weeks: int = 4,
    threshold_factor: int = 2,
    max_gap_days: int = 366,
) -> DataFrame:
    """Compare each feed's daily row count with the mean of its last ``baseline_weeks`` same weekdays with data.

    Each feed is a DataFrame with one time column. A missing file loads as an empty table and fails no
    declared check, so days are classified here: 'low' or 'high' beyond ``threshold_factor``, 'normal', or
    'no_baseline' in the first weeks. A gap of any length is one 'missing' row from ``day`` to
    ``last_day``. All feeds are checked over their combined date range; outlier dates more than
    ``max_gap_days`` away from the bulk of the rows are marked 'stray' and do not extend that range.
    """
    dates_df = union_all(
        feed_df.select(
            lit(feed).alias("feed"), to_date(feed_df.columns[0]).alias("day")
        )
        for feed, feed_df in feeds.items()
    )
    counts_df = materialize(
        dates_df.dropna().groupBy("feed", "day").agg(F.count("*").alias("row_count"))
    )
    start_date, end_date = (
        date_from_unix_date(lit(bound).cast("int"))
        for bound in _find_busiest_date_range(counts_df, max_gap_days)
    )
    daily_df = counts_df.withColumn("last_day", col("day"))
    in_range_df = daily_df.filter(col("day").between(start_date, end_date))

    # A gap's baseline is the highest weekday baseline among its first seven days.
    comparison_date = explode(sequence("day", least("last_day", date_add("day", 6))))
    periods_df = union_all(
        [in_range_df, _find_date_gaps(in_range_df, list(feeds), start_date, end_date)]
    ).withColumn("on", comparison_date)
    weekday_window = Window.partitionBy("feed", weekday("on")).orderBy("on")
    lagged_counts = [
        expr(f"lag(row_count, {offset}) IGNORE NULLS").over(weekday_window)
        for offset in range(1, baseline_weeks + 1)
    ]
    period_groups = periods_df.withColumn(
        "usual", sum(lagged_counts) / baseline_weeks
    ).groupBy("feed", "day", "last_day", "row_count")

    row_count = col("row_count")
    baseline = col("usual_count")
    status = (
        when(baseline.isNull(), "no_baseline")
        .when(row_count.isNull(), "missing")
        .when(row_count * threshold_factor < baseline, "low")
        .when(row_count > baseline * threshold_factor, "high")
        .otherwise("normal")
    )
    classified_df = (
        period_groups.agg(F.max("usual").alias("usual_count"))
        .withColumn("status", status)
        .fillna({"row_count": 0})
    )
    return union_all(
        [
            classified_df,
            daily_df.filter(~col("day").between(start_date, end_date)).withColumn(
                "status", lit("stray")
            ),
        ]
    )


def _find_busiest_date_range(
    counts_df: DataFrame, max_gap_days: int
) -> tuple[int | None, int | None]:
    """Split dates at gaps over ``max_gap_days`` and return the epoch-day bounds of the range with the most rows.

    The unpartitioned window stays small because it has at most one row per calendar day.
    """
    date_window = Window.orderBy("day")
    daily_df = counts_df.groupBy(unix_date("day").alias("day")).agg(
        F.sum("row_count").alias("rows")
    )
    flagged_df = daily_df.withColumn(
        "leaps", col("day") - lag("day").over(date_window) > max_gap_days
    )
    range_groups = flagged_df.withColumn(
        "run", count_if("leaps").over(date_window)
    ).groupBy("run")
    ranges_df = range_groups.agg(
        struct(
            F.sum("rows"), F.min("day").alias("first"), F.max("day").alias("last")
        ).alias("span")
    )
    return tuple(ranges_df.agg(F.max("span")["first"], F.max("span")["last"]).first())


def _find_date_gaps(
    counts_df: DataFrame, feeds: list[str], start_date: Column, end_date: Column
) -> DataFrame:
    """Return each feed's date ranges with no rows between ``start_date`` and ``end_date``."""
    feeds_df = create_literal_df(
        counts_df.sparkSession, ({"feed": feed} for feed in feeds), "feed string"
    )
    sentinels_df = feeds_df.withColumn(
        "day", explode(array(date_sub(start_date, 1), date_add(end_date, 1)))
    )
    next_date = lead("day").over(Window.partitionBy("feed").orderBy("day"))
    gaps_df = union_all([counts_df.select("feed", "day"), sentinels_df]).withColumn(
        "last_day", date_sub(next_date, 1)
    )
    return gaps_df.withColumn("day", date_add("day", 1)).filter("day <= last_day")
