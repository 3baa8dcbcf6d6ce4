"""Skew-resistant running totals, as-of joins and trailing windows.

A window partitioned by key sorts each key in a single task. To avoid that for hot keys, their rows
are first range-partitioned into consecutive slices. Each slice gets one opening row that aggregates
the key's earlier slices, and the window then runs per key and slice. Other keys are not sliced.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fillbook.functions.money import zero_if_null
from fillbook.operators.frames import union_all
from fillbook.sources.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.fillbook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add named aggregate columns computed over each key's rows, sorted ascending by ``order_cols``.

    ``sums`` are running sums and ``latest`` the last non-null values, up to and including the current
    row; ``totals`` are sums over all of the key's rows. Rows that tie on ``order_cols`` are accumulated
    one at a time in arbitrary order, so they should be interchangeable.
    """
    aggregates = _RunningAggregates(sums or {}, latest or {}, totals or {})
    input_df = df.withColumns(
        {**aggregates.inputs(), "_slice": lit(0), "_opening": lit(False)}
    )
    if hot_key_hashes := _find_hot_key_hashes(df, keys):
        is_hot = xxhash64(*keys).isin(hot_key_hashes)
        sliced_df = _assign_range_slices(input_df.filter(is_hot), [*keys, *order_cols])
        slice_agg_df = sliced_df.groupBy(*keys, "_slice").agg(
            *aggregates.per_slice(order_cols)
        )
        opening_df = slice_agg_df.withColumns(
            aggregates.opening(Window.partitionBy(*keys).orderBy("_slice"))
        )
        input_df = union_all(
            [
                input_df.filter(~is_hot),
                sliced_df,
                opening_df.withColumn("_opening", lit(True)),
            ]
        )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        desc("_opening"), *order_cols
    )
    return (
        input_df.withColumns(aggregates.within(slice_window))
        .filter(~col("_opening"))
        .drop("_slice", "_opening")
    )


def as_of_join(
    probe_df: DataFrame, state_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each probe row to the latest state for its key at or before its ``time_col``.

    Ties between states with the same timestamp go to the greatest value columns. The joined columns
    are null if the probe row has no matching state, a null key or a null timestamp.
    """
    value_cols = [
        column for column in state_df.columns if column not in (*keys, time_col)
    ]
    valid_state_df = state_df.dropna(subset=[*keys, time_col]).select(
        *keys, time_col, struct(*value_cols).alias("_state")
    )
    order_cols = [time_col, "_probe", "_state"]
    joined_df = with_running_aggregates(
        _build_timeline(probe_df, valid_state_df),
        keys,
        order_cols,
        latest={"_found": col("_state")},
    )
    return joined_df.filter("_probe").select(*probe_df.columns, "_found.*")


def with_trailing_totals(
    probe_df: DataFrame,
    fact_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    latest_time: str | None = None,
) -> DataFrame:
    """For each probe row, sum the value columns of its key's facts in ``(time_col - duration, time_col]``.

    Each fact is added to a running total and subtracted ``duration`` later, so the cost is linear regardless
    of window size; a range join would pair each probe row with every fact in its window. Empty windows sum to 0.
    ``latest_time`` names an extra column for the latest fact's timestamp, even if it precedes the window.
    """
    value_cols = [
        column for column in fact_df.columns if column not in (*keys, time_col)
    ]
    is_expiry = col("_leaves")
    event_time = col(time_col)
    events_df = fact_df.dropna(subset=[*keys, time_col]).withColumn(
        "_leaves", explode(lit([False, True]))
    )
    timeline_df = _build_timeline(
        probe_df,
        events_df.withColumn(
            time_col, when(is_expiry, event_time + lit(duration)).otherwise(event_time)
        ),
    )
    sums = {
        name: when(is_expiry, -col(name)).otherwise(col(name)) for name in value_cols
    }
    latest = {latest_time: when(~is_expiry, event_time)} if latest_time else {}
    totals_df = with_running_aggregates(
        timeline_df, keys, [time_col, "_probe"], sums, latest
    ).filter("_probe")
    return totals_df.select(
        *probe_df.columns,
        *(zero_if_null(name).alias(name) for name in value_cols),
        *latest,
    )


def _build_timeline(probe_df: DataFrame, events_df: DataFrame) -> DataFrame:
    return union_all(
        [
            probe_df.withColumn("_probe", lit(True)),
            events_df.withColumn("_probe", lit(False)),
        ]
    )


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the largest hot keys, at most one per shuffle partition. Any other key fits an average task."""
    conf = df.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    hot_keys_df = (
        df.groupBy(xxhash64(*keys).alias("key"))
        .count()
        .filter(col("count") > threshold)
    )
    top_keys_df = hot_keys_df.orderBy(desc("count")).limit(
        int(conf.get("spark.sql.shuffle.partitions"))
    )
    return [row.key for row in top_keys_df.collect()]


def _assign_range_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Assign slice IDs by range partition, materializing them because sampled range bounds vary between runs."""
    # Breaking ties by input partition ID distributes even identical rows, and is stable across task retries.
    partitioned_df = df.withColumn("_slice", spark_partition_id()).repartitionByRange(
        *order_cols, "_slice"
    )
    return materialize(partitioned_df.withColumn("_slice", spark_partition_id()))


@dataclass(frozen=True)
class _RunningAggregates:
    """Expressions for :func:`with_running_aggregates`. Each is computed in place under its output column name."""

    sums: Mapping[str, Column]
    latest: Mapping[str, Column]
    totals: Mapping[str, Column]

    def inputs(self) -> dict[str, Column]:
        return {**self.sums, **self.latest, **self.totals}

    def per_slice(self, order_cols: Sequence[str]) -> list[Column]:
        """Return the partial aggregates that a slice contributes to the key's other slices."""
        sum_exprs = [F.sum(name).alias(name) for name in (*self.sums, *self.totals)]
        return sum_exprs + [
            max_by(name, when(isnotnull(name), struct(*order_cols))).alias(name)
            for name in self.latest
        ]

    def opening(self, key_window: WindowSpec) -> dict[str, Column]:
        """Return the opening row's expressions: running values over earlier slices and totals over all slices."""
        full_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self._running(key_window, last_row=-1) | {
            name: F.sum(name).over(full_window) for name in self.totals
        }

    def within(self, slice_window: WindowSpec) -> dict[str, Column]:
        """Return the output expressions for a slice's rows. A key without an opening row has only one slice."""
        full_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {
            name: coalesce(
                F.max(when(col("_opening"), col(name))).over(full_window),
                F.sum(name).over(full_window),
            )
            for name in self.totals
        }
        return self._running(slice_window, last_row=Window.currentRow) | totals

    def _running(self, window: WindowSpec, last_row: int) -> dict[str, Column]:
        running_window = window.rowsBetween(Window.unboundedPreceding, last_row)
        sums = {name: F.sum(name).over(running_window) for name in self.sums}
        return sums | {
            name: last(name, ignorenulls=True).over(running_window)
            for name in self.latest
        }
