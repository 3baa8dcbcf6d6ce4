"""Exact medians for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fillbook.operators.running import with_running_aggregates


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` and ``median`` of non-null values per group, averaging the middle two for even counts.

    Spark's built-in ``median`` collects a group's values in one buffer and returns a floating-point result.
    This function ranks a histogram of the values by cumulative count instead, and keeps decimals exact.
    """
    histogram = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("alike"))
    )
    frequency = col("alike")
    cumulative_count = col("through")
    total_count = col("count")
    ranked = with_running_aggregates(
        histogram,
        keys,
        [value_col],
        sums={"through": frequency},
        totals={"count": frequency},
    )
    middle = ranked.filter(
        (2 * cumulative_count >= total_count)
        & (2 * (cumulative_count - frequency) <= total_count)
    )
    return middle.groupBy(*keys, "count").agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median")
    )
