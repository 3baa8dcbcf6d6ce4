"""Equi-joins for large tables with skewed or null join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least


def lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    also: Column | None = None,
) -> DataFrame:
    """Join fact rows to a lookup table with one or a few rows per key, allowing AQE skew join optimization.

    ``also`` is an additional join condition. No join strategy is forced: Spark broadcasts a small side,
    and otherwise splits skewed partitions across tasks. It skips that split if an aggregation before or
    after the join shares the join's partitioning. To avoid this, the join uses ``least(key, key)``, which
    has the same value but is a different expression to the planner. Spark then cannot infer that null
    keys never match, so explicit ``IS NOT NULL`` filters are added for predicate pushdown.
    """
    right_keys = {
        key: f"_right_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    conditions = [
        least(key, key) == least(right_key, right_key)
        for key, right_key in right_keys.items()
    ]
    if also is not None:
        conditions.append(also)
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in right_keys)
    fact_df = (
        fact_df.filter(keys_not_null) if how in ("inner", "left_semi") else fact_df
    )
    return fact_df.join(
        lookup_df.filter(keys_not_null).withColumnsRenamed(right_keys), conditions, how
    ).drop(*right_keys.values())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe key equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
