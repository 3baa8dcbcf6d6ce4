"""Table control totals for verifying that a load or copy did not lose data."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, count, length, lit

from fillbook.functions.money import TOTAL_QUANTITY_TYPE, sum_or_zero
from fillbook.schemas import TIMESTAMP_TYPE


def compute_fingerprint(df: DataFrame) -> DataFrame:
    """Return a single row of control totals.

    Includes the row count, null count, total string length in code points, exact sum of all decimal
    values and latest timestamp.
    """
    return df.agg(*_totals(tuple(df.dtypes)))


@cache
def _totals(dtypes: tuple[tuple[str, str], ...]) -> tuple[Column, ...]:
    def get_columns(type_prefix: str) -> list[str]:
        return [name for name, dtype in dtypes if dtype.startswith(type_prefix)]

    null_timestamp = lit(None).cast(TIMESTAMP_TYPE)
    return (
        count("*").alias("stored_rows"),
        sum(count("*") - count(name) for name, _ in dtypes).alias("null_fields"),
        sum((sum_or_zero(length(name)) for name in get_columns("string")), lit(0))
        .cast("bigint")
        .alias("text_length"),
        sum(map(sum_or_zero, get_columns("decimal")), lit(0))
        .cast(TOTAL_QUANTITY_TYPE)
        .alias("decimal_sum"),
        array_max(
            array(null_timestamp, *map(F.max, get_columns(TIMESTAMP_TYPE)))
        ).alias("last_time"),
    )
