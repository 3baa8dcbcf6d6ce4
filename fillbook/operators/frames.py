"""Helpers for creating small DataFrames and combining DataFrames without Python workers."""

import json
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a job report. Dates and decimals are serialized as strings."""
    payload = json.dumps({"rows": list(rows)}, default=str)
    parsed = from_json(
        lit(payload), f"rows array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed["rows"]))


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame too large for a literal (e.g. one row per file), with size statistics for join planning."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_literal_df(spark, [], schema).where(lit(False))


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> set[date | None]:
    """Collect the distinct values of a date expression. Dates have low cardinality, so the result is small."""
    return {value for (value,) in df.select(date_col).distinct().collect()}
