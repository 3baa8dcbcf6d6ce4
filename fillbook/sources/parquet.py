"""Readers for Parquet input tables, each stored as a ``<table_name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from fillbook.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, without schema inference."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def read_input_stream(
    spark: SparkSession,
    landing_path: str,
    table_name: str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream an input table's Parquet files from ``landing_path`` using its declared schema."""
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_path)
    )
