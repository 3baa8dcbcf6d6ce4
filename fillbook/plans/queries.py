"""Warehouse jobs that read a directory of Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from fillbook.plans.build import build_from_folder, build_model_inventory


def build_models(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the nine models and return the layer, materialization and size of each."""
    return build_model_inventory(build_from_folder(spark, input_dir))
