"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from fillbook.sources.files import make_temporary_folder, temporary_folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``. What is written there lasts until the application or scope ends."""
    return f"{_scope.get() or _get_run_folder(spark, _get_checkpoint_folder(spark))}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the block, so a stream does not accumulate them."""
    with temporary_folder(
        spark, _get_run_folder(spark, _get_checkpoint_folder(spark))
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to the system temp folder only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@cache
def _get_run_folder(spark: SparkSession, checkpoint_folder: str) -> str:
    return make_temporary_folder(spark, checkpoint_folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage. Unlike a checkpoint, the table has accurate size statistics for
    join planning and supports column pruning.
    """
    return _materialize_at(new_scratch_path(df.sparkSession, "rows"), df)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with the aggregate ``metrics`` observed during the write."""
    return _materialize_with_metrics_at(
        new_scratch_path(df.sparkSession, "rows"), df, metrics
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(df, rows_written=count("*"))
    return materialized_df, metrics["rows_written"]


class AppendableScratchTable:
    """An append-only scratch table whose parts are all read in a single scan."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "log")
        self._parts, self._schema = 0, None

    def add(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Append ``df`` as a new part and return that part with its metrics, like :func:`materialize_with_metrics`."""
        self._parts, self._schema = self._parts + 1, df.schema
        return _materialize_with_metrics_at(
            f"{self._folder}/{self._parts}", df, metrics
        )

    def read(self) -> DataFrame:
        """Read all parts appended so far."""
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(self._folder)
        )


def _materialize_at(path: str, df: DataFrame) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _materialize_with_metrics_at(
    path: str, df: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    materialized_df = _materialize_at(
        path,
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items())),
    )
    return materialized_df, observation.get
