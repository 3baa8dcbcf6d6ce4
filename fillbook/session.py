"""Spark session defaults and job submission helpers."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session, in local mode if ``local_cores`` is set or else on the spark-submit master."""
    local_conf = {
        "spark.master": f"local[{local_cores}]",
        "spark.sql.shuffle.partitions": str(local_cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "2048",
        "spark.ui.showConsoleProgress": "false",
    }
    merged_conf = {
        **DEFAULT_SPARK_CONF,
        **(local_conf if local_cores else {}),
        **(settings or {}),
    }
    return (
        SparkSession.builder.appName("fillbook").config(map=merged_conf).getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a small number of items in a thread pool so their Spark jobs run concurrently.

    Results preserve the order of ``items``. Exceptions are raised only after all calls have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def ship_module_to_executors(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
