"""Shared fixtures: one local Spark session for all tests, and the input data folders."""

import os

import pytest

from fillbook.session import build_session, configured
from fillbook.sources.tables import KEY_BUCKETS_SETTING, Table
from fillbook.sources.warehouse import Warehouse
from tests.builders import LARGE_SCALE_CONF
from tests.odd_book import write_edge_case_book


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Hundreds of tiny jobs gain nothing from the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(local_cores=os.cpu_count(), settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_folder(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_book(folder, seed=7)
    return str(folder)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def scanned_folders(spark, monkeypatch) -> list[set[str]]:
    """Record the folders read by each table scan, relative to the version folder. New tables get four buckets."""
    scans, original_scan = [], Table.__base__._scan

    def record_scan(table, folders, schema):
        scans.append({folder.partition("/")[2] for folder in folders})
        return original_scan(table, folders, schema)

    monkeypatch.setattr(Table.__base__, "_scan", record_scan)
    with configured(spark, {KEY_BUCKETS_SETTING: "4"}):
        yield scans
