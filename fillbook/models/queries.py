"""Entry points that compute each model from a folder of Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from fillbook.models import volume
from fillbook.models.book import Book
from fillbook.sources.warehouse import Warehouse


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer accounts with a non-null id and normalized text columns."""
    return Book.from_folder(spark, folder).users


def clean_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Return instruments with a non-null id and normalized symbol, type and currency."""
    return Book.from_folder(spark, folder).instruments


def clean_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with a non-null id, normalized side and status, and exact notional value."""
    return Book.from_folder(spark, folder).trades


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions with a non-null id and normalized type and ``trade_id``."""
    return Book.from_folder(spark, folder).transactions


def clean_risk_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return risk events with a non-null id and normalized type, severity and ``trade_id``."""
    return Book.from_folder(spark, folder).risk_events


def trading_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily fill counts, quantities, notional and price range per instrument."""
    return Book.from_folder(spark, folder).trading_volume


def symbol_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the all-time trade count, notional and mean daily price per symbol."""
    return volume.aggregate_symbol_volume(trading_volume(spark, folder))


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return unrounded trading, fee and deposit totals per customer."""
    return Book.from_folder(spark, folder).customer_activity


def customer_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return the customer mart: rounded totals, risk counts and value segment."""
    return _store_and_read_mart(
        "mart_customer_activity", Book.from_folder(spark, folder).customer_mart
    )


def risk_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return the risk mart: event counts, trading totals, tier and score."""
    return _store_and_read_mart(
        "mart_risk_signals", Book.from_folder(spark, folder).risk_mart
    )


def _store_and_read_mart(table_name: str, mart: DataFrame) -> DataFrame:
    warehouse = Warehouse.temporary(mart.sparkSession)
    warehouse.store("marts", {table_name: mart})
    return warehouse.table(table_name)
