"""Incremental jobs over a folder of Parquet inputs. Each runs an initial load and then applies updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fillbook.incremental.marts import (
    CustomerMart,
    DailyVolumeMart,
    find_segment_changes,
)
from fillbook.incremental.profiles import (
    ProfileHistory,
    build_profile_history,
    aggregate_volume_by_profile,
)
from fillbook.incremental.trades import TradeStore, split_into_batches
from fillbook.models.book import Book
from fillbook.session import run_concurrently
from fillbook.sources.parquet import read_input
from fillbook.sources.scratch import new_scratch_path


def incremental_trading_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Apply trade updates to the daily volume mart, rebuilding only the affected days."""
    mart = DailyVolumeMart(
        Book.from_folder(spark, folder), new_scratch_path(spark, "volume")
    )
    return _apply_update_batches(
        mart, read_input(spark, folder, "trade_updates"), batches=2
    )


def incremental_customer_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Apply trade updates to the customer mart, recomputing only the affected customers."""
    mart = CustomerMart(
        Book.from_folder(spark, folder), new_scratch_path(spark, "customers")
    )
    return _apply_update_batches(
        mart, read_input(spark, folder, "trade_updates"), batches=1
    )


def segment_changes_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers whose value segment changes once the pending trade updates are applied."""
    book = Book.from_folder(spark, folder)
    return find_segment_changes(
        book.trades, read_input(spark, folder, "trade_updates"), book.users
    )


def risk_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history from the earlier profile extracts, then merge in the latest extract."""
    extracts = read_input(spark, folder, "profile_extracts")
    (max_extracted_at,) = extracts.agg(F.max("extracted_at").cast("string")).first()
    is_latest = col("extracted_at") == lit(max_extracted_at).cast("timestamp_ntz")
    history = ProfileHistory(spark, new_scratch_path(spark, "profiles"))
    history.merge(extracts.filter(~is_latest))
    history.merge(extracts.filter(is_latest))
    return history.table.read()


def volume_by_profile_at_trade_time(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly trading volume by risk profile as of trade time, rather than the current profile."""
    history = build_profile_history(read_input(spark, folder, "profile_extracts"))
    return aggregate_volume_by_profile(Book.from_folder(spark, folder).fills, history)


def _apply_update_batches(
    mart: DailyVolumeMart | CustomerMart, updates: DataFrame, batches: int
) -> DataFrame:
    spark = updates.sparkSession
    store = TradeStore(spark, new_scratch_path(spark, "trades"))
    run_concurrently(
        spark, lambda build: build(), [mart.build, lambda: store.load(mart.book.trades)]
    )
    for batch in split_into_batches(updates, batches):
        store.merge(batch, dependents=[mart.refresh])
    return mart.table.read()
