"""Surveillance jobs over a folder of Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from fillbook.accounts.positions import open_positions
from fillbook.models.book import Book
from fillbook.surveillance import events, networks, signals


def rapid_trading_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return account-days with five or more fills in ten minutes, and whether monitoring reported them."""
    book = Book.from_folder(spark, folder)
    return signals.detect_rapid_trading(book.fills, book.risk_events)


def large_position_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return periods in which a position's exposure exceeded 100,000, and whether monitoring reported them."""
    book = Book.from_folder(spark, folder)
    return signals.large_position_signals(book.fills, book.risk_events)


def concentration_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's exposure concentration, and whether monitoring reported it."""
    book = Book.from_folder(spark, folder)
    return signals.concentration_signals(open_positions(book.fills), book.risk_events)


def quick_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales made within ten minutes of the same account's purchase of the same instrument."""
    return signals.quick_reversals(Book.from_folder(spark, folder).fills)


def dormant_account_wakeups(spark: SparkSession, folder: str) -> DataFrame:
    """Return account reactivations after 45 or more inactive days, and whether monitoring reported them."""
    book = Book.from_folder(spark, folder)
    return signals.detect_dormant_reactivations(book.fills, book.risk_events)


def pass_through_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Return withdrawals of funds deposited in the preceding week with little or no trading."""
    book = Book.from_folder(spark, folder)
    return signals.detect_pass_through_withdrawals(book.transactions, book.fills)


def risk_events_by_asset_class(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize risk events by asset class and event type."""
    book = Book.from_folder(spark, folder)
    return events.risk_events_by_asset_class(
        book.risk_events, book.trades, book.instruments
    )


def trading_before_risk_events(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each risk event with the customer's trading activity in the preceding three days."""
    book = Book.from_folder(spark, folder)
    return events.with_pre_event_trading(book.risk_events, book.fills)


def risk_tier_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each customer entered each risk tier."""
    book = Book.from_folder(spark, folder)
    return events.risk_tier_changes(book.risk_events, book.users)


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible stratified sample of 25 risk events per month and severity for manual review."""
    return events.audit_sample(Book.from_folder(spark, folder).risk_events)


def coordinated_buyer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of accounts that repeatedly buy the same instrument in the same second."""
    return networks.find_coordinated_buyer_pairs(Book.from_folder(spark, folder).fills)


def coordinated_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into rings, the connected components of the coordinated-buying graph."""
    return networks.find_coordinated_rings(coordinated_buyer_pairs(spark, folder))


def hops_from_critical_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts linked to a critical-risk customer by coordinated buying, with their hop distance."""
    risk_mart = Book.from_folder(spark, folder).risk_mart
    return networks.compute_hops_from_critical_users(
        coordinated_buyer_pairs(spark, folder), risk_mart
    )


def risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate known risk scores over the customer-instrument graph to find nodes with high-risk neighbors."""
    book = Book.from_folder(spark, folder)
    return networks.propagate_risk(book.fills, book.risk_mart)
