"""Dashboard tables built from a folder of Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from fillbook.models.book import Book
from fillbook.reports import customers, trading


def volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trading volume by month, asset class and currency, including all subtotals."""
    return trading.volume_rollup(Book.from_folder(spark, folder).trading_volume)


def order_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count filled, pending and cancelled orders by month, account type and asset class."""
    book = Book.from_folder(spark, folder)
    return trading.order_fill_rates(book.trades, book.users, book.instruments)


def weekly_traders_by_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count weekly active and new traders by declared risk profile and asset class."""
    book = Book.from_folder(spark, folder)
    return trading.count_weekly_traders(book.fills, book.users, book.instruments)


def fee_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate transaction amounts and fee revenue by month, account type and transaction type."""
    book = Book.from_folder(spark, folder)
    return trading.fee_revenue(book.transactions, book.users)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each monthly cohort that trades in its sign-up month and each later month."""
    book = Book.from_folder(spark, folder)
    return customers.cohort_retention(book.users, book.fills)


def top_customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's top ten customers by notional, with their share of the country total."""
    return customers.top_customers_per_country(
        Book.from_folder(spark, folder).customer_mart
    )


def segment_tier_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customers by declared risk profile, value segment and observed risk tier."""
    book = Book.from_folder(spark, folder)
    return customers.segment_tier_matrix(book.users, book.customer_mart, book.risk_mart)
