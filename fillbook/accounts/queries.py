"""Account analytics queries over a directory of Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from fillbook.accounts import cash, currency, positions, valuation
from fillbook.markets.prices import daily_price_bars, rolling_volatility
from fillbook.models.book import Book
from fillbook.sources.scratch import new_scratch_path


def daily_cash_balances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each account's running cash balance by day."""
    book = Book.from_folder(spark, input_dir)
    return cash.daily_cash_balances(book.fills, book.transactions)


def client_monthly_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write monthly customer statements partitioned by month and read them back."""
    book = Book.from_folder(spark, input_dir)
    statements = cash.build_monthly_statements(
        book.fills, book.transactions, book.users
    )
    return cash.write_statements(
        statements, new_scratch_path(spark, "statements")
    ).read()


def settlement_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile fills against settlements, flagging missing, duplicate and mismatched records."""
    book = Book.from_folder(spark, input_dir)
    return cash.reconcile_settlements(book.fills, book.transactions)


def open_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's net positions, valued at the last traded price."""
    return positions.open_positions(Book.from_folder(spark, input_dir).fills)


def fifo_realized_pnl(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute FIFO realized P&L per account and instrument."""
    return positions.compute_fifo_realized_pnl(Book.from_folder(spark, input_dir).fills)


def usd_notional_by_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each customer's USD notional using the exchange rate as of each trade."""
    book = Book.from_folder(spark, input_dir)
    return currency.usd_notional_by_customer(book.fills, book.instruments)


def daily_account_valuation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each account's mark-to-market value, exposure and daily P&L at the close of each trading day."""
    return valuation.daily_account_valuation(Book.from_folder(spark, input_dir).fills)


def portfolio_value_at_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each account's one-day value at risk (VaR) at 95% confidence using historical simulation."""
    fills = Book.from_folder(spark, input_dir).fills
    return valuation.value_at_risk(
        positions.open_positions(fills), rolling_volatility(daily_price_bars(fills))
    )
