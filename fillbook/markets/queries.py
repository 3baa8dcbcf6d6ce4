"""Market analytics over a folder of Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from fillbook.markets import activity, prices
from fillbook.models.book import Book
from fillbook.sources.warehouse import Warehouse


def daily_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return OHLC prices and VWAP per instrument and day."""
    return prices.daily_price_bars(Book.from_folder(spark, folder).fills)


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily returns, 20-bar rolling volatility and drawdown per instrument."""
    return prices.rolling_volatility(daily_price_bars(spark, folder))


def instrument_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise return correlations to reveal concentration risk across symbols."""
    return prices.compute_return_correlation(daily_price_bars(spark, folder))


def off_market_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Return fills priced more than 10% away from the instrument's daily median."""
    return prices.detect_off_market_fills(Book.from_folder(spark, folder).fills)


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return days on which an instrument's notional exceeds three times its mean over the prior four weeks."""
    return activity.detect_volume_spikes(Book.from_folder(spark, folder).fills)


def approx_active_traders(spark: SparkSession, folder: str) -> DataFrame:
    """Store a trader sketch per instrument and day, and estimate 30-day distinct traders from them."""
    warehouse = Warehouse.temporary(spark)
    sketches = activity.daily_trader_sketches(Book.from_folder(spark, folder).fills)
    warehouse.store("marts", {"daily_trader_sketches": sketches})
    return activity.estimate_rolling_traders(warehouse.table("daily_trader_sketches"))


def approx_trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail trade sizes per asset class and month, for setting large-position limits."""
    book = Book.from_folder(spark, folder)
    return activity.estimate_trade_size_quantiles(book.fills, book.instruments)


def approx_heavy_traders(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts with at least 5% of an instrument's fills, based on approximate counts."""
    return activity.find_heavy_traders(Book.from_folder(spark, folder).fills)
