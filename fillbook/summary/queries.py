"""Ranking, daily summary and insight queries over a folder of Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from fillbook.models.book import Book
from fillbook.plans.build import build_from_folder
from fillbook.sources.parquet import read_input
from fillbook.summary import insights, rankings, replies
from fillbook.summary.bundle import build_outline, build_summary, store_summary
from fillbook.summary.context import EmptySummaryError, render_entries, write_context
from fillbook.summary.service import ChatService

DEFAULT_EXECUTION_DATE = "2025-07-01"


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by traded notional, with their segment and risk counts."""
    return rankings.top_customers(Book.from_folder(spark, folder).customer_mart)


def risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all flagged customers by risk score, descending."""
    return rankings.risk_ranking(Book.from_folder(spark, folder).risk_mart)


def top_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five symbols by traded notional."""
    return rankings.top_instruments(Book.from_folder(spark, folder).trading_volume)


def customers_by_notional(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the full customer mart by traded notional, descending."""
    return rankings.customers_by_notional(Book.from_folder(spark, folder).customer_mart)


def risk_by_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the full risk mart by risk event count, descending."""
    return rankings.risk_by_event_count(Book.from_folder(spark, folder).risk_mart)


def summary_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the models, store the three summary sections, and return an outline of the stored entries."""
    warehouse = build_from_folder(spark, folder)
    return build_outline(store_summary(warehouse, build_summary(warehouse)))


def insight_context(
    spark: SparkSession, folder: str, execution_date: str = DEFAULT_EXECUTION_DATE
) -> DataFrame:
    """Write the summary as an LLM context document and return each entry's JSON.

    If both marts are empty, no document is written and the result is empty.
    """
    warehouse = build_from_folder(spark, folder)
    summary = store_summary(warehouse, build_summary(warehouse))
    entries = render_entries(summary, execution_date)
    try:
        write_context(summary, execution_date, f"{warehouse.path}/context")
    except EmptySummaryError:
        return entries.filter("false")
    return entries


def generate_insights(
    spark: SparkSession, folder: str, execution_date: str = DEFAULT_EXECUTION_DATE
) -> DataFrame:
    """Send the summary to the LLM configured in the environment, then store and return the insight."""
    warehouse = build_from_folder(spark, folder)
    summary = store_summary(warehouse, build_summary(warehouse))
    insight_log = insights.get_insight_log(warehouse)
    insight_log.append(
        insights.generate_insights(
            summary, execution_date, ChatService.from_environment()
        )
    )
    return insight_log.read()


def parse_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Parse stored LLM replies into insight records, flagging invalid replies."""
    return replies.parse_insights(read_input(spark, folder, "insight_replies"))


def latest_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid insight per execution date, with the failed attempt count and token usage."""
    return replies.latest_insights(parse_insights(spark, folder))


def insight_fact_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flag stored insights that mention nonexistent accounts or cite accounts with no risk events as risky."""
    book = Book.from_folder(spark, folder)
    return replies.fact_check(parse_insights(spark, folder), book.users, book.risk_mart)
