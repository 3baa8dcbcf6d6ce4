"""Machine learning jobs over a folder of Parquet inputs. Predictive jobs are backtested on a holdout period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fillbook.learning import anomalies, event_types, forecast, segments
from fillbook.learning.risk import HighRiskPredictor
from fillbook.models.book import Book
from fillbook.sources.scratch import new_scratch_path


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers into up to five clusters by trading behaviour."""
    return segments.cluster_customers(Book.from_folder(spark, folder).fills)


def trade_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each fill for anomalies in size, price, hour and instrument."""
    book = Book.from_folder(spark, folder)
    return anomalies.score_trade_anomalies(book.fills, book.users, book.instruments)


def high_risk_prediction(
    spark: SparkSession,
    folder: str,
    cutoff: date = date(2025, 5, 1),
    horizon: timedelta = timedelta(days=61),
) -> DataFrame:
    """Return each customer's probability of a high-severity event in the ``horizon`` from ``cutoff``, and the outcome."""
    book = Book.from_folder(spark, folder)
    predictor = HighRiskPredictor(book.users, book.trades, book.risk_events, horizon)
    model_path = new_scratch_path(spark, "high-risk-model")
    predictor.train(cutoff, model_path)
    predictions = predictor.with_outcome(predictor.predict(cutoff, model_path), cutoff)
    return predictions.select("user_id", "prior_high_events", "actual", "probability")


def event_type_from_description(
    spark: SparkSession, folder: str, train_before: date = date(2025, 5, 1)
) -> DataFrame:
    """Predict the type of each holdout or unlabelled risk event from its description alone."""
    return event_types.classify_event_descriptions(
        Book.from_folder(spark, folder).risk_events, train_before
    )


def volume_forecast(
    spark: SparkSession, folder: str, start: date = date(2025, 6, 17)
) -> DataFrame:
    """Return each instrument's forecast and actual daily fill counts for the two weeks from ``start``."""
    return forecast.forecast_volume(Book.from_folder(spark, folder).fills, start)
