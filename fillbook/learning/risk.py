"""Prediction of high-severity risk events per customer.

Training uses features as of ``cutoff - horizon`` and labels from between that date and the cutoff.
Data timestamped at or after the cutoff is excluded to prevent leakage.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log1p,
    to_date,
)

from fillbook.functions.calendar import start_of_day
from fillbook.operators.frames import create_literal_df
from fillbook.sources.scratch import materialize


@dataclass(frozen=True)
class HighRiskPredictor:
    """A logistic regression over the cleaned ``users``, ``trades`` and risk ``events`` of a book."""

    users: DataFrame
    trades: DataFrame
    events: DataFrame
    horizon: timedelta

    def train(self, cutoff: date, model_path: str) -> None:
        """Fit the model on data before ``cutoff`` and save it to ``model_path``, which must not already exist."""
        start = cutoff - self.horizon
        examples = self.with_outcome(self._known_at(start), start).select(
            "features",
            col("actual").cast("double").alias("label"),
            lit(1.0).alias("weight"),
        )
        training = materialize(examples.unionByName(self._prior())).withColumn(
            "features", array_to_vector("features")
        )
        LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4, weightCol="weight").fit(
            training
        ).save(model_path)

    def predict(self, cutoff: date, model_path: str) -> DataFrame:
        """Load the saved model and score every customer whose account was opened before ``cutoff``."""
        features = self._known_at(cutoff).withColumn(
            "features", array_to_vector("features")
        )
        scored = LogisticRegressionModel.load(model_path).transform(features)
        return scored.select(
            "user_id",
            "prior_high_events",
            vector_to_array("probability")[1].alias("probability"),
        )

    def with_outcome(self, customers: DataFrame, cutoff: date) -> DataFrame:
        """Add the ``actual`` label: whether the customer had a high-severity event in the horizon from ``cutoff``."""
        event_time = col("event_occurred_at")
        in_horizon = (event_time >= start_of_day(cutoff)) & (
            event_time < start_of_day(cutoff + self.horizon)
        )
        positives = (
            self.events.filter(in_horizon & (col("severity") == "high"))
            .select("user_id")
            .distinct()
        )
        return customers.join(
            positives.withColumn("actual", lit(True)), "user_id", "left"
        ).fillna({"actual": False})

    def _known_at(self, cutoff: date) -> DataFrame:
        """Build each customer's features from data before ``cutoff``."""
        cutoff_ts = start_of_day(cutoff)
        trades = self.trades.filter(col("traded_at") < cutoff_ts)
        (first_day,) = trades.agg(to_date(F.min("traded_at"))).first()
        accounts = (
            self.users.filter(col("created_at") < cutoff_ts)
            .groupBy("user_id")
            .agg(
                datediff(
                    lit(cutoff), greatest(to_date(F.min("created_at")), lit(first_day))
                ).alias("days_seen"),
                F.min("risk_profile").alias("risk_profile"),
                F.min("account_type").alias("account_type"),
            )
        )
        trade_stats = trades.groupBy("user_id").agg(
            count("*").alias("orders"),
            avg(F.abs("notional_value")).cast("double").alias("order_size"),
        )
        event_counts = (
            self.events.filter(col("event_occurred_at") < cutoff_ts)
            .groupBy("user_id")
            .agg(
                count("*").alias("events"),
                count_if(col("severity") == "high").alias("prior_high_events"),
                count_if(col("severity") == "medium").alias("medium_events"),
            )
        )
        joined = (
            accounts.join(trade_stats, "user_id", "left")
            .join(event_counts, "user_id", "left")
            .fillna(0)
        )
        return joined.select(
            "user_id", "prior_high_events", array(self._features()).alias("features")
        )

    def _features(self) -> list[Column]:
        # Normalize counts to rates per horizon, because the history is longer at scoring time than in training.
        num_horizons = greatest(col("days_seen") / self.horizon.days, lit(0.25))
        count_cols = ("orders", "events", "prior_high_events", "medium_events")
        indicators = (
            ("risk_profile", "high"),
            ("risk_profile", "moderate"),
            ("account_type", "institutional"),
        )
        return [
            *(log1p(col(name) / num_horizons) for name in count_cols),
            log1p("order_size"),
            *(
                col(column).eqNullSafe(value).cast("double")
                for column, value in indicators
            ),
        ]

    def _prior(self) -> DataFrame:
        """Return a pseudo-observation of weight 0.5 per class (Jeffreys prior), so training works with no history."""
        zero_vector = [0.0] * len(self._features())
        rows = (
            {"features": zero_vector, "label": label, "weight": 0.5}
            for label in (0.0, 1.0)
        )
        return create_literal_df(
            self.users.sparkSession,
            rows,
            "features array<double>, label double, weight double",
        )
