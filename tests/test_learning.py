"""Tests that the ML models are accurate on held-out data and do not leak future data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, to_date

from fillbook.learning import queries
from fillbook.learning.anomalies import FEATURES, score_trade_anomalies
from fillbook.learning.event_types import classify_event_descriptions
from fillbook.learning.forecast import forecast_volume
from fillbook.learning.risk import HighRiskPredictor
from fillbook.learning.segments import cluster_customers
from fillbook.models.book import Book
from tests.builders import make_book, make_risk_event, instrument, make_trade, user
from tests.comparison import assert_same_rows, collect_sorted_rows

MAY = date(2025, 5, 1)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_clusters_explain_half_of_the_variance(spark, data_root, size):
    clusters_pdf = queries.customer_clusters(spark, f"{data_root}/{size}").toPandas()
    log_features = np.log(
        [clusters_pdf.fills, clusters_pdf.avg_trade_size, clusters_pdf.instruments + 1]
    )
    features = np.column_stack([clusters_pdf.sell_share, *log_features])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids, labels = np.unique(clusters_pdf.cluster_id, return_inverse=True)
    centroids = np.array(
        [features[labels == index].mean(axis=0) for index in range(len(cluster_ids))]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert len(cluster_ids) <= 5
    assert ((features - centroids[labels]) ** 2).sum() <= (features**2).sum() / 2
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.9


def test_customers_with_identical_features_share_a_cluster(spark):
    base_trades = [make_trade(user_id=user_id) for user_id in "abc"] + [
        make_trade(user_id=None),
        make_trade(user_id="unpriced", price="0"),
    ]
    assert (
        collect_sorted_rows(
            cluster_customers(make_book(spark, trades=base_trades).fills).select(
                "cluster_id"
            )
        )
        == [(0,)] * 3
    )
    clusters_df = cluster_customers(
        make_book(
            spark,
            trades=[*base_trades, make_trade("sell", user_id="d", instrument_id=None)],
        ).fills
    )
    cluster_by_user = dict(clusters_df.select("user_id", "cluster_id").collect())
    assert (
        cluster_by_user["a"]
        == cluster_by_user["b"]
        == cluster_by_user["c"]
        != cluster_by_user["d"]
    )


def test_high_risk_prediction_meets_auc_and_calibration_thresholds(spark, large_folder):
    predictions_pdf = queries.high_risk_prediction(spark, large_folder).toPandas()
    positives = predictions_pdf.actual.sum()
    negatives = (~predictions_pdf.actual).sum()
    roc_auc = (
        predictions_pdf.probability.rank()[predictions_pdf.actual].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert (
        predictions_pdf.user_id.is_unique
        and predictions_pdf.probability.between(0, 1).all()
    )
    assert roc_auc >= 0.70
    assert (
        0.5 <= predictions_pdf.probability.mean() / predictions_pdf.actual.mean() <= 2
    )


def test_high_risk_prediction_does_not_leak_future_data(spark, sample_folder, tmp_path):
    book = Book.from_folder(spark, sample_folder)

    def train_and_predict(model_name, trades_df, events_df):
        predictor = HighRiskPredictor(
            book.users, trades_df, events_df, timedelta(days=61)
        )
        predictor.train(MAY, str(tmp_path / model_name))
        return predictor.predict(MAY, str(tmp_path / model_name)).collect()

    pre_cutoff_dfs = book.trades.where(
        to_date("traded_at") < MAY
    ), book.risk_events.where(to_date("event_occurred_at") < MAY)
    assert_same_rows(
        train_and_predict("all", book.trades, book.risk_events),
        train_and_predict("past", *pre_cutoff_dfs),
    )


def test_outcome_window_includes_start_and_excludes_end(spark, tmp_path):
    event_times = {
        "before": "2025-04-30 23:59:59",
        "first": "2025-05-01",
        "after": "2025-07-01",
        "untimed": None,
    }
    book = make_book(
        spark,
        users=[
            *map(user, event_times),
            user("first"),
            user("late", created_at="2025-05-01T00:00:00"),
        ],
        risk_events=[
            make_risk_event("high", time=time, user_id=user_id)
            for user_id, time in event_times.items()
        ],
    )
    predictor = HighRiskPredictor(
        book.users, book.trades, book.risk_events, timedelta(days=61)
    )
    predictor.train(MAY, str(tmp_path / "model"))
    labeled_df = predictor.with_outcome(
        predictor.predict(MAY, str(tmp_path / "model")), MAY
    )
    assert collect_sorted_rows(
        labeled_df.where(col("probability").between(0, 1)).drop("probability")
    ) == [
        ("after", 0, False),
        ("before", 1, False),
        ("first", 0, True),
        ("untimed", 0, False),
    ]


def test_event_classifier_is_accurate_on_held_out_descriptions(spark, sample_folder):
    labeled_df = queries.event_type_from_description(spark, sample_folder).where(
        "event_type != ''"
    )
    assert (
        labeled_df.agg(
            avg((col("event_type") == col("predicted_type")).cast("int"))
        ).first()[0]
        >= 0.7
    )


def test_event_classifier_learns_hundreds_of_classes(spark):
    labels = [
        "".join(chr(ord("a") + int(digit)) for digit in f"{i:03d}") for i in range(400)
    ]
    labeled_texts = [
        (label, f"please look at {label} {filler}")
        for label in labels
        for filler in ("now", "today", "again")
    ]
    training_events = [
        make_risk_event(kind=label, description=text) for label, text in labeled_texts
    ]
    holdout_events = [
        make_risk_event(
            kind=label,
            description=f"look: {label}, at once",
            time="2025-06-01 00:00:00",
        )
        for label in labels
    ]
    predictions = classify_event_descriptions(
        make_book(spark, risk_events=training_events + holdout_events).risk_events, MAY
    ).collect()
    assert (
        sorted(
            row.predicted_type
            for row in predictions
            if row.predicted_type == row.event_type
        )
        == labels
    )


def test_event_classifier_labels_any_non_blank_text_given_training_data(spark):
    training_events = [
        make_risk_event(kind="speed", description="orders came fast"),
        make_risk_event(kind="size", description="a huge holding"),
    ]
    texts = [
        "HUGE Holding",
        "huge holding",
        "日本語",
        "42",
        "filler " * 5_000 + "came fast",
        " ",
        None,
    ]
    unlabeled_events = [
        make_risk_event(kind=None, description=text, event_id=str(i))
        for i, text in enumerate(texts)
    ]
    predictions = collect_sorted_rows(
        classify_event_descriptions(
            make_book(
                spark, risk_events=training_events + unlabeled_events
            ).risk_events,
            MAY,
        )
    )
    assert predictions[0][3:] == predictions[1][3:]
    assert (len(predictions), predictions[0][3], predictions[4][3]) == (
        5,
        "size",
        "speed",
    )
    assert all(row[3] in ("speed", "size") and 0 <= row[4] <= 1 for row in predictions)
    untrained_df = classify_event_descriptions(
        make_book(spark, risk_events=unlabeled_events).risk_events, MAY
    )
    assert (
        collect_sorted_rows(untrained_df.select("predicted_type", "confidence"))
        == [(None, None)] * 5
    )


def test_forecast_outperforms_flat_baseline(spark, large_folder):
    absolute_errors = (
        F.sum(F.abs(col(column) - col("actual_fills")))
        for column in ("predicted_fills", "baseline_fills")
    )
    model_error, baseline_error = (
        queries.volume_forecast(spark, large_folder).agg(*absolute_errors).first()
    )
    assert model_error <= 0.92 * baseline_error


def test_additive_forecasts_sum_to_the_actual_total(spark, large_folder):
    forecast_df = forecast_volume(
        Book.from_folder(spark, large_folder).fills, date(2025, 6, 17), additive=True
    )
    predicted, actual = forecast_df.agg(
        F.sum("predicted_fills"), F.sum("actual_fills")
    ).first()
    assert predicted == pytest.approx(actual, rel=0.15)


def test_forecast_learns_weekly_seasonality_and_ignores_future_fills(spark):
    start = date(2025, 6, 17)
    monday_trades = [
        make_trade(time=str(start - timedelta(days=1 + 7 * week))) for week in range(5)
    ] * 14
    non_training_trades = [
        make_trade(time=str(start)),
        make_trade(time=str(start), instrument_id="new"),
        make_trade(time=None),
    ]
    forecast = collect_sorted_rows(
        forecast_volume(
            make_book(spark, trades=monday_trades + non_training_trades).fills, start
        )
    )
    days = [start + timedelta(days=offset) for offset in range(14)]
    assert forecast == [
        ("I1", day, int(day == start), 2.0, 14.0 * (day.weekday() == 0)) for day in days
    ]


def test_injected_anomalies_score_highest_with_correct_top_feature(spark):
    def make_baseline_trade(index: int, **overrides) -> dict:
        time = f"2025-03-{1 + index % 10:02d} {9 + index % 3:02d}:00:00"
        return make_trade(
            **{
                "quantity": str(8 + index % 5),
                "price": f"100.{index % 7}",
                "time": time,
            }
            | overrides
        )

    baseline_trades = [make_baseline_trade(i) for i in range(120)]
    institutional_trades = [
        make_baseline_trade(i, user_id="U2", quantity="5000", instrument_id="I2")
        for i in range(60)
    ]
    anomalous_trades = [
        make_baseline_trade(0, trade_id="size", quantity="5000"),
        make_baseline_trade(0, trade_id="price", quantity="1", price="1000"),
        make_baseline_trade(0, trade_id="hour", time="2025-03-01 03:00:00"),
        make_baseline_trade(0, trade_id="instrument", instrument_id="I2"),
    ]
    book = make_book(
        spark,
        users=[user(), user("U2", account_type="institutional")],
        instruments=[instrument(), instrument("I2")],
        trades=baseline_trades + institutional_trades + anomalous_trades,
    )
    top_anomalies_df = (
        score_trade_anomalies(book.fills, book.users, book.instruments)
        .orderBy(desc("anomaly_score"))
        .limit(4)
    )
    assert collect_sorted_rows(
        top_anomalies_df.select("trade_id", "main_trait")
    ) == sorted(zip(FEATURES, FEATURES))


def test_every_edge_case_fill_has_finite_anomaly_score(spark, odd_folder):
    scores = queries.trade_anomaly_scores(spark, odd_folder).toPandas().anomaly_score
    assert len(scores) == Book.from_folder(spark, odd_folder).fills.count()
    assert np.isfinite(scores).all() and (scores >= 0).all()
