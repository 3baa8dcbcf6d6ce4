"""Example-based tests for the account, market and surveillance jobs, using exact boundary values."""

from collections import Counter
from decimal import Decimal

from fillbook.accounts.positions import compute_fifo_realized_pnl
from fillbook.markets.activity import detect_volume_spikes
from fillbook.markets.prices import detect_off_market_fills
from fillbook.models.book import Book
from fillbook.surveillance.events import with_pre_event_trading
from fillbook.surveillance.networks import propagate_risk
from fillbook.surveillance.signals import (
    detect_dormant_reactivations,
    detect_pass_through_withdrawals,
    detect_rapid_trading,
)
from tests.builders import at, make_book, make_risk_event, make_trade, make_transaction
from tests.comparison import assert_same_rows, collect_sorted_rows


def test_short_sale_is_covered_by_later_purchases(spark):
    trades = [
        make_trade("sell", "3", "20", "2025-03-01"),
        make_trade("buy", "2", "10", "2025-03-02"),
        make_trade("buy", "2.5", "12", "2025-03-03"),
    ]
    assert collect_sorted_rows(
        compute_fifo_realized_pnl(make_book(spark, trades=trades).fills)
    ) == [("U1", "I1", 3, 28, Decimal("1.5"), 18)]


def test_volume_spike_must_exceed_three_times_baseline(spark):
    trades = [
        make_trade(
            quantity="0.00000001",
            price=price,
            time=f"2025-03-0{day}",
            instrument_id=instrument_id,
        )
        for instrument_id, last_price in (("on", "0.3"), ("over", "0.30000001"))
        for day, price in enumerate(["0.1"] * 7 + [last_price], start=1)
    ]
    assert collect_sorted_rows(
        detect_volume_spikes(make_book(spark, trades=trades).fills).select(
            "instrument_id"
        )
    ) == [("over",)]


def test_off_market_fill_must_deviate_more_than_ten_percent_from_median(spark):
    trades = [
        make_trade(price=price)
        for price in ("8.99999999", "9", "9.5", "10.5", "11", "11.00000001")
    ]
    flagged_df = detect_off_market_fills(make_book(spark, trades=trades).fills).select(
        "price", "median_price"
    )
    assert collect_sorted_rows(flagged_df) == [
        (Decimal("8.99999999"), 10.0),
        (Decimal("11.00000001"), 10.0),
    ]


def test_rapid_trading_window_spans_midnight_and_excludes_ten_minute_boundary(spark):
    trades = [
        make_trade(time=time, user_id=user_id)
        for user_id, first_trade_time in (
            ("U1", "2025-03-04 23:55:00.000001"),
            ("U2", "2025-03-04 23:55:00"),
        )
        for time in (first_trade_time, *["2025-03-05 00:05:00"] * 4)
    ]
    book = make_book(
        spark,
        trades=trades,
        risk_events=[make_risk_event(kind="rapid_trading", time="2025-03-05 18:00:00")],
    )
    window_end = at("2025-03-05 00:05:00")
    assert collect_sorted_rows(detect_rapid_trading(book.fills, book.risk_events)) == [
        ("U1", window_end.date(), 4, 5, window_end, True)
    ]


def test_pre_event_window_start_is_exclusive(spark):
    times = (
        "2025-03-01 12:00:00",
        "2025-03-01 12:00:01",
        "2025-03-04 12:00:00",
        "2025-03-04 12:00:01",
    )
    book = make_book(
        spark,
        trades=[make_trade(time=time) for time in times],
        risk_events=[make_risk_event(), make_risk_event(time=None)],
    )
    pre_event_df = with_pre_event_trading(book.risk_events, book.fills)
    assert [row[4:] for row in collect_sorted_rows(pre_event_df)] == [
        (2, 20, at(times[2])),
        (0, 0, None),
    ]


def test_dormant_reactivation_requires_45_days_without_fills(spark):
    trades = [
        make_trade(time="2025-01-01"),
        make_trade(time="2025-02-15"),
        make_trade(time="2025-04-02", price="50"),
    ]
    book = make_book(spark, trades=trades)
    assert [
        row[2:]
        for row in collect_sorted_rows(
            detect_dormant_reactivations(book.fills, book.risk_events)
        )
    ] == [(1, 50, 45, 5.0, False)]


def test_pass_through_withdrawal_requires_recent_deposit_and_minimal_trading(spark):
    deposit_dates = {
        "idle": "2025-03-01",
        "trader": "2025-03-01",
        "saver": "2025-02-01",
    }
    book = make_book(
        spark,
        transactions=[
            *(
                make_transaction("deposit", "100", time=time, user_id=user_id)
                for user_id, time in deposit_dates.items()
            ),
            *(
                make_transaction("withdrawal", "90", user_id=user_id)
                for user_id in deposit_dates
            ),
        ],
        trades=[
            make_trade(price="10", user_id="idle"),
            make_trade(price="10.01", user_id="trader"),
        ],
    )
    flagged_df = detect_pass_through_withdrawals(book.transactions, book.fills).select(
        "user_id", "deposited", "traded"
    )
    assert collect_sorted_rows(flagged_df) == [("idle", 100, 10)]


def test_risk_propagation_matches_reference_implementation(
    spark, odd_folder, as_if_large
):
    book = Book.from_folder(spark, odd_folder)
    edge_weights = Counter(
        map(tuple, book.fills.select("user_id", "instrument_id").dropna().collect())
    )
    mart_scores = dict(book.risk_mart.groupBy("user_id").max("risk_score").collect())
    base_scores = {user: mart_scores.get(user, 0) for user, _ in edge_weights}

    def compute_weighted_mean(scores: dict, side: int, node: str) -> float:
        neighbors = [
            (weight, scores[edge[1 - side]])
            for edge, weight in edge_weights.items()
            if edge[side] == node
        ]
        return sum(weight * score for weight, score in neighbors) / sum(
            weight for weight, _ in neighbors
        )

    user_scores = base_scores
    for _ in range(10):
        instrument_scores = {
            instrument: compute_weighted_mean(user_scores, 1, instrument)
            for _, instrument in edge_weights
        }
        user_scores = {
            user: base_scores[user] / 2
            + compute_weighted_mean(instrument_scores, 0, user) / 2
            for user in base_scores
        }
    expected = [
        ("user", user, base_scores[user], score) for user, score in user_scores.items()
    ]
    expected += [
        ("instrument", instrument, None, score)
        for instrument, score in instrument_scores.items()
    ]
    assert_same_rows(propagate_risk(book.fills, book.risk_mart).collect(), expected)
