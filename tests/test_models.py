"""Regression tests for the models' business rules, each using a few handwritten rows."""

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql.functions import unix_seconds

from fillbook.models.customers import customer_mart
from fillbook.models.staging import clean_trades
from fillbook.schemas import TRADES
from fillbook.summary.rankings import top_customers, top_instruments
from tests.builders import (
    make_book,
    make_risk_event,
    make_df,
    instrument,
    make_trade,
    make_transaction,
    user,
)
from tests.comparison import collect_sorted_rows


def test_cleaning_trims_only_outer_spaces_and_preserves_ids(spark):
    trades = [
        make_trade(status=" FILLED "),
        make_trade(status="filled\t"),
        make_trade(trade_id=None),
        make_trade(user_id=" U1"),
    ]
    book = make_book(spark, trades=trades)
    assert book.trades.count() == 3
    assert book.fills.count() == 2
    assert book.customer_activity.first().total_trades == 1


def test_string_input_is_cast_to_schema_types(spark):
    string_df = make_df(
        spark,
        [make_trade(quantity="2", price="1.5")],
        ", ".join(f"{name} string" for name in TRADES.columns),
    )
    cleaned_df = clean_trades(string_df)
    assert cleaned_df.dtypes == make_book(spark).trades.dtypes
    assert cleaned_df.first().notional_value == 3


def test_duplicate_fill_counts_as_one_trade_but_two_buys(spark):
    book = make_book(spark, trades=[make_trade()] * 2, risk_events=[make_risk_event()])
    activity = book.customer_activity.first()
    assert (activity.total_trades, activity.total_buys, activity.total_notional) == (
        1,
        2,
        20,
    )
    assert book.trading_volume.first().total_trades == 2
    assert book.risk_mart.first().user_total_trades == 2


def test_duplicate_users_fan_out_fills_and_events_but_not_preaggregated_totals(spark):
    book = make_book(
        spark,
        users=[user(), user(name=" Test Person ")],
        trades=[make_trade(quantity="0.00000001", price="0.00000001")],
        transactions=[make_transaction()],
        risk_events=[make_risk_event("high")],
    )
    activity = book.customer_activity.first()
    risk = book.risk_mart.first()
    assert (activity.total_buys, activity.total_notional, activity.total_deposits) == (
        2,
        Decimal("2E-16"),
        100,
    )
    assert (risk.total_risk_events, risk.risk_score, risk.user_total_trades) == (
        2,
        50,
        1,
    )
    assert book.customer_mart.first().total_risk_events == 1


def test_customer_and_risk_marts_cover_different_users(spark):
    book = make_book(
        spark,
        users=[user("trader"), user("flagged"), user("idle")],
        trades=[
            make_trade(user_id="trader"),
            make_trade(user_id="flagged", status="pending"),
            make_trade(user_id="stranger"),
        ],
        risk_events=[
            make_risk_event(user_id="flagged"),
            make_risk_event(user_id="stranger"),
        ],
    )
    assert collect_sorted_rows(
        book.customer_mart.select("user_id", "total_risk_events", "total_fees_paid")
    ) == [("trader", 0, 0)]
    assert collect_sorted_rows(
        book.risk_mart.select("user_id", "user_total_trades", "user_total_notional")
    ) == [("flagged", 0, 0)]


def test_segment_is_assigned_before_rounding(spark):
    row = make_book(
        spark, trades=[make_trade(price="399999.995")]
    ).customer_mart.first()
    assert (row.total_notional, row.customer_segment) == (400_000, "high_value")


def test_customer_with_null_notional_is_in_light_segment_and_ranked_first(spark):
    book = make_book(
        spark,
        users=[user(), user("U2")],
        trades=[make_trade(), make_trade(user_id="U2", price=None)],
    )
    top_row = top_customers(book.customer_mart).first()
    assert (top_row.list_position, top_row.user_id) == (1, "U2")
    assert (top_row.total_notional, top_row.customer_segment) == (None, "light")


def test_cash_flow_day_span_and_unknown_sides(spark):
    trades = [
        make_trade("buy", price="10", time="2025-03-04 23:59:00"),
        make_trade("sell", price="25", time="2025-03-05 00:01:00"),
        make_trade("short", price="100", time="2025-03-05 00:00:00"),
    ]
    transactions = [
        make_transaction("deposit", "100", "1"),
        make_transaction("withdrawal", "50", "2"),
        make_transaction("fee", "9", "4"),
    ]
    row = make_book(
        spark, trades=trades, transactions=transactions
    ).customer_activity.first()
    assert (row.total_trades, row.total_buys, row.total_sells, row.total_notional) == (
        3,
        1,
        1,
        135,
    )
    assert (
        row.net_pnl_estimate,
        row.trading_days_span,
        row.total_deposits,
        row.total_fees_paid,
    ) == (15, 1, 100, 7)


def test_top_instruments_merge_listings_and_average_daily_means(spark):
    book = make_book(
        spark,
        instruments=[instrument(), instrument("I2", currency="CHF")],
        trades=[
            make_trade(quantity="100", price="10"),
            make_trade(price="20"),
            make_trade(price="60", time="2025-03-05 12:00:00", instrument_id="I2"),
        ],
    )
    assert collect_sorted_rows(top_instruments(book.trading_volume)) == [
        (1, "AAA", "equity", 3, 1080, 37.5)
    ]


def test_fills_with_null_timestamp_are_grouped_under_null_date(spark):
    volume_df = make_book(
        spark,
        trades=[
            make_trade(),
            make_trade(time=None),
            make_trade(instrument_id="unknown"),
        ],
    ).trading_volume
    assert collect_sorted_rows(volume_df.select("trade_date", "total_trades")) == [
        (date(2025, 3, 4), 1),
        (None, 1),
    ]


def test_as_of_sets_refreshed_at_on_every_row(spark):
    book = make_book(spark, trades=[make_trade()])
    as_of = datetime(2025, 7, 1, 6, tzinfo=timezone.utc)
    mart_df = customer_mart(
        book.fills, book.users, book.transactions, book.risk_events, as_of=as_of
    )
    assert collect_sorted_rows(mart_df.select(unix_seconds("refreshed_at"))) == [
        (as_of.timestamp(),)
    ]
