"""Query tests with hand-calculated results on small datasets, covering thresholds, ties and nulls."""

from datetime import date, timedelta
from decimal import Decimal
from statistics import stdev

import pytest

from fillbook.cli import discover_queries
from fillbook.schemas import INPUT_SCHEMAS
from tests.builders import (
    at,
    make_risk_event,
    instrument,
    raw_rows,
    make_trade,
    make_transaction,
    user,
)
from tests.comparison import assert_same_rows
from tests.odd_book import write_table

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
TUESDAY, WEDNESDAY, THURSDAY = (date(2025, 3, day) for day in (4, 5, 6))


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a named query on the given rows and collects the selected columns (default: all)."""

    def run_query(query_name: str, *columns: str, **entities: list[dict]) -> list:
        for entity, rows in raw_rows(**entities).items():
            write_table(
                tmp_path, entity if entity in INPUT_SCHEMAS else f"raw_{entity}", rows
            )
        return (
            discover_queries()[query_name](spark, str(tmp_path))
            .select(*columns or "*")
            .collect()
        )

    return run_query


def closes(*prices: int, **overrides) -> list[dict]:
    """Build one buy trade per day at the given closing prices, starting on 1 March."""
    return [
        make_trade(price=str(price), time=f"{MARCH + timedelta(day)}", **overrides)
        for day, price in enumerate(prices)
    ]


def test_bars_order_fills_by_time_then_id_then_price(run):
    fills = [
        make_trade(price=price, trade_id=trade_id)
        for trade_id, price in [("B", "1"), ("A", "9"), ("A", "5"), ("B", "3")]
    ]
    invalid_fills = [
        make_trade(price="0"),
        make_trade(quantity="0", price="99"),
        make_trade(price="99", time=None),
    ]
    bars = run(
        "daily_price_bars",
        trades=[*fills, make_trade("sell", "4", "2", trade_id="AB"), *invalid_fills],
    )
    assert_same_rows(bars, [("I1", TUESDAY, 5, 9, 1, 3, 5, 8, 26 / 8)])


def test_volatility_uses_rolling_window_of_twenty_returns(run):
    rows = sorted(run("rolling_volatility", trades=closes(200, *[100] * 21)))
    assert [row[3:] for row in rows[:2]] == [(None, None, 0), (-0.5, None, 0.5)]
    assert [row.volatility for row in rows[-2:]] == pytest.approx(
        [stdev([-0.5] + [0] * 19), 0]
    )


def test_cash_flows_are_signed_by_side_and_type_and_include_all_fees(run):
    fills = [
        make_trade("buy", "2"),
        make_trade("hold", "50"),
        make_trade("sell", price="3", time="2025-03-06"),
        make_trade(time=None),
    ]
    txn_specs = [
        ("deposit", "100"),
        ("withdrawal", "30"),
        ("fee", "5"),
        ("trade_settlement", "999"),
    ]
    transactions = [
        make_transaction(txn_type, amount, time="2025-03-05")
        for txn_type, amount in txn_specs
    ]
    assert_same_rows(
        run("daily_cash_balances", trades=fills, transactions=transactions),
        [
            ("U1", TUESDAY, -20, -20, -20),
            ("U1", WEDNESDAY, 61, 41, -20),
            ("U1", THURSDAY, 3, 44, -20),
        ],
    )


def test_settlements_match_within_a_cent_of_the_rounded_notional(run):
    payments = {
        "low": ["10.00"],
        "high": ["4", "6.02"],
        "under": ["9.99"],
        "over": ["10.03"],
        "none": [],
        "twice": [],
    }
    fills = [
        make_trade(price="10.005", trade_id=trade_id)
        for trade_id in [*payments, "twice"]
    ] + [make_trade(price=None, trade_id="free")]
    payments |= {"free": ["1"], "ghost": ["1"]}
    settlements = [
        make_transaction("trade_settlement", amount, trade_id=f" {trade_id}")
        for trade_id in payments
        for amount in payments[trade_id]
    ]
    assert dict(
        run(
            "settlement_reconciliation",
            "trade_id",
            "outcome",
            trades=fills,
            transactions=settlements,
        )
    ) == {
        **dict.fromkeys(["low", "high"], "matched"),
        **dict.fromkeys(["under", "over"], "amount_break"),
        **{
            "none": "unsettled",
            "twice": "repeated_fill",
            "free": "unpriced",
            "ghost": "no_fill",
        },
    }


def test_positions_use_latest_price_across_users_and_round_amounts_independently(run):
    round_trip = [
        make_trade(side, price="10.005", time="2025-03-05", user_id="U2")
        for side in ("buy", "sell")
    ]
    positions = run(
        "open_positions", trades=[make_trade("sell", price="10.004"), *round_trip]
    )
    assert positions == [("U1", "I1", -1, Decimal("10.005"), -10, Decimal("-10.01"), 0)]


def test_usd_conversion_uses_highest_quote_as_of_fill_time(run):
    instruments = [
        instrument(currency="CHF"),
        instrument("FX", symbol="chf/usd", instrument_type="forex"),
    ]
    quotes = [
        make_trade(price=price, instrument_id="FX", user_id=None)
        for price in ("2", "3")
    ]
    fills = [
        make_trade(),
        make_trade(time="2025-03-04 11:59:59"),
        make_trade(price="7", time=None, instrument_id="FX"),
    ]
    assert run(
        "usd_notional_by_customer", instruments=instruments, trades=quotes + fills
    ) == [("U1", 3, 1, 37)]


def test_rollup_levels_distinguish_subtotals_from_null_keys(run):
    columns = [
        "rollup_level",
        "month_start",
        "instrument_type",
        "currency",
        "total_trades",
        "instruments",
    ]
    rows = run(
        "volume_rollup",
        *columns,
        instruments=[instrument(currency=None)],
        trades=[make_trade(), make_trade(time=None)],
    )
    asset_classes = ["equity", "equity", None, None]
    monthly_rows = [
        (level, month, asset_class, None, 1, 1)
        for level, asset_class in enumerate(asset_classes)
        for month in (MARCH, None)
    ]
    assert_same_rows(
        rows,
        monthly_rows
        + [
            (level, None, asset_class, None, 2, 1)
            for level, asset_class in enumerate(asset_classes, 4)
        ],
    )


def test_fill_rates_count_each_order_once_under_min_account_type(run):
    users = [user(), user(account_type="premium"), user(account_type=None)]
    orders = [
        make_trade(status=status)
        for status in ("filled", " Pending", "cancelled", None)
    ]
    assert_same_rows(
        run(
            "order_fill_rates",
            users=users,
            trades=[*orders, make_trade(user_id="stranger", time=None)],
        ),
        [
            (MARCH, "premium", "equity", 4, 1, 1, 1, 1, 0.25, 10),
            (None, None, "equity", 1, 1, 0, 0, 0, 1.0, 0),
        ],
    )


def test_weeks_start_on_monday_and_traders_count_as_new_only_in_first_week(run):
    fills = [
        make_trade(time="2025-03-10", user_id=user_id)
        for user_id in ("U1", "U1", "U2", "U3")
    ]
    fills.append(make_trade(time="2025-03-09 23:59:59"))
    assert_same_rows(
        run("weekly_traders_by_risk_profile", users=[user(), user("U2")], trades=fills),
        [
            (date(2025, 3, 3), "low", "equity", 1, 1, 1),
            (date(2025, 3, 10), "low", "equity", 3, 2, 1),
        ],
    )


def test_paying_user_count_requires_positive_fee(run):
    deposits = [
        make_transaction(fee=fee, user_id=user_id)
        for user_id, fee in [("U1", "3"), ("U2", "0"), ("U2", "-1")]
    ]
    offsetting_fees = [
        make_transaction("fee", amount, user_id=None, time=None)
        for amount in ("5", "-5")
    ]
    assert_same_rows(
        run(
            "fee_revenue",
            users=[user(), user("U2")],
            transactions=deposits + offsetting_fees,
        ),
        [
            (MARCH, "standard", "deposit", 3, 1, 300, 2, 200 / 3),
            (None, None, "fee", 2, 0, 0, 2, None),
        ],
    )


def test_cohorts_include_inactive_users_and_exclude_fills_before_signup_month(run):
    signups = [("U1", "2025-03-31"), ("U1", "2025-05-01"), ("U2", "2025-03-01")]
    users = [
        *(user(user_id, created_at=at(day)) for user_id, day in signups),
        user("U3", created_at=None),
    ]
    fills = [
        make_trade(time=day)
        for day in ("2025-02-28", "2025-03-01", "2025-04-01", "2025-04-30")
    ]
    assert_same_rows(
        run("cohort_retention", users=users, trades=[*fills, make_trade(user_id="U3")]),
        [(MARCH, 0, 2, 1, 0.5), (MARCH, 1, 2, 1, 0.5)],
    )


def test_top_customers_break_ties_by_id_and_shares_use_full_country_total(run):
    user_ids = list("abcdefghijkl")
    fills = [
        make_trade(user_id=user_id, price={"a": None, "l": "100"}.get(user_id, "10"))
        for user_id in user_ids
    ]
    users = [user(user_id, country=None) for user_id in user_ids]
    columns = ["country_position", "user_id", "country_share"]
    top_customers = run(
        "top_customers_per_country", *columns, users=users, trades=fills
    )
    assert_same_rows(
        top_customers,
        [
            (1, "l", 0.5),
            *((rank, user_id, 0.05) for rank, user_id in enumerate("bcdefghij", 2)),
        ],
    )


def test_segment_matrix_distinguishes_no_risk_events_from_low_tier(run):
    users = [user(), user(name="Again", risk_profile="high"), user("U2"), user("U3")]
    assert_same_rows(
        run(
            "segment_tier_matrix",
            users=users,
            trades=[make_trade(price="30000")],
            risk_events=[make_risk_event(user_id="U2")],
        ),
        [
            ("high", "active", "none", 1, 30_000, None),
            ("low", "none", "low", 1, 0, 3.0),
            ("low", "none", "none", 1, 0, None),
        ],
    )


def test_exactly_half_the_exposure_is_not_concentrated(run):
    fill_specs = [
        ("U1", "I2", "buy", "1"),
        ("U1", "I1", "sell", "1"),
        ("U2", "I1", "buy", "1"),
        ("U2", "I2", "sell", "3"),
    ]
    fills = [
        make_trade(side, quantity, user_id=user_id, instrument_id=instrument_id)
        for user_id, instrument_id, side, quantity in fill_specs
    ]
    assert_same_rows(
        run(
            "concentration_signals",
            trades=fills,
            risk_events=[
                make_risk_event(kind="concentration_risk"),
                make_risk_event(user_id="U2"),
            ],
        ),
        [
            ("U1", 2, 20, "I1", 0.5, 0.5, False, True),
            ("U2", 2, 40, "I2", 0.75, 0.625, True, False),
        ],
    )


def test_reversal_window_is_zero_to_ten_minutes_inclusive(run):
    buys = [
        make_trade("buy", quantity, price, trade_id=trade_id)
        for trade_id, quantity, price in ("A19", "B14", "B26")
    ]
    times = ["11:59:59", "12:00:00", "12:10:00", "12:10:00.000001"]
    sells = [
        make_trade("sell", time=f"2025-03-04 {time}", trade_id=time) for time in times
    ]
    columns = ["sell_trade_id", "buy_trade_id", "same_quantity", "price_change"]
    reversals = run("quick_reversals", *columns, trades=buys + sells)
    assert_same_rows(reversals, [(time, "B", False, 4) for time in times[1:3]])


def test_risk_event_links_only_to_trade_with_matching_user_id(run):
    orders = [make_trade(trade_id="T", status="cancelled")] * 2 + [
        make_trade(trade_id="T", user_id=None, instrument_id="C")
    ]
    events = [
        make_risk_event("high", trade_id=" T"),
        make_risk_event(trade_id="T", user_id=None),
        make_risk_event(trade_id="t"),
        make_risk_event(trade_id=" "),
    ]
    instruments = [instrument(), instrument("C", instrument_type="crypto")]
    rows = run(
        "risk_events_by_asset_class",
        instruments=instruments,
        trades=orders,
        risk_events=events,
    )
    assert {row.link: (row.instrument_type, *row[3:]) for row in rows} == {
        "linked": ("equity", 1, 1, 1),
        "other_user": (None, 1, 0, 0),
        "unknown_trade": (None, 1, 0, 1),
        "no_trade": (None, 1, 0, 1),
    }


def test_simultaneous_events_can_skip_a_tier(run):
    severities_by_day = {
        "01": ["medium"],
        "02": ["medium"],
        "03": ["medium"],
        "04": ["high"] * 3,
        "05": ["high"],
    }
    events = [
        make_risk_event(severity, time=f"2025-03-{day}")
        for day in severities_by_day
        for severity in severities_by_day[day]
    ]
    assert sorted(
        run(
            "risk_tier_changes",
            users=[user()] * 2,
            risk_events=[*events, make_risk_event("high", time=None)],
        )
    ) == [
        ("U1", at("2025-03-01"), None, "low", 10, 1),
        ("U1", at("2025-03-03"), "low", "moderate", 30, 3),
        ("U1", at("2025-03-04"), "moderate", "critical", 100, 6),
    ]


def test_profile_validity_includes_extract_time_and_excludes_next_extract_time(run):
    profiles = {"2025-03-01": "low", "2025-04-01": "HIGH "}
    extracts = [
        {"user_id": "U1", "risk_profile": profiles[day], "extracted_at": at(day)}
        for day in profiles
    ]
    fills = [
        make_trade(time=time)
        for time in ("2025-03-01", "2025-03-31 23:59:59", "2025-04-01", None)
    ]
    fills.append(make_trade(price=None, time="2025-02-28 23:59:59"))
    assert_same_rows(
        run("volume_by_profile_at_trade_time", trades=fills, profile_extracts=extracts),
        [
            (date(2025, 2, 1), False, None, 1, 1, None),
            (MARCH, True, "low", 2, 1, 20),
            (APRIL, True, "high", 1, 1, 10),
        ],
    )


def test_latest_valid_reply_breaks_timestamp_ties_by_highest_id(run):
    valid_specs = [
        (9, "day", "01", "{}"),
        (2, "day", "02", "{}"),
        (3, "day", "02", "{}"),
    ]
    reply_specs = [*valid_specs, (4, "day", "03", "["), (5, None, "01", "")]
    replies = [
        dict(
            reply_id=reply_id,
            execution_date=execution_date,
            generated_at=at(f"2025-07-{day}"),
            reply_text=text,
            prompt_tokens=reply_id,
        )
        for reply_id, execution_date, day, text in reply_specs
    ]
    latest = run("latest_insights", insight_replies=replies)
    assert_same_rows(
        (row[:5] for row in latest), [("day", 4, 1, 18, 3), (None, 1, 1, 5, None)]
    )


def test_link_repair_is_suggested_only_for_unique_id_match(run):
    users = [user(), user("U2"), user("u2")]
    fills = [
        make_trade(user_id=user_id)
        for user_id in ("U1", " u1", " u1", "U2 ", "U3", None)
    ]
    assert run("link_repair_suggestions", users=users, trades=fills) == [
        ("stg_trades", "user_id", " u1", "U1", 2)
    ]


def test_customers_rank_by_rounded_notional_with_nulls_first(run):
    prices = {"a": "9.995", "b": "10.004", "c": None, "d": "10.005", "Z": "10"}
    fills = [
        make_trade(user_id=user_id, price=price) for user_id, price in prices.items()
    ]
    ranked = run(
        "customers_by_notional",
        "list_position",
        "user_id",
        users=list(map(user, prices)),
        trades=fills,
    )
    assert sorted(ranked) == list(enumerate("cdZab", 1))


def test_risk_rows_rank_by_event_count_not_score_with_null_names_last(run):
    users = [user(name=None), user(), user("U2")]
    events = [
        make_risk_event("high"),
        make_risk_event(user_id="U2"),
        make_risk_event(user_id="U2"),
    ]
    ranked = run(
        "risk_by_event_count",
        "list_position",
        "user_id",
        "name",
        users=users,
        risk_events=events,
    )
    assert sorted(ranked) == [
        (1, "U2", "Test Person"),
        (2, "U1", "Test Person"),
        (3, "U1", None),
    ]


def test_accounts_are_valued_on_inactive_days_and_after_positions_close(run):
    market_trades = [make_trade(price="12", time="2025-03-05", user_id=None)]
    market_trades.append(
        make_trade(time="2025-03-08", user_id=None, instrument_id="I2")
    )
    fills = [
        make_trade("sell", "2"),
        make_trade("buy", "2", "11", time="2025-03-06"),
        *market_trades,
    ]
    assert sorted(row[1:] for row in run("daily_account_valuation", trades=fills)) == [
        (TUESDAY, 1, -20, 20, 0, 0),
        (WEDNESDAY, 1, -24, 24, -4, -4),
        (THURSDAY, 0, 0, 0, -2, 2),
        (date(2025, 3, 8), 0, 0, 0, -2, 0),
    ]


def test_value_at_risk_uses_second_largest_loss_of_twenty_one_days(run):
    price_history = closes(400, 200, 150, *[150] * 19, user_id=None)
    position_fills = [
        make_trade(price="150", time="2025-03-22"),
        make_trade(time="2025-03-22", user_id="U2", instrument_id="I2"),
    ]
    assert_same_rows(
        run("portfolio_value_at_risk", trades=price_history + position_fills),
        [("U1", 1, 21, 37.5, 56.25, 75.0), ("U2", 1, 21, 0.0, 0.0, 0.0)],
    )


def test_position_at_limit_is_not_a_breach_and_closes_open_breach(run):
    fill_specs = [
        (1, "buy", "10000"),
        (2, "buy", "1"),
        (3, "buy", "4"),
        (4, "sell", "5"),
        (5, "buy", "9"),
        (5, "sell", "9"),
    ]
    fills = [
        make_trade(side, quantity, time=f"2025-03-0{day}")
        for day, side, quantity in [*fill_specs, (6, "sell", "30000")]
    ]
    breaches = run(
        "large_position_signals",
        trades=fills,
        risk_events=[make_risk_event(time="2025-03-06")],
    )
    assert sorted(row[2:] for row in breaches) == [
        (at("2025-03-02"), at("2025-03-04"), 100_050, False),
        (at("2025-03-06"), None, 200_000, True),
    ]
