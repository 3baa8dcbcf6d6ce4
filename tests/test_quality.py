from collections import Counter
from datetime import date, timedelta

from fillbook.models.book import Book
from fillbook.plans.build import make_relation_resolver
from fillbook.quality.checks import AcceptedValues, NotNull, Relationship, Unique
from fillbook.quality.diagnosis import check_feed_health, profile_columns
from fillbook.quality.gate import build_quality_report
from fillbook.quality.quarantine import (
    ACCEPTED_TABLE,
    QUARANTINE_TABLE,
    validate_trades,
    split_trades,
)
from fillbook.quality.queries import notional_reconciliation
from fillbook.quality.suite import DECLARED_CHECKS
from tests.builders import make_book, make_df, make_trade
from tests.comparison import collect_sorted_rows


def test_declared_check_counts_by_kind():
    counts_by_kind = Counter(check.kind for check in set(DECLARED_CHECKS))
    assert counts_by_kind == {
        "not_null": 35,
        "unique": 13,
        "accepted_values": 16,
        "relationships": 4,
    }


def test_failure_counts_for_each_check_kind(spark):
    relations = {
        "child": make_df(
            spark,
            zip(["a", "a", "a", "b", "b", "c", None, None, None, None]),
            "v string",
        ),
        "parent": make_df(spark, zip(["b", "b", "c", "unused", None]), "v string"),
    }
    expected = {
        NotNull("child", "v", row_id="v"): 4,
        Unique("child", "v"): 2,
        AcceptedValues("child", "v", ("a", "c")): 1,
        Relationship("child", "v", "parent", row_id="v"): 3,
    }
    report = build_quality_report(relations.get, list(expected)).collect()
    assert [row.failures for row in report] == list(expected.values())
    assert [check.violations(relations.get).count() for check in expected] == list(
        expected.values()
    )


def test_raw_tables_are_validated_before_cleaning(spark):
    report = build_quality_report(
        make_relation_resolver(make_book(spark, trades=[make_trade(" BUY")]))
    ).collect()
    assert [row[:4] for row in report if not row.passed] == [
        ("raw_trades", "trade_type", "accepted_values", 1)
    ]
    assert {row.gate_passed for row in report} == {False}


def test_empty_book_passes_all_checks(spark):
    report_df = build_quality_report(
        make_relation_resolver(make_book(spark, users=[], instruments=[]))
    )
    assert report_df.filter("passed and gate_passed").count() == 68


def test_accepted_trades_pass_all_stg_trades_checks(spark, odd_folder, warehouse):
    book = Book.from_folder(spark, odd_folder)
    split_trades(
        validate_trades(book.raw("raw_trades"), book.users, book.instruments), warehouse
    )
    accepted_df = warehouse.table(ACCEPTED_TABLE)
    quarantined_df = warehouse.table(QUARANTINE_TABLE)
    assert (
        0
        < accepted_df.count()
        == book.raw("raw_trades").count() - quarantined_df.count()
    )

    cleaned_book = Book(
        lambda name: accepted_df if name == "raw_trades" else book.raw(name)
    )
    checks = [check for check in DECLARED_CHECKS if check.relation == "stg_trades"]
    assert (
        build_quality_report(make_relation_resolver(cleaned_book), checks)
        .first()
        .gate_passed
    )


def test_notional_reconciles_after_adjusting_for_dropped_and_extra_fills(
    spark, odd_folder
):
    for row in notional_reconciliation(spark, odd_folder).collect():
        assert row.dropped_fills and row.extra_fills
        assert (
            row.model_notional
            == row.fill_notional - row.dropped_notional + row.extra_notional
        )


def test_profile_columns_handles_empty_table(spark):
    profile_df = profile_columns({"t": make_df(spark, [], "name string, n int")})
    assert collect_sorted_rows(profile_df) == [
        ("t", "name", 0, 0, 0, 0, 0, None),
        ("t", "n", 0, 0, 0, 0, None, None),
    ]


def test_feed_that_stops_early_is_reported_missing(spark):
    days = [(date(2025, 3, 1) + timedelta(days=offset),) for offset in range(31)]
    feeds = {"steady": days * 3, "fading": days[:29] * 3 + [days[29]]}
    health_df = check_feed_health(
        {name: make_df(spark, rows, "time date") for name, rows in feeds.items()}
    )
    anomalies_df = health_df.filter("status not in ('normal', 'no_baseline')").select(
        "feed", "day", "status"
    )
    assert collect_sorted_rows(anomalies_df) == [
        ("fading", date(2025, 3, 30), "low"),
        ("fading", date(2025, 3, 31), "missing"),
    ]


def test_feed_health_reports_full_outage_range_and_one_row_per_outlier_date(spark):
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(120)]
    feed_dates = [*days[:35], *days[115:], date(9999, 12, 31)]
    health_rows = check_feed_health(
        {"feed": make_df(spark, zip(feed_dates), "time date")}
    ).collect()
    assert len(health_rows) == len(feed_dates) + 1
    assert sorted(row[1:] for row in health_rows if row.day > days[34]) == [
        (days[35], days[114], 0, 1, "missing"),
        *((day, day, 1, 1, "normal") for day in days[115:]),
        (feed_dates[-1], feed_dates[-1], 1, None, "stray"),
    ]
