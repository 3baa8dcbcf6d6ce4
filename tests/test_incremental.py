from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from fillbook.crosscheck import load_expected_sql
from fillbook.incremental.marts import (
    CustomerMart,
    DailyVolumeMart,
    find_segment_changes,
)
from fillbook.incremental.profiles import ProfileHistory
from fillbook.incremental.trades import TradeStore, split_into_batches
from fillbook.models.book import Book
from fillbook.operators.frames import collect_distinct_dates
from fillbook.sources.parquet import read_input
from tests.builders import (
    at,
    make_book,
    table,
    make_trade,
    make_transaction,
    update,
    user,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows

RECEIVED_AT = "2025-07-01 00:15:00"


def test_trade_merge_is_order_independent_and_idempotent(spark, odd_folder, tmp_path):
    store = TradeStore(spark, str(tmp_path))
    store.load(Book.from_folder(spark, odd_folder).trades)
    first_batch, second_batch, *empty_batches, last_batch = split_into_batches(
        read_input(spark, odd_folder, "trade_updates"), 5
    )
    for batch in (last_batch, *empty_batches, first_batch):
        store.merge(batch)
    store.table.compact()
    assert store.merge(second_batch) > 0
    assert store.merge(first_batch) == store.merge(last_batch) == 0
    assert_matches_sql(store.read(), load_expected_sql("merged_trades"), odd_folder)


@pytest.fixture
def changing_book(spark):
    """Return a book with three users' fills on separate days, and updates that cancel the second and move the third to a new user and day."""
    fills = [
        make_trade(user_id=f"U{day}", time=f"2025-03-0{day} 12:00:00")
        for day in (1, 2, 3)
    ]
    updates = [
        update(1, RECEIVED_AT, fills[1], status="Cancelled"),
        update(
            2,
            RECEIVED_AT,
            fills[2],
            user_id="U4",
            trade_timestamp=at("2025-03-04 12:00:00"),
        ),
    ]
    book = make_book(spark, users=[user(f"U{i}") for i in (1, 2, 3, 4)], trades=fills)
    return book, table(spark, "trade_updates", updates)


def test_only_affected_days_and_customers_are_rebuilt_even_after_failure(
    spark, changing_book, tmp_path
):
    book, updates_df = changing_book
    store = TradeStore(spark, str(tmp_path / "trades"))
    volume_mart = DailyVolumeMart(book, str(tmp_path / "volume"))
    customer_mart = CustomerMart(book, str(tmp_path / "mart"))
    store.load(book.trades)
    volume_mart.build()
    customer_mart.build()

    def snapshot_unaffected_data():
        return (
            volume_mart.table.read([date(2025, 3, 1)]).inputFiles(),
            customer_mart.table.read().filter("user_id = 'U1'").collect(),
        )

    def fail_refresh(trades, affected):
        raise OSError("stopped between two tables")

    before = snapshot_unaffected_data()
    with pytest.raises(OSError):
        store.merge(updates_df, [volume_mart.refresh, fail_refresh])
    assert store.merge(updates_df, [volume_mart.refresh, customer_mart.refresh]) == 2
    assert snapshot_unaffected_data() == before
    assert collect_sorted_rows(
        volume_mart.table.read().select(F.day("trade_date"), "total_trades")
    ) == [(1, 1), (4, 1)]
    assert collect_sorted_rows(customer_mart.table.read().select("user_id")) == [
        ("U1",),
        ("U4",),
    ]


def test_single_update_prunes_full_row_scans_to_its_week_and_user_bucket(
    spark, tmp_path, scanned_folders
):
    user_ids = [f"U{i}" for i in range(20)]
    fills = [
        make_trade(user_id=user_id, time=f"2025-03-{day} 12:00:00")
        for day in (11, 18, 25)
        for user_id in user_ids
    ]
    book = make_book(
        spark,
        users=list(map(user, user_ids)),
        trades=fills,
        transactions=[make_transaction(user_id="U0")],
    )
    store = TradeStore(spark, str(tmp_path / "trades"))
    volume_mart = DailyVolumeMart(book, str(tmp_path / "volume"))
    customer_mart = CustomerMart(book, str(tmp_path / "mart"))
    store.load(book.trades)
    volume_mart.build()
    customer_mart.build()
    book.transactions = book.risk_events = book.users = None
    scanned_folders.clear()

    correction_df = table(
        spark, "trade_updates", [update(1, RECEIVED_AT, fills[0], price=70)]
    )
    store.merge(correction_df, [volume_mart.refresh, customer_mart.refresh])
    id_scan, old_row_scan, week_scan, user_scan, profiles_scan, totals_scan = (
        scanned_folders
    )
    assert len(id_scan) == 3 * 4
    assert (
        old_row_scan
        == week_scan
        == {f"trade_week=2025-03-10/bucket={bucket}" for bucket in range(4)}
    )
    assert len(profiles_scan) == 1 and profiles_scan == totals_scan == {
        folder.split("/")[1] for folder in user_scan
    }
    assert collect_sorted_rows(
        customer_mart.table.read()
        .filter("user_id = 'U0'")
        .select("total_notional", "total_deposits")
    ) == [(90, 100)]


def test_find_segment_changes(spark):
    small_trade = make_trade(user_id="up")
    large_trade = make_trade(user_id="down", price="400000")
    reassigned_trade = make_trade(user_id="left")
    updates = [
        update(1, RECEIVED_AT, small_trade, quantity=3_000),
        update(2, RECEIVED_AT, large_trade, price=None),
        update(3, RECEIVED_AT, reassigned_trade, user_id="entered"),
    ]
    user_ids = ["down", "entered", "left", "up"]
    book = make_book(
        spark,
        users=[user(), *map(user, user_ids)],
        trades=[small_trade, large_trade, reassigned_trade, make_trade()],
    )
    changes_df = find_segment_changes(
        book.trades, table(spark, "trade_updates", updates), book.users
    )
    assert collect_sorted_rows(changes_df.select("user_id", "movement")) == [
        (user_id, user_id) for user_id in user_ids
    ]


def test_incremental_extract_merge_with_replay_matches_full_history(
    spark, odd_folder, tmp_path
):
    extracts_df = read_input(spark, odd_folder, "profile_extracts")
    history = ProfileHistory(spark, str(tmp_path))
    days = sorted(collect_distinct_dates(extracts_df, to_date("extracted_at")))
    for day in [*days, days[-1]]:
        history.merge(extracts_df.filter(to_date("extracted_at") == day))
    assert_matches_sql(
        history.table.read(), load_expected_sql("risk_profile_history"), odd_folder
    )
