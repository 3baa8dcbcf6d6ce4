"""Test streaming jobs against brute-force results, using out-of-order edge-case rows and an injected failure."""

import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fillbook.models.book import Book
from fillbook.session import configured
from fillbook.sources.parquet import read_input_stream
from fillbook.streaming.history import (
    DistinctTradeStream,
    OrderStateStream,
    SessionStream,
    SettlementStream,
)
from fillbook.streaming.ingest import CsvIngestStream, stream_landed_files
from fillbook.streaming.job import StreamingJob
from fillbook.streaming.totals import RiskAlertStream, SegmentStream, VolumeStream
from tests.builders import (
    at,
    make_book,
    make_risk_event,
    table,
    make_trade,
    make_transaction,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.odd_book import write_table


@pytest.fixture(scope="module")
def book(spark, odd_folder) -> Book:
    return Book.from_folder(spark, odd_folder)


def make_shuffled_batches(book: Book, table_name: str) -> list[list[dict]]:
    rows = [row.asDict() for row in book.raw(table_name).collect()]
    random.Random(table_name).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def inject_failure_after_batch_write(job: StreamingJob, *streams) -> None:
    """Write the next micro-batch, then fail before Spark commits it so that it is replayed on restart."""
    original_store = job.store

    def store_then_fail(df, batch):
        original_store(df, batch)
        raise OSError("stopped before the batch was noted")

    job.store = store_then_fail
    with pytest.raises(
        StreamingQueryException, match="stopped before the batch was noted"
    ):
        job.catch_up(*streams)
    del job.store


def run_waves_with_restarts(
    job: StreamingJob, landing_dir: Path, **batches_by_table: list[list[dict]]
) -> list:
    """Land each batch and restart the job, injecting one failure in the second batch. Return the result rows."""
    for batch_index, batch in enumerate(zip(*batches_by_table.values())):
        for name, rows in zip(batches_by_table, batch):
            write_table(landing_dir / name, name, rows, f"{batch_index}.parquet")
        streams = [
            read_input_stream(job.spark, str(landing_dir / name), name)
            for name in batches_by_table
        ]
        if batch_index == 1:
            inject_failure_after_batch_write(job, *streams)
        job.catch_up(*streams)
    return job.result().collect()


def test_volume_stream_matches_batch_model(spark, book, tmp_path):
    job = VolumeStream(spark, str(tmp_path / "job"), book.instruments)
    streamed_rows = run_waves_with_restarts(
        job, tmp_path, raw_trades=make_shuffled_batches(book, "raw_trades")
    )
    assert_same_rows(streamed_rows, book.trading_volume.collect())


def test_segments_use_unrounded_running_total(spark, tmp_path):
    latest_trade = make_trade(price="399999.99", time="2025-06-01 00:00:00")
    batches = [
        [latest_trade],
        [make_trade(price="0.005"), make_trade(user_id="stranger")],
        [make_trade(price=None, time=None)],
    ]
    job = SegmentStream(spark, str(tmp_path / "job"), make_book(spark).users)
    assert run_waves_with_restarts(job, tmp_path, raw_trades=batches) == [
        ("U1", 3, 400_000, "high_value", latest_trade["trade_timestamp"])
    ]


def test_alert_is_emitted_once_in_batch_where_customer_becomes_critical(
    spark, tmp_path
):
    unknown_user_events = [make_risk_event("high", user_id="stranger")] * 3
    batches = [
        [make_risk_event("high")] * 2,
        [make_risk_event(" HIGH", time=None)],
        [make_risk_event("high"), *unknown_user_events],
    ]
    job = RiskAlertStream(spark, str(tmp_path / "job"), make_book(spark).users)
    assert run_waves_with_restarts(job, tmp_path, raw_risk_events=batches) == [
        ("U1", 4, 4, 0, 0, 0, "critical", 100, 1)
    ]
    assert collect_sorted_rows(
        job.alerts.read().select("user_id", "batch", "high_events")
    ) == [("U1", 1, 3)]


def test_order_state_applies_updates_in_received_at_order(spark, book, tmp_path):
    updates_by_trade = defaultdict(list)
    for row in sorted(
        set(book.raw("trade_updates").collect()),
        key=lambda row: (row.received_at, row.update_id),
    ):
        updates_by_trade[row.trade_id].append(row)

    def summarize_updates(updates):
        latest = updates[-1]
        statuses = [
            row.status and row.status.strip(" ").lower() for row in (latest, updates[0])
        ]
        return (
            latest.update_id,
            latest.received_at,
            latest.user_id,
            latest.quantity,
            latest.price,
            *statuses,
            len(updates),
        )

    expected = [
        (trade_id, *summarize_updates(updates))
        for trade_id, updates in updates_by_trade.items()
        if trade_id is not None
    ]
    job = OrderStateStream(spark, str(tmp_path / "job"))
    assert_same_rows(
        run_waves_with_restarts(
            job, tmp_path, trade_updates=make_shuffled_batches(book, "trade_updates")
        ),
        expected,
    )


def test_trade_rows_are_deduplicated_across_batches(spark, book, tmp_path):
    job = DistinctTradeStream(spark, str(tmp_path / "job"))
    assert_same_rows(
        run_waves_with_restarts(
            job, tmp_path, raw_trades=make_shuffled_batches(book, "raw_trades")
        ),
        set(book.trades.collect()),
    )


def test_settlements_match_fills_regardless_of_arrival_order(spark, book, tmp_path):
    settlements = book.transactions.filter(
        "transaction_type = 'trade_settlement' and transacted_at is not null"
    ).collect()
    expected = []
    for fill in book.fills.dropna(subset="traded_at").collect():
        deadline = fill.traded_at + timedelta(hours=1)
        matches = [
            (row.transaction_id, row.transacted_at, row.amount, False)
            for row in settlements
            if row.trade_id == fill.trade_id
            and fill.traded_at <= row.transacted_at <= deadline
        ]
        outcomes = matches or [(None, None, None, True)]
        expected += [
            (fill.trade_id, fill.user_id, fill.traded_at, *outcome)
            for outcome in outcomes
        ]
    batches_by_table = {
        name: make_shuffled_batches(book, name)
        for name in ("raw_trades", "raw_transactions")
    }
    assert_same_rows(
        run_waves_with_restarts(
            SettlementStream(spark, str(tmp_path / "job")), tmp_path, **batches_by_table
        ),
        expected,
    )


def test_settlement_window_is_inclusive_and_spans_week_boundary(spark, tmp_path):
    def make_settlement(time):
        return make_transaction(
            "trade_settlement", time=time, trade_id=" T ", transaction_id=time
        )

    in_window_times = ["2025-03-09 23:30:00", "2025-03-10 00:30:00"]
    out_of_window_times = ["2025-03-09 23:29:59", "2025-03-10 00:30:01"]
    matches = run_waves_with_restarts(
        SettlementStream(spark, str(tmp_path / "job")),
        tmp_path,
        raw_trades=[[], [make_trade(time=in_window_times[0], trade_id="T")] * 2, []],
        raw_transactions=[
            [make_settlement(in_window_times[0])],
            [*map(make_settlement, out_of_window_times)],
            [make_settlement(in_window_times[1])],
        ],
    )
    assert sorted(row.transaction_id for row in matches) == sorted(in_window_times * 2)


def test_late_orders_extend_and_merge_sessions(spark, book, tmp_path):
    sessions = []
    for order in (
        book.trades.dropna(subset=["user_id", "traded_at"])
        .orderBy("user_id", "traded_at")
        .collect()
    ):
        previous = sessions[-1][-1] if sessions else None
        if (
            previous
            and previous.user_id == order.user_id
            and order.traded_at - previous.traded_at <= timedelta(minutes=30)
        ):
            sessions[-1].append(order)
        else:
            sessions.append([order])

    def summarize_session(orders):
        fill_notionals = [
            order.notional_value or 0 for order in orders if order.status == "filled"
        ]
        cancelled_count = sum(order.status == "cancelled" for order in orders)
        first, last = orders[0], orders[-1]
        return (
            first.user_id,
            first.traded_at,
            last.traded_at,
            len(orders),
            len(fill_notionals),
            cancelled_count,
            sum(fill_notionals),
        )

    job = SessionStream(spark, str(tmp_path / "job"))
    assert_same_rows(
        run_waves_with_restarts(
            job, tmp_path, raw_trades=make_shuffled_batches(book, "raw_trades")
        ),
        map(summarize_session, sessions),
    )


@pytest.mark.parametrize("kind", [DistinctTradeStream, SettlementStream, SessionStream])
def test_late_batch_scans_only_affected_day_and_bucket_partition(
    spark, tmp_path, scanned_folders, kind
):
    def process_batch(rows: list[dict], batch_id: int) -> None:
        extra_inputs = (
            [table(spark, "raw_transactions", [])] if kind is SettlementStream else []
        )
        job.store(
            job.transform(table(spark, "raw_trades", rows), *extra_inputs), batch_id
        )

    job = kind(spark, str(tmp_path))
    history = [
        make_trade(user_id=f"U{n}", time=f"2025-03-{day} 12:00:00")
        for day in (11, 12, 25)
        for n in range(12)
    ]
    process_batch(history, 0)
    scanned_folders.clear()
    process_batch(history[:1], 1)
    (partition_dir,) = set().union(*scanned_folders)
    assert "day=2025-03-11/bucket=" in partition_dir


def test_session_spanning_midnight_is_extended_from_either_day(spark, tmp_path):
    job = SessionStream(spark, str(tmp_path))
    for batch_id, times in enumerate(
        [["04 23:40", "05 00:35"], ["05 00:05"], ["05 01:05"], ["04 23:10"]]
    ):
        job.store(
            job.transform(
                table(
                    spark,
                    "raw_trades",
                    [make_trade(time=f"2025-03-{time}") for time in times],
                )
            ),
            batch_id,
        )
    assert [row[1:4] for row in job.result().collect()] == [
        (at("2025-03-04 23:10"), at("2025-03-05 01:05"), 5)
    ]


def test_block_join_on_skewed_trade_id_preserves_all_pairs(spark, tmp_path):
    fills = [make_trade(trade_id="T")] * 150 + [
        make_trade(trade_id="T", user_id=f"U{n}") for n in range(2, 52)
    ]
    settlements = [make_transaction("trade_settlement", trade_id="T") for _ in range(3)]
    job = SettlementStream(spark, str(tmp_path))
    job.store(
        job.transform(
            table(spark, "raw_trades", fills),
            table(spark, "raw_transactions", settlements),
        ),
        0,
    )
    expected = [
        (fill["user_id"], settlement["transaction_id"])
        for fill in fills
        for settlement in settlements
    ]
    assert_same_rows(
        job.result().select("user_id", "transaction_id").collect(), expected
    )


def test_settlement_join_without_skew_shuffles_each_side_once(
    spark, tmp_path, as_if_large
):
    fills = [make_trade(trade_id="T")]
    settlements = [make_transaction("trade_settlement", trade_id="T")]
    job = SettlementStream(spark, str(tmp_path))
    plans = []
    job.matches.upsert = lambda df, batch: plans.append(
        df._jdf.queryExecution().executedPlan().toString()
    )
    # Dynamic partition pruning would duplicate subtrees in the plan string.
    with configured(
        spark, {"spark.sql.optimizer.dynamicPartitionPruning.enabled": "false"}
    ):
        job.store(
            job.transform(
                table(spark, "raw_trades", fills),
                table(spark, "raw_transactions", settlements),
            ),
            0,
        )
    # Each join side has one shuffle for its rows and one for the batch keys.
    assert plans[0].count("Exchange hashpartitioning") == 4


def test_key_that_becomes_skewed_is_joined_alongside_non_skewed_keys(
    spark, tmp_path, as_if_large
):
    job = SettlementStream(spark, str(tmp_path))
    for batch_id, (filled_ids, settled_ids) in enumerate(
        [("A" * 64 + "BC", ""), ("A", "AB"), ("D", "D")]
    ):
        fills_df = table(
            spark,
            "raw_trades",
            [make_trade(trade_id=trade_id) for trade_id in filled_ids],
        )
        settlements_df = table(
            spark,
            "raw_transactions",
            [
                make_transaction("trade_settlement", trade_id=trade_id)
                for trade_id in settled_ids
            ],
        )
        job.store(job.transform(fills_df, settlements_df), batch_id)
    expected = [("A", False)] * 65 + [("B", False), ("C", True), ("D", False)]
    assert_same_rows(job.result().select("trade_id", "overdue").collect(), expected)


def test_files_are_ingested_exactly_once_and_malformed_files_are_fully_rejected(
    spark, tmp_path
):
    # Synthetic files; three are intentionally malformed.
    batches = [
        {
            "trades_1.csv": "price,trade_id\n1,a\n1,a",
            "users.csv": "user_id\n",
            "notes.txt": "not an entity",
        },
        {
            "trades_2.csv": "trade_id,price\nb,2\nc,oops",
            "trades_3 [x].csv": "trade_id\nd",
            "users_2.csv": "desk\n1",
        },
        {
            "users_3.csv": 'name\r\na 5" screen\nb\n',
            "users_4.csv": 'name\r\n"two\r\nlines"',
            "users_5.csv": 'name\n"never closed',
        },
    ]
    landing_dir = tmp_path / "landing"
    job = CsvIngestStream(spark, str(tmp_path / "job"))
    landing_dir.mkdir()
    for batch in batches:
        for name, text in batch.items():
            (landing_dir / name).write_text(text)
        inject_failure_after_batch_write(
            job, stream_landed_files(spark, str(landing_dir))
        )
        job.catch_up(stream_landed_files(spark, str(landing_dir)))
    assert collect_sorted_rows(
        job.result().select("entity", "status", "data_records", "stored_rows")
    ) == [
        ("trades", "loaded", 1, 1),
        ("trades", "loaded", 2, 2),
        ("trades", "rejected", 2, 0),
        ("users", "empty", 0, 0),
        ("users", "loaded", 1, 1),
        ("users", "loaded", 2, 2),
        ("users", "rejected", 0, 0),
        ("users", "rejected", 1, 0),
    ]
