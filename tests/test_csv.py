"""Tests for CSV parsing, type casting and loading. All records, including the corrupt ones, are synthetic."""

import csv
import gzip
import io
import random
from datetime import date

import pytest

from fillbook.schemas import ENTITIES, TRADES
from fillbook.session import configured
from fillbook.sources.changes import ChangeLog
from fillbook.sources.delivery import (
    ENTITIES_WITHOUT_LENGTH_LIMITS,
    matches_entity,
    list_delivery_errors,
    export_delivery,
    load_delivery,
    build_load_summary,
)
from fillbook.sources.parquet import read_input
from tests.builders import at, make_trade, make_transaction, write_delivery
from tests.comparison import assert_same_rows, collect_sorted_rows

SINGLE_LINE_VALUES = [
    "plain",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "NULL",
    "#1",
    "日本😀",
    "\t",
    " ",
    "",
]
MULTILINE_VALUES = [
    "two\nlines",
    "gap\n\nbetween",
    "windows\r\nbreak",
    "bare\rreturn",
    '\n"quoted"\n',
    "ends\r",
]


def with_split_size(spark, size_bytes: int):
    return configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(size_bytes),
            "spark.sql.files.maxPartitionNum": "5",
        },
    )


def test_files_are_matched_to_entities_by_name():
    assert all(
        matches_entity(name, TRADES)
        for name in ("trades.csv", "trades_07.csv.gz", "trades", "entity=trades")
    )
    assert not any(
        matches_entity(name, TRADES)
        for name in ("transactions.csv", "tradesmen.csv", "trades.csv.tmp")
    )


def test_reload_overwrites_and_invalid_delivery_leaves_tables_unchanged(
    spark, warehouse, tmp_path
):
    valid_delivery = write_delivery(
        tmp_path / "good", trades=[make_trade()] * 2, transactions=[make_transaction()]
    )
    invalid_delivery = write_delivery(
        tmp_path / "bad", trades=[make_trade(trade_id="x" * 21)], users=[]
    )
    assert not load_delivery(warehouse, valid_delivery).failed
    assert not load_delivery(warehouse, valid_delivery).failed
    summary_df = build_load_summary(
        warehouse, load_delivery(warehouse, invalid_delivery)
    )
    assert collect_sorted_rows(summary_df) == [
        ("instruments", "failed", 1, 1, 0),
        ("risk_events", "failed", 0, 0, 0),
        ("trades", "failed", 1, 2, 0),
        ("transactions", "failed", 0, 1, 1),
        ("users", "failed", 0, 1, 0),
    ]
    assert collect_sorted_rows(
        list_delivery_errors(spark, invalid_delivery).select("column_name", "fault")
    ) == [("trade_id", "too_long")]


def test_change_log_records_reload_changes_and_is_idempotent(warehouse, tmp_path):
    unchanged, updated, duplicated, removed = (
        make_trade(trade_id=trade_id)
        for trade_id in ("same", "rewritten", "doubled", None)
    )
    reloaded_trades = [
        unchanged | {"price": "+10.00"},
        updated | {"status": "Filled", "price": None},
        duplicated,
        duplicated,
    ]
    change_log = ChangeLog(warehouse)
    first_day = date(2025, 7, 1)
    second_day = date(2025, 7, 2)
    change_log.load(
        write_delivery(
            tmp_path / "first", trades=[unchanged, updated, duplicated, removed]
        ),
        first_day,
    )
    second_delivery = write_delivery(tmp_path / "second", trades=reloaded_trades)
    for _ in range(2):
        change_log.load(second_delivery, second_day)
    changes = change_log.by_id().collect()
    assert [row.change_type for row in changes if row.delivery_date == first_day] == [
        "added"
    ] * 6
    assert_same_rows(
        (row[2:] for row in changes if row.delivery_date == second_day),
        [
            ("rewritten", "changed", 1, 1, "price,status"),
            ("doubled", "changed", 1, 2, None),
            (None, "removed", 1, 0, None),
        ],
    )


def test_missing_and_empty_files_truncate_their_tables(warehouse, tmp_path, caplog):
    load_delivery(warehouse, write_delivery(tmp_path / "full", trades=[make_trade()]))
    delivery_dir = tmp_path / "sparse"
    delivery_dir.mkdir()
    (delivery_dir / "users.csv").write_text("")
    (delivery_dir / "instruments.csv").write_text("instrument_id\n")
    report = load_delivery(warehouse, str(delivery_dir))
    assert collect_sorted_rows(
        build_load_summary(warehouse, report).select("status", "stored_rows").distinct()
    ) == [("empty", 0)]
    assert "no file of trades" in caplog.text


def test_missing_delivery_raises_file_not_found(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_delivery(warehouse, str(tmp_path / "mistyped"))


def test_export_and_load_round_trip(spark, warehouse, odd_folder, tmp_path):
    tables = {
        entity: read_input(spark, odd_folder, entity.table) for entity in ENTITIES
    }
    export_delivery(tables, str(tmp_path))
    assert not load_delivery(
        warehouse, str(tmp_path), ENTITIES_WITHOUT_LENGTH_LIMITS
    ).failed
    for entity, source_df in tables.items():
        assert warehouse.table(entity.table).dtypes == source_df.dtypes
        assert collect_sorted_rows(
            warehouse.table(entity.table)
        ) == collect_sorted_rows(source_df.replace("", None))
