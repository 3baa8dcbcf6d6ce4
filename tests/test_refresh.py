"""Tests for the daily refresh job via its Python entry point and the CLI."""

from datetime import date
from pathlib import Path

import pytest

from fillbook import cli
from fillbook.models.book import Book
from fillbook.plans import refresh
from fillbook.plans.build import VIEWS, build_models, publish_views
from fillbook.plans.refresh import RefreshOptions, run_daily_refresh, get_last_run
from fillbook.plans.status import compute_run_totals, build_step_report
from fillbook.schemas import ENTITIES
from fillbook.sources.delivery import load_delivery
from fillbook.sources.warehouse import Warehouse
from fillbook.summary.insights import latest_insight
from fillbook.summary.service import Reply
from tests.builders import make_risk_event, make_trade, write_delivery
from tests.comparison import assert_same_rows, collect_sorted_rows

RUN_DATE = date(2025, 7, 1)
NO_RETRY_DELAY = RefreshOptions(retry_delay_seconds=0)


@pytest.fixture
def sound_delivery(tmp_path) -> str:
    return write_delivery(
        tmp_path / "sound", trades=[make_trade()], risk_events=[make_risk_event()]
    )


def test_warehouse_state_after_each_run_outcome(
    warehouse, sound_delivery, tmp_path, caplog
):
    def refresh_and_get_totals(
        delivery: str, options: RefreshOptions = NO_RETRY_DELAY
    ) -> tuple:
        return compute_run_totals(
            warehouse, run_daily_refresh(delivery, warehouse, RUN_DATE, options)
        ).first()[1:]

    llm_options = RefreshOptions(
        language_model=lambda prompt: Reply('{"anomaly_summary": "calm"}', "stub")
    )
    with caplog.at_level("INFO", "fillbook"):
        assert refresh_and_get_totals(sound_delivery, llm_options) == (
            "summarized",
            0,
            4,
            1,
            1,
            10,
        )
    assert (
        "anomaly_summary: calm" in caplog.text
        and get_last_run(warehouse).insight_status == "answered"
    )
    assert latest_insight(warehouse).first().anomaly_summary == "calm"
    malformed_delivery = write_delivery(
        tmp_path / "a", trades=[make_trade() | {"price": "?"}]
    )
    assert refresh_and_get_totals(malformed_delivery) == (
        "load_failed",
        None,
        4,
        1,
        1,
        10,
    )
    assert refresh_and_get_totals(
        write_delivery(tmp_path / "b", trades=[make_trade("BUY", price="7")])
    ) == ("gate_failed", 1, 3, 1, 0, 7)
    assert refresh_and_get_totals(write_delivery(tmp_path / "c")) == (
        "nothing_to_summarize",
        0,
        2,
        0,
        0,
        0,
    )
    assert warehouse.table("summary_customer_activity").first().total_notional == 10
    assert (
        len(list(Path(warehouse.path.removeprefix("file:")).glob("context/*/*"))) == 1
    )


def test_reload_updates_views_across_sessions_but_not_marts(
    spark, warehouse, sound_delivery, tmp_path
):
    def query_total_trades(name: str) -> int:
        return (
            spark.newSession()
            .sql(f"SELECT sum(total_trades) FROM {warehouse.prefix}{name}")
            .first()[0]
        )

    load_delivery(warehouse, sound_delivery)
    build_models(warehouse)
    assert warehouse.table("stg_trades").count() == 1
    load_delivery(
        warehouse,
        write_delivery(
            tmp_path / "more", trades=[make_trade(), make_trade(), make_trade()]
        ),
    )
    assert warehouse.table("stg_trades").count() == 3
    assert (
        query_total_trades("intermediate.int_trading_volume"),
        query_total_trades("marts.mart_customer_activity"),
    ) == (3, 1)


def test_views_match_model_schemas_and_rows(spark, warehouse, odd_folder):
    book = Book.from_folder(spark, odd_folder)
    warehouse.store(
        "raw", {entity.table: book.raw(entity.table) for entity in ENTITIES}
    )
    publish_views(warehouse)
    for view in VIEWS:
        view_df = warehouse.table(view.name)
        model_df = getattr(book, view.definition)
        assert view_df.dtypes == model_df.dtypes
        assert_same_rows(view_df.collect(), model_df.collect())


def test_interrupted_run_resumes_in_new_application(
    spark, warehouse, sound_delivery, monkeypatch
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(refresh, "run_gate", raise_interrupt)
        run_daily_refresh(sound_delivery, warehouse, RUN_DATE, NO_RETRY_DELAY)
    reopened = Warehouse(spark, warehouse.path, prefix=f"{warehouse.prefix}reopened_")
    assert collect_sorted_rows(
        build_step_report(
            reopened,
            run_daily_refresh(sound_delivery, reopened, RUN_DATE, NO_RETRY_DELAY),
        )
    ) == [
        ("build", "done", True, False, 2),
        ("check", "done", True, True, 0),
        ("load", "done", True, False, 4),
        ("summarize", "done", False, True, 3),
    ]


def test_failing_step_is_attempted_three_times_and_stays_incomplete(
    warehouse, sound_delivery, monkeypatch
):
    calls = []

    def raise_storage_error(*args):
        calls.append(args)
        raise OSError("storage is down")

    monkeypatch.setattr(refresh, "build_models", raise_storage_error)
    with pytest.raises(OSError, match="storage is down"):
        run_daily_refresh(sound_delivery, warehouse, RUN_DATE, NO_RETRY_DELAY)
    run = get_last_run(warehouse)
    assert (len(calls), run.outcome, run.status) == (3, None, {"load": "done"})


def test_cli_exit_codes_and_output(
    spark, sound_delivery, odd_folder, tmp_path, capsys, monkeypatch
):
    monkeypatch.delenv("FILLBOOK_MODEL_URL", raising=False)
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse"), "--prefix", "cli_"]
    malformed_delivery = write_delivery(
        tmp_path / "faulty", trades=[make_trade() | {"price": "?"}]
    )
    for args, exit_code, expected_output in [
        (
            [
                "refresh",
                "--source",
                sound_delivery,
                "--date",
                "2025-07-01",
                *warehouse_args,
            ],
            0,
            "summarized",
        ),
        (["status", *warehouse_args], 0, "summarize"),
        (["load", "--source", malformed_delivery, *warehouse_args], 1, "failed"),
        (["faults", "--source", malformed_delivery], 1, "bad_number"),
        (["show", "customers", *warehouse_args], 0, "Test Person"),
        (["show", "int_trading_volume", *warehouse_args], 0, "AAA"),
        (["show", "summary", *warehouse_args], 0, "concentration_risk_flags"),
        (["insights", *warehouse_args], 0, "not_configured"),
        (
            ["stream", "csv", "--source", malformed_delivery, *warehouse_args],
            0,
            "rejected",
        ),
        (
            [
                "query",
                "fee_revenue",
                "--source",
                odd_folder,
                "--output",
                str(tmp_path / "fees"),
            ],
            0,
            "",
        ),
    ]:
        assert cli.main(args) == exit_code
        assert expected_output in capsys.readouterr().out
    assert not spark.read.parquet(str(tmp_path / "fees")).isEmpty()
