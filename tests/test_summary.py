"""Tests for the summary and its LLM integration. Model replies and the API key are fake."""

import io
import json
import re
from decimal import Decimal
from types import SimpleNamespace
from urllib import error, request

import pytest

from fillbook.session import configured
from fillbook.sources.warehouse import Warehouse
from fillbook.summary import insights
from fillbook.summary.bundle import (
    CUSTOMERS_SECTION,
    INSTRUMENTS_SECTION,
    RISKS_SECTION,
    SECTIONS,
    count_section_entries,
    build_summary,
    store_summary,
)
from fillbook.summary.context import EmptySummaryError, render_entries, write_context
from fillbook.summary.insights import generate_insights, get_insight_log, latest_insight
from fillbook.summary.replies import (
    MISSING_TEXT_PLACEHOLDER,
    INSIGHT_KEYS,
    fact_check,
    latest_insights,
    parse_insights,
)
from fillbook.summary.service import ChatService, Reply
from tests.builders import at, make_book, make_risk_event, table, make_trade, user

SPECIAL_CHARS_NAME = 'Zoë "Z" O\'Neil\\\n😀'
FLAGGED_USER_IDS = [f"U{n}" for n in range(1, 8)]


@pytest.fixture(scope="module")
def models(spark):
    book = make_book(
        spark,
        users=[
            user(user_id, name=SPECIAL_CHARS_NAME, country=None)
            for user_id in FLAGGED_USER_IDS
        ],
        trades=[
            make_trade(quantity="0", price="0.00000001"),
            make_trade(user_id="U2", quantity="0", price="0.00000002"),
        ],
        risk_events=[
            make_risk_event("high", time="2025-03-09 02:30:00.120"),
            *(make_risk_event(user_id=user_id) for user_id in FLAGGED_USER_IDS[1:]),
        ],
    )
    warehouse = Warehouse.temporary(spark)
    model_dfs = (book.customer_mart, book.risk_mart, book.trading_volume)
    warehouse.store(
        "marts", {section.model: df for section, df in zip(SECTIONS, model_dfs)}
    )
    return warehouse


@pytest.fixture(scope="module")
def summary(models):
    return store_summary(models, build_summary(models))


def clear_sections(summary, *sections):
    return {
        section: df.limit(0) if section in sections else df
        for section, df in summary.items()
    }


def test_one_missing_model_empties_all_sections(models, summary, warehouse):
    for section in (CUSTOMERS_SECTION, RISKS_SECTION):
        warehouse.publish_view(section.model, models.table(section.model))
    partial_summary = build_summary(warehouse)
    assert tuple(count_section_entries(partial_summary).first()) == (0, 0, 0, True)
    assert all(
        partial_summary[section].dtypes == summary[section].dtypes
        for section in SECTIONS
    )


def test_summary_is_rejected_only_when_both_marts_are_empty(summary, tmp_path):
    assert tuple(
        count_section_entries(clear_sections(summary, RISKS_SECTION)).first()
    ) == (2, 0, 1, False)
    with pytest.raises(EmptySummaryError):
        write_context(
            clear_sections(summary, CUSTOMERS_SECTION, RISKS_SECTION),
            "2025-07-01",
            str(tmp_path / "context"),
        )
    assert not (tmp_path / "context").exists()
    assert (
        generate_insights(
            clear_sections(summary, CUSTOMERS_SECTION, RISKS_SECTION),
            "2025-07-01",
            None,
        )
        .first()
        .status
        == "refused"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rendered_entries_preserve_strings_nulls_decimals_and_timestamps(
    spark, summary, ansi
):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        rendered_rows = render_entries(summary, "2025-07-01").collect()
    entries = {
        (row.section, row.list_position): json.loads(row.entry_json)
        for row in rendered_rows
    }
    top_risk_entry = entries[RISKS_SECTION.name, 1]
    instrument_entry = entries[INSTRUMENTS_SECTION.name, 1]
    assert list(top_risk_entry) == list(RISKS_SECTION.columns)
    assert (
        top_risk_entry["name"],
        top_risk_entry["country"],
        top_risk_entry["risk_score"],
    ) == (SPECIAL_CHARS_NAME, None, 25)
    assert top_risk_entry["last_risk_event_at"] == "2025-03-09 02:30:00.120000"
    assert entries[RISKS_SECTION.name, 2]["last_risk_event_at"] == "2025-03-04 12:00:00"
    assert instrument_entry["total_notional"] == "0.0000000000000000"
    assert re.fullmatch(r"0\.\d+", instrument_entry["avg_price"])
    assert abs(
        Decimal(instrument_entry["avg_price"]) / Decimal("0.000000015") - 1
    ) < Decimal("1e-12")


def test_context_document_contains_three_ordered_json_arrays(
    summary, tmp_path, as_if_large
):
    write_context(
        clear_sections(summary, CUSTOMERS_SECTION),
        "2025-07-01",
        str(tmp_path / "context"),
    )
    part_files = sorted((tmp_path / "context").glob("part-*"))
    document = "".join(part.read_text(encoding="utf-8") for part in part_files)
    json_by_title = dict(
        re.findall(r"^# ([^\n]+)\n(\[.*?^\])", document, re.MULTILINE | re.DOTALL)
    )
    assert len(part_files) > 1
    assert list(json_by_title) == [section.title for section in SECTIONS]
    assert json.loads(json_by_title[CUSTOMERS_SECTION.title]) == []
    assert [
        entry["user_id"] for entry in json.loads(json_by_title[RISKS_SECTION.title])
    ] == FLAGGED_USER_IDS
    assert all(word in document for word in ("2025-07-01", *INSIGHT_KEYS))


def test_final_insight_includes_every_flagged_customer(summary):
    def echo_flagged_users(prompt: str) -> Reply:
        flagged_ids = re.findall(r'"user_id":"(\w+)".*"risk_tier"', prompt)
        partial_explanations = re.findall(r'"risk_explanation":"([^"]*)"', prompt)
        return Reply(
            json.dumps(
                {"risk_explanation": " ".join(flagged_ids + partial_explanations)}
            ),
            "echo",
            10,
            None,
        )

    record = generate_insights(
        summary, "2025-07-01", echo_flagged_users, page_size=2, merge_size=3
    ).first()
    assert record.status == "answered"
    assert (record.risk_explanation, record.anomaly_summary) == (
        " ".join(FLAGGED_USER_IDS),
        MISSING_TEXT_PLACEHOLDER,
    )
    assert (record.model, record.replies, record.prompt_tokens) == (
        "echo",
        4 + 2 + 1,
        70,
    )
    assert (
        generate_insights(
            clear_sections(summary, RISKS_SECTION), "2025-07-01", echo_flagged_users
        )
        .first()
        .replies
        == 1
    )


def test_failed_attempts_are_logged_without_replacing_latest_insight(
    summary, warehouse, caplog
):
    def raise_connection_error(prompt: str) -> Reply:
        raise ConnectionError("no route")

    language_models = [
        lambda prompt: Reply('{"risk_explanation": "calm"}', "stub"),
        None,
        raise_connection_error,
    ]
    for model in (*language_models, lambda prompt: Reply("not JSON", "rambler")):
        get_insight_log(warehouse).append(
            generate_insights(summary, "2025-07-01", model)
        )
    log_df = get_insight_log(warehouse).read()
    reply_counts = dict(log_df.select("status", "replies").collect())
    assert reply_counts == {
        "answered": 1,
        "not_configured": 0,
        "unreachable": 0,
        "invalid_reply": 3,
    }
    assert log_df.dropna(how="all", subset=INSIGHT_KEYS).count() == 1
    assert "no route" in caplog.text
    assert latest_insight(warehouse).first().risk_explanation == "calm"


def test_only_page_with_invalid_reply_is_retried(summary, tmp_path, monkeypatch):
    def return_invalid_json_once(prompt: str) -> Reply:
        if '"user_id":"U5"' in prompt and not (tmp_path / "stumbled").exists():
            (tmp_path / "stumbled").touch()
            return Reply("{", "stub")
        return Reply("{}", "stub")

    monkeypatch.setattr(insights, "_PAGES_PER_TASK", 2)
    record = generate_insights(
        summary, "2025-07-01", return_invalid_json_once, page_size=1, concurrency=2
    ).first()
    assert (record.status, record.replies) == (
        "answered",
        len(FLAGGED_USER_IDS) + 1 + 1,
    )


def test_reply_with_non_string_insight_is_invalid_and_does_not_replace_latest(spark):
    duplicate_key_json = '{"a": 1, "a": 2}'
    cases = {
        f'{{"anomaly_summary": [{duplicate_key_json}], "anomaly_summary" : ":\\": \\"x", "other": {duplicate_key_json}}}': ':": "x',
        f'{{"anomaly_summary": {duplicate_key_json}}}': None,
        f'{{"anomaly_summary": [{duplicate_key_json}], "risk_explanation": "r"}}': None,
        f'{{"anomaly_summary": "first", "anomaly_summary": {duplicate_key_json}}}': None,
        '{"anomaly_summary": "first", "anomaly_summary": null}': None,
    }
    replies = [
        {
            "reply_id": reply_id,
            "generated_at": at(f"2025-07-01 0{reply_id}:00"),
            "reply_text": text,
        }
        for reply_id, text in enumerate(cases)
    ]
    parsed_df = parse_insights(table(spark, "insight_replies", replies))
    expected = [(text, text is not None) for text in cases.values()]
    assert [
        (row.anomaly_summary, row.valid) for row in sorted(parsed_df.collect())
    ] == expected
    assert latest_insights(parsed_df).first().reply_id == 0


def test_fact_check_reports_unknown_and_unflagged_accounts_but_ignores_tickers_and_amounts(
    spark,
):
    payloads = [
        {"anomaly_summary": "U001 bought SPX500 for USD400000"},
        {"anomaly_summary": "U002, U002", "risk_explanation": "U001."},
        {"risk_explanation": "U002, U999 and U77"},
        {},
    ]
    replies = [
        {"reply_id": reply_id, "reply_text": json.dumps(payload)}
        for reply_id, payload in enumerate(payloads)
    ]
    book = make_book(
        spark,
        users=[user("U001"), user("U002")],
        risk_events=[make_risk_event(user_id="U001")],
    )
    checked_df = fact_check(
        parse_insights(table(spark, "insight_replies", replies)),
        book.users,
        book.risk_mart,
    )
    assert [row[2:] for row in sorted(checked_df.collect())] == [
        (1, 0, 0, True, "", ""),
        (2, 0, 0, True, "", ""),
        (3, 2, 1, False, "U77,U999", "U002"),
        (0, 0, 0, True, "", ""),
    ]


def test_busy_service_is_retried_with_exponential_backoff(monkeypatch):
    error_responses, delays = [(429, {"Retry-After": "7"}), (503, {}), (429, {})], []

    def fake_urlopen(http_request, timeout):
        if error_responses:
            status, headers = error_responses.pop(0)
            raise error.HTTPError("", status, "busy", headers, None)
        return io.StringIO(json.dumps({"choices": [{"message": {"content": "{}"}}]}))

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    monkeypatch.setattr(
        "fillbook.summary.service.time", SimpleNamespace(sleep=delays.append)
    )
    assert ChatService("https://model.invalid/chat", "m")("hello").reply_text == "{}"
    assert delays == [0, 7, 4, 8]
    error_responses += [(429, {})] * 2
    with pytest.raises(ConnectionError, match="still busy"):
        ChatService("https://model.invalid/chat", "m", retries=1)("hello")


def test_chat_service_sends_prompt_and_parses_reply(monkeypatch):
    def fake_urlopen(http_request, timeout):
        assert json.loads(http_request.data)["messages"][0]["content"] == "hello"
        assert http_request.get_header("Authorization") == "Bearer not-a-real-key"
        body = {
            "model": "m-1",
            "choices": [{"message": {"content": "{}"}}],
            "usage": {"prompt_tokens": 3},
        }
        return io.StringIO(json.dumps(body))

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    service = ChatService("https://model.invalid/chat", "m", "not-a-real-key")
    assert service("hello") == Reply("{}", "m-1", 3, None)
    assert "not-a-real-key" not in repr(service)


@pytest.mark.parametrize(
    "failure, raised",
    [
        (error.URLError("refused"), ConnectionError),
        (error.HTTPError("", 500, "broken", None, None), error.HTTPError),
    ],
)
def test_url_error_becomes_connection_error_and_http_500_propagates(
    monkeypatch, failure, raised
):
    def fake_urlopen(http_request, timeout):
        raise failure

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    with pytest.raises(raised):
        ChatService("https://model.invalid/chat", "m")("hello")
