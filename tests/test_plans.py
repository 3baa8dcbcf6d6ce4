"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest

from fillbook.cli import discover_queries
from fillbook.models.book import Book
from fillbook.operators.joins import lookup
from fillbook.plans.build import make_relation_resolver
from fillbook.quality.gate import build_quality_report
from fillbook.quality.suite import DECLARED_CHECKS
from fillbook.session import configured


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trading_volume_prunes_columns_and_pushes_down_null_filters(
    spark, sample_folder
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(Book.from_folder(spark, sample_folder).trading_volume)
    (scan,) = [line for line in plan.splitlines() if "raw_trades" in line]
    assert "user_id" not in scan
    assert "IsNotNull(trade_id)" in scan


def test_lookup_pushes_down_not_null_filter_on_join_key(spark, sample_folder):
    book = Book.from_folder(spark, sample_folder)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            lookup(book.fills, book.users.select("user_id"), "user_id", "left_semi")
        )
    assert re.search(r"raw_trades.*PushedFilters: .*IsNotNull\(user_id\)", plan)


@pytest.mark.parametrize("model", ["trading_volume", "customer_mart", "risk_mart"])
def test_models_partially_aggregate_before_first_shuffle(
    spark, sample_folder, as_if_large, model
):
    plan = get_executed_plan(getattr(Book.from_folder(spark, sample_folder), model))
    nodes = re.findall(r"Exchange|HashAggregate|FileScan", plan)
    assert all(
        parent == "HashAggregate"
        for parent, node in zip(nodes, nodes[1:])
        if node == "FileScan"
    )
    assert not re.search(
        "Expand|Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


@pytest.mark.parametrize(
    "name, operator",
    [
        ("top_customers", "TakeOrderedAndProject"),
        ("top_instruments", "TakeOrderedAndProject"),
        ("top_customers_per_country", "WindowGroupLimit.*Partial"),
        ("audit_sample", "WindowGroupLimit.*Partial"),
    ],
)
def test_limits_apply_before_shuffle(spark, sample_folder, name, operator):
    plan = get_executed_plan(discover_queries()[name](spark, sample_folder))
    assert re.search(operator, plan)
    assert "rangepartitioning" not in plan


def test_quality_checks_share_trade_scans(spark, sample_folder):
    def count_trade_scans(df) -> int:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return len(re.findall(r"FileScan.*raw_trades", get_executed_plan(df)))

    assert (
        count_trade_scans(discover_queries()["check_not_null"](spark, sample_folder))
        <= 8
    )
    resolver = make_relation_resolver(Book.from_folder(spark, sample_folder))
    trade_checks = [
        check for check in DECLARED_CHECKS if check.relation.endswith("_trades")
    ]
    assert count_trade_scans(build_quality_report(resolver, trade_checks)) == 2
    assert (
        count_trade_scans(
            build_quality_report(
                resolver, [check for check in trade_checks if check.kind == "unique"]
            )
        )
        == 1
    )
