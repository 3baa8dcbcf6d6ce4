"""Tests for daily account valuation, using both broadcast and shuffle joins for prices."""

import re
from decimal import Decimal

import pytest

from fillbook.accounts.valuation import daily_account_valuation
from fillbook.session import configured
from tests.builders import make_book, make_trade


@pytest.fixture(params=["1000", "0"], ids=["broadcast", "shuffled"])
def value(spark, as_if_large, request):
    with configured(spark, {"spark.fillbook.broadcastCloses": request.param}):
        yield lambda *fills: daily_account_valuation(
            make_book(spark, trades=list(fills)).fills
        )


def test_no_shuffle_after_positions_are_exploded_by_day(value):
    next_day = "2025-03-05"
    valuation_df = value(
        make_trade(),
        make_trade("sell", "3", instrument_id="I2"),
        make_trade(price="12", time=next_day, user_id="U2"),
    )
    plan_nodes = re.findall(
        r"Exchange|Generate posexplode",
        valuation_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert plan_nodes[0] == "Generate posexplode"
    assert [row[2:] for row in sorted(valuation_df.collect())] == [
        (2, -20, 40, 0, 0),
        (2, -18, 42, 2, 2),
        (1, 12, 12, 0, 0),
    ]


def test_position_exceeding_max_fill_quantity_is_valued_without_precision_loss(value):
    (row,) = value(
        *[make_trade(quantity="9000000000.00000001", price="1000000.00000001")] * 2
    ).collect()
    assert (row.market_value, row.total_pnl) == (Decimal("18000000000000180.02"), 0)
