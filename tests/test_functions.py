from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from fillbook.functions import calendar, money, text
from fillbook.functions.rules import DEFAULT_RULES, Rules
from tests.builders import at, make_df

few_examples = settings(max_examples=4, deadline=None, database=None)


def row_lists(row_strategy):
    return st.lists(row_strategy, min_size=30, max_size=60)


def decimals(integer_digits: int, places: int):
    return st.decimals(-(10**integer_digits) + 1, 10**integer_digits - 1, places=places)


def round_to_cents(value: Fraction) -> Fraction:
    cents = (abs(value) * 200 + 1) // 2
    return Fraction(cents if value >= 0 else -cents, 100)


@few_examples
@given(row_lists(st.tuples(decimals(16, 16), decimals(16, 16), st.integers(1, 10_000))))
def test_arithmetic_on_totals_preserves_precision(spark, rows):
    a, b, n = col("a"), col("b"), col("n")
    result_df = make_df(
        spark, rows, "a decimal(38,16), b decimal(38,16), n bigint"
    ).select(
        a,
        b,
        n,
        money.exact_subtract(a, b),
        money.exact_multiply(a, n),
        money.mean_money(a, n),
    )
    for row in result_df.collect():
        left, right, count, difference, product, mean = map(Fraction, row)
        assert (difference, product, mean) == (
            left - right,
            left * count,
            round_to_cents(left / count),
        )


@few_examples
@given(row_lists(st.tuples(decimals(14, 8), decimals(6, 8))))
def test_notional_of_summed_quantity_is_exact(spark, rows):
    input_df = make_df(spark, rows, "quantity decimal(28,8), price decimal(18,8)")
    for quantity, price, notional in input_df.select(
        "*", money.exact_notional(col("quantity"), col("price"))
    ).collect():
        assert Fraction(notional) == Fraction(quantity) * Fraction(price)


def test_mean_just_under_half_cent_rounds_down(spark):
    totals_df = make_df(
        spark,
        [("0.0149999999999999",), ("0.015",), ("-0.015",)],
        "total decimal(38,16)",
    )
    means_df = totals_df.orderBy("total").select(
        money.mean_money(col("total"), lit(3).cast("bigint"))
    )
    assert [mean for (mean,) in means_df.collect()] == [
        Decimal("-0.01"),
        Decimal("0.00"),
        Decimal("0.01"),
    ]


def test_round_money_rounds_half_away_from_zero(spark):
    rounded_df = spark.range(1).select(
        *(money.round_money(lit(Decimal(value))) for value in ("2.345", "-2.345"))
    )
    assert tuple(rounded_df.first()) == (Decimal("2.35"), Decimal("-2.35"))


def test_equal_relative_changes_give_equal_doubles(spark):
    prices_df = make_df(
        spark,
        [("1.1", "1"), ("1.21", "1.1"), ("1.331", "1.21")],
        "new decimal(18,8), old decimal(18,8)",
    )
    assert (
        prices_df.select(money.relative_change(col("new"), col("old")))
        .distinct()
        .count()
        == 1
    )


@few_examples
@given(row_lists(st.tuples(st.text(" \t aÄßΣ9"))))
def test_text_normalization_is_idempotent(spark, rows):
    for normalize in (text.normalize_lower, text.normalize_upper, text.blank_to_null):
        assert (
            make_df(spark, rows, "t string")
            .filter(~normalize("t").eqNullSafe(normalize(normalize("t"))))
            .isEmpty()
        )


def test_segment_lower_bounds_are_inclusive(spark):
    expected = {
        None: "light",
        Decimal("29999.99"): "light",
        Decimal("30000"): "active",
        Decimal("99999.99"): "active",
        Decimal("100000"): "high_value",
        Decimal("399999.99"): "high_value",
        Decimal("400000"): "whale",
    }
    totals_df = make_df(spark, [(total,) for total in expected], "total decimal(38,16)")
    assert (
        dict(
            totals_df.select(
                "total", DEFAULT_RULES.customer_segment(col("total"))
            ).collect()
        )
        == expected
    )
    assert (
        totals_df.filter(
            Rules(whale_from=30_000).customer_segment(col("total")) == "whale"
        ).count()
        == 5
    )


def test_risk_tier_and_score_are_independent(spark):
    expected = {
        (3, 0, 0, 0): ("critical", 75),
        (0, 0, 2, 2): ("critical", 46),
        (1, 0, 0, 1): ("elevated", 45),
        (0, 3, 0, 0): ("moderate", 30),
        (0, 2, 0, 0): ("low", 20),
        (5, 0, 0, 0): ("critical", 100),
        (0, 0, 34, 0): ("low", 100),
    }
    counts_df = make_df(
        spark, expected, "high bigint, medium bigint, low bigint, flags bigint"
    )
    high, medium, low, flags = map(col, counts_df.columns)
    rules = DEFAULT_RULES
    scored_df = counts_df.select(
        "*",
        rules.risk_tier(high, medium, flags),
        rules.risk_score(high, medium, low, flags),
    )
    assert {row[:4]: row[4:] for row in scored_df.collect()} == expected


def test_calendar_expressions_ignore_daylight_saving(spark):
    time = col("time")
    new_york_dst_gap_df = make_df(
        spark, [(at("2025-03-09 02:30:59.750"),)], "time timestamp_ntz"
    )
    row = new_york_dst_gap_df.select(
        calendar.truncate_to_second(time),
        calendar.week_start(time),
        calendar.month_start(time),
        calendar.seconds_since_epoch(time),
    ).first()
    epoch_seconds = (at("2025-03-09 02:30:59") - at("1970-01-01")) // timedelta(
        seconds=1
    )
    assert tuple(row) == (
        at("2025-03-09 02:30:59"),
        date(2025, 3, 3),
        date(2025, 3, 1),
        epoch_seconds,
    )
