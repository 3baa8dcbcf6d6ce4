"""Tests that sketches and samples stay within their documented error bounds, compared with exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fillbook.markets.activity import (
    daily_trader_sketches,
    find_heavy_traders,
    estimate_rolling_traders,
    estimate_trade_size_quantiles,
)
from fillbook.models.book import Book
from fillbook.surveillance.events import audit_sample
from tests.builders import make_book, make_risk_event
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def fills(spark, odd_folder):
    """Return the edge-case fills plus an instrument with too many distinct traders for a sketch to be exact."""
    high_cardinality_df = spark.range(60_000, numPartitions=5).selectExpr(
        "if(id % 4 = 0, concat('big', bit_count(xxhash64(id) & 31)), concat('small', id % 30011)) AS user_id",
        "'crowded' AS instrument_id",
        "timestamp_ntz'2025-01-01' + make_dt_interval(pmod(xxhash64(id, 1), 20) * 3) AS traded_at",
        "cast(1 AS decimal(18,8)) AS quantity",
        "cast(pow(1.0001, pmod(xxhash64(id, 2), 99991)) - 5 AS decimal(18,8)) AS price",
    )
    notional_df = high_cardinality_df.withColumn(
        "notional_value", col("quantity") * col("price")
    )
    return notional_df.unionByName(
        Book.from_folder(spark, odd_folder).fills.select(notional_df.columns)
    )


def test_rolling_traders(fills):
    daily_users = defaultdict(list)
    for row in fills.dropna(subset=["user_id", "instrument_id", "traded_at"]).collect():
        daily_users[row.instrument_id, row.traded_at.date()].append(row.user_id)
    estimates = collect_sorted_rows(
        estimate_rolling_traders(daily_trader_sketches(fills))
    )
    assert len(estimates) == len(daily_users)
    for instrument, day, window_fills, estimate in estimates:
        window_users = [
            u
            for (i, d), user_ids in daily_users.items()
            if i == instrument and 0 <= (day - d).days < 30
            for u in user_ids
        ]
        assert window_fills == len(window_users)
        assert estimate == pytest.approx(len(set(window_users)), rel=0.05)
    with_duplicates_df = estimate_rolling_traders(
        daily_trader_sketches(fills.union(fills).repartition(7))
    )
    assert [row[3] for row in collect_sorted_rows(with_duplicates_df)] == [
        row[3] for row in estimates
    ]


def test_trade_size_quantiles(spark, fills):
    sizes_by_group = defaultdict(list)
    for row in (
        fills.dropna(subset=["traded_at", "notional_value"])
        .orderBy("notional_value")
        .collect()
    ):
        group = (
            "equity" if row.instrument_id == "I1" else None,
            row.traded_at.date().replace(day=1),
        )
        sizes_by_group[group].append(float(row.notional_value))
    estimates = estimate_trade_size_quantiles(
        fills, make_book(spark).instruments
    ).collect()
    assert {row[:2]: row.fills for row in estimates} == {
        group: len(values) for group, values in sizes_by_group.items()
    }
    for row in estimates:
        sorted_sizes = sizes_by_group[row[:2]]
        n = row.fills
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.002) * n), 1)
            max_rank = min(math.ceil((quantile + 0.002) * n) + 1, n)
            assert sorted_sizes[min_rank - 1] <= estimate <= sorted_sizes[max_rank - 1]


def test_heavy_traders(fills):
    exact_counts = Counter(
        map(tuple, fills.select("instrument_id", "user_id").dropna().collect())
    )
    instrument_totals = Counter(instrument for instrument, _ in exact_counts.elements())
    heavy_traders = {row[:2]: row for row in find_heavy_traders(fills).collect()}
    assert {
        pair
        for pair, count in exact_counts.items()
        if count >= 0.05 * instrument_totals[pair[0]]
    } <= heavy_traders.keys()
    for pair, row in heavy_traders.items():
        assert row.instrument_fills == instrument_totals[row.instrument_id]
        assert exact_counts[pair] >= 0.04 * row.instrument_fills
        assert abs(row.approx_fills - exact_counts[pair]) <= 0.01 * row.instrument_fills


def test_audit_sample_is_deterministic_and_uniform_over_time(spark, large_folder):
    events_df = Book.from_folder(spark, large_folder).risk_events
    sample = audit_sample(events_df).collect()
    assert collect_sorted_rows(
        audit_sample(events_df.repartition(5))
    ) == collect_sorted_rows(audit_sample(events_df))
    assert {row.event_id for row in audit_sample(events_df, seed=1).collect()} != {
        row.event_id for row in sample
    }

    sample_counts = Counter((row.month_start, row.severity) for row in sample)
    for row in sample:
        assert (
            sample_counts[row.month_start, row.severity]
            == row.sample_size
            == min(25, row.stratum_size)
        )
    timestamped_df = events_df.dropna(subset="event_occurred_at")
    first_seen = dict(
        timestamped_df.groupBy("event_id").agg(F.min("event_occurred_at")).collect()
    )
    assert sum(row.weight for row in sample) == pytest.approx(len(first_seen))
    in_first_half = [
        first_seen[row.event_id].day <= 15 for row in sample if row.stratum_size > 100
    ]
    assert 0.38 <= sum(in_first_half) / len(in_first_half) <= 0.62


def test_audit_sample_deduplicates_event_ids_keeping_earliest_row(spark):
    rows = [
        make_risk_event(severity, time=time, event_id="E")
        for severity, time in [
            (None, "2025-01-31"),
            ("low", "2025-01-31"),
            ("high", "2025-02-01"),
            ("high", None),
        ]
    ]
    (sampled_row,) = audit_sample(
        make_book(spark, risk_events=rows).risk_events
    ).collect()
    assert (sampled_row.month_start.month, *sampled_row[2:]) == (1, "low", 1, 1, 1.0)
