"""Tests for minimum-cost transfer planning and file resharding."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fillbook.llm.corpus_queries import balanced_shards
from fillbook.llm.sharding import Layout, reshard
from fillbook.llm.transfers import FlowNetwork, plan_min_cost_transfers
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SIZES = st.lists(st.integers(0, 40), min_size=1, max_size=7)


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_min_cost_flow_reroutes_initial_greedy_assignment():
    network = FlowNetwork()
    costs = {("a", "x"): 1, ("a", "y"): 2, ("b", "x"): 2, ("b", "y"): 9}
    edges = {pair: network.connect(*pair, 1, cost) for pair, cost in costs.items()}
    for tail, head in ("sa", "sb", "xt", "yt"):
        network.connect(tail, head, 1)
    network.send_all("s", "t")
    assert [pair for pair, edge in edges.items() if edge.flow] == [
        ("a", "y"),
        ("b", "x"),
    ]


@given(SIZES, SIZES, st.integers(1, 3))
@settings(deadline=None, max_examples=300)
def test_transfer_plan_minimizes_bytes_moved(sizes, capacities, n_zones):
    capacities[0] += max(sum(sizes) - sum(capacities), 0)
    transfers = plan_min_cost_transfers(
        dict(enumerate(sizes)), capacities, lambda shard: shard % n_zones
    )
    sent, received = Counter(), Counter()
    for source, target, size in transfers:
        sent[source] += size
        received[target] += size
    assert sent == Counter(dict(enumerate(sizes))) and received <= Counter(
        dict(enumerate(capacities))
    )
    assert sum(size for source, target, size in transfers if source == target) == sum(
        map(min, sizes, capacities)
    )
    overflow = sum(
        max(sum(sizes[zone::n_zones]) - sum(capacities[zone::n_zones]), 0)
        for zone in range(n_zones)
    )
    assert (
        sum(size for source, target, size in transfers if (source - target) % n_zones)
        == overflow
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="hold 3 bytes"):
        plan_min_cost_transfers({0: 4}, [1, 2])


def test_adding_shard_moves_only_excess_data_and_rewrites_only_split_files(
    spark, tmp_path, as_if_huge
):
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 30)) for doc_id in range(2000)
    ] + [(7, "one third of all rows")] * 1000
    initial = reshard(Layout.of(documents(spark, rows, 12)), 4, f"{tmp_path}/four [a]")
    expanded = reshard(
        Layout.load(spark, f"{tmp_path}/four [a]"), 5, f"{tmp_path}/five"
    )
    total_bytes = sum(initial.layout.sizes().values())
    assert list(initial.layout.sizes().values()) == pytest.approx(
        [total_bytes / 4] * 4, rel=0.01
    )
    assert list(expanded.layout.sizes().values()) == pytest.approx(
        [total_bytes / 5] * 5, rel=0.01
    )
    assert (
        len(expanded.rewritten) <= 4
        and sum(file.size for file in expanded.rewritten) < total_bytes / 2
    )

    before, after = (result.layout.read().collect() for result in (initial, expanded))
    assert_same_rows((row[:2] for row in after), rows)
    assert_contiguous_slots(after)
    old_shard_by_text = {row.text: row.shard for row in before}
    assert {
        row.shard
        for row in after
        if row.doc_id != 7 and row.shard != old_shard_by_text[row.text]
    } == {4}


def test_shards_within_capacity_are_not_rewritten(spark, tmp_path):
    layout = Layout.of(documents(spark, [(doc_id, "text") for doc_id in range(30)]))
    result = reshard(layout, [10_000] * 3, str(tmp_path))
    assert (result.layout.shards, result.rewritten) == (layout.shards, [])


def test_round_trip_preserves_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    sharded_df = reshard(Layout.of(docs), 40, str(tmp_path)).layout.read()
    assert_same_rows(
        sharded_df.drop("shard", "slot").collect(), docs.drop("shard", "slot").collect()
    )
    assert_contiguous_slots(sharded_df.collect())


def test_reshard_respects_filter_on_file_scan(spark, tmp_path):
    documents(spark, [(doc_id, "text") for doc_id in range(30)]).write.parquet(
        f"{tmp_path}/all"
    )
    layout = Layout.of(spark.read.parquet(f"{tmp_path}/all").filter("doc_id < 10"))
    assert sorted(
        row.doc_id
        for row in reshard(layout, 2, f"{tmp_path}/new").layout.read().collect()
    ) == list(range(10))


def test_balanced_shards_are_nearly_equal_in_size(spark, sample_folder):
    rows = balanced_shards(spark, sample_folder).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    assert sizes == pytest.approx(
        dict.fromkeys(range(40), sizes.total() / 40), rel=0.01
    )
    assert_contiguous_slots(rows)
