"""Tests the generic operators against brute-force results on skewed data, where one key has at least a third of the rows."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from fillbook.operators.correlation import compute_series_correlation
from fillbook.operators.graph import connected_components, find_nearest_sources
from fillbook.operators.joins import lookup
from fillbook.operators.median import exact_median
from fillbook.operators.overlap import find_cooccurrences
from fillbook.operators.ranking import add_global_row_number
from fillbook.operators.running import as_of_join, with_running_aggregates
from fillbook.session import configured
from tests.builders import make_df
from tests.comparison import assert_same_rows

KEYS = ["hot"] * 4 + ["a", "b", "c", "d", "e", "f", None]


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_path(request):
    if request.param == "sliced keys":
        request.getfixturevalue("as_if_large")


def test_running_aggregates(spark, either_path):
    rng = random.Random(1)
    amounts = [Decimal("0.0000000000000001"), Decimal("-7.5"), *[None] * 12]
    rows = [(rng.choice(KEYS), step, rng.choice(amounts)) for step in range(300)]
    amount = col("amount")
    result_df = with_running_aggregates(
        make_df(spark, rows, "key string, step int, amount decimal(37,16)"),
        ["key"],
        ["step"],
        sums={"so_far": amount},
        latest={"last": amount},
        totals={"total": amount},
    )

    def get_non_null_values(key, max_step):
        return [
            value
            for row_key, step, value in rows
            if row_key == key and step <= max_step and value is not None
        ]

    def sum_or_none(values):
        return sum(values) if values else None

    expected = [
        (
            k,
            s,
            v,
            sum_or_none(get_non_null_values(k, s)),
            [None, *get_non_null_values(k, s)][-1],
            sum_or_none(get_non_null_values(k, 300)),
        )
        for k, s, v in rows
    ]
    assert_same_rows(result_df.collect(), expected)


def test_duplicate_rows_of_hot_key_are_spread_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(20_000, numPartitions=20).select(
        lit("hot").alias("key"), lit(0).alias("step")
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        running_count_df = with_running_aggregates(
            duplicates_df, ["key"], ["step"], sums={"n": lit(1)}
        )
        rows = running_count_df.select("n", spark_partition_id()).collect()
    assert sorted(n for n, _ in rows) == list(range(1, 20_001))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 20_000 / 3


def test_as_of_join(spark, either_path):
    rng = random.Random(2)
    times = [*range(40), None]
    left_rows = [(rng.choice(KEYS), rng.choice(times)) for _ in range(200)]
    right_rows = [
        (rng.choice(KEYS), rng.choice(times), rng.randrange(100)) for _ in range(60)
    ]

    def get_value_as_of(key, time):
        candidates = [
            (t, v)
            for k, t, v in right_rows
            if None not in (k, t, time) and k == key and t <= time
        ]
        return max(candidates)[1] if candidates else None

    schema = "key string, time int"
    joined_df = as_of_join(
        make_df(spark, left_rows, schema),
        make_df(spark, right_rows, f"{schema}, v int"),
        ["key"],
        "time",
    )
    assert_same_rows(
        joined_df.collect(),
        [(key, time, get_value_as_of(key, time)) for key, time in left_rows],
    )


def test_exact_median(spark, either_path):
    rng = random.Random(3)
    rows = [
        (rng.choice(KEYS), Decimal(rng.randrange(25)) / 10**8) for _ in range(200)
    ] + [("one", Decimal(4))]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    medians_df = exact_median(
        make_df(spark, [*rows, ("hot", None)], "key string, v decimal(18,8)"),
        ["key"],
        "v",
    )
    assert_same_rows(
        medians_df.collect(),
        [(key, len(v), statistics.median(v)) for key, v in groups.items()],
    )


def test_global_row_number_has_no_gaps_across_partitions(spark, as_if_large):
    values = [random.Random(seed).randrange(30) for seed in range(200)]
    numbered_df = add_global_row_number(
        make_df(spark, zip(values), "v int"), [desc("v")], "position"
    )
    assert_same_rows(
        numbered_df.collect(), enumerate(sorted(values, reverse=True), start=1)
    )
    assert add_global_row_number(
        make_df(spark, [], "v int"), [desc("v")], "position"
    ).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_allows_aqe_skew_join_between_aggregations(spark, as_if_large, how):
    facts_df = spark.range(60_000, numPartitions=12).select(
        "id", expr("if(id % 3 = 0, 0, id)").alias("key")
    )
    key_counts_df = (
        spark.range(30_000).groupBy((col("id") % 20_000).alias("key")).count()
    )
    value_columns = ["id", "count"] if how in ("inner", "left") else ["id"]
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    with configured(spark, skew_join_conf):
        joined_df = (
            lookup(facts_df, key_counts_df, "key", how)
            .groupBy("key")
            .agg(*(F.max(name) for name in value_columns))
        )
        joined_df.collect()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def _make_graph_edges() -> list[tuple[str, str]]:
    """Return the edges of a sorted chain, a shuffled chain, a star and a random graph."""
    rng = random.Random(4)
    shuffled = [f"s{n}" for n in rng.sample(range(30), 30)]
    ordered = [f"o{n:02d}" for n in range(40)]
    edges = [
        *zip(ordered, ordered[1:]),
        *zip(shuffled, shuffled[1:]),
        *((f"h{n}", "hub") for n in range(60)),
    ]
    return edges + [tuple(f"r{n}" for n in rng.sample(range(40), 2)) for _ in range(30)]


def _distances(edges: list[tuple[str, str]], source: str) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in {
            b if a == node else a for a, b in edges if node in (a, b)
        } - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components(spark):
    edges = _make_graph_edges()
    nodes = {node for edge in edges for node in edge}
    components_df = connected_components(make_df(spark, edges, "a string, b string"))
    assert_same_rows(
        components_df.collect(),
        [(node, min(_distances(edges, node))) for node in nodes],
    )


def test_nearest_sources(spark):
    edges = _make_graph_edges()
    sources = ["o05", "o15", "o30", "h7", "h3", "r1", "unlinked"]
    nearest_by_node = {}
    for source in sources:
        for node, hops in _distances(edges, source).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (hops, source)), (hops, source)
            )
    result_df = find_nearest_sources(
        make_df(spark, edges, "a string, b string"),
        make_df(spark, zip(sources * 2), "node string"),
    )
    assert_same_rows(
        result_df.collect(),
        [(node, *nearest) for node, nearest in nearest_by_node.items()],
    )


def test_nearest_sources_traverses_long_chain_and_reads_result_in_one_scan(spark):
    chain_df = make_df(spark, [(node, node + 1) for node in range(18)], "a int, b int")
    result_df = find_nearest_sources(chain_df, make_df(spark, [(0,)], "node int"))
    assert_same_rows(result_df.collect(), [(node, node, 0) for node in range(19)])
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )


@pytest.mark.parametrize("crowd_size", [2, 6, 100])
def test_cooccurrences_are_complete_for_frequent_pairs(spark, crowd_size):
    rng = random.Random(5)
    groups_by_member = {
        member: {int(rng.paretovariate(0.6)) % 30 for _ in range(rng.randrange(1, 9))}
        for member in range(40)
    }
    memberships = [
        (member, group)
        for member, groups in groups_by_member.items()
        for group in groups
    ]
    cooccurrences = find_cooccurrences(
        make_df(spark, memberships * 2, "member int, occasion int"), 3, crowd_size
    ).collect()
    pair_counts = Counter((a, b) for a, b, _ in cooccurrences)
    shared_groups = {
        (a, b): groups_by_member[a] & groups_by_member[b]
        for a, b in combinations(groups_by_member, 2)
    }
    expected = [
        (*pair, group)
        for pair, groups in shared_groups.items()
        if len(groups) >= 3
        for group in groups
    ]
    assert expected
    assert_same_rows(
        [row for row in cooccurrences if pair_counts[row.a, row.b] >= 3], expected
    )


def test_large_groups_alone_generate_no_candidate_pairs(spark):
    memberships = [(member, group) for member in range(2_000) for group in (0, 1)]
    cooccurrences_df = find_cooccurrences(
        make_df(spark, [*memberships, (5, 2), (6, 2)], "member int, occasion int"), 3
    )
    assert_same_rows(cooccurrences_df.collect(), [(5, 6, 0), (5, 6, 1), (5, 6, 2)])


def test_members_sharing_one_large_group_are_not_candidate_pairs(spark):
    # Groups are lines through a grid with a prime side length, so any two members share at most one group.
    grid_size = 41
    cells = product(range(grid_size), repeat=2)
    memberships = [
        (x * grid_size + y, slope * grid_size + (y + slope * x) % grid_size)
        for x, y in cells
        for slope in range(6)
    ]
    copied_memberships = [(-1, group) for member, group in memberships if member == 0]
    cooccurrences_df = find_cooccurrences(
        make_df(spark, memberships + copied_memberships, "member int, occasion int"),
        3,
        crowd_size=8,
    )
    assert_same_rows(
        cooccurrences_df.collect(), [(-1, 0, group) for _, group in copied_memberships]
    )


@pytest.mark.parametrize("block_size", [3, 128])
def test_series_correlation(spark, block_size):
    rng = random.Random(6)
    steps_by_series = {
        f"s{i}": rng.sample(range(14), rng.randrange(2, 14)) for i in range(12)
    }
    series = {
        name: {step: rng.gauss(0, 1) for step in steps}
        for name, steps in steps_by_series.items()
    }
    series["flat"] = dict.fromkeys(range(13), 0.1) | {13: 1e9}
    expected = []
    for a, b in combinations(sorted(series), 2):
        common_steps = series[a].keys() & series[b].keys()
        left = [series[a][step] for step in common_steps]
        right = [series[b][step] for step in common_steps]
        if len(common_steps) >= 5:
            has_variance = len(set(left)) > 1 and len(set(right)) > 1
            expected.append(
                (
                    a,
                    b,
                    len(common_steps),
                    statistics.correlation(left, right) if has_variance else None,
                )
            )
    points = [
        (name, step, value)
        for name, values in series.items()
        for step, value in values.items()
    ]
    result_df = compute_series_correlation(
        make_df(spark, points, "series string, step int, value double"), 5, block_size
    )
    assert_same_rows(result_df.collect(), expected)
