"""Account network analysis: coordinated buying, ring detection and risk propagation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct

from fillbook.functions.calendar import truncate_to_second
from fillbook.operators.frames import union_all
from fillbook.operators.graph import (
    symmetrize_edges,
    connected_components,
    find_nearest_sources,
)
from fillbook.operators.joins import lookup
from fillbook.operators.overlap import find_cooccurrences
from fillbook.sources.scratch import materialize


def find_coordinated_buyer_pairs(
    fills: DataFrame, min_cooccurrences: int = 3
) -> DataFrame:
    """Find account pairs that bought the same instrument in the same second at least ``min_cooccurrences`` times."""
    buys = fills.filter(col("trade_type") == "buy").dropna(
        subset=["user_id", "instrument_id", "traded_at"]
    )
    occurrence_key = struct(
        "instrument_id", truncate_to_second(col("traded_at")).alias("second")
    )
    occurrences = buys.select(
        col("user_id").alias("member"), occurrence_key.alias("occasion")
    )
    cooccurrences = find_cooccurrences(occurrences, min_cooccurrences)
    pairs = cooccurrences.groupBy(
        col("a").alias("user_a"), col("b").alias("user_b")
    ).agg(
        count("*").alias("occasions"),
        count_distinct("occasion.instrument_id").alias("instruments"),
        F.min("occasion.second").alias("first_at"),
        F.max("occasion.second").alias("last_at"),
    )
    return pairs.filter(col("occasions") >= min_cooccurrences)


def find_coordinated_rings(pairs: DataFrame) -> DataFrame:
    """Assign each paired account to a ring: its connected component, identified by the smallest account id."""
    edges = materialize(_links(pairs))
    degrees = (
        symmetrize_edges(edges).groupBy("node").agg(count("*").alias("user_links"))
    )
    members = (
        connected_components(edges)
        .join(degrees, "node")
        .toDF("user_id", "ring_id", "user_links")
    )
    rings = members.groupBy("ring_id").agg(
        count("*").alias("ring_size"), expr("sum(user_links) div 2").alias("ring_links")
    )
    return lookup(members, rings, "ring_id").select(
        "user_id", "ring_id", "ring_size", "ring_links", "user_links"
    )


def compute_hops_from_critical_users(
    pairs: DataFrame, risk_mart: DataFrame
) -> DataFrame:
    """Return critical-tier users and all users reachable from them, with the nearest critical user and hop count."""
    critical_users = risk_mart.filter(col("risk_tier") == "critical").select(
        col("user_id").alias("node")
    )
    return find_nearest_sources(_links(pairs), critical_users).toDF(
        "user_id", "hops", "nearest_critical_user"
    )


def propagate_risk(
    fills: DataFrame,
    risk_mart: DataFrame,
    iterations: int = 10,
    base_weight: float = 0.5,
) -> DataFrame:
    """Propagate risk scores between accounts and the instruments they trade, weighted by fill count.

    Each iteration sets an instrument's score to the mean of its accounts, then blends each account's
    base score with the mean of its instruments. The account-instrument edges stay partitioned by account,
    so an iteration shuffles only the instrument scores, which are materialized to truncate the lineage.
    """
    base_scores = risk_mart.groupBy("user_id").agg(
        F.max("risk_score").alias("own_score")
    )
    weights = (
        fills.select("user_id", "instrument_id")
        .dropna()
        .groupBy("user_id", "instrument_id")
        .count()
    )
    edges = materialize(
        weights.join(base_scores, "user_id", "left").fillna({"own_score": 0})
    )

    weight = col("count")
    base_score = col("own_score")
    user_window = Window.partitionBy("user_id")
    neighbor_score = F.sum(weight * col("instrument_score")).over(user_window) / F.sum(
        weight
    ).over(user_window)

    def compute_instrument_scores(scored_edges: DataFrame) -> DataFrame:
        weighted_mean = F.sum(weight * col("user_score")) / F.sum(weight)
        return materialize(
            scored_edges.groupBy("instrument_id").agg(
                weighted_mean.alias("instrument_score")
            )
        )

    def with_user_scores(df: DataFrame, instrument_scores: DataFrame) -> DataFrame:
        blended_score = base_weight * base_score + (1 - base_weight) * neighbor_score
        return df.join(instrument_scores, "instrument_id", "left").withColumn(
            "user_score", blended_score
        )

    partitioned_edges = (
        edges.repartition("user_id").sortWithinPartitions("user_id").persist()
    )
    try:
        instrument_scores = compute_instrument_scores(
            partitioned_edges.withColumn("user_score", base_score)
        )
        for _ in range(iterations - 1):
            instrument_scores = compute_instrument_scores(
                with_user_scores(partitioned_edges, instrument_scores)
            )
    finally:
        partitioned_edges.unpersist()

    user_scores = (
        with_user_scores(edges, instrument_scores)
        .select("user_id", base_score, "user_score")
        .distinct()
    )
    return union_all(
        [
            user_scores.select(lit("user"), "*").toDF(
                "node_type", "node_id", "own_score", "spread_score"
            ),
            instrument_scores.select(lit("instrument"), "*").toDF(
                "node_type", "node_id", "spread_score"
            ),
        ]
    )


def _links(pairs: DataFrame) -> DataFrame:
    return pairs.select(col("user_a").alias("a"), col("user_b").alias("b"))
