"""Anomaly scoring of fills against each customer's baseline trading behaviour.

Each of four features is scored as a negative log-likelihood ratio, in nats, against a typical value:
0 is typical, and 4.6 is 100 times less likely. Customer baselines are leave-one-out, so an outlier
cannot mask itself. They are also smoothed towards the peer group (accounts of the same type),
which dominates for customers with few fills.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    hour,
    lit,
    log,
    log1p,
    map_from_entries,
    percentile_approx,
    size,
    sort_array,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from fillbook.functions.money import zero_if_null
from fillbook.models.staging import deduplicate_dimension
from fillbook.operators.joins import lookup
from fillbook.sources.scratch import materialize

FEATURES = ("size", "price", "hour", "instrument")

# Weight of the peer-group prior, as a pseudocount of fills.
_PEER_PRIOR_FILLS = 5

# Minimum standard deviations of log size and log price, to avoid false positives on low-variance histories.
_MIN_SIZE_SPREAD = 0.25
_MIN_PRICE_SPREAD = 0.01

# Trading days on each side of the rolling window of daily medians used as the price baseline.
_PRICE_WINDOW_DAYS = 2

# Score for a zero or negative size or price, whose logarithm is undefined.
_INVALID_VALUE_SCORE = 20.0


def score_trade_anomalies(
    fills: DataFrame, users: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return each fill's feature scores, their sum (``anomaly_score``) and the top feature (``main_trait``).

    A feature that cannot be scored, such as the hour of a fill with no timestamp, is null and adds 0 to the sum.
    """
    output_cols = [
        "trade_id",
        "user_id",
        "instrument_id",
        "traded_at",
        "price",
        "notional_value",
    ]
    facts = fills.select(
        *output_cols,
        coalesce("user_id", lit("")).alias("customer"),
        to_date("traded_at").alias("day"),
        hour("traded_at").alias("hour"),
        log("notional_value").alias("log_size"),
        log("price").alias("log_price"),
    )
    stats = materialize(_aggregate_trading_stats(facts, users))
    hour_scores = (
        _compute_rarity_scores(stats, "hour")
        .groupBy("customer")
        .agg(
            map_from_entries(collect_list(struct("hour", "score"))).alias("hour_scores")
        )
    )
    # Combine the baselines first to minimize the number of joins against the fills.
    customer_baselines = _compute_size_baselines(stats).join(
        hour_scores, "customer", "left"
    )
    instrument_scores = _compute_rarity_scores(
        stats, "instrument_id"
    ).withColumnRenamed("score", "instrument_score")
    enriched = lookup(facts, customer_baselines, "customer").withColumn(
        "hour_score", col("hour_scores")[col("hour")]
    )
    enriched = lookup(
        enriched.drop("hour_scores"), instrument_scores, ["customer", "instrument_id"]
    )
    enriched = lookup(
        enriched, _compute_price_baselines(facts, instruments), ["instrument_id", "day"]
    )

    score_cols = [f"{feature}_score" for feature in FEATURES]
    score_structs = (
        struct(zero_if_null(f"{feature}_score"), lit(feature).alias("trait"))
        for feature in FEATURES
    )
    total = sum(map(zero_if_null, score_cols))
    top_feature = when(total > 0, greatest(*score_structs)["trait"])
    scored = enriched.withColumns(
        {"size_score": _size_score(), "price_score": _price_score()}
    )
    return scored.select(
        *output_cols,
        *score_cols,
        total.alias("anomaly_score"),
        top_feature.alias("main_trait"),
    )


def _aggregate_trading_stats(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate fill counts and log-size moments by customer, instrument and hour, and add the peer group."""
    stats = facts.groupBy("customer", "instrument_id", "hour").agg(
        count("*").alias("fills"),
        count("log_size").alias("sized"),
        F.sum("log_size").alias("size_sum"),
        F.sum(F.pow("log_size", 2)).alias("size_squares"),
    )
    peer_groups = deduplicate_dimension(users, "user_id", "account_type").toDF(
        "customer", "peers"
    )
    return lookup(stats, peer_groups, "customer").fillna(
        {"peers": "", "size_sum": 0, "size_squares": 0}
    )


def _compute_size_baselines(stats: DataFrame) -> DataFrame:
    """Compute each customer's log-size moments, smoothed with the peer-group prior."""
    moments = ("sized", "size_sum", "size_squares")
    customer_moments = stats.groupBy("customer", "peers").agg(
        *(F.sum(name).alias(name) for name in moments)
    )
    peer_priors = stats.groupBy("peers").agg(
        *(
            try_divide(F.sum(name) * _PEER_PRIOR_FILLS, F.sum("sized")).alias(
                f"peer_{name}"
            )
            for name in moments
        )
    )
    joined = lookup(customer_moments, peer_priors, "peers")
    return joined.select(
        "customer", *((col(name) + col(f"peer_{name}")).alias(name) for name in moments)
    )


def _size_score() -> Column:
    log_size = col("log_size")
    num_other_fills = col("sized") - 1
    mean = (col("size_sum") - log_size) / num_other_fills
    variance = (
        col("size_squares") - log_size * log_size
    ) / num_other_fills - mean * mean
    stddev = sqrt(greatest(variance, lit(_MIN_SIZE_SPREAD**2)))
    return when(col("notional_value") <= 0, _INVALID_VALUE_SCORE).otherwise(
        _student_t_score((log_size - mean) / stddev)
    )


def _compute_price_baselines(facts: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute the baseline log price per instrument and day, with a robust standard deviation per asset class.

    The baseline is a rolling median of daily medians, so a mistyped price cannot determine it even
    when it is the only fill that day.
    """
    daily = (
        facts.dropna(subset=["instrument_id", "day", "log_price"])
        .groupBy("instrument_id", "day")
        .agg(percentile_approx("log_price", 0.5).alias("median"))
    )
    window = (
        Window.partitionBy("instrument_id")
        .orderBy("day")
        .rowsBetween(-_PRICE_WINDOW_DAYS, _PRICE_WINDOW_DAYS)
    )
    medians = daily.withColumn(
        "nearby", sort_array(collect_list("median").over(window))
    )
    rolling_median = get("nearby", floor(size("nearby") / 2).cast("int"))
    asset_classes = deduplicate_dimension(
        instruments, "instrument_id", "instrument_type"
    )
    baselines = (
        medians.withColumn("usual_price", rolling_median)
        .drop("nearby")
        .join(asset_classes, "instrument_id", "left")
    )
    baselines = materialize(baselines.fillna({"instrument_type": ""}))
    # 90% of a normal distribution lies within 1.645 standard deviations of the mean.
    stddev = percentile_approx(F.abs(col("median") - col("usual_price")), 0.9) / 1.645
    stddevs = baselines.groupBy("instrument_type").agg(
        greatest(stddev, lit(_MIN_PRICE_SPREAD)).alias("price_spread")
    )
    return lookup(baselines, stddevs, "instrument_type").select(
        "instrument_id", "day", "usual_price", "price_spread"
    )


def _price_score() -> Column:
    z_score = (col("log_price") - col("usual_price")) / col("price_spread")
    return when(col("price") <= 0, _INVALID_VALUE_SCORE).otherwise(
        _student_t_score(z_score)
    )


def _compute_rarity_scores(stats: DataFrame, feature_col: str) -> DataFrame:
    """Score each customer's ``feature_col`` values by negative log-likelihood in excess of the customer's mean."""
    non_null = stats.dropna(subset=[feature_col])
    peer_counts = non_null.groupBy("peers", feature_col).agg(
        F.sum("fills").alias("fills")
    )
    peer_shares = peer_counts.select(
        "peers",
        feature_col,
        (col("fills") / F.sum("fills").over(Window.partitionBy("peers"))).alias(
            "peer_share"
        ),
    )
    customer_counts = non_null.groupBy("customer", "peers", feature_col).agg(
        F.sum("fills").alias("fills")
    )
    joined = lookup(customer_counts, peer_shares, ["peers", feature_col])
    window = Window.partitionBy("customer")
    fills = col("fills")
    probability = (fills - 1 + _PEER_PRIOR_FILLS * col("peer_share")) / (
        F.sum(fills).over(window) - 1 + _PEER_PRIOR_FILLS
    )
    scored = joined.withColumn("rarity", -log(probability))
    mean_rarity = F.sum(fills * col("rarity")).over(window) / F.sum(fills).over(window)
    return scored.select(
        "customer",
        feature_col,
        greatest(col("rarity") - mean_rarity, lit(0.0)).alias("score"),
    )


def _student_t_score(z_score: Column, degrees_of_freedom: int = 8) -> Column:
    """Return the Student's t negative log-likelihood ratio. Heavy tails keep one extreme feature from dominating."""
    return (degrees_of_freedom + 1) / 2 * log1p(z_score * z_score / degrees_of_freedom)
