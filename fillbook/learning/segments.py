"""Customer segmentation by k-means clustering of trading behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from fillbook.functions.money import safe_divide
from fillbook.sources.scratch import materialize


def build_trading_features(fills: DataFrame) -> DataFrame:
    """Compute each account's fill count, average trade size, distinct instrument count and share of sells."""
    valid_fills = fills.filter(
        isnotnull("user_id") & (col("quantity") > 0) & (col("price") > 0)
    )
    return valid_fills.groupBy("user_id").agg(
        count("*").alias("fills"),
        safe_divide(F.sum("notional_value"), count("*")).alias("avg_trade_size"),
        count_distinct("instrument_id").alias("instruments"),
        safe_divide(count_if(col("trade_type") == "sell"), count("*")).alias(
            "sell_share"
        ),
    )


def cluster_customers(
    fills: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return the output of :func:`build_trading_features` with a k-means ``cluster_id``.

    Counts and sizes are log-transformed because they span orders of magnitude. All features are
    standardized so that none dominates the distance metric.
    """
    customer_stats = materialize(build_trading_features(fills))
    features = [
        col("sell_share"),
        log("fills"),
        log("avg_trade_size"),
        log1p("instruments"),
    ]
    moments = customer_stats.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return customer_stats.withColumn("cluster_id", lit(0))

    standardized = [
        _standardize(feature, *moment) for feature, moment in zip(features, moments)
    ]
    training = customer_stats.withColumn(
        "features", array_to_vector(array(standardized))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=5e-3, predictionCol="cluster_id"
    ).fit(training)
    return model.transform(training).drop("features")


def _standardize(feature: Column, mean: float, stddev: float) -> Column:
    return (feature - mean) / stddev if stddev else lit(0.0)
