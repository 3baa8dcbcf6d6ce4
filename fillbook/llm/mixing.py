"""Mixing data sources to target weights by Poisson resampling.

A source's sampling rate is its share of the byte budget divided by its size. Each document's copy count is Poisson
distributed with that mean, and is drawn by inverse transform sampling from a hash of the document. This handles
downsampling and upsampling in one operation, samples documents independently, and keeps task retries deterministic.
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from fillbook.llm.corpus import join_lookup, store, deterministic_uniform

# Documents with more copies than this are split into chunks of this size and spread across tasks to avoid skew.
_COPIES_PER_RUN = 256


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    budget_bytes: float | None = None,
) -> DataFrame:
    """Return each ``source`` with its ``text_bytes``, its ``target_share`` of the mix and its sampling ``rate``.

    ``weights`` are relative. Unlisted sources get zero weight, and the share of a source with no text is redistributed
    to the others. If ``weights`` is omitted, each source is weighted by ``text_bytes ** (1 / temperature)``, which
    upsamples small sources at temperatures above 1. ``budget_bytes`` is the expected output size and defaults to the
    input size.
    """
    if temperature <= 0 or min([budget_bytes or 0, *(weights or {}).values()]) < 0:
        raise ValueError(
            "the temperature must be positive, and weights and budget must not be negative"
        )
    text_bytes = coalesce(F.sum(octet_length("text")), lit(0)).alias("text_bytes")
    sizes_df, _ = store(
        docs.groupBy(col("source").cast("string").alias("source")).agg(text_bytes)
    )
    size = col("text_bytes")
    weight = when(
        size > 0,
        size ** (1 / temperature) if weights is None else _source_weight(weights),
    ).otherwise(0.0)
    total_weight, total_bytes = sizes_df.agg(F.sum(weight), F.sum(size)).first()
    share = weight / (total_weight or 1.0)
    budget = (total_bytes or 0) if budget_bytes is None else budget_bytes
    return sizes_df.withColumns(
        {"target_share": share, "rate": share * budget / greatest(size, lit(1))}
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Resample documents at their source's rate and return them in a random global order, sorted by ``shuffle_key``.

    ``rates`` is the output of :func:`compute_sampling_rates`, computed with default arguments if omitted. Rows keep
    their columns and gain ``copy_number`` (zero-based) and ``shuffle_key``, which replace input columns of those names.

    A null source is treated as a separate source. Null and empty texts count as zero bytes but are still sampled at
    their source's rate. Rows with the same id (including null) and text share a random draw, so at the same rate each
    gets the same copy count and shuffle keys. Long texts are not split, and empty input returns an empty DataFrame.
    """
    added_columns = ["copy_number", "shuffle_key"]
    return _replicate(docs.drop(*added_columns), rates, seed).select(
        "row.*", *added_columns
    )


def mix_documents(
    docs: DataFrame, rates: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows of :func:`mix_sources` in the same order, with exactly the columns of ``docs``."""
    return _replicate(docs, rates, seed).select("row.*")


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Only counts within about ten standard deviations of the mean are scanned, since the tail mass is below double
    precision. Probability masses are computed relative to the first and normalized to avoid underflow at large rates.
    """
    half_width = 10 * sqrt(rate) + 10
    min_count = greatest(floor(rate - half_width), lit(0))
    counts = sequence(min_count, ceil(rate + half_width))

    def accumulate_cdf(threshold: Column) -> Column:
        def step(acc: Column, count: Column) -> Column:
            total = acc["total"] + acc["mass"]
            return _state(
                acc["mass"] * rate / (count + 1),
                total,
                acc["passed"] + (total <= threshold).cast("int"),
            )

        return aggregate(counts, _state(lit(1.0), lit(0.0), lit(0)), step)

    scaled_probability = array(probability * accumulate_cdf(lit(0.0))["total"])
    return (
        min_count
        + transform(
            scaled_probability, lambda threshold: accumulate_cdf(threshold)["passed"]
        )[0]
    )


def _state(mass: Column, total: Column, n_passed: Column) -> Column:
    return struct(mass.alias("mass"), total.alias("total"), n_passed.alias("passed"))


def _replicate(docs: DataFrame, rates: DataFrame | None, seed: int) -> DataFrame:
    rates = (compute_sampling_rates(docs) if rates is None else rates).select(
        _source_key(), "rate"
    )
    n_sources, max_rate = rates.agg(F.count("*"), F.max("rate")).first()
    doc_hash = xxhash64(lit(seed), "doc_id", "text").alias("draw")
    hashed_df = docs.select(struct("*").alias("row"), _source_key(), doc_hash)
    copies = explode(
        array(poisson_quantile(col("rate"), deterministic_uniform("draw")))
    ).alias("copies")
    sampled_df = (
        join_lookup(hashed_df, rates, n_sources, "source_key", "inner")
        .select("row", "draw", copies)
        .filter("copies > 0")
    )
    chunks_df = sampled_df.withColumn(
        "first", explode(sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_RUN)))
    )
    if (max_rate or 0) > _COPIES_PER_RUN:
        chunks_df = chunks_df.repartition("draw", "first")
    copy_numbers = sequence(
        "first", least(col("first") + _COPIES_PER_RUN, col("copies")) - 1
    )
    replicas_df = chunks_df.select(
        "row", "draw", explode(copy_numbers).alias("copy_number")
    )
    # Use the partition id as a tiebreaker so that even identical rows are spread across tasks.
    keyed_df = replicas_df.withColumns(
        {"shuffle_key": xxhash64("draw", "copy_number"), "part": spark_partition_id()}
    )
    return keyed_df.orderBy("shuffle_key", "part")


def _source_key() -> Column:
    """Return a fixed-width, null-safe join key for ``source``."""
    return xxhash64(col("source").cast("string")).alias("source_key")


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    entries = chain.from_iterable(
        (name, float(weight)) for name, weight in weights.items() if name is not None
    )
    weight_map = create_map(*map(lit, entries)).cast("map<string, double>")
    weight_col = when(isnull("source"), float(weights.get(None, 0))).otherwise(
        try_element_at(weight_map, "source")
    )
    return coalesce(weight_col, lit(0.0))
