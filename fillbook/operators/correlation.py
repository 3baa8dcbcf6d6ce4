"""Tiled correlation matrix computation for many series with missing values."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from fillbook.session import ship_module_to_executors
from fillbook.sources.scratch import materialize_with_count

ship_module_to_executors(__name__)

_RESULT_COLUMNS = ["series_a", "series_b", "common_steps", "correlation"]
_RESULT_SCHEMA = (
    "series_a string, series_b string, common_steps bigint, correlation double"
)


def compute_series_correlation(
    points: DataFrame, min_common_steps: int, block_size: int = 128
) -> DataFrame:
    """Compute pairwise Pearson correlations over common steps, for pairs sharing at least ``min_common_steps``.

    ``points`` has one ``value`` per ``series`` and integer ``step``, such as a day number. Output rows have
    ``series_a < series_b``. The correlation is null if either series is constant over the common steps.

    A self-join on the step would emit a row per pair *and* step. Instead, each series is collected into
    one row and hashed to a block of about ``block_size`` series, and a task computes the matrix tile
    for a pair of blocks. Rows are generated only for qualifying pairs.
    """
    series_arrays = points.groupBy("series").agg(
        collect_list(struct("step", "value")).alias("points")
    )
    eligible_series = series_arrays.where(size("points") >= min_common_steps)
    series, num_series = materialize_with_count(
        eligible_series.select("series", "points.step", "points.value")
    )
    num_blocks = max(1, math.ceil(num_series / block_size))

    block = col("block")
    other_block = col("other_block")
    replicated = series.withColumn(
        "block", pmod(xxhash64("series"), lit(num_blocks))
    ).withColumn("other_block", explode(sequence(lit(0), lit(num_blocks - 1))))
    tiles = replicated.withColumns(
        {"row": least(block, other_block), "column": greatest(block, other_block)}
    )

    def correlate(tile_key: tuple, tile_pdf: pd.DataFrame) -> pd.DataFrame:
        return _correlate_tile(tile_pdf, *tile_key, min_common_steps)

    # Tiles are small but compute-intensive, so repartition explicitly to stop AQE from coalescing them by size.
    partitioned = tiles.repartition(
        int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "row",
        "column",
    )
    return partitioned.groupBy("row", "column").applyInPandas(correlate, _RESULT_SCHEMA)


def _correlate_tile(
    tile_pdf: pd.DataFrame, row_block: int, column_block: int, min_common_steps: int
) -> pd.DataFrame:
    tile_pdf = tile_pdf.sort_values("series", ignore_index=True)
    names = tile_pdf["series"].to_numpy()
    blocks = tile_pdf["block"].to_numpy()
    steps = np.unique(np.concatenate(tile_pdf["step"].tolist()))
    matrix = np.full((len(tile_pdf), len(steps)), np.nan)
    for index, (series_steps, values) in enumerate(
        zip(tile_pdf["step"], tile_pdf["value"])
    ):
        matrix[index, np.searchsorted(steps, series_steps)] = values

    results = []
    for index, name in enumerate(names):
        other_block = column_block if blocks[index] == row_block else row_block
        candidates = index + 1 + np.flatnonzero(blocks[index + 1 :] == other_block)
        has_value = ~np.isnan(matrix[index])
        right = matrix[candidates][:, has_value]
        num_common = (~np.isnan(right)).sum(axis=1)
        is_eligible = num_common >= min_common_steps
        right = right[is_eligible]
        left = np.where(np.isnan(right), np.nan, matrix[index, has_value])
        results += zip(
            [name] * len(right),
            names[candidates[is_eligible]],
            num_common[is_eligible],
            _pearson(left, right),
        )
    return pd.DataFrame(results, columns=_RESULT_COLUMNS)


def _pearson(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Correlate two matrices with the same NaN mask row by row. Centering first limits precision loss from outliers."""
    has_variance = (np.nanmax(left, axis=1) > np.nanmin(left, axis=1)) & (
        np.nanmax(right, axis=1) > np.nanmin(right, axis=1)
    )
    left, right = (
        np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
        for matrix in (left, right)
    )
    norm_product = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    return np.clip(
        (left * right).sum(axis=1) / np.where(has_variance, norm_product, np.nan),
        -1.0,
        1.0,
    )
