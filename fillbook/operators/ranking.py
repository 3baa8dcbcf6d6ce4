"""Row numbering and top-N selection without sorting an entire table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from fillbook.sources.scratch import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Prepend a 1-based global row number column, ordered by ``order_by``.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition row
    counts are collected to the driver, to compute each partition's offset.
    """
    local_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    # Breaking ties by input partition id distributes identical rows and is deterministic across task retries.
    sorted_df = df.withColumn("_part", spark_partition_id()).orderBy(*order_by, "_part")
    indexed_df = materialize(
        sorted_df.withColumns({"_part": spark_partition_id(), "_local": local_index})
    )
    row_counts = dict(indexed_df.groupBy("_part").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=1,
    )
    partition_offset = lit(list(offsets)).cast("array<bigint>")[col("_part")]
    return indexed_df.select(
        (partition_offset + col("_local")).alias(rank_col), *df.columns
    )


def top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    # At most ``n`` rows remain. In a single partition, the generated ids are consecutive row indices.
    sorted_df = top_df.coalesce(1).sortWithinPartitions(*order_by)
    return sorted_df.select((monotonically_increasing_id() + 1).alias(rank_col), "*")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark also applies the row number limit before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group is never shuffled in full to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
