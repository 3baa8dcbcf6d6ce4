"""Reshard a corpus of Parquet files with minimal data movement.

A shard is a list of files. A minimum-cost flow from the old shard sizes to the new capacities determines the transfers.
A file assigned entirely to one shard is referenced in place. Only the remaining files are split into blocks of rows
and rewritten. No documents are shuffled, and existing files are never modified or deleted.
"""

import re
from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from heapq import heapify, heapreplace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, octet_length, struct
from pyspark.sql.types import StructType

from fillbook.llm.corpus import join_lookup, store
from fillbook.llm.transfers import (
    Transfer,
    plan_min_cost_transfers,
    match_supply_to_demand,
)
from fillbook.operators.frames import create_local_df
from fillbook.sources.files import Manifest, uri_to_path, escape_glob

# Per-document overhead counted towards shard size, in addition to the text.
ROW_OVERHEAD_BYTES = 16

# Maps a shard id to a byte count.
_BytesByShard = dict[int, int]


class ShardFile(NamedTuple):
    uri: str
    rows: int
    size: int


@dataclass(frozen=True)
class Layout:
    """The ordered list of files in each shard."""

    spark: SparkSession
    schema: StructType
    shards: Mapping[int, Sequence[ShardFile]]

    @classmethod
    def of(cls, docs: DataFrame) -> "Layout":
        """Build a layout with one shard per Parquet file, sorted by name, materializing ``docs`` first if needed."""
        files = docs.inputFiles()
        is_scan = docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
        has_partition_columns = any(
            f"/{column}=" in file for column in docs.columns for file in files
        )
        if (
            not is_scan
            or has_partition_columns
            or not all(file.endswith(".parquet") for file in files)
        ):
            docs, _ = store(docs)
        return cls(
            docs.sparkSession,
            docs.schema,
            {shard: [file] for shard, file in enumerate(_collect_file_stats(docs))},
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Layout":
        """Load the layout that :func:`reshard` saved in ``directory``."""
        manifest = Manifest(spark, f"{directory}/layout").read()
        shards = {
            int(shard): [ShardFile(*file) for file in files]
            for shard, files in manifest["shards"].items()
        }
        return cls(spark, StructType.fromJson(manifest["schema"]), shards)

    def save(self, directory: str) -> None:
        Manifest(self.spark, f"{directory}/layout").write(
            {"schema": self.schema.jsonValue(), "shards": self.shards}
        )

    def sizes(self) -> dict[int, int]:
        return {
            shard: sum(file.size for file in files)
            for shard, files in self.shards.items()
        }

    def read(self) -> DataFrame:
        """Read all documents, adding or replacing ``shard`` and ``slot`` (a contiguous row index within the shard)."""
        file_offsets = [
            (file.uri, shard, first_slot)
            for shard, files in self.shards.items()
            for file, first_slot in zip(
                files, accumulate((file.rows for file in files), initial=0)
            )
        ]
        rows = self.rows_with(file_offsets, "uri string, shard int, first_slot long")
        data_columns = [
            col("row")[name].alias(name)
            for name in self.schema.names
            if name.lower() not in ("shard", "slot")
        ]
        return rows.select(
            *data_columns, "shard", (col("first_slot") + col("position")).alias("slot")
        )

    def rows_with(self, file_metadata: Sequence[tuple], schema: str) -> DataFrame:
        """Read the listed files as ``row``, ``position`` and ``size``, joined to ``file_metadata`` on ``uri``."""
        paths = [escape_glob(uri_to_path(uri)) for uri, *_ in file_metadata]
        rows = _with_file_metadata(self.spark.read.schema(self.schema).parquet(*paths))
        return join_lookup(
            rows,
            _create_local_df(self.spark, file_metadata, schema),
            len(file_metadata),
            "uri",
            "inner",
        )


class ReshardResult(NamedTuple):
    layout: Layout
    transfers: list[Transfer]
    rewritten: list[ShardFile]


def document_size() -> Column:
    """Return a document's size in bytes, including the per-row overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def reshard(
    old_layout: Layout,
    capacities: int | Sequence[int],
    output_dir: str,
    zone_of: Callable[[int], Hashable] = lambda shard: 0,
    blocks_per_shard: int = 256,
) -> ReshardResult:
    """Reshard ``old_layout`` to ``capacities``: either per-shard sizes in bytes or a number of equal-sized shards.

    New files and the new layout are written to ``output_dir``, which must be new. The layout is saved last, so a failed
    run commits nothing. ``zone_of`` maps a shard to its zone; transfers within a zone are preferred. Rows move in
    blocks of about ``1 / blocks_per_shard`` of a shard, so a shard's size may differ from its capacity by about one
    block or its longest document.

    Rows are identified by file and position, so null ids, duplicate rows and identical texts need no special handling,
    and a large group of duplicates is split across shards. Null text is sized as empty text. Long texts are never
    split, all columns are preserved, and empty input produces an empty layout.
    """
    sizes = old_layout.sizes()
    total_bytes = sum(sizes.values())
    if isinstance(capacities, int):
        capacities = [
            (total_bytes + shard) // capacities for shard in range(capacities)
        ]
    transfers = plan_min_cost_transfers(sizes, capacities, zone_of)

    shards, files_to_split = defaultdict(list), {}
    for file, allocation in _allocate_bytes_by_file(old_layout, transfers).items():
        if len(allocation) == 1:
            shards[next(iter(allocation))].append(file)
        else:
            files_to_split[file] = allocation
    if files_to_split:
        block_size = total_bytes / len(capacities) / blocks_per_shard
        for file in _rewrite_files(
            old_layout, files_to_split, block_size, f"{output_dir}/files"
        ):
            shards[int(re.search(r"=(\d+)/[^/]*$", file.uri)[1])].append(file)
    new_layout = Layout(
        old_layout.spark, old_layout.schema, dict(sorted(shards.items()))
    )
    new_layout.save(output_dir)
    return ReshardResult(new_layout, transfers, list(files_to_split))


def _allocate_bytes_by_file(
    layout: Layout, transfers: Iterable[Transfer]
) -> dict[ShardFile, _BytesByShard]:
    """Allocate each file's bytes to new shards. Transfers consume files in order, so each splits at most one file."""
    demands = defaultdict(deque)
    allocations = defaultdict(dict)
    for transfer in transfers:
        demands[transfer.old].append((transfer.new, transfer.size))
    for shard, files in layout.shards.items():
        for file, new_shard, size in match_supply_to_demand(
            deque((file, file.size) for file in files), demands[shard]
        ):
            allocations[file][new_shard] = size
    return allocations


def _rewrite_files(
    layout: Layout,
    allocations: Mapping[ShardFile, _BytesByShard],
    block_size: float,
    path: str,
) -> list[ShardFile]:
    """Rewrite the files in ``allocations`` to ``path``, partitioned by target shard."""
    split_specs = [
        (file.uri, file_id, max(int(block_size * file.rows / file.size), 1))
        for file_id, file in enumerate(allocations)
    ]
    rows = layout.rows_with(split_specs, "uri string, file int, block_rows long")
    rows = rows.withColumn("block", expr("position div block_rows"))
    blocks_by_file = defaultdict(list)
    for file, block, size in rows.groupBy("file", "block").agg(F.sum("size")).collect():
        blocks_by_file[file].append((size, block))
    surplus = defaultdict(int)
    assignments = [
        (file, block, shard)
        for file, allocation in enumerate(allocations.values())
        for block, shard in _assign_blocks(blocks_by_file[file], allocation, surplus)
    ]
    assignments_df = _create_local_df(
        layout.spark, assignments, "file int, block long, shard int"
    )
    partition_col = "shard"
    while partition_col in map(str.lower, layout.schema.names):
        partition_col += "_"
    assigned_rows = join_lookup(
        rows, assignments_df, len(assignments), ["file", "block"], "inner"
    )
    sorted_rows = assigned_rows.sortWithinPartitions(
        "shard", "file", "position"
    ).select("row.*", col("shard").alias(partition_col))
    sorted_rows.write.partitionBy(partition_col).parquet(path)
    return _collect_file_stats(
        layout.spark.read.schema(layout.schema).parquet(
            escape_glob(path), recursiveFileLookup=True
        )
    )


def _assign_blocks(
    blocks: list[tuple[int, int]], allocation: _BytesByShard, surplus: _BytesByShard
) -> list[tuple[int, int]]:
    """Greedily assign each block, largest first, to the shard with the largest deficit.

    ``surplus`` is updated in place to carry allocation errors over to the next file.
    """
    balances = [(surplus[shard] - size, shard) for shard, size in allocation.items()]
    heapify(balances)
    assignments = []
    for size, block in sorted(blocks, reverse=True):
        balance, shard = balances[0]
        heapreplace(balances, (balance + size, shard))
        assignments.append((block, shard))
    surplus.update((shard, balance) for balance, shard in balances)
    return assignments


def _with_file_metadata(scan: DataFrame) -> DataFrame:
    metadata = scan.metadataColumn("_metadata")
    return scan.select(
        struct("*").alias("row"),
        metadata["file_path"].alias("uri"),
        metadata["row_index"].alias("position"),
        document_size().alias("size"),
    )


def _collect_file_stats(scan: DataFrame) -> list[ShardFile]:
    return sorted(
        ShardFile(*file)
        for file in _with_file_metadata(scan)
        .groupBy("uri")
        .agg(count("*"), F.sum("size"))
        .collect()
    )


def _create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    column_names = [field.split()[0] for field in schema.split(", ")]
    return create_local_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )
