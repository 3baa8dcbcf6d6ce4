"""Parquet tables with incremental writes: date partition overwrite, batch append and upsert by key.

A write adds a new folder and then commits it to a manifest. Files are immutable, so a reader
sees a consistent snapshot, and an interrupted write leaves the previous version current.
A write with a ``batch`` ID is skipped if that ID has already been committed, which makes
replaying a micro-batch idempotent.
"""

import secrets
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from fillbook.functions.calendar import is_in_days
from fillbook.operators.frames import union_all
from fillbook.operators.joins import join_null_safe
from fillbook.sources.files import Manifest, size_in_bytes, list_visible_names

Partitions = Collection[date | None]

# The folder name that Spark gives to a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Bucket count for new tables. Defaults to one bucket per _PARTITIONS_PER_BUCKET shuffle partitions.
KEY_BUCKETS_SETTING = "spark.fillbook.keyBuckets"
_PARTITIONS_PER_BUCKET = 200


class _ManifestTable:
    """Base class for tables laid out as ``data/write=<version>/[<partition_by>=<date>/][bucket=<n>/]``.

    Rows are bucketed by a hash of the ``bucket_by`` column. The table's first write fixes the bucket count.

    With ``rebalance``, rows are shuffled into a few files per date, and a very large date is split
    across tasks. Input that is already roughly sorted by date does not need that shuffle.

    ``compression`` is the Parquet codec for new files and defaults to the session's codec.
    """

    # Maximum number of appends or change sets before compaction is triggered.
    max_small_writes = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        rebalance: bool = True,
        bucket_by: str | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.rebalance = rebalance
        self.bucket_by = bucket_by
        self.compression = compression
        self._manifest = Manifest(spark, f"{path}/manifest")
        self._buckets = bucket_by and (
            self._manifest.read().get("buckets") or _get_bucket_count(spark)
        )

    @property
    def exists(self) -> bool:
        return self._manifest.version() > 0

    def has_batch(self, batch: int | None) -> bool:
        """Return whether this batch ID, or a later one, has been committed."""
        return batch is not None and batch <= self._manifest.read().get("batch", -1)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted writes, which a retention policy may delete."""
        state = self._manifest.read()
        active_writes = set(
            map(_get_write_folder, state.get("folders", []) + state.get("changes", []))
        )
        all_writes = list_visible_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in all_writes
            if name not in active_writes
        ]

    def _state(self) -> tuple[dict, StructType]:
        state = self._manifest.read()
        if not state:
            raise LookupError(f"nothing has been written to the table at {self.path}")
        return state, StructType.fromJson(state["schema"])

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read ``folders``, adding a ``write`` column that increases with each write."""
        scan_schema = StructType(list(schema)).add("write", "long")
        reader = self.spark.read.schema(scan_schema)
        if folders:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        ).select(scan_schema.names)

    def _write(self, df: DataFrame, partitioned: bool = True) -> list[str]:
        """Write ``df`` to a new, uncommitted location and return its leaf folders."""
        # The random suffix avoids a collision with an interrupted write of the same version.
        folders = [
            f"write={self._manifest.version() + 1}{secrets.randbelow(10**9):09d}"
        ]
        root = f"{self.path}/data"
        partition_cols = self._levels(df) if partitioned else {}
        output_df = df.withColumns(partition_cols)
        if partition_cols and self.rebalance:
            output_df = output_df.hint("rebalance", *partition_cols)
        output_df.write.partitionBy(*partition_cols).parquet(
            f"{root}/{folders[0]}", compression=self.compression
        )
        for _ in partition_cols:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in list_visible_names(self.spark, f"{root}/{parent}")
            ]
        return folders

    def _levels(self, df: DataFrame) -> dict[str, Column]:
        """Return the date and bucket partition expressions that can be derived from the columns of ``df``."""
        partition_cols = (
            {self.partition_by: col(self.partition_by)}
            if self.partition_by in df.columns
            else {}
        )
        if self.bucket_by in df.columns:
            partition_cols["bucket"] = pmod(
                xxhash64(self.bucket_by), lit(self._buckets)
            )
        return partition_cols

    def _folder_test(self, near: DataFrame | None) -> Callable[[str], bool]:
        """Build a partition pruning predicate that accepts the folders that rows of ``near`` map to.

        At most one row per partition is collected to the driver.
        """
        if near is None:
            return lambda folder: True
        partition_cols = self._levels(near)
        partition_values = (
            coalesce(expr.cast("string"), lit(_NULL_PARTITION))
            for expr in partition_cols.values()
        )
        affected_partitions = set(near.select(*partition_values).distinct().collect())

        def is_affected(folder: str) -> bool:
            return (
                tuple(
                    map(
                        dict(part.split("=") for part in folder.split("/")).get,
                        partition_cols,
                    )
                )
                in affected_partitions
            )

        return is_affected

    def _commit(
        self, schema: StructType, batch: int | None, **folder_lists: list[str]
    ) -> None:
        last_batch_id = (
            self._manifest.read().get("batch", -1) if batch is None else batch
        )
        self._manifest.write(
            {
                "schema": schema.jsonValue(),
                "batch": last_batch_id,
                "buckets": self._buckets,
                **folder_lists,
            }
        )


class Table(_ManifestTable):
    """A table that supports append and overwrite, optionally partitioned by the date column ``partition_by``."""

    def read(
        self, partitions: Partitions | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally pruned to ``partitions`` or to the dates and buckets found in ``near``.

        Files in pruned partitions are never listed.
        """
        state, schema = self._state()
        folders = [
            folder
            for folder in state["folders"]
            if partitions is None or self._lies_in(folder, partitions)
        ]
        return self._scan(list(filter(self._folder_test(near), folders)), schema).drop(
            "write"
        )

    def replace(self, df: DataFrame, partitions: Partitions | None = None) -> None:
        """Overwrite the table, or only ``partitions``, with ``df``. A listed partition with no new rows is emptied."""
        retained_folders = []
        if partitions is not None:
            df = df.filter(is_in_days(col(self.partition_by), partitions))
            retained_folders = [
                f
                for f in self._manifest.read().get("folders", [])
                if not self._lies_in(f, partitions)
            ]
        self._commit(df.schema, None, folders=retained_folders + self._write(df))

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df``, compacting recent appends into one write once there are more than ``max_small_writes``."""
        if self.has_batch(batch):
            return
        state = self._manifest.read()
        new_folders = self._write(df)
        folders = state.get("folders", []) + new_folders
        recent_folders = state.get("recent", []) + new_folders
        self._commit(df.schema, batch, folders=folders, recent=recent_folders)
        if len(set(map(_get_write_folder, recent_folders))) > self.max_small_writes:
            recent_df = self._scan(recent_folders, df.schema).drop("write")
            older_folders = folders[: -len(recent_folders)]
            self._commit(
                df.schema, None, folders=older_folders + self._write(recent_df)
            )

    def _lies_in(self, folder: str, partitions: Partitions) -> bool:
        return folder.split("/")[1] in {
            f"{self.partition_by}={value or _NULL_PARTITION}" for value in partitions
        }


class KeyedTable(_ManifestTable):
    """A merge-on-read table whose upserts replace all rows of a ``key``, at a cost proportional to the change.

    An upsert only writes its own rows, as a change set that overrides the base rows when the table
    is read. Accumulated change sets are compacted into one, or into the base once they reach
    a quarter of its size. Key comparisons are null-safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], **table_options
    ):
        super().__init__(spark, path, **table_options)
        self.key = list(key)
        # If a key can never move to another partition or bucket, change sets are partitioned like the base.
        self._divides_changes = {self.partition_by, self.bucket_by} <= {None, *key}

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows. With ``near``, prune to its dates and buckets; other rows may still be returned."""
        state, schema = self._state()
        is_affected = self._folder_test(near)
        base_df = self._scan(list(filter(is_affected, state["folders"])), schema).drop(
            "write"
        )
        folders = [
            folder
            for folder in state["changes"]
            if not self._divides_changes or is_affected(folder)
        ]
        if not folders:
            return base_df
        unchanged_df = join_null_safe(
            base_df, self._scan(folders, schema).select(self.key), self.key, "left_anti"
        )
        return unchanged_df.unionByName(
            self._newest_changes(folders, schema)
            .filter(~col("_removed"))
            .drop("_removed")
        )

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(df.schema, batch, folders=self._write(df), changes=[])

    def upsert(
        self, df: DataFrame, removed: DataFrame | None = None, batch: int | None = None
    ) -> None:
        """Insert or replace all rows for each key in ``df``, and delete keys in ``removed`` that are not in ``df``."""
        if self.has_batch(batch):
            return
        if not self.exists:
            self.replace(df, batch)
            return
        state, schema = self._state()
        changes_df = df.to(_make_nullable(schema)).withColumn("_removed", lit(False))
        if removed is not None:
            changes_df = union_all(
                [changes_df, removed.select(*self.key, lit(True).alias("_removed"))]
            )
        change_folders = state["changes"] + self._write(
            changes_df, self._divides_changes
        )
        self._commit(schema, batch, folders=state["folders"], changes=change_folders)
        if len(set(map(_get_write_folder, change_folders))) > self.max_small_writes:
            self._fold(state["folders"], change_folders, schema)

    def compact(self) -> None:
        """Merge all change sets into the base, so that reads need no join."""
        self.replace(self.read())

    def _fold(
        self, base_folders: list[str], change_folders: list[str], schema: StructType
    ) -> None:
        def get_total_bytes(folders: list[str]) -> int:
            return sum(
                size_in_bytes(self.spark, f"{self.path}/data/{write}")
                for write in set(map(_get_write_folder, folders))
            )

        if 4 * get_total_bytes(change_folders) >= get_total_bytes(base_folders):
            self.compact()
        else:
            compacted_folders = self._write(
                self._newest_changes(change_folders, schema), self._divides_changes
            )
            self._commit(schema, None, folders=base_folders, changes=compacted_folders)

    def _newest_changes(self, folders: list[str], schema: StructType) -> DataFrame:
        """Return each changed key's rows and tombstones from the latest change set that contains the key."""
        changes_df = self._scan(
            folders, StructType(list(schema)).add("_removed", "boolean")
        )
        if len(set(map(_get_write_folder, folders))) > 1:
            latest_writes = changes_df.groupBy(self.key).agg(
                F.max("write").alias("write")
            )
            changes_df = join_null_safe(
                changes_df, latest_writes, [*self.key, "write"], "left_semi"
            )
        return changes_df.drop("write")


def _get_bucket_count(spark: SparkSession) -> int:
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return int(
        spark.conf.get(
            KEY_BUCKETS_SETTING, str(max(partitions // _PARTITIONS_PER_BUCKET, 1))
        )
    )


def _get_write_folder(folder: str) -> str:
    return folder.split("/")[0]


def _make_nullable(schema: StructType) -> StructType:
    return StructType([StructField(field.name, field.dataType) for field in schema])
