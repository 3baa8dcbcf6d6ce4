"""Streaming ingestion of CSV files from a landing folder into typed tables."""

import logging
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, substr, when

from fillbook.operators.frames import create_empty_df, create_local_df, union_all
from fillbook.schemas import ENTITIES, Entity
from fillbook.session import run_concurrently
from fillbook.sources.csv_files import scan_files
from fillbook.sources.csv_types import cast_and_validate
from fillbook.sources.delivery import matches_entity
from fillbook.sources.files import qualify_path
from fillbook.sources.scratch import scratch_scope
from fillbook.sources.tables import Table
from fillbook.streaming.job import StreamingJob

logger = logging.getLogger(__name__)

_LEDGER_SCHEMA = "entity string, file string, status string, data_records bigint"


def stream_landed_files(
    spark: SparkSession, landing_path: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the full path (``path``) and relative path (``below``) of each file arriving under ``landing_path``.

    Only the paths are streamed, as each file has to be read with its own header.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .load(landing_path)
    )
    return files.select(
        "path",
        substr("path", lit(len(qualify_path(spark, landing_path)) + 2)).alias("below"),
    )


class CsvIngestStream(StreamingJob):
    """Appends each valid file to its entity's table exactly once, and rejects invalid files entirely.

    Each stored row records its source ``file``. A ledger lists every file as 'loaded', 'empty' or 'rejected'.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tables = {
            entity: Table(spark, f"{folder}/{entity.table}") for entity in ENTITIES
        }
        self.ledger = Table(spark, f"{folder}/ledger")

    def transform(self, files: DataFrame) -> DataFrame:
        return files

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        paths_by_entity = defaultdict(list)
        # Safe to collect: a batch contains at most ``files_per_batch`` paths.
        for path, relative_path in batch_df.collect():
            entities = [
                entity
                for name in relative_path.split("/")
                for entity in ENTITIES
                if matches_entity(name, entity)
            ]
            if entities:
                paths_by_entity[entities[0]].append(path)
            else:
                logger.warning("Ignoring %s, whose name matches no entity", path)

        def ingest_entity(entity: Entity) -> DataFrame:
            with scratch_scope(self.spark):
                return self._ingest(entity, paths_by_entity[entity], batch_id)

        entries = run_concurrently(self.spark, ingest_entity, paths_by_entity)
        self.ledger.append(
            union_all([create_empty_df(self.spark, _LEDGER_SCHEMA), *entries]), batch_id
        )

    def result(self) -> DataFrame:
        """Return the ledger with the number of rows stored from each file."""
        ledger = (
            self.ledger.read()
            if self.ledger.exists
            else create_empty_df(self.spark, _LEDGER_SCHEMA)
        )
        file_dfs = [
            table.read().select("file")
            for table in self.tables.values()
            if table.exists
        ]
        source_files = union_all(
            [create_empty_df(self.spark, "file string"), *file_dfs]
        )
        row_counts = source_files.groupBy("file").agg(count("*").alias("stored_rows"))
        return ledger.join(row_counts, "file", "left").fillna({"stored_rows": 0})

    def _ingest(self, entity: Entity, paths: list[str], batch_id: int) -> DataFrame:
        """Validate an entity's files, append the rows of the valid ones, and return a ledger entry for each file."""
        scan = scan_files(self.spark, paths)
        records = cast_and_validate(scan, entity)
        validation_df = union_all(
            [
                scan.headers.select("file"),
                scan.file_faults(entity.columns).select(
                    "file", lit(True).alias("is_faulty")
                ),
                records.select(
                    "file",
                    isnotnull("faults").alias("is_faulty"),
                    lit(True).alias("is_record"),
                ),
            ]
        )
        record_count = count("is_record")
        status = (
            when(bool_or("is_faulty"), "rejected")
            .when(record_count == 0, "empty")
            .otherwise("loaded")
        )
        file_stats = (
            validation_df.groupBy("file")
            .agg(status.alias("status"), record_count.alias("data_records"))
            .collect()
        )
        entries = create_local_df(
            self.spark,
            (row.asDict() | {"entity": entity.name} for row in file_stats),
            _LEDGER_SCHEMA,
        )
        valid_df = records.join(
            entries.filter(col("status") == "loaded"), "file", "left_semi"
        )
        self.tables[entity].append(valid_df.select(*entity.columns, "file"), batch_id)
        return entries
