"""Full reloads of the five raw tables from a delivery (a folder of CSV files)."""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from fillbook.operators.frames import create_empty_df, union_all
from fillbook.schemas import ENTITIES, Entity
from fillbook.session import run_concurrently
from fillbook.sources.csv_files import scan_files, write_csv
from fillbook.sources.csv_types import cast_and_validate, list_validation_errors
from fillbook.sources.files import exists, list_visible_names
from fillbook.sources.fingerprint import compute_fingerprint
from fillbook.sources.warehouse import StagedTable, Warehouse

logger = logging.getLogger(__name__)

RAW_LAYER = "raw"

# Raw table schemas without length limits, for restoring an export losslessly.
ENTITIES_WITHOUT_LENGTH_LIMITS = tuple(
    replace(
        entity, fields=tuple(replace(field, max_length=None) for field in entity.fields)
    )
    for entity in ENTITIES
)


@dataclass(frozen=True)
class LoadReport:
    """Per-entity counts of delivered data records and of invalid headers and records."""

    records: dict[str, int]
    faulty: dict[str, int]

    @property
    def failed(self) -> bool:
        return any(self.faulty.values())

    def status(self, entity_name: str) -> str:
        """Return 'failed' if any entity in the delivery failed, otherwise 'loaded' or 'empty'."""
        return (
            "failed"
            if self.failed
            else "loaded" if self.records[entity_name] else "empty"
        )


def matches_entity(name: str, entity: Entity) -> bool:
    """Whether a file or folder holds that entity: trades.csv, trades_0007.csv, trades/ and entity=trades/ do."""
    return (
        re.fullmatch(
            rf"(entity=)?{entity.name}(([_-].*)?\.csv(\.(gz|bz2|zst))?)?", name
        )
        is not None
    )


def find_files(spark: SparkSession, folder: str, entity: Entity) -> list[str]:
    """Return the paths of an entity's files and folders in a delivery."""
    return [
        f"{folder}/{name}"
        for name in list_visible_names(spark, folder)
        if matches_entity(name, entity)
    ]


def load_delivery(
    warehouse: Warehouse,
    folder: str,
    entities: Sequence[Entity] = ENTITIES,
    before_publishing: Callable[[dict[Entity, DataFrame]], None] | None = None,
) -> LoadReport:
    """Atomically replace all raw tables with a delivery, or leave them unchanged if validation fails.

    An entity with no files or records gets an empty table. Files are cast, validated and staged in
    a single pass before the tables are published. For a valid delivery, ``before_publishing`` is
    called with the staged DataFrames while the warehouse still serves the previous data.
    """
    if not exists(warehouse.spark, folder):
        raise FileNotFoundError(f"there is no delivery at {folder}")
    warehouse.create_if_absent(
        RAW_LAYER, {entity.table: entity.schema for entity in entities}
    )
    staged_tables, record_counts, error_counts = zip(
        *run_concurrently(
            warehouse.spark, lambda e: _stage_entity(warehouse, folder, e), entities
        )
    )
    entity_names = [entity.name for entity in entities]
    report = LoadReport(
        dict(zip(entity_names, record_counts)), dict(zip(entity_names, error_counts))
    )
    if report.failed:
        logger.error(
            "The delivery at %s was not loaded. Faulty headers and records: %s",
            folder,
            report.faulty,
        )
        return report
    if before_publishing:
        before_publishing(dict(zip(entities, map(warehouse.preview, staged_tables))))
    warehouse.publish(staged_tables)
    return report


def build_load_summary(warehouse: Warehouse, report: LoadReport) -> DataFrame:
    """Return each entity's load status, delivered record count, and current row and null counts."""

    def summarize_entity(entity: Entity) -> DataFrame:
        return compute_fingerprint(warehouse.table(entity.table)).select(
            lit(entity.name).alias("entity"),
            lit(report.status(entity.name)).alias("status"),
            lit(report.records[entity.name]).cast("bigint").alias("delivered_records"),
            "stored_rows",
            col("null_fields").alias("stored_nulls"),
        )

    return union_all(run_concurrently(warehouse.spark, summarize_entity, ENTITIES))


def list_delivery_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return every validation error that prevents a delivery from loading, with its source file."""
    error_dfs = [
        create_empty_df(
            spark, "file string, column_name string, fault string, field_value string"
        )
    ]
    for entity in ENTITIES:
        if paths := find_files(spark, folder, entity):
            error_dfs.append(list_validation_errors(scan_files(spark, paths), entity))
    return union_all(error_dfs)


def export_delivery(tables: dict[Entity, DataFrame], folder: str) -> None:
    """Write raw tables as a delivery, one CSV folder per entity."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        lambda entity: write_csv(tables[entity], f"{folder}/{entity.name}"),
        tables,
    )


def _stage_entity(
    warehouse: Warehouse, folder: str, entity: Entity
) -> tuple[StagedTable, int, int]:
    """Stage an entity's data and return the staged table, record count, and count of invalid headers and records."""
    paths = find_files(warehouse.spark, folder, entity)
    if not paths:
        logger.warning(
            "The delivery at %s has no file of %s, which leaves that table empty",
            folder,
            entity.name,
        )
        return (
            warehouse.stage(
                RAW_LAYER, entity.table, create_empty_df(warehouse.spark, entity.schema)
            ),
            0,
            0,
        )
    scan = scan_files(warehouse.spark, paths)
    metrics = Observation()
    df = cast_and_validate(scan, entity).observe(
        metrics, count("*").alias("records"), count("faults").alias("faulty")
    )
    staged_table = warehouse.stage(RAW_LAYER, entity.table, df.select(entity.columns))
    return (
        staged_table,
        metrics.get["records"],
        metrics.get["faulty"] + scan.count_file_faults(entity.columns),
    )
