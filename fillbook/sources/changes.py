"""Change data capture: log the inserts, updates and deletes of each full reload for audits and downstream consumers."""

from collections.abc import Mapping
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_if,
    create_map,
    equal_null,
    isnotnull,
    lit,
    max_by,
    when,
    zip_with,
)

from fillbook.operators.frames import create_empty_df, union_all
from fillbook.operators.joins import join_null_safe
from fillbook.schemas import ENTITIES, Entity
from fillbook.sources.delivery import LoadReport, load_delivery
from fillbook.sources.tables import Table
from fillbook.sources.warehouse import Warehouse

_KEY = "delivery_date date, entity string, row_id string"
_SCHEMA = f"{_KEY}, fields array<string>, copies_before bigint, copies_after bigint"


class ChangeLog:
    """A log of the old and new rows for each key changed by a delivery, with before and after counts.

    Rows are compared by their typed, stored values, so file names, record order and number formatting are ignored.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = Table(
            warehouse.spark,
            f"{warehouse.path}/changes",
            "delivery_date",
            rebalance=False,
        )

    def load(self, folder: str, delivery_date: date) -> LoadReport:
        """Load a delivery and log its changes just before they are published.

        Idempotent: reloading the same delivery produces no changes. The warehouse version is used as the
        batch ID, so retrying after a crash between logging and publishing does not duplicate entries.
        """

        def log_changes(staged_dfs: Mapping[Entity, DataFrame]) -> None:
            changes = self._changed_rows(staged_dfs).withColumn(
                "delivery_date", lit(delivery_date)
            )
            self.table.append(changes, batch=self.warehouse.version)

        return load_delivery(self.warehouse, folder, before_publishing=log_changes)

    def by_id(self) -> DataFrame:
        """Return one row per delivery, entity and changed key.

        ``changed_columns`` is populated only when the key has exactly one row both before and after.
        """
        log_df = (
            self.table.read()
            if self.table.exists
            else create_empty_df(self.warehouse.spark, _SCHEMA)
        )
        rows_before = F.sum("copies_before")
        rows_after = F.sum("copies_after")
        old_values, new_values = (
            max_by("fields", count_column)
            for count_column in ("copies_before", "copies_after")
        )
        columns_by_entity = create_map(
            *map(
                lit,
                chain.from_iterable(
                    (entity.name, entity.columns) for entity in ENTITIES
                ),
            )
        )
        changes_by_id = log_df.groupBy("delivery_date", "entity", "row_id").agg(
            when(rows_before == 0, "added")
            .when(rows_after == 0, "removed")
            .otherwise("changed")
            .alias("change_type"),
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
            when(
                (rows_before == 1) & (rows_after == 1),
                zip_with(old_values, new_values, equal_null),
            ).alias("agrees"),
        )
        changed_names = F.filter(
            columns_by_entity[col("entity")], lambda _, index: ~col("agrees")[index]
        )
        changed_columns = when(isnotnull("agrees"), array_join(changed_names, ","))
        return changes_by_id.withColumn("changed_columns", changed_columns).drop(
            "agrees"
        )

    def _changed_rows(self, staged_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
        def normalize_snapshot(
            entity: Entity, df: DataFrame, is_new: bool
        ) -> DataFrame:
            fields = array(*(col(name).try_cast("string") for name in entity.columns))
            return df.select(lit(entity.name), fields, lit(is_new)).toDF(
                "entity", "fields", "is_new"
            )

        snapshots = [
            normalize_snapshot(entity, df, True) for entity, df in staged_dfs.items()
        ]
        snapshots += [
            normalize_snapshot(entity, self.warehouse.table(entity.table), False)
            for entity in staged_dfs
        ]
        row_counts = union_all(snapshots).groupBy(
            "entity", col("fields")[0].alias("row_id"), "fields"
        )
        copies_before = count_if(~col("is_new"))
        copies_after = count_if("is_new")
        row_counts = row_counts.agg(
            copies_before.alias("copies_before"), copies_after.alias("copies_after")
        )
        changed_keys = (
            row_counts.filter("copies_before != copies_after")
            .select("entity", "row_id")
            .distinct()
        )
        return join_null_safe(
            row_counts, changed_keys, changed_keys.columns, "left_semi"
        )
