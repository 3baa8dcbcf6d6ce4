"""The warehouse: named tables and views in the Spark catalog, backed by one folder."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fillbook.session import run_concurrently
from fillbook.sources.files import (
    Manifest,
    qualify_path,
    make_folder,
    list_visible_names,
)
from fillbook.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class StagedTable:
    """A new version of a table, fully written but not yet published."""

    layer: str
    name: str
    folder: str
    schema: str


class Warehouse:
    """Tables and views that jobs publish and read by name.

    A table is an external Parquet table in the database of its layer, such as
    ``marts.mart_risk_signals``. Overwriting Parquet in place is not atomic, so each version is written
    to a new folder and the table location is updated afterwards. The current folders are also listed
    in a manifest, so a later application can discover the tables even without a metastore.
    ``prefix`` prevents name collisions between warehouses that share a catalog.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str = ""):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"a warehouse prefix holds only letters, digits and underscores, not {prefix!r}"
            )
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.prefix = prefix
        self._manifest = Manifest(spark, f"{self.path}/manifest")
        self._publishing = Lock()
        self._catalog_names: dict[str, str] = {}
        self._own_databases: set[str] = set()
        for name, entry in self._manifest.read().items():
            self._register(StagedTable(name=name, **entry))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that lasts until the application ends."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), prefix=f"w{uuid4().hex[:12]}_"
        )

    @property
    def version(self) -> int:
        """The manifest version, which increases whenever tables are published."""
        return self._manifest.version()

    def exists(self, name: str) -> bool:
        """Return whether the warehouse has a table or view with this name."""
        return name in self._catalog_names and self.spark.catalog.tableExists(
            self._catalog_names[name]
        )

    def table(self, name: str) -> DataFrame:
        """Read the current rows of a table or view."""
        return self.spark.table(self.sql_name(name))

    def sql_name(self, name: str) -> str:
        """Return the SQL identifier of a table or view."""
        if name not in self._catalog_names:
            raise LookupError(
                f"the warehouse at {self.path} has no table or view named {name}"
            )
        return self._catalog_names[name]

    def create_view(self, layer: str, name: str, query: str) -> None:
        """Create or replace a persistent view, resolving ``{table}`` placeholders in ``query`` to catalog names."""
        view = f"{self._database(layer)}.{name}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {query.format_map(self._catalog_names)}"
        )
        self._catalog_names[name] = view

    def publish_view(self, name: str, df: DataFrame) -> None:
        """Register ``df`` as a session-scoped temporary view, without materializing it."""
        df.createOrReplaceTempView(self.prefix + name)
        self._catalog_names[name] = self.prefix + name

    def create_if_absent(self, layer: str, schemas: Mapping[str, str]) -> None:
        """Create an empty table for each missing name in ``schemas``, and the layer's database if needed."""
        missing_names = [name for name in schemas if not self.exists(name)]
        tables = [
            StagedTable(layer, name, _new_table_folder(layer, name), schemas[name])
            for name in missing_names
        ]
        for table in tables:
            make_folder(self.spark, f"{self.path}/{table.folder}")
        if tables:
            self.publish(tables)

    def store(self, layer: str, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite ``tables`` in a single commit. If any write fails, all keep their previous contents."""
        self.publish(
            run_concurrently(
                self.spark, lambda name: self.stage(layer, name, tables[name]), tables
            )
        )

    def stage(self, layer: str, name: str, df: DataFrame) -> StagedTable:
        """Write a new version of a table without publishing it."""
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        staged_table = StagedTable(layer, name, _new_table_folder(layer, name), schema)
        df.write.parquet(f"{self.path}/{staged_table.folder}")
        return staged_table

    def preview(self, staged_table: StagedTable) -> DataFrame:
        """Read a staged table before it is published."""
        return self.spark.read.schema(staged_table.schema).parquet(
            f"{self.path}/{staged_table.folder}"
        )

    def publish(self, staged_tables: Iterable[StagedTable]) -> None:
        """Commit the staged tables in a single manifest update and register them in the catalog."""
        staged_tables = list(staged_tables)
        with self._publishing:
            entries = {
                t.name: {"layer": t.layer, "folder": t.folder, "schema": t.schema}
                for t in staged_tables
            }
            self._manifest.write(self._manifest.read() | entries)
            for table in staged_tables:
                self._register(table)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or unpublished table versions, which a retention policy may delete."""
        unused = []
        for entry in self._manifest.read().values():
            parent, current = f"{self.path}/{entry['folder']}".rsplit("/", 1)
            unused += [
                f"{parent}/{name}"
                for name in list_visible_names(self.spark, parent)
                if name != current
            ]
        return unused

    def _register(self, table: StagedTable) -> None:
        name = f"{self._database(table.layer)}.{table.name}"
        location = _quote_sql_string(f"{self.path}/{table.folder}")
        catalog_schema = self.spark.catalog.tableExists(name) and self._listed_columns(
            name
        )
        if catalog_schema == table.schema.replace("`", ""):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            if catalog_schema:
                # The table is external, so dropping it removes the old schema but not the data files.
                self.spark.sql(f"DROP TABLE {name}")
            self.spark.sql(
                f"CREATE TABLE {name} ({table.schema}) USING parquet LOCATION {location}"
            )
        self._catalog_names[table.name] = name

    def _listed_columns(self, name: str) -> str:
        """Return a table's catalog schema as DDL. Reading the DataFrame schema would trigger a file listing."""
        return ", ".join(
            f"{row.col_name} {row.data_type}"
            for row in self.spark.sql(f"DESCRIBE {name}").collect()
        )

    def _database(self, layer: str) -> str:
        """Get or create the layer's database. Raise if it exists at another location, which implies another owner."""
        database = self.prefix + layer
        location = f"{self.path}/{layer}"
        if database in self._own_databases:
            return database
        if not self.spark.catalog.databaseExists(database):
            self.spark.sql(
                f"CREATE DATABASE {database} LOCATION {_quote_sql_string(location)}"
            )
        elif (
            existing_location := unquote(
                self.spark.catalog.getDatabase(database).locationUri
            )
        ) != location:
            raise ValueError(
                f"the database {database} belongs to {existing_location}; give this warehouse another prefix"
            )
        self._own_databases.add(database)
        return database


def _quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _new_table_folder(layer: str, name: str) -> str:
    return f"{layer}/{name}/{uuid4().hex}"
