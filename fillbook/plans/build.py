"""Build and publish the nine warehouse models."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fillbook.functions.rules import DEFAULT_RULES, Rules
from fillbook.models.book import Book
from fillbook.models.views import VIEW_QUERIES
from fillbook.operators.frames import union_all
from fillbook.schemas import ENTITIES
from fillbook.session import run_concurrently
from fillbook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Model:
    """Metadata for a published model, including the :class:`Book` attribute that defines it."""

    name: str
    layer: str
    materialized: str
    definition: str


MODELS = (
    Model("stg_users", "staging", "view", "users"),
    Model("stg_instruments", "staging", "view", "instruments"),
    Model("stg_trades", "staging", "view", "trades"),
    Model("stg_transactions", "staging", "view", "transactions"),
    Model("stg_risk_events", "staging", "view", "risk_events"),
    Model("int_trading_volume", "intermediate", "view", "trading_volume"),
    Model("int_customer_activity", "intermediate", "view", "customer_activity"),
    Model("mart_customer_activity", "marts", "table", "customer_mart"),
    Model("mart_risk_signals", "marts", "table", "risk_mart"),
)
VIEWS = tuple(model for model in MODELS if model.materialized == "view")
MARTS = tuple(model for model in MODELS if model.materialized == "table")


def build_models(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> None:
    """Publish the seven views over the warehouse's raw tables and overwrite both marts."""
    publish_views(warehouse)
    build_marts(warehouse, Book(warehouse.table, rules))


def publish_views(warehouse: Warehouse) -> None:
    """Create any missing views in their layers, in dependency order. The views reflect all subsequent loads."""
    for model in VIEWS:
        if not warehouse.exists(model.name):
            warehouse.create_view(model.layer, model.name, VIEW_QUERIES[model.name])


def build_marts(warehouse: Warehouse, book: Book) -> None:
    """Write the marts defined by ``book``, overwriting existing ones."""

    def write_mart(mart: Model) -> None:
        warehouse.store(mart.layer, {mart.name: getattr(book, mart.definition)})

    run_concurrently(warehouse.spark, write_mart, MARTS)


def open_warehouse(spark: SparkSession, path: str, prefix: str = "") -> Warehouse:
    """Open the warehouse at ``path`` and publish its views if all raw tables exist."""
    warehouse = Warehouse(spark, path, prefix)
    if all(warehouse.exists(entity.table) for entity in ENTITIES):
        publish_views(warehouse)
    return warehouse


def make_relation_resolver(book: Book) -> Callable[[str], DataFrame]:
    """Return a function that resolves raw tables and models by published name, without publishing them."""
    definitions = {model.name: model.definition for model in MODELS}
    return lambda name: (
        getattr(book, definitions[name]) if name in definitions else book.raw(name)
    )


def build_from_folder(spark: SparkSession, input_dir: str) -> Warehouse:
    """Build all models in a temporary, session-scoped warehouse, reading the raw Parquet inputs in place."""
    warehouse = Warehouse.temporary(spark)
    book = Book.from_folder(spark, input_dir)

    def register_views() -> None:
        for name in [
            *(entity.table for entity in ENTITIES),
            *(view.name for view in VIEWS),
        ]:
            warehouse.publish_view(name, make_relation_resolver(book)(name))

    run_concurrently(
        spark,
        lambda step: step(),
        [register_views, lambda: build_marts(warehouse, book)],
    )
    return warehouse


def build_model_inventory(warehouse: Warehouse) -> DataFrame:
    """Read each model by name and return its layer, materialization, row count and column count."""

    def compute_model_stats(model: Model) -> DataFrame:
        df = warehouse.table(model.name)
        return df.select(
            lit(model.name).alias("model"),
            lit(model.layer).alias("layer"),
            lit(model.materialized).alias("materialized"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )

    return union_all(map(compute_model_stats, MODELS))


def list_catalog_models(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return each model's ``sql_name``, materialization and ``row_count`` using only the catalog and plain SQL."""

    def build_stats_query(sql_name: str) -> str:
        materialization = (
            "view"
            if spark.catalog.getTable(prefix + sql_name).tableType == "VIEW"
            else "table"
        )
        select_list = f"'{sql_name}' AS sql_name, '{materialization}' AS materialized, count(*) AS row_count"
        return f"SELECT {select_list} FROM {prefix}{sql_name}"

    return spark.sql(
        " UNION ALL ".join(
            build_stats_query(f"{model.layer}.{model.name}") for model in MODELS
        )
    )
