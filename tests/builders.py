"""Builders for small test inputs with sensible defaults. All names, IDs and addresses are synthetic."""

import csv
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fillbook.models.book import Book
from fillbook.operators.frames import create_literal_df
from fillbook.operators.running import HOT_KEY_ROWS_SETTING
from fillbook.schemas import ENTITIES, INPUT_SCHEMAS
from fillbook.sources.tables import KEY_BUCKETS_SETTING

_id_counter = count(1)
NOON = "2025-03-04 12:00:00"

# Force the large-scale code paths on small data: split hot keys, and disable partition coalescing and broadcast joins.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_SETTING: "3",
    KEY_BUCKETS_SETTING: "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def user(user_id="U1", **changes) -> dict:
    return {
        "user_id": user_id,
        "name": "Test Person",
        "email": "person@example.test",
        "country": "CH",
        "account_type": "standard",
        "risk_profile": "low",
        "created_at": at("2024-01-01 00:00:00"),
    } | changes


def instrument(instrument_id="I1", **changes) -> dict:
    defaults = {
        "symbol": "AAA",
        "name": "Triple A",
        "instrument_type": "equity",
        "currency": "USD",
    }
    return {"instrument_id": instrument_id} | defaults | changes


def make_trade(side="buy", quantity="1", price="10", time=NOON, **changes) -> dict:
    return {
        "trade_id": f"T{next(_id_counter):06d}",
        "user_id": "U1",
        "instrument_id": "I1",
        "trade_type": side,
        "quantity": quantity and Decimal(quantity),
        "price": price and Decimal(price),
        "trade_timestamp": time and at(time),
        "status": "filled",
    } | changes


def update(update_id: int, received_time: str, base_row: dict, **changes) -> dict:
    return (
        base_row | {"update_id": update_id, "received_at": at(received_time)} | changes
    )


def make_transaction(
    kind="deposit", amount="100", fee="1", time=NOON, **changes
) -> dict:
    return {
        "transaction_id": f"X{next(_id_counter):06d}",
        "user_id": "U1",
        "trade_id": None,
        "amount": Decimal(amount),
        "fee": Decimal(fee),
        "transaction_type": kind,
        "transaction_timestamp": time and at(time),
    } | changes


def make_risk_event(
    severity="low", kind="large_position", time=NOON, **changes
) -> dict:
    return {
        "event_id": f"E{next(_id_counter):06d}",
        "user_id": "U1",
        "trade_id": None,
        "event_type": kind,
        "severity": severity,
        "event_timestamp": time and at(time),
        "description": "needs a look",
    } | changes


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    """Create a three-partition DataFrame from dicts, or from tuples in ``schema`` order."""
    columns = [field.split()[0] for field in schema.split(", ")]
    records = (
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    )
    serialized = (
        {k: v.isoformat() if isinstance(v, datetime) else v for k, v in row.items()}
        for row in records
    )
    return create_literal_df(spark, serialized, schema).repartition(3)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, INPUT_SCHEMAS[name])


def raw_rows(**entities: list[dict]) -> dict[str, list[dict]]:
    """Return rows keyed by entity name. Users and instruments default to one row each, other entities to none."""
    return (
        {entity.name: [] for entity in ENTITIES}
        | {"users": [user()], "instruments": [instrument()]}
        | entities
    )


def make_book(spark: SparkSession, **entities: list[dict]) -> Book:
    rows = raw_rows(**entities)
    return Book(lambda name: table(spark, name, rows[name.removeprefix("raw_")]))


def write_delivery(folder: Path, **entities: list[dict]) -> str:
    """Write a delivery folder with one CSV file per entity and return its path."""
    folder.mkdir(parents=True)
    rows = raw_rows(**entities)
    for entity in ENTITIES:
        with open(
            folder / f"{entity.name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, entity.columns)
            writer.writeheader()
            writer.writerows(rows[entity.name])
    return str(folder)
