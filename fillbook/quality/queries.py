"""Data quality jobs that read from a folder of Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fillbook.models.book import Book
from fillbook.operators.frames import union_all
from fillbook.plans.build import build_from_folder, make_relation_resolver
from fillbook.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    list_violations,
)
from fillbook.quality.diagnosis import (
    check_feed_health,
    profile_columns,
    reconcile_notional,
    find_repairable_foreign_keys,
)
from fillbook.quality.gate import run_gate
from fillbook.quality.quarantine import (
    ACCEPTED_TABLE,
    QUARANTINE_TABLE,
    validate_trades,
    split_trades,
)
from fillbook.quality.suite import DECLARED_CHECKS
from fillbook.schemas import ENTITIES
from fillbook.sources.warehouse import Warehouse


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Build the models, then report the results of all 68 checks and whether the summary can be generated."""
    return run_gate(build_from_folder(spark, folder)).report


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that violate a declared not-null check."""
    return _list_violations_by_kind(spark, folder, NotNull)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys that violate a declared uniqueness check, with their counts."""
    return _list_violations_by_kind(spark, folder, Unique)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values that violate a declared accepted-values check, with their counts."""
    return _list_violations_by_kind(spark, folder, AcceptedValues)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging rows that reference an unknown user or instrument."""
    return _list_violations_by_kind(spark, folder, Relationship)


def quarantine_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Split the raw trades into accepted and quarantine tables, and return their union."""
    book = Book.from_folder(spark, folder)
    warehouse = Warehouse.temporary(spark)
    split_trades(
        validate_trades(book.raw("raw_trades"), book.users, book.instruments), warehouse
    )
    return warehouse.table(ACCEPTED_TABLE).unionByName(
        warehouse.table(QUARANTINE_TABLE)
    )


def notional_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile total notional in the instrument and customer models against the fills."""
    book = Book.from_folder(spark, folder)
    reconciliations = {
        "trading_volume": reconcile_notional(
            book.fills, book.instruments, "instrument_id", book.trading_volume
        ),
        "customer_activity": reconcile_notional(
            book.fills, book.users, "user_id", book.customer_activity
        ),
    }
    return union_all(
        df.select(lit(name).alias("model"), "*") for name, df in reconciliations.items()
    )


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw column for nulls, cardinality, skew and padding."""
    book = Book.from_folder(spark, folder)
    return profile_columns(
        {entity.table: book.raw(entity.table) for entity in ENTITIES}
    )


def link_repair_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For each declared relationship, find orphaned keys that match one parent key, ignoring case and whitespace."""
    resolve_relation = make_relation_resolver(Book.from_folder(spark, folder))
    return union_all(
        check.label(
            find_repairable_foreign_keys(
                resolve_relation(check.relation),
                resolve_relation(check.parent),
                check.column,
            )
        )
        for check in DECLARED_CHECKS
        if isinstance(check, Relationship)
    )


def daily_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily row counts for trades, transactions and risk events, flagging gaps, dips and surges."""
    book = Book.from_folder(spark, folder)
    return check_feed_health(
        {
            "trades": book.trades.select("traded_at"),
            "transactions": book.transactions.select("transacted_at"),
            "risk_events": book.risk_events.select("event_occurred_at"),
        }
    )


def _list_violations_by_kind(
    spark: SparkSession, folder: str, check_type: type[Check]
) -> DataFrame:
    checks = [check for check in DECLARED_CHECKS if isinstance(check, check_type)]
    return list_violations(
        make_relation_resolver(Book.from_folder(spark, folder)), checks
    )
