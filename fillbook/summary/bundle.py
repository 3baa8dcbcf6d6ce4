"""The daily summary: three ranked sections built from the published models."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from fillbook.functions.money import round_money
from fillbook.operators.frames import create_empty_df, union_all
from fillbook.sources.warehouse import Warehouse
from fillbook.summary import rankings
from fillbook.summary.rankings import POSITION_COLUMN

logger = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Section:
    """A summary section: its source model, ranking function, schema and the columns used in the outline."""

    name: str
    title: str
    model: str
    rank: Callable[[DataFrame], DataFrame]
    columns: Mapping[str, str]
    entry_id: str
    entry_class: str
    metric: str
    entry_count: str

    @property
    def table(self) -> str:
        return f"summary_{self.name}"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {dtype}"
            for name, dtype in {POSITION_COLUMN: "bigint", **self.columns}.items()
        )


CUSTOMERS_SECTION = Section(
    name="customer_activity",
    title="Customers with the largest traded notional",
    model="mart_customer_activity",
    rank=rankings.top_customers,
    columns=rankings.CUSTOMER_ENTRY_SCHEMA,
    entry_id="user_id",
    entry_class="customer_segment",
    metric="total_notional",
    entry_count="total_trades",
)
RISKS_SECTION = Section(
    name="risk_signals",
    title="Flagged customers, highest risk score first",
    model="mart_risk_signals",
    rank=rankings.risk_ranking,
    columns=rankings.RISK_ENTRY_SCHEMA,
    entry_id="user_id",
    entry_class="risk_tier",
    metric="risk_score",
    entry_count="total_risk_events",
)
INSTRUMENTS_SECTION = Section(
    name="volume_summary",
    title="Instruments with the largest traded notional",
    model="int_trading_volume",
    rank=rankings.top_instruments,
    columns=rankings.INSTRUMENT_ENTRY_SCHEMA,
    entry_id="symbol",
    entry_class="instrument_type",
    metric="total_notional",
    entry_count="total_trades",
)
SECTIONS = (CUSTOMERS_SECTION, RISKS_SECTION, INSTRUMENTS_SECTION)

# The risk section includes every flagged customer, so sections are DataFrames rather than arrays in a single row.
Summary = Mapping[Section, DataFrame]


def build_summary(warehouse: Warehouse) -> Summary:
    """Rank the published models. If any of the three is missing, all sections are empty."""
    if missing_models := [
        section.model for section in SECTIONS if not warehouse.exists(section.model)
    ]:
        logger.warning(
            "The summary is empty because %s has not been built",
            " and ".join(missing_models),
        )
        return {
            section: create_empty_df(warehouse.spark, section.schema)
            for section in SECTIONS
        }
    return {
        section: section.rank(warehouse.table(section.model)) for section in SECTIONS
    }


def store_summary(warehouse: Warehouse, summary: Summary) -> Summary:
    """Overwrite the three summary tables together and return the stored summary."""
    warehouse.store(
        "summary", {section.table: entries for section, entries in summary.items()}
    )
    return load_stored_summary(warehouse)


def load_stored_summary(warehouse: Warehouse) -> Summary:
    """Load the most recently stored summary."""
    return {section: warehouse.table(section.table) for section in SECTIONS}


def has_content(summary: Summary) -> bool:
    """Return whether the summary has at least one customer or risk entry, as required to request an insight."""
    return not (
        summary[RISKS_SECTION].isEmpty() and summary[CUSTOMERS_SECTION].isEmpty()
    )


def build_outline(summary: Summary) -> DataFrame:
    """Return one row per entry across all sections, with its id, class, ranking metric and count."""
    return union_all(
        entries.select(
            lit(section.name).alias("section"),
            POSITION_COLUMN,
            col(section.entry_id).alias("entry_id"),
            col(section.entry_class).alias("entry_class"),
            round_money(section.metric).alias("metric"),
            col(section.entry_count).alias("entry_count"),
        )
        for section, entries in summary.items()
    )


def whole_summary(warehouse: Warehouse) -> DataFrame:
    """Build all sections from the current models and union them, filling columns a section lacks with nulls.

    This is read-only, requires neither a stored summary nor a passed quality gate, and does not call the LLM.
    """
    dtypes = {POSITION_COLUMN: "bigint"} | {
        name: dtype for section in SECTIONS for name, dtype in section.columns.items()
    }
    cast_columns = {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
    return union_all(
        entries.select(
            lit(section.name).alias("section"), *map(cast_columns.get, entries.columns)
        )
        for section, entries in build_summary(warehouse).items()
    )


def count_section_entries(summary: Summary) -> DataFrame:
    """Return one row with each section's entry count and whether an insight request would be refused."""
    aliases = {
        CUSTOMERS_SECTION: "customer_entries",
        RISKS_SECTION: "risk_entries",
        INSTRUMENTS_SECTION: "volume_entries",
    }
    counts = build_outline(summary).agg(
        *(count_if(col("section") == s.name).alias(name) for s, name in aliases.items())
    )
    return counts.withColumn(
        "refused", col("customer_entries") + col("risk_entries") == 0
    )
