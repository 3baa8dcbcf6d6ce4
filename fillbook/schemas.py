"""Input table schemas: columns, types, length limits and accepted values."""

from dataclasses import dataclass

TIMESTAMP_TYPE = "timestamp_ntz"
QUANTITY_TYPE = "decimal(18,8)"
CASH_TYPE = "decimal(18,2)"


@dataclass(frozen=True)
class Field:
    """A nullable column. ``max_length`` is measured in code points and enforced when loading from CSV."""

    name: str
    type: str = "string"
    max_length: int | None = None


@dataclass(frozen=True)
class Entity:
    """A source record type. The first field is the primary key, which is checked but never enforced."""

    name: str
    fields: tuple[Field, ...]

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


USERS = Entity(
    "users",
    (
        Field("user_id", max_length=20),
        Field("name", max_length=100),
        Field("email", max_length=150),
        Field("country", max_length=10),
        Field("account_type", max_length=20),
        Field("risk_profile", max_length=20),
        Field("created_at", TIMESTAMP_TYPE),
    ),
)
INSTRUMENTS = Entity(
    "instruments",
    (
        Field("instrument_id", max_length=20),
        Field("symbol", max_length=20),
        Field("name", max_length=100),
        Field("instrument_type", max_length=20),
        Field("currency", max_length=10),
    ),
)
TRADES = Entity(
    "trades",
    (
        Field("trade_id", max_length=20),
        Field("user_id", max_length=20),
        Field("instrument_id", max_length=20),
        Field("trade_type", max_length=10),
        Field("quantity", QUANTITY_TYPE),
        Field("price", QUANTITY_TYPE),
        Field("trade_timestamp", TIMESTAMP_TYPE),
        Field("status", max_length=20),
    ),
)
TRANSACTIONS = Entity(
    "transactions",
    (
        Field("transaction_id", max_length=20),
        Field("user_id", max_length=20),
        Field("trade_id", max_length=20),
        Field("amount", CASH_TYPE),
        Field("fee", CASH_TYPE),
        Field("transaction_type", max_length=30),
        Field("transaction_timestamp", TIMESTAMP_TYPE),
    ),
)
RISK_EVENTS = Entity(
    "risk_events",
    (
        Field("event_id", max_length=20),
        Field("user_id", max_length=20),
        Field("trade_id", max_length=20),
        Field("event_type", max_length=50),
        Field("severity", max_length=20),
        Field("event_timestamp", TIMESTAMP_TYPE),
        Field("description"),
    ),
)
ENTITIES = (USERS, INSTRUMENTS, TRADES, TRANSACTIONS, RISK_EVENTS)

INPUT_SCHEMAS = {
    **{entity.table: entity.schema for entity in ENTITIES},
    "trade_updates": f"update_id bigint, {TRADES.schema}, received_at {TIMESTAMP_TYPE}",
    "profile_extracts": f"user_id string, account_type string, risk_profile string, extracted_at {TIMESTAMP_TYPE}",
    "csv_records": "file_name string, record_no bigint, delivery_date date, entity string, record_text string",
    "insight_replies": (
        f"reply_id bigint, execution_date string, model string, generated_at {TIMESTAMP_TYPE}, "
        "prompt_tokens bigint, completion_tokens bigint, reply_text string"
    ),
}

# Accepted values for each categorical column.
CATEGORIES = {
    "account_type": ("standard", "premium", "institutional"),
    "risk_profile": ("low", "moderate", "high"),
    "instrument_type": ("equity", "forex", "crypto", "etf", "commodity"),
    "trade_type": ("buy", "sell"),
    "status": ("filled", "pending", "cancelled"),
    "transaction_type": ("trade_settlement", "deposit", "withdrawal", "fee"),
    "severity": ("low", "medium", "high"),
}
