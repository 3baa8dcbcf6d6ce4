"""The 68 data quality checks declared on the raw tables and models.

Raw tables are validated before cleaning, so ' BUY' fails there even though staging normalizes it.
"""

from collections.abc import Sequence

from fillbook.functions.rules import SEGMENTS, TIERS
from fillbook.quality.checks import AcceptedValues, Check, NotNull, Relationship, Unique
from fillbook.schemas import CATEGORIES

_ACCEPTED_VALUES = {**CATEGORIES, "customer_segment": SEGMENTS, "risk_tier": TIERS}
_PARENT_RELATIONS = {"user_id": "stg_users", "instrument_id": "stg_instruments"}


def _build_checks(
    relation: str,
    primary_key: str,
    required: Sequence[str] = (),
    listed: Sequence[str] = (),
    linked: Sequence[str] = (),
) -> list[Check]:
    """Build the checks for one relation.

    ``primary_key`` must be non-null and unique. ``required`` columns get not-null checks, ``listed``
    columns get accepted-values checks, and ``linked`` columns get foreign key checks.
    """
    return [
        *(
            NotNull(relation, column, row_id=primary_key)
            for column in (primary_key, *required)
        ),
        # Staging drops rows with a null key and leaves all other keys unchanged.
        Unique(relation, primary_key, same_in=relation.replace("stg_", "raw_")),
        *(
            AcceptedValues(relation, column, _ACCEPTED_VALUES[column])
            for column in listed
        ),
        *(
            Relationship(
                relation, column, _PARENT_RELATIONS[column], row_id=primary_key
            )
            for column in linked
        ),
    ]


DECLARED_CHECKS: tuple[Check, ...] = (
    *_build_checks("raw_users", "user_id", listed=["account_type", "risk_profile"]),
    *_build_checks("raw_instruments", "instrument_id", listed=["instrument_type"]),
    *_build_checks(
        "raw_trades",
        "trade_id",
        required=["user_id", "instrument_id", "trade_type", "status"],
        listed=["trade_type", "status"],
    ),
    *_build_checks("raw_transactions", "transaction_id", listed=["transaction_type"]),
    *_build_checks("raw_risk_events", "event_id", listed=["severity"]),
    *_build_checks("stg_users", "user_id", listed=["account_type", "risk_profile"]),
    *_build_checks("stg_instruments", "instrument_id", listed=["instrument_type"]),
    *_build_checks(
        "stg_trades",
        "trade_id",
        required=[
            "user_id",
            "instrument_id",
            "trade_type",
            "quantity",
            "price",
            "status",
        ],
        listed=["trade_type", "status"],
        linked=["user_id", "instrument_id"],
    ),
    *_build_checks(
        "stg_transactions",
        "transaction_id",
        required=["user_id"],
        listed=["transaction_type"],
        linked=["user_id"],
    ),
    *_build_checks(
        "stg_risk_events",
        "event_id",
        required=["user_id", "severity"],
        listed=["severity"],
        linked=["user_id"],
    ),
    *(
        NotNull("int_trading_volume", column, row_id="instrument_id")
        for column in ("trade_date", "instrument_id", "total_trades")
    ),
    *_build_checks("int_customer_activity", "user_id", required=["total_trades"]),
    *_build_checks(
        "mart_customer_activity",
        "user_id",
        required=["total_trades", "total_notional", "customer_segment"],
        listed=["customer_segment"],
    ),
    *_build_checks(
        "mart_risk_signals",
        "user_id",
        required=["risk_tier", "risk_score"],
        listed=["risk_tier"],
    ),
)
