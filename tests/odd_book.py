"""Generate a small random trading dataset of mostly edge cases: nulls, duplicates, ties, padding and boundary values.

All data is synthetic, including the corrupted CSV fields and model replies.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fillbook.schemas import ENTITIES, INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,8)": pa.decimal128(18, 8),
    "decimal(18,2)": pa.decimal128(18, 2),
}

# Covers a month boundary, two week boundaries and a daylight saving time transition in New York.
_DAYS = [datetime(2025, 2, 26) + timedelta(days=offset) for offset in range(14)]
_SECONDS = [
    0,
    0,
    0,
    0,
    0.25,
    1,
    599,
    600,
    601,
    1800,
    3600,
    3601,
    5400.000001,
    9000,
    12600,
    86399,
]

_USERS = ["U1"] * 5 + [
    "U2",
    "U2",
    "U3",
    "U4",
    "U5",
    "Ü6",
    "😀7",
    "",
    " U1",
    "u2",
    "U9",
    None,
]
_INSTRUMENTS = ["I1"] * 4 + ["I2", "I2", "I3", "I3", "FX", "FX", "I9", " I1", None]
_QUANTITIES = ["1", "1", "2", "3.5", "0.00000001", "0.33333333", "700", "0", "-2", None]
_PRICES = [
    "10",
    "10",
    "11",
    "9",
    "10.005",
    "12.34567891",
    "0.00000001",
    "250",
    "0",
    "-1",
    None,
]
_TEXTS = [
    "plain",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "back\\slash\\",
    "NULL",
    "日本語",
    " ",
    "",
    None,
]

_REPLIES = [
    '{"anomaly_summary": "a", "risk_explanation": " b ", "operational_insight": "\\u00e9\\n"}',
    ' \n{"risk_explanation": ""}\t',
    '{"Anomaly_Summary": 1, "extra": {"anomaly_summary": null, "k": 1, "k": 2}}',
    '{"anomaly_summary": 1, "anomaly_summary": "last"}',
    '{"anomaly_summary": "first", "anomaly_summary": null}',
    '{"anomaly_summary": ["a"]}',
    '{"operational_insight": true}',
    '{"risk_explanation": {"a": "b"}}',
    '{"anomaly_summary": "a"} trailing',
    '{"anomaly_summary": "a"}, {"anomaly_summary": "b"}',
    '{"anomaly_summary": "a"}, {"end_mark": "x"}]',
    '{"end_mark": [1]}',
    '{"anomaly_summary": "a",}',
    '{"anomaly_summary": "cut',
    '{"other": NaN}',
    "{'anomaly_summary': 'a'}",
    '[{"anomaly_summary": "a"}]',
    '```json\n{"anomaly_summary": "a"}\n```',
    "{}",
    "null",
    '"text"',
    "",
    None,
]

_CSV_FIELDS = {
    "string": [
        "x",
        " y ",
        "é" * 10,
        "a" + " " * 200,
        'q"q,q',
        "two\nlines",
        "NULL",
        " ",
        "",
    ],
    "decimal": [
        "1",
        " +2.5 ",
        "-.5",
        "3.",
        "1.005",
        "-0.000000005",
        "9999999999.99999999",
        "",
    ],
    "timestamp_ntz": ["2025-03-09 02:30:00", "2024-02-29 23:59:59", ""],
}
_INVALID_CSV_FIELDS = {
    "string": ["😀" * 151],
    "decimal": [
        "x",
        " ",
        "1,5",
        "1 2",
        "--1",
        ".",
        "NaN",
        "1\n",
        "9999999999999999.995",
    ],
    "timestamp_ntz": [
        "2025-02-30 10:00:00",
        "2025-01-01 24:00:00",
        "2025-1-1 1:00:00",
        "soon",
        " ",
    ],
}


def write_table(
    folder: Path, name: str, rows: list[dict], file_name: str | None = None
) -> None:
    """Write the rows of an input table to a single Parquet file."""
    columns = (column_ddl.split() for column_ddl in INPUT_SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), folder / (file_name or f"{name}.parquet")
    )


def write_edge_case_book(folder: Path, seed: int) -> None:
    """Write all nine input tables."""
    for name, rows in make_edge_case_tables(seed).items():
        write_table(folder, name, rows)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all nine input tables, keyed by table name."""
    rng = random.Random(seed)
    timestamps = [
        day + timedelta(seconds=second) for day in _DAYS for second in _SECONDS
    ] + [None] * 8
    trade_ids = [f"T{i}" for i in range(1500)] + ["T0"] * 40 + [None] * 20
    trade_foreign_keys = [
        *trade_ids[:600],
        " T1 ",
        " ",
        "",
        "T-none",
        *[None] * 80,
        *["T0"] * 20,
    ]

    def sample_rows(count: int, **choices: list) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 6)

    trade_choices = {
        "trade_id": trade_ids,
        "user_id": _USERS,
        "instrument_id": _INSTRUMENTS,
        "trade_type": ["buy"] * 5
        + ["sell"] * 3
        + [" BUY ", "Sell", "buy\t", "short", None],
        "quantity": _to_decimals(_QUANTITIES),
        "price": _to_decimals(_PRICES),
        "trade_timestamp": timestamps,
        "status": ["filled"] * 12
        + [" FILLED", "filled ", "pending", "cancelled", "", None],
    }
    profile_choices = {
        "account_type": ["standard", "standard", " Standard", "premium", "vip", None],
        "risk_profile": ["low", "low", "LOW ", "high", "", None],
    }
    received_times = [datetime(2025, 7, day) for day in (1, 2, 2, 5)]
    updates = [
        row | {"update_id": update_id}
        for update_id, row in enumerate(
            sample_rows(250, **trade_choices, received_at=received_times)
        )
    ]
    return {
        "raw_users": sample_rows(
            18,
            user_id=_USERS[3:-3] + [None],
            name=["Ann", " Ann ", None],
            email=["a@example.test", "A@EXAMPLE.TEST", "é@example.test"],
            country=["ch", "CH ", None],
            created_at=[datetime(2024, 12, 31, 23, 59, 59), datetime(2025, 3, 1), None],
            **profile_choices,
        ),
        "raw_instruments": [
            *sample_rows(
                12,
                instrument_id=["I1", "I2", "I3", None],
                symbol=["aaa", "AAA ", "BBB", None],
                name=["Alpha", None],
                instrument_type=["equity", "ETF", "bond", None],
                currency=["usd", "USD", "USD", "ZAR", None],
            ),
            {
                "instrument_id": "I2",
                "symbol": "CCC",
                "instrument_type": "equity",
                "currency": "chf",
            },
            *[
                {
                    "instrument_id": "FX",
                    "symbol": "chf/usd",
                    "instrument_type": " Forex",
                    "currency": "USD",
                }
            ]
            * 2,
        ],
        "raw_trades": sample_rows(1200, **trade_choices),
        "raw_transactions": sample_rows(
            600,
            transaction_id=[f"X{i}" for i in range(900)] + [None] * 10,
            user_id=_USERS,
            trade_id=trade_foreign_keys,
            amount=_to_decimals(
                ["10", "10.01", "9.99", "10.02", "20", "0", "-5", None]
            ),
            fee=_to_decimals(["0", "0.25", "-0.10", None]),
            transaction_type=["trade_settlement"] * 5
            + [" Deposit", "withdrawal", "fee", "gift", None],
            transaction_timestamp=timestamps,
        ),
        "raw_risk_events": sample_rows(
            60,
            event_id=[f"E{i}" for i in range(90)] + [None] * 3,
            user_id=_USERS,
            trade_id=trade_foreign_keys,
            event_type=[
                "compliance_flag",
                "Rapid_Trading",
                "rapid_trading",
                "concentration_risk",
                "other",
                "",
                None,
            ],
            severity=[
                "low",
                "low",
                "medium",
                "medium",
                "medium",
                " HIGH",
                "severe",
                None,
            ],
            event_timestamp=timestamps,
            description=_TEXTS,
        ),
        "trade_updates": updates + rng.choices(updates, k=30),
        "profile_extracts": sample_rows(
            50, user_id=_USERS, extracted_at=_DAYS[1::3], **profile_choices
        ),
        "insight_replies": [
            {"reply_id": reply_id, "reply_text": text, "model": "test-model"} | metadata
            for reply_id, (text, metadata) in enumerate(
                zip(
                    _REPLIES * 2,
                    sample_rows(
                        2 * len(_REPLIES),
                        execution_date=[*"abcdefghijklmn", None],
                        generated_at=_DAYS[:2],
                        prompt_tokens=[5, None],
                        completion_tokens=[7, None],
                    ),
                )
            )
        ],
        "csv_records": _make_csv_records(rng),
    }


def _to_decimals(values: list) -> list:
    return [value and Decimal(value) for value in values]


def _make_csv_records(rng: random.Random) -> list[dict]:
    """Generate three deliveries with shuffled, incomplete headers and ragged rows. Only the second has invalid values."""
    records = []
    for day in (1, 2, 3):
        for entity in ENTITIES[: 4 if day == 3 else 5]:
            for part in range(2):
                column_types = {
                    field.name: field.type.split("(")[0] for field in entity.fields
                } | {"desk": "string"}
                header = rng.sample(entity.columns, len(entity.columns) - part) + [
                    "desk"
                ] * (day == 2 and part == 1)
                value_pools = [
                    _CSV_FIELDS[column_types[name]] * 3
                    + _INVALID_CSV_FIELDS[column_types[name]] * (day == 2)
                    for name in header
                ]
                rows = [
                    [*map(rng.choice, value_pools), "surplus"]
                    for _ in range(rng.choice([0, 25, 25, 25]))
                ]
                lines = [
                    _format_csv_line(row[: len(header) + rng.choice([0, 0, 0, 1, -2])])
                    for row in rows
                ]
                record_texts = [
                    _format_csv_line(header),
                    *lines[:5],
                    "",
                    *lines[5:],
                    *[" "] * bool(lines),
                ]
                file_name = f"{entity.name} {day}+{part}%é.csv"
                file_metadata = {
                    "file_name": file_name,
                    "delivery_date": date(2025, 7, day),
                    "entity": entity.name,
                }
                records += [
                    file_metadata | {"record_no": 10 + 2 * n, "record_text": text}
                    for n, text in enumerate(record_texts)
                ]
    rng.shuffle(records)
    return records


def _format_csv_line(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")
