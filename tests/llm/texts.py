"""Helpers that build small test corpora for the text operators. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fillbook.crosscheck import load_expected_sql

_SYLLABLES = "ba ko mi ru ten sol dra fen gul pi zo wex lan cor tis ume".split()
VOCABULARY = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row row_key text_key label size shard slot block position uri host kept count rate copies draw part source_key "
    "n_words n_tokens n_shingles score held_out spans errands weight item_id _metadata _right_row_key odd.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two  words\n",
    "no\xa0break spaces\x85are\x1cno separators",
    "ÉCOLE İstanbul ẞ 日本語のテキスト 😀😀 é nul\x00byte",
    "x" * 70_000,
    "same " * 300,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of ``n_words`` random words with occasional punctuation."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(VOCABULARY) + rng.choice(["", "", "", "", "", ",", "."])
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, deletions or insertions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = rng.sample(
            VOCABULARY, rng.randrange(2) or len(words) < 3
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, source)`` rows with nulls in each column, very long text, and duplicate rows and IDs."""
    long_text = generate_text(900, 30_000)
    return [
        *((900 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)),
        (920, long_text, None),
        (921, apply_random_edits(long_text, 1, 12), "odd"),
        *[(930, generate_text(930, 80), "odd")] * 3,
        (931, generate_text(931, 90), "odd"),
        (931, generate_text(932, 700), None),
        (None, generate_text(931, 90), "odd"),
        (None, generate_text(933, 70), "odd"),
        (None, None, None),
        (-5, generate_text(934, 60), ""),
        (2**63 - 1, generate_text(934, 60), ""),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return spark.createDataFrame(make_arrow_documents(rows)).repartition(n_partitions)


def make_arrow_documents(rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, (*row, "web"))) for row in rows], schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("own") for name in CONFLICTING_COLUMN_NAMES})


def run_reference_sql(
    query_name: str, table: pa.Table, *setup_statements: str
) -> list[tuple]:
    """Run the named reference query in DuckDB with ``table`` registered as ``documents``."""
    with duckdb.connect() as conn:
        conn.register("documents", table)
        for statement in ("SET threads = 1", *setup_statements):
            conn.sql(statement)
        return conn.sql(load_expected_sql(query_name)).fetchall()
