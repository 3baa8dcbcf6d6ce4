"""Configuration and file fixtures for the text operator tests."""

import os

import pytest

from fillbook.llm import exchange
from fillbook.llm.corpus import BROADCAST_ENTRIES_SETTING
from fillbook.session import configured


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def as_if_huge(spark, as_if_large, monkeypatch):
    """Force the large-scale code paths on small corpora: use many buckets and disable broadcasting."""
    monkeypatch.setattr(exchange, "BUCKET_ENTRIES", 20_000)
    with configured(
        spark,
        {
            BROADCAST_ENTRIES_SETTING: "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "40",
        },
    ):
        yield
