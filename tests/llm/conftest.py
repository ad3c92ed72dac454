"""Small corpus fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tarn.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents


@pytest.fixture(scope="session")
def corpus(spark, tables) -> DataFrame:
    """Return 1,000 generated documents in four languages."""
    return read_table(spark, tables["small"], "documents")


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case (id, text) rows, including a duplicate row and a null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [*rows, rows[5], (None, "a text without an id")]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows) -> DataFrame:
    return make_documents(spark, odd_rows)
