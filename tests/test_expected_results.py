"""Tests that every query with reference SQL matches DuckDB's result on the same tables."""

from __future__ import annotations

from importlib import import_module

import pytest

from tarn.cli import QUERIES
from tests.support import assert_tables_equal, expected


def _generate_cases():
    for name, query in QUERIES.items():
        sql_module = import_module(
            query.__module__.replace(".queries", ".expected_sql")
        )
        if sql := getattr(sql_module, name.upper(), None):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("dataset", ["small", "odd", "empty"])
@pytest.mark.parametrize(("query", "sql"), list(_generate_cases()))
def test_query_matches_reference_sql(results, tables, query, sql, dataset):
    assert_tables_equal(
        results[query, dataset].result(), expected(sql, tables[dataset])
    )
