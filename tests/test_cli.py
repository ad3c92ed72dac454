"""End-to-end CLI tests, from raw file ingestion to SQL queries. All input files are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import pytest

from tarn import cli
from tarn.plans.db_chain import view_name
from tarn.plans.expected_sql import DB_APPLY_CHANGES, DB_INCREMENTAL_BY_TIMESTAMP
from tarn.sources.api_client import Response
from tarn.sources.providers import API, API_FIELDS, PROVIDERS
from tarn.sources.tables import table_path
from tests.support import assert_tables_equal, expected, write_file, collect_sorted_rows


@pytest.fixture
def tarn(lake):
    """Provide a callable that runs a CLI command against the lake and returns its exit code."""
    return lambda *args, on=lake: cli.main(
        ["--root", on.root, "--database", on.database, *args], on.spark
    )


def test_stages_run_individually_and_output_is_queryable_from_new_catalog(lake, tarn):
    write_file(
        f"{lake.raw(API)}/year=2020/data.csv",
        ",".join(API_FIELDS) + "\n7,A,F,1,2,30,20,10\n",
    )
    for job in (
        "api-stage",
        "api-check",
        "api-curate",
        "refresh-dashboard",
        "expire-audit",
        "fold",
    ):
        assert tarn("--run-id", "nightly", job) == 0
    statement = "SELECT provider_id, total_paid FROM provider_revenue_performance"
    output_path = f"{lake.root}/answer"
    new_catalog_lake = replace(lake, database=f"{lake.database}_new")
    assert (
        tarn(
            "sql",
            "--statement",
            statement,
            "--output",
            output_path,
            on=new_catalog_lake,
        )
        == 0
    )
    assert collect_sorted_rows(lake.spark.read.parquet(output_path)) == [("7", 20.0)]
    assert tarn("undo", "--start", "2000-01-01", "--end", "2999-01-01") == 0
    assert lake.table(PROVIDERS).read().count() == 0


def test_tables_are_onboarded_and_queried_from_directory(lake, tarn, tables, tmp_path):
    (config_path := tmp_path / "tables.json").write_text(
        json.dumps([{"name": "customer", "key": ["c_custkey"]}])
    )
    assert tarn("onboard", "--config", str(config_path), "--tables", tables["odd"]) == 0
    assert lake.spark.table(lake.name("customer")).count() == 20
    output_path = f"{lake.root}/tiles"
    args = [
        "query",
        "--name",
        "dashboard_kpi_tiles",
        "--tables",
        tables["odd"],
        "--output",
        output_path,
    ]
    assert cli.main(args, lake.spark) == 0
    assert lake.spark.read.parquet(output_path).count() == 1


def test_replicas_are_loaded_and_masked(lake, tarn, tables):
    accounts_path, changes_path, registry_path, invoices_path = (
        table_path(tables["odd"], name)
        for name in (
            "accounts",
            "account_changes",
            "catalog_columns",
            "invoice_extracts",
        )
    )
    table_args = ("--table", "accounts", "--key", "account_id")
    assert (
        tarn(
            "db-replicate",
            *table_args,
            "--snapshot",
            accounts_path,
            "--changes",
            changes_path,
        )
        == 0
    )
    assert tarn("deploy-roles", *table_args, "--registry", registry_path) == 0
    assert (
        tarn(
            "db-increments",
            "--table",
            "invoices",
            "--key",
            "invoice_id",
            "--extracted",
            invoices_path,
        )
        == 0
    )
    masked_df = lake.spark.table(lake.name("accounts_for_analyst")).select(
        "account_id", "npi", "email"
    )
    expected_sql = (
        f"SELECT account_id, npi, NULL::VARCHAR AS email FROM ({DB_APPLY_CHANGES})"
    )
    assert_tables_equal(masked_df, expected(expected_sql, tables["odd"]))
    assert_tables_equal(
        lake.spark.table(lake.name("invoices")),
        expected(DB_INCREMENTAL_BY_TIMESTAMP, tables["odd"]),
    )


def test_fetched_pages_are_streamed_into_views(lake, tarn, monkeypatch):
    body = json.dumps([dict(zip(API_FIELDS, "7 A F 1 2 30 20 10".split()))])
    endpoint = SimpleNamespace(page_size=lambda: 2, get=lambda *_: Response(200, body))
    monkeypatch.setattr(
        cli,
        "fetch_pages",
        partial(cli.fetch_pages, endpoint_at=lambda url: endpoint, connections=1),
    )
    write_file(
        datasets_path := f"{lake.root}/datasets.csv",
        "dataset_id,year,url\n1,2020,made-up\n",
    )
    assert tarn("api-land", "--datasets", datasets_path, "--complete-only") == 0
    assert tarn("follow", "--source", "api") == tarn("deploy-views") == 0
    assert collect_sorted_rows(lake.spark.table(lake.name("yoy_provider_trends"))) == [
        ("7", 2020, 1, 2, 1, 20.0, 10.0)
    ]


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert cli.JOBS[job].__doc__.split()[0] in capsys.readouterr().out
