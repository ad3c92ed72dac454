"""Tests for the shuffle, storage and memory footprint of jobs. All rows are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tarn.quality.records import audit_record_keys
from tarn.sources.providers import BUSINESS_KEY, PROVIDERS, to_staging_schema
from tarn.storage import work, zone
from tarn.streaming.batches import read_file_stream
from tarn.streaming.providers import procedure_totals, refresh_totals
from tests.support import day, local, providers, collect_sorted_rows


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame the test writes to zones, tables and work directories."""
    plans, original_write = [], work.write_parquet

    def write_parquet_spy(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, *args, **kwargs)

    for module in (work, zone):
        monkeypatch.setattr(module, "write_parquet", write_parquet_spy)
    return plans


@pytest.fixture
def inbox(lake) -> str:
    """Create an input directory with two records and a later update to one of them."""
    providers_df = providers(
        lake.spark, {}, {"tot_srvcs": "5", "landed_at": day(11)}, {"year": 2021}
    )
    providers_df.write.parquet(input_dir := f"{lake.root}/inbox")
    return input_dir


def test_provider_merge_shuffles_once_and_uses_zstd_compression(
    lake, inbox, written_plans
):
    table = lake.table(PROVIDERS)
    table.merge(to_staging_schema(lake.spark.read.parquet(inbox)))
    assert collect_sorted_rows(table.read().select("year", "tot_srvcs")) == [
        (2020, "5"),
        (2021, "2"),
    ]
    assert [plan.count("Exchange") for plan in written_plans] == [1]
    part_files = local(table.path).rglob("part-*.parquet")
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in part_files
    } == {"ZSTD"}


def test_batch_is_deduplicated_once_for_table_and_totals(lake, inbox, written_plans):
    refresh_totals(
        lake, read_file_stream(lake.spark, inbox, lake.spark.read.parquet(inbox).schema)
    ).awaitTermination()
    assert collect_sorted_rows(
        procedure_totals(lake).select("year", "total_services")
    ) == [(2020, 5), (2021, 2)]
    assert lake.table(PROVIDERS).history().count() == 2
    assert (
        sum(plan.count("Exchange hashpartitioning(record_id") for plan in written_plans)
        == 1
    )
    assert not list(local(lake.root).parent.glob("latest-rows-*"))


def test_key_audit_expands_only_duplicate_or_colliding_keys(spark, monkeypatch):
    valid_rows = [
        {"rndrng_npi": f"sound {i}", "landed_at": day(load_day)}
        for i in range(50)
        for load_day in (10, 11)
    ]
    duplicate_rows = [{}, {}, {"tot_srvcs": "5", "landed_at": day(11)}]
    colliding_rows = [
        {"hcpcs_cd": None},
        {"hcpcs_cd": "F", "place_of_srvc": None, "landed_at": day(11)},
    ]
    staged_df = to_staging_schema(
        providers(spark, *valid_rows, *duplicate_rows, *colliding_rows)
    )
    input_row_counts = []
    original_grouping_sets = type(staged_df).groupingSets

    def grouping_sets_spy(df, *args):
        input_row_counts.append(df.count())
        return original_grouping_sets(df, *args)

    monkeypatch.setattr(type(staged_df), "groupingSets", grouping_sets_spy)
    audit_df = audit_record_keys(staged_df, BUSINESS_KEY, ["tot_srvcs"])
    assert collect_sorted_rows(audit_df.drop("record_id")) == [
        (2, 2, 1, 2, 1),
        (3, 2, 2, 1, 2),
    ]
    assert input_row_counts == [5]
