"""Tests for splitting raw files across tasks. All data, including malformed records, is synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarn.operators.merge import latest_per_key
from tarn.operators.sizes import with_sized_shuffles
from tarn.plans import api_chain
from tarn.session import clone_session
from tarn.sources.csv_files import read_with_headers
from tarn.sources.providers import API, PROVIDERS
from tarn.storage.zone import Run, Zone
from tarn.streaming.raw_zone import follow_api_files
from tests.support import get_executed_plan, local, write_file, collect_sorted_rows

DESCRIPTIONS = [f"made\n{'up, ' * (i % 5)}\n{i}" for i in range(600)]


@pytest.fixture
def large_file(lake, settings) -> None:
    """Write a CSV file of multiline records to the raw zone, spanning about ten input splits."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    records = "".join(f'{i},A,1,30,"{text}"\n' for i, text in enumerate(DESCRIPTIONS))
    write_file(
        f"{lake.raw(API)}/year=2020/a.csv",
        f"rndrng_npi,hcpcs_cd,tot_benes,avg_sbmtd_chrg,hcpcs_desc\n{records}",
    )


def assert_staged_by_many_tasks(lake) -> None:
    assert collect_sorted_rows(lake.staged(API).read().select("hcpcs_desc")) == sorted(
        (text,) for text in DESCRIPTIONS
    )
    row_counts = [
        pq.read_metadata(part_file).num_rows
        for part_file in local(lake.staged(API).path).rglob("part-*.parquet")
    ]
    assert max(row_counts) < len(DESCRIPTIONS) / 4


def test_staging_splits_multiline_csv_across_tasks(lake, large_file):
    assert api_chain.stage(lake, Run()) == len(DESCRIPTIONS)
    assert_staged_by_many_tasks(lake)


def test_csv_parsing_is_independent_of_split_boundaries(lake, settings):
    rng = random.Random(1)
    input_dir = f"{lake.root}/files"
    lines = [
        '"',
        "",
        "x",
        "1,2",
        '1,"',
        '1,"x',
        'y"',
        '","',
        '",2',
        '"1","2"',
        'a""b',
        '1,"x"y',
        'y"\r',
        'y"\r\r',
    ]
    headers = ["a,b", '\ufeff"b","a"\r', "\n" * 90 + "a,b", '"a\n",b', 'a"x,b']
    for i in range(10):
        body = rng.choices([*lines, "long\n" * 40], k=40)
        write_file(
            f"{input_dir}/{i}.csv", "\n".join([headers[i % len(headers)], *body])
        )
    unsplit_rows = collect_sorted_rows(
        read_with_headers(lake.spark, [input_dir], ["a"])
    )
    settings({"spark.sql.files.maxPartitionBytes": "61"})
    assert (
        collect_sorted_rows(read_with_headers(lake.spark, [input_dir], ["a"]))
        == unsplit_rows
    )


def test_api_chain_splits_large_file_across_tasks(lake, large_file):
    assert api_chain.run_api_chain(lake) == len(DESCRIPTIONS)
    assert_staged_by_many_tasks(lake)


def test_raw_zone_stream_splits_large_file_across_tasks(lake, large_file):
    follow_api_files(lake).awaitTermination()
    assert_staged_by_many_tasks(lake)


def test_staging_coalesces_small_files(lake):
    for i, text in enumerate(DESCRIPTIONS):
        write_file(
            f"{lake.raw(API)}/year=2020/dataset_id={i}/a.csv",
            f'rndrng_npi,hcpcs_desc\n{i},"{text}"\n',
        )
    api_chain.stage(lake, Run())
    assert collect_sorted_rows(lake.staged(API).read().select("hcpcs_desc")) == sorted(
        (text,) for text in DESCRIPTIONS
    )
    assert (
        len(lake.staged(API).read().inputFiles())
        <= 2 * lake.spark.sparkContext.defaultParallelism
    )


def test_sized_shuffles_reduce_hot_keys_map_side(spark, settings):
    settings({"spark.sql.files.maxPartitionBytes": "800"})
    latest_df = with_sized_shuffles(
        latest_per_key(
            spark.range(1000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
        )
    )
    assert collect_sorted_rows(latest_df) == [(0, 998), (1, 999)]
    exchange_node, map_side_plan = (
        get_executed_plan(latest_df).split("Exchange")[1].split("\n", 1)
    )
    assert ", 10)" in exchange_node
    assert "WindowGroupLimit" in map_side_plan


def test_joins_and_inputs_of_unknown_size_do_not_increase_shuffle_partitions(spark):
    joined_df = (
        spark.range(100_000)
        .join(spark.range(100_000), "id")
        .join(spark.createDataFrame([(1,)], "id long"), "id")
    )
    assert with_sized_shuffles(joined_df) is joined_df


def test_large_zone_read_is_split_across_tasks(lake):
    spark = clone_session(lake.spark, {"spark.sql.files.minPartitionNum": 1})
    zone = Zone(spark, f"{lake.root}/digests")
    zone.append(
        spark.range(0, 800_000, 1, 4).selectExpr(
            "id", "unhex(sha2(string(id), 512)) AS digest"
        ),
        Run(),
    )
    df = zone.read()
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 800_000
    assert max(partition_sizes) <= 400_000
    assert df.sparkSession is spark


def test_counting_streamed_batches_uses_more_tasks_than_session_shuffle_partitions(
    lake, large_file, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    follow_api_files(lake).awaitTermination()
    first_partition_df = (
        lake.table(PROVIDERS).read().filter(F.spark_partition_id() == 0)
    )
    counts_df = api_chain.zone_counts_by_year(lake, of_one_task=first_partition_df)
    [(*year_and_zone_counts, first_partition_count)] = collect_sorted_rows(counts_df)
    assert year_and_zone_counts == [
        2020,
        len(DESCRIPTIONS),
        len(DESCRIPTIONS),
        0,
        len(DESCRIPTIONS),
    ]
    assert first_partition_count < len(DESCRIPTIONS) / 8
    assert counts_df.sparkSession is lake.spark
