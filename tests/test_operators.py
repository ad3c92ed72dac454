"""Check that skew-safe operators match their naive equivalents without sending a hot key to a single task."""

from __future__ import annotations

import math
import random
import re
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarn.functions.numbers import Number, magnitude_bucket
from tarn.operators.columns import make_unique_names
from tarn.operators.graph import count_reaching_origins, shortest_distances
from tarn.operators.lookup import join_lookup
from tarn.operators.merge import diff_snapshots, latest_per_key, upsert_sql
from tarn.operators.ranking import SLOTS_PER_BAND, exact_quantiles, percent_rank_sql
from tarn.operators.sequence import with_previous, with_streak
from tarn.operators.sizes import repartition_small_input
from tarn.sources.tables import read_repartitioned
from tarn.storage.table import TableSpec
from tarn.storage.work import materialize
from tests.support import (
    assert_tables_equal,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    collect_rows,
)

latest = partial(latest_per_key, key=["key"], order_by=["at"])


def make_skewed_df(spark, num_rows=12_000):
    """Build a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    return spark.range(num_rows, numPartitions=4).selectExpr("id AS at", key_expr)


def test_latest_per_key_breaks_ties_by_greatest_row_and_groups_null_keys(spark):
    rows = [
        (1, 1, "z"),
        (1, 2, None),
        (1, 2, "a"),
        (1, 2, "a"),
        (None, None, "x"),
        (None, 0, "w"),
    ]
    assert collect_sorted_rows(
        latest(make_df(spark, "key int, at int, text string", rows))
    ) == [(None, 0, "w"), (1, 2, "a")]


def test_latest_per_key_reduces_hot_key_before_shuffle(spark):
    map_side_plan = get_executed_plan(latest(make_skewed_df(spark))).split("Exchange")[
        1
    ]
    assert "WindowGroupLimit" in map_side_plan


@pytest.mark.parametrize(
    ("threshold", "leaves_rest_in_place"), [("-1", False), ("2000", True)]
)
def test_upsert_updates_inserts_and_is_idempotent(
    spark, settings, threshold, leaves_rest_in_place
):
    def upsert(target_df, source_df):
        build_dedup_sql = partial(
            TableSpec("rows", ("key",), ("at",)).reduce_sql, target_df
        )
        return spark.sql(
            upsert_sql(
                "SELECT * FROM {old}", "SELECT * FROM {new}", ["key"], build_dedup_sql
            ),
            old=target_df,
            new=source_df,
        )

    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    existing = {None: 1, **dict.fromkeys(range(2000), 1)}
    current_df = materialize(
        make_df(spark, "key int, at int", list(existing.items())), "current"
    )
    changes_df = make_df(
        spark, "key int, at int", [(None, 2), (1, 2), (1, 3), (2, 0), (-1, 0)]
    )

    merged_df = upsert(current_df, changes_df)
    assert sorted(collect_rows(merged_df), key=str) == sorted(
        {**existing, None: 2, 1: 3, -1: 0}.items(), key=str
    )
    assert (
        bool(re.search("BroadcastHashJoin.*LeftAnti", get_executed_plan(merged_df)))
        == leaves_rest_in_place
    )
    assert_tables_equal(upsert(merged_df, changes_df), merged_df)
    assert_tables_equal(upsert(current_df, changes_df.limit(0)), current_df)


def test_diff_snapshots_distinguishes_null_from_empty_string(spark):
    old_df = make_df(spark, "key int, text string", [(1, None), (2, None), (3, "gone")])
    new_df = make_df(spark, "key int, text string", [(1, None), (2, ""), (4, "new")])
    changes_df = diff_snapshots(old_df, new_df, "key", ["text"]).select(
        "key", "change_type"
    )
    assert collect_sorted_rows(changes_df) == [
        (2, "updated"),
        (3, "deleted"),
        (4, "inserted"),
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join_and_balances_partitions(
    spark, settings, no_broadcast, how
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    skewed_df = make_skewed_df(spark)
    lookup_df = spark.range(0, 12_000, 2).selectExpr("int(id) AS key", "-id AS found")
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    assert_tables_equal(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        count
        for _, count in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)


@pytest.mark.parametrize("count", [0, 30_000])
def test_lookup_rows_are_not_replicated_without_hot_keys(spark, no_broadcast, count):
    joined_df = join_lookup(spark.range(count), spark.range(10), ["id"], "inner")
    assert "Generate" not in get_executed_plan(joined_df) and joined_df.count() == min(
        count, 10
    )


def test_only_small_inputs_are_repartitioned(spark):
    tiny_df, small_df, large_df = (
        spark.range(count, numPartitions=1) for count in (10, 10**5, 10**12)
    )
    assert (
        repartition_small_input(tiny_df) is tiny_df
        and repartition_small_input(large_df) is large_df
    )
    assert (
        repartition_small_input(small_df)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == 8
    )


@pytest.mark.parametrize(("files", "is_shuffled"), [(1, True), (8, False)])
def test_table_is_repartitioned_only_when_it_has_too_few_files(
    spark, tmp_path, files, is_shuffled
):
    source_df = spark.range(40_000, numPartitions=files).selectExpr(
        "xxhash64(id) AS value"
    )
    source_df.write.parquet(f"{tmp_path}/values.parquet")
    result_df = read_repartitioned(spark, str(tmp_path), "values")
    assert ("Exchange" in get_executed_plan(result_df)) == is_shuffled
    assert_tables_equal(result_df, source_df)


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_bucketed_percent_rank_matches_window_function(spark, count):
    value_expr = "CASE id % 6 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN 7 WHEN 3 THEN 7 + id / 1e7 ELSE hash(id) END"
    query = (
        f"SELECT id, CAST({value_expr} AS DECIMAL(28, 8)) AS value FROM range({count})"
    )
    window_expr = "percent_rank() OVER (ORDER BY value NULLS LAST) AS percentile"
    expected_df = spark.sql(
        f"SELECT *, sum(value) OVER () AS grand_total, {window_expr} FROM ({query})"
    )
    assert_tables_equal(
        spark.sql(percent_rank_sql(query, Number("value"), "id")).drop(
            "share", "grand_total_rest"
        ),
        expected_df,
    )


def test_percent_rank_splits_skewed_bucket_into_sub_buckets(spark):
    query = (
        "SELECT id, CAST(5000 + id / 5000 AS DECIMAL(28, 8)) AS value FROM range(2001)"
    )
    ranked_df = spark.sql(percent_rank_sql(query, Number("value"), "id")).select(
        "id", "percentile"
    )
    assert collect_sorted_rows(ranked_df) == [(i, i / 2000) for i in range(2001)]
    assert not re.search(
        r"windowspecdefinition\(band#\w+, size", get_executed_plan(ranked_df)
    )
    count_exprs = (
        F.count_distinct(F.expr(magnitude_bucket("value", splits)))
        for splits in (1, SLOTS_PER_BAND)
    )
    num_buckets, num_sub_buckets = spark.sql(query).agg(*count_exprs).first()
    assert num_buckets == 1 and num_sub_buckets > 500


def test_exact_quantiles_use_nearest_rank(spark):
    rng = random.Random(3)
    groups = {
        size: sorted(
            Decimal(rng.choice([5000, rng.randint(-9999, 9999)])) / 1000
            for _ in range(size)
        )
        for size in (1, 2, 3, 4, 5, 2000)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ] + [(None, Decimal(1))]
    quantiles_df = exact_quantiles(
        make_df(spark, "kind int, x decimal(28, 8)", rows),
        "kind",
        "x",
        {"q1": 0.25, "q3": 0.75},
    )
    assert collect_sorted_rows(quantiles_df) == [
        (size, values[math.ceil(size / 4) - 1], values[math.ceil(3 * size / 4) - 1])
        for size, values in groups.items()
    ]


def test_previous_rows_and_streaks_carry_across_blocks(spark, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "12"}
    )
    df = make_skewed_df(spark, 600).withColumn(
        "bad", F.expr("at BETWEEN 90 AND 480 OR hash(at) % 2 = 0")
    )
    lagged_df = df.withColumn(
        "previous", F.lag("at").over(Window.partitionBy("key").orderBy("at"))
    )
    assert_tables_equal(
        with_previous(df, ["key"], ["at"], ["at"]).withColumn(
            "previous", F.col("previous.at")
        ),
        lagged_df,
    )

    streaks, expected = {}, []
    for at, key, is_bad in collect_sorted_rows(df):
        streaks[key] = streaks.get(key, 0) + 1 if is_bad else 0
        expected.append((at, key, is_bad, streaks[key]))
    assert collect_sorted_rows(with_streak(df, ["key"], ["at"], "bad")) == expected


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_shortest_distances_match_bellman_ford(spark, settings, threshold):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rng = random.Random(4)
    edges = [
        (rng.choice([0, rng.randrange(20)]), rng.randrange(25), rng.randrange(3))
        for _ in range(60)
    ]
    min_distances = {(origin, origin): 0 for origin in range(5)}
    for _ in range(25):
        for (origin, node), distance in list(min_distances.items()):
            for _, target, length in (edge for edge in edges if edge[0] == node):
                min_distances[origin, target] = min(
                    min_distances.get((origin, target), math.inf), distance + length
                )
    origins_df = make_df(
        spark, "origin int, node int", [(origin, origin) for origin in range(5)]
    )
    distances_df = shortest_distances(
        origins_df, make_df(spark, "node int, target int, length int", edges)
    )
    assert collect_sorted_rows(distances_df) == sorted(
        (*pair, distance) for pair, distance in min_distances.items()
    )


def test_converged_origins_are_excluded_from_later_iterations(spark):
    star_edges = [(0, 100 + i, 1) for i in range(50)]
    chain_edges = [(i, i + 1, 1) for i in range(1, 6)]
    origins_df = make_df(spark, "origin int, node int", [(0, 0), (1, 1)])
    distances_df = shortest_distances(
        origins_df,
        make_df(spark, "node int, target int, length int", star_edges + chain_edges),
    )
    assert distances_df.count() == 51 + 6
    later_iteration_files = [
        uri for uri in distances_df.inputFiles() if int(uri.split("/")[-2]) > 2
    ]
    assert collect_sorted_rows(
        spark.read.parquet(*later_iteration_files).select("origin").distinct()
    ) == [(1,)]


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_origins_are_counted_once_despite_multiple_paths_and_cycles(
    spark, settings, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    edges = [(1, 2, 1), (1, 3, 5), (2, 3, 1), (3, 4, 0), (4, 2, 1), (8, 9, 1)]
    origins_df = make_df(
        spark,
        "nodes array<int>, label int",
        [([1, 1], 7), ([4, 5], 9), ([6], None), ([], 0), (None, 0)],
    )
    counts_df = count_reaching_origins(
        origins_df, make_df(spark, "node int, target int, length int", edges)
    )
    assert collect_sorted_rows(counts_df) == [
        (1, 1, 0, 7),
        (2, 2, 1, 7),
        (3, 2, 2, 7),
        (4, 2, 0, 7),
        (5, 1, 0, 9),
        (6, 1, 0, None),
    ]


def test_hub_traversal_does_not_materialize_origin_node_pairs(spark):
    num_origins, num_leaves = 40_000, 500
    origins_df = spark.range(1, num_origins + 1, numPartitions=1).selectExpr(
        "array(-1 - id % 50) AS nodes", "id AS label"
    )
    edges = [(-1 - source, 0, 1) for source in range(50)] + [
        (0, 1 + leaf, 1) for leaf in range(num_leaves)
    ]
    counts_df = count_reaching_origins(
        origins_df, make_df(spark, "node long, target long, length int", edges)
    )
    assert collect_sorted_rows(counts_df.filter("node > 0")) == [
        (1 + leaf, num_origins, 2, 1) for leaf in range(num_leaves)
    ]
    assert spark.read.parquet(*counts_df.inputFiles()).count() < 6 * num_leaves


def test_make_unique_names_is_case_insensitive():
    assert make_unique_names(["a", "A", "", "Year", "a_2"], ["year"]) == [
        "a",
        "A_2",
        "_2",
        "Year_2",
        "a_2_2",
    ]
