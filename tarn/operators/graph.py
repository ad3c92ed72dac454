"""Shortest distances and reachability in a directed graph, computed with iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.lookup import join_lookup
from tarn.operators.merge import semi_join_on_key
from tarn.operators.sizes import fits_broadcast
from tarn.storage.work import materialize, new_work_path, write_parquet


def shortest_distances(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest (origin, node, distance) for every node reachable from `origins` (origin, node).

    `edges` has the columns node, target and length; lengths must be non-negative. There is no depth limit.
    Each iteration expands only the nodes whose distance just improved, so the search terminates on cyclic
    graphs. Origins with no improvement have converged and are dropped from later iterations. Iterations are
    checkpointed to the shared work directory, so plans stay short and a lost executor costs at most one iteration.
    """
    spark = origins.sparkSession
    edges = materialize(edges, "edges")
    work_dir = new_work_path(spark, "distances")
    state = origins.selectExpr(
        "origin", "node", "0 AS distance", "TRUE AS improved"
    ).distinct()
    reader = spark.read.schema(state.schema)
    checkpoint_paths = [f"{work_dir}/0"]
    while write_parquet(
        state, checkpoint_paths[-1], metrics=[F.count_if("improved").alias("improved")]
    )["improved"]:
        visited = reader.parquet(checkpoint_paths[-1])
        frontier = visited.filter("improved")
        # High-degree nodes skew the edges, so salt that side if it is too large to broadcast.
        join_sides = (frontier, edges) if fits_broadcast(edges) else (edges, frontier)
        candidates = join_lookup(*join_sides, ["node"], "inner").selectExpr(
            "origin", "target AS node", "distance + length AS offered"
        )
        state = (
            candidates.unionByName(
                semi_join_on_key(visited, frontier, ["origin"]),
                allowMissingColumns=True,
            )
            .groupBy("origin", "node")
            .agg(F.min("offered").alias("offered"), F.min("distance").alias("best"))
            .selectExpr(
                "origin",
                "node",
                "least(offered, best) AS distance",
                "NOT distance <=> best AS improved",
            )
        )
        checkpoint_paths.append(f"{work_dir}/{len(checkpoint_paths)}")
    updates = reader.parquet(*checkpoint_paths).filter("improved")
    return updates.groupBy("origin", "node").agg(F.min("distance").alias("distance"))


def count_reaching_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """For each reachable `node`, count the `origins` that reach it and return their minimum `distance` and `label`.

    Each row of `origins` is one origin, with an array of start `nodes` and a nullable `label`. Origins are propagated
    in 32,768-bit bitmaps, so a node reached by thousands of them sends one row along each edge and (origin, node)
    pairs are never materialized. Edges, cycles and checkpoints are handled as in `shortest_distances`.
    """
    edges = materialize(edges, "edges")
    # Materialize the ids so that a task retry can't assign an origin a different one.
    indexed = materialize(
        origins.withColumn("number", F.monotonically_increasing_id() + 1), "origins"
    )
    state = (
        indexed.selectExpr(
            "bitmap_bucket_number(number) AS bucket",
            "number",
            "label",
            "explode(nodes) AS node",
        )
        .groupBy("bucket", "node")
        .agg(
            F.expr("bitmap_construct_agg(bitmap_bit_position(number)) AS members"),
            F.min("label").alias("label"),
        )
        .selectExpr(
            "*", "0 AS distance", "bitmap_count(members) AS origins", "TRUE AS improved"
        )
    )
    work_dir = new_work_path(origins.sparkSession, "reach")
    reader = origins.sparkSession.read.schema(state.schema)
    checkpoint_paths = [f"{work_dir}/0"]
    while write_parquet(
        state, checkpoint_paths[-1], metrics=[F.count_if("improved").alias("improved")]
    )["improved"]:
        visited = reader.parquet(checkpoint_paths[-1])
        frontier = visited.filter("improved")
        # Bitmaps are far larger in memory than on disk, so never broadcast them. AQE splits skewed partitions.
        traversed = frontier.join(
            edges.hint("broadcast" if fits_broadcast(edges) else "merge"), "node"
        )
        candidates = traversed.selectExpr(
            "bucket",
            "target AS node",
            "members",
            "label",
            "distance + length AS offered",
        )
        state = (
            candidates.unionByName(visited, allowMissingColumns=True)
            .groupBy("bucket", "node")
            .agg(
                F.expr("bitmap_or_agg(members) AS members"),
                *(
                    F.min(name).alias(name)
                    for name in ("label", "offered", "distance", "origins")
                ),
            )
            .selectExpr(
                "bucket",
                "node",
                "members",
                "label",
                "least(offered, distance) AS distance",
                "bitmap_count(members) AS origins",
                "NOT (least(offered, distance) <=> distance AND bitmap_count(members) <=> origins) AS improved",
            )
        )
        checkpoint_paths.append(f"{work_dir}/{len(checkpoint_paths)}")
    min_aggs = [F.min(name).alias(name) for name in ("distance", "label")]
    grouped_updates = (
        reader.parquet(*checkpoint_paths).filter("improved").groupBy("bucket", "node")
    )
    per_bucket = grouped_updates.agg(F.max("origins").alias("origins"), *min_aggs)
    return per_bucket.groupBy("node").agg(F.sum("origins").alias("origins"), *min_aggs)
