"""Dataset-level lineage from the job run log, and row-level lineage from curated rows to raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.graph import count_reaching_origins, shortest_distances
from tarn.operators.merge import latest_per_key
from tarn.plans.db_chain import REPLICATED
from tarn.sources.replica import record_id
from tarn.storage.work import materialize

# Up to this many outputs, direct input-to-output edges keep the edge count linear.
DIRECT_OUTPUTS = 4

# Node IDs are prefixed by type so that dataset names cannot collide with job steps.
_DATASET, _STEP = "d:", "s:"


def links(runs: DataFrame) -> DataFrame:
    """Build the lineage edges (node, target, length) from successful runs.

    A run with many outputs is routed through an intermediate step node, with zero-length edges to
    its outputs. The edge count is then inputs + outputs rather than inputs * outputs.
    """

    def node_ids_sql(column: str) -> str:
        return f"transform(array_sort(array_distinct(array_compact({column}))), name -> '{_DATASET}' || name) AS {column}"

    steps = (
        runs.filter("run_state = 'SUCCEEDED'")
        .selectExpr(node_ids_sql("inputs"), node_ids_sql("outputs"))
        .distinct()
    )
    step_node = f"array('{_STEP}' || sha2(to_json(outputs), 256))"
    direct = "(inputs AS nodes, outputs AS targets, 1 AS length)"
    to_step = f"(inputs AS nodes, {step_node} AS targets, 1 AS length)"
    from_step = f"({step_node} AS nodes, outputs AS targets, 0 AS length)"
    edge_groups = f"IF(array_size(outputs) > {DIRECT_OUTPUTS}, array({to_step}, {from_step}), array({direct}))"
    return (
        steps.selectExpr(f"inline({edge_groups})")
        .selectExpr("explode(nodes) AS node", "targets", "length")
        .selectExpr("node", "explode(targets) AS target", "length")
        .distinct()
    )


def _filter_dataset_nodes(nodes: DataFrame) -> DataFrame:
    """Keep only dataset nodes and add the unprefixed name as `dataset`."""
    with_dataset = nodes.withColumn(
        "dataset", F.substr("node", F.lit(len(_DATASET) + 1))
    )
    return with_dataset.filter(F.col("node").startswith(_DATASET))


def find_downstream_datasets(runs: DataFrame, source_prefix: str = "raw/") -> DataFrame:
    """Return the datasets downstream of each source, with the number of runs on the shortest path as `hops`."""
    inputs = runs.filter("run_state = 'SUCCEEDED'").select(
        F.explode("inputs").alias("dataset")
    )
    sources = inputs.filter(F.col("dataset").startswith(source_prefix))
    origins = sources.selectExpr(
        "dataset AS origin", f"'{_DATASET}' || dataset AS node"
    )
    downstream = _filter_dataset_nodes(shortest_distances(origins, links(runs))).filter(
        "distance > 0"
    )
    return downstream.selectExpr("origin AS source", "dataset", "distance AS hops")


def find_stale_datasets(runs: DataFrame) -> DataFrame:
    """Return the datasets that are stale because the latest finished run of an upstream job failed."""
    finished = runs.filter("run_state != 'RUNNING'").select(
        "job_name", "started_at", "run_id", "run_state", "outputs"
    )
    failed = latest_per_key(finished, ["job_name"], ["started_at", "run_id"]).filter(
        "run_state != 'SUCCEEDED'"
    )
    nodes = f"transform(array_compact(outputs), name -> '{_DATASET}' || name) AS nodes"
    stale = _filter_dataset_nodes(
        count_reaching_origins(
            failed.selectExpr(nodes, "started_at AS label"), links(runs)
        )
    )
    return stale.selectExpr(
        "dataset",
        "distance AS hops",
        "origins AS broken_jobs",
        "label AS first_failed_at",
    )


def raw_file_usage(replica_records: DataFrame) -> DataFrame:
    """Count the invalid, curated and superseded records in each raw file.

    A file with no remaining curated records can be archived without losing lineage.
    """
    file_key = ("source_table", "file_path")
    keys = replica_records.select(
        *file_key, "record_no", "landed_at", record_id().alias("record_id")
    )
    records = materialize(
        keys.withColumnRenamed("landed_at", "ingestion_timestamp"), "record-keys"
    )
    raw_counts = records.selectExpr(
        *file_key, "1 AS raw", "int(record_id IS NULL) AS invalid", "0 AS curated"
    )
    curated = REPLICATED.reduce(records.filter("record_id IS NOT NULL"))
    counts = raw_counts.unionByName(
        curated.selectExpr(*file_key, "0 AS raw", "0 AS invalid", "1 AS curated")
    )
    return counts.groupBy(*file_key).agg(
        F.expr("sum(raw) AS raw_records"),
        F.expr("sum(invalid) AS invalid_records"),
        F.expr("sum(curated) AS curated_records"),
        F.expr("sum(raw - invalid - curated) AS superseded_records"),
    )
