"""Quality checks across all loads of a record key.

Rows are pre-aggregated by key and load before any cross-load step, so even a skewed key with
millions of duplicates reduces to a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.operators.merge import semi_join_on_key
from tarn.storage.work import materialize


def audit_record_keys(
    staged_df: DataFrame, business_key: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Find record keys that would make a merge ambiguous: duplicated within a load, or shared by business keys."""
    hashed_df = staged_df.withColumn("_hash", F.xxhash64("record_id"))
    candidates_df = semi_join_on_key(
        hashed_df,
        materialize(_find_candidate_hashes(hashed_df, business_key), "suspect-keys"),
        ["_hash"],
    )
    # Grouping sets count each key's rows by load, by business key and by values in a single scan.
    groupings = {
        "by_load": ["ingestion_timestamp"],
        "by_key": business_key,
        "by_values": value_columns,
    }
    grouped = candidates_df.groupingSets(
        [["record_id", *columns] for columns in groupings.values()],
        "record_id",
        *chain(*groupings.values()),
    )
    counts_df = grouped.agg(
        F.count("*").alias("copies"),
        *(
            (F.grouping(columns[0]) == 0).alias(name)
            for name, columns in groupings.items()
        ),
    )
    return (
        counts_df.groupBy("record_id")
        .agg(
            F.expr("sum(IF(by_load, copies, 0)) AS row_count"),
            F.expr("count_if(by_load) AS load_count"),
            F.expr("max(IF(by_load, copies, 0)) AS max_rows_per_load"),
            F.expr("count_if(by_key) AS business_keys"),
            F.expr("count_if(by_values) AS value_variants"),
        )
        .filter("max_rows_per_load > 1 OR business_keys > 1")
    )


def _find_candidate_hashes(
    hashed_df: DataFrame, business_key: Sequence[str]
) -> DataFrame:
    """Find the hashes of all ambiguous keys using a narrow projection. Hash collisions only add false positives."""
    load_counts_df = (
        hashed_df.groupBy("_hash", "ingestion_timestamp")
        .count()
        .drop("ingestion_timestamp")
    )
    key_counts_df = (
        hashed_df.select("_hash", *business_key).distinct().groupBy("_hash").count()
    )
    return load_counts_df.union(key_counts_df).filter("count > 1").select("_hash")


def find_unresolved_records(flagged_df: DataFrame) -> DataFrame:
    """Return keys that have failed rows with no passing row in the same or a later load."""
    loads_df = flagged_df.groupBy(
        "record_id", F.col("ingestion_timestamp").alias("at")
    ).agg(
        F.expr("count_if(quality_pass = 0) AS failed"),
        F.expr("bool_or(quality_pass = 1) AS passed"),
    )
    last_passed_at = F.max(F.expr("IF(passed, at, NULL)")).over(
        Window.partitionBy("record_id")
    )
    with_last_pass_df = loads_df.withColumn("last_passed_at", last_passed_at)
    unresolved_df = with_last_pass_df.filter(
        "last_passed_at IS NULL OR at > last_passed_at"
    )
    return unresolved_df.groupBy("record_id").agg(
        F.expr("sum(failed) AS open_rows"),
        F.expr("min(at) AS first_failed_at"),
        F.expr("max(at) AS last_failed_at"),
        F.expr("max(last_passed_at) AS last_passed_at"),
    )
