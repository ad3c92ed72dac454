"""Convert paginated API responses to raw CSV files.

A fetch reads a dataset's pages in order, starting at 0. It completes after a partial page, and aborts at
a page that is missing, isn't a 200 response or isn't a JSON array of objects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarn.functions.csv_text import format_csv_record
from tarn.functions.json_text import json_objects
from tarn.functions.sql_text import literal
from tarn.operators.columns import with_columns_computed_once
from tarn.operators.lookup import join_lookup
from tarn.operators.sizes import get_shuffle_partitions, repartition_small_input
from tarn.sources.csv_files import WRITE_OPTIONS, read_with_headers
from tarn.sources.providers import API_FIELDS
from tarn.storage.files import Files
from tarn.storage.work import materialize

FETCH_KEY = ("dataset_id", "year", "fetched_at")

# A large dataset is split across write tasks in chunks of this many consecutive pages.
PAGES_PER_RUN = 64


def summarize_pages(pages_df: DataFrame) -> DataFrame:
    """Return one summary row per distinct page, with its `outcome`, `record_count` and JSON `keys`.

    The outcome is 'full' if the fetch continues after the page; otherwise it is the stop reason.
    """
    records_sql = f"IF(http_status = 200, {json_objects('body')}, NULL)"
    return (
        with_columns_computed_once(
            repartition_small_input(pages_df), records=records_sql
        )
        .selectExpr(
            *FETCH_KEY,
            "page_no",
            """CASE WHEN NOT http_status <=> 200 THEN 'http_error'
                WHEN records IS NULL OR exists(records, record -> record IS NULL) THEN 'bad_body'
                WHEN array_size(records) < greatest(page_size, 1) THEN 'complete'
                ELSE 'full' END AS outcome""",
            "array_size(records) AS record_count",
            "array_distinct(flatten(transform(records, record -> map_keys(record)))) AS keys",
        )
        .distinct()
    )


def summarize_fetches(summary_df: DataFrame, complete_only: bool = False) -> DataFrame:
    """Return `pages_kept`, `stop_reason` and `is_landed` for each fetch.

    `is_landed` marks each dataset's latest non-empty fetch, considering only complete ones if `complete_only` is set.

    Each page emits its own outcome plus placeholder rows for the next page and page 0, so the first missing
    or non-full page can be found with a min aggregate. This avoids sorting a large fetch in a single task.
    """
    expected_pages_df = summary_df.selectExpr(
        *FETCH_KEY,
        """inline(array(
            struct(bigint(page_no) AS page_no, outcome, record_count),
            struct(page_no + 1L AS page_no, NULL AS outcome, NULL AS record_count),
            struct(0L AS page_no, NULL AS outcome, NULL AS record_count)))""",
    )
    stop_pages_df = (
        expected_pages_df.filter("page_no >= 0")
        .groupBy(*FETCH_KEY, "page_no")
        .agg(
            F.expr("coalesce(max(outcome), 'missing_page') AS outcome"),
            F.expr("max(record_count) AS record_count"),
        )
        .filter("outcome != 'full'")
        .groupBy(*FETCH_KEY)
        .agg(F.expr("min(struct(page_no, outcome, record_count)) AS stop"))
    )
    has_records = F.expr(
        "stop.page_no > 0 OR (stop.outcome = 'complete' AND stop.record_count > 0)"
    )
    is_eligible = (
        has_records & (F.col("stop.outcome") == "complete")
        if complete_only
        else has_records
    )
    # Window partitions stay small, with one row per fetch of the dataset.
    latest_fetched_at = F.max(F.when(is_eligible, F.col("fetched_at"))).over(
        Window.partitionBy("dataset_id", "year")
    )
    return stop_pages_df.select(
        *FETCH_KEY,
        F.expr("stop.page_no + IF(stop.outcome = 'complete', 1, 0) AS pages_kept"),
        F.col("stop.outcome").alias("stop_reason"),
        F.col("fetched_at").eqNullSafe(latest_fetched_at).alias("is_landed"),
    )


def build_fetch_report(pages_df: DataFrame) -> DataFrame:
    """Return one row per fetch with its retained page and record counts, stop reason and whether it was landed."""
    summary_df = materialize(summarize_pages(pages_df), "page-summary")
    retained_count = F.expr(
        "IF(page_no >= 0 AND page_no < pages_kept, record_count, 0)"
    )
    return (
        join_lookup(summary_df, summarize_fetches(summary_df), FETCH_KEY, "inner")
        .groupBy(*FETCH_KEY, "pages_kept", "stop_reason", "is_landed")
        .agg(F.sum(retained_count).alias("records_kept"))
        .select(*FETCH_KEY, "pages_kept", "records_kept", "stop_reason", "is_landed")
    )


def land_pages(
    pages_df: DataFrame, landing_dir: str, complete_only: bool = False
) -> None:
    """Write each dataset's latest non-empty fetch as CSV under `<landing_dir>/year=<year>/dataset_id=<id>/`.

    A fetch overwrites only its own partition. An aborted fetch writes the records it received, unless
    `complete_only` is set to prevent overwriting a complete dataset with a truncated one.

    Each file's header lists the keys of its own dataset. Spark's CSV writer uses one header for all files, so the
    lines are written as text. This keeps one dataset's schema, however wide, from affecting the others.
    """
    summary_df = materialize(summarize_pages(pages_df), "page-summary")

    def filter_retained_pages(df: DataFrame, fetches_df: DataFrame) -> DataFrame:
        joined_df = join_lookup(
            df, materialize(fetches_df, "landed-fetches"), FETCH_KEY, "inner"
        )
        return joined_df.filter("page_no >= 0 AND page_no < pages_kept")

    api_fields_sql = f"array({', '.join(map(literal, API_FIELDS))})"
    schemas_df = (
        filter_retained_pages(
            summary_df, summarize_fetches(summary_df, complete_only).filter("is_landed")
        )
        .selectExpr(
            *FETCH_KEY,
            "pages_kept",
            f"explode_outer(array_except(keys, {api_fields_sql})) AS key",
        )
        .groupBy(*FETCH_KEY, "pages_kept")
        .agg(F.expr(f"{api_fields_sql} || array_sort(collect_set(key)) AS keys"))
    )
    num_partitions = get_shuffle_partitions(pages_df)
    partition_columns = ("year", "dataset_id")
    partitioned_df = (
        filter_retained_pages(
            pages_df.select(*FETCH_KEY, "page_no", "body"), schemas_df
        )
        .selectExpr(
            "*",
            f"int(pmod(hash(dataset_id, year) + page_no div {PAGES_PER_RUN}, {num_partitions})) AS task",
        )
        .repartitionById(num_partitions, "task")
        .withColumn(
            "page_before",
            F.lag("page_no").over(
                Window.partitionBy("task", *partition_columns).orderBy("page_no")
            ),
        )
        .filter("NOT page_no <=> page_before")
        .withColumn(
            "fetch", F.to_csv(F.struct("dataset_id", "fetched_at"), WRITE_OPTIONS)
        )
    )
    header_sql = format_csv_record("array('dataset_id', 'fetched_at') || keys")
    record_sql = (
        f"`fetch` || ',' || {format_csv_record('transform(keys, key -> record[key])')}"
    )
    records_sql = f"transform(from_json(body, 'array<map<string, string>>'), record -> {record_sql})"
    text_sql = rf"concat_ws('\n', IF(page_before IS NULL, {header_sql}, NULL), {records_sql}) AS text"
    lines_df = partitioned_df.sortWithinPartitions(
        *partition_columns, "page_no"
    ).selectExpr(*partition_columns, text_sql)
    lines_df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_columns
    ).mode("overwrite").text(landing_dir)


def read_landed(
    spark: SparkSession, landing_dir: str, keys: Sequence[str] = API_FIELDS
) -> DataFrame:
    """Read the output of `land_pages`: the fetch key, a lowercase-named string column per key, and `other_fields`."""
    column_names = ["dataset_id", "fetched_at", *(key.lower() for key in keys)]
    df = read_with_headers(spark, Files(spark).existing(landing_dir), column_names)
    year = F.expr("substring_index(substring_index(source_path, '/year=', -1), '/', 1)")
    fetch_key_columns = (
        F.col("dataset_id").cast("bigint"),
        year.cast("int"),
        F.col("fetched_at").cast("timestamp"),
    )
    return df.withColumns(dict(zip(FETCH_KEY, fetch_key_columns))).drop(
        "source_path", "malformed"
    )
