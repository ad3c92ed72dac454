"""Upload pipeline: validate files against the schema registry, stage their lines and upsert into a typed table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.forms import has_form, typed
from tarn.functions.sql_text import literal, quoted
from tarn.operators.columns import (
    with_columns_computed_once,
    union_by_name,
    with_missing_columns,
)
from tarn.session import side_by_side
from tarn.sources.registry import Layout, RegisteredColumn
from tarn.sources.uploads import (
    FILE,
    UPLOADS,
    bad_lines,
    good_lines,
    parse_lines,
    read_uploads,
    with_fields,
)
from tarn.storage.lake import Lake, Source
from tarn.storage.table import TableSpec, VersionedTable
from tarn.storage.zone import Run

log = logging.getLogger(__name__)

CURATE_JOB = "upload_staged_to_curated"
CHECKED_FILES = Source("upload-files")

# Edit this layout to add, rename or widen a column; the next run migrates the existing data.
REFERRALS = Layout(
    "referrals",
    key="referral_id",
    columns=(
        RegisteredColumn("referral_id", "bigint"),
        RegisteredColumn("npi"),
        RegisteredColumn("procedure_code"),
        RegisteredColumn("referred_on", "date"),
        RegisteredColumn("units", "double"),
        RegisteredColumn("billed_amount", "double", former_name="amount"),
        RegisteredColumn("fax"),
        RegisteredColumn("channel"),
        RegisteredColumn("remark"),
        RegisteredColumn("urgent", "boolean"),
    ),
)


def curated_table(lake: Lake, layout: Layout = REFERRALS) -> VersionedTable:
    """Return the curated table for `layout`, which keeps the last line of the latest file for each key."""
    return lake.table(
        TableSpec(
            layout.table,
            key=(layout.key,),
            order_by=("landed_at", "file_path", "line_no"),
        )
    )


def stage(lake: Lake, run: Run, files: DataFrame | None = None) -> int:
    """Stage the valid lines of `files` (default: the raw zone) and write malformed lines to the rejected zone.

    Returns the number of lines staged.
    """
    lines_df = parse_lines(_read_raw_files(lake, run) if files is None else files)
    staged_count, rejected_count = side_by_side(
        lake.spark,
        [
            lambda: lake.staged(UPLOADS).append(good_lines(lines_df), run)["rows"],
            lambda: lake.rejected(UPLOADS).append(bad_lines(lines_df), run)["rows"],
        ],
    )
    log.info(
        "Run %s staged %d uploaded lines and set %d aside.",
        run.id,
        staged_count,
        rejected_count,
    )
    return staged_count


def validate_files(files: DataFrame, columns: Sequence[RegisteredColumn]) -> DataFrame:
    """Validate each file against the registered columns and return its violation counts and `accepted` flag.

    Malformed lines, missing required values and type errors reject a file; unknown columns don't.
    """
    text_exprs = {}
    missing_exprs = ["0"]
    type_error_exprs = ["0"]
    for index, column in enumerate(columns):
        text_column = f"_text_{index}"
        text_exprs[text_column] = column.text_in("fields")
        type_error_exprs.append(
            f"int({text_column} IS NOT NULL AND NOT {has_form(text_column, column.data_type)})"
        )
        if column.required:
            missing_exprs.append(f"int({text_column} IS NULL)")
    unknown_names_sql = f"array_except(map_keys(fields), {_known_names_sql(columns)})"
    lines_df = with_columns_computed_once(
        with_fields(parse_lines(files)), **text_exprs, _unknown=unknown_names_sql
    ).selectExpr(
        *FILE,
        "is_bad",
        "is_good",
        f"{' + '.join(missing_exprs)} AS missing",
        f"{' + '.join(type_error_exprs)} AS mistyped",
        "posexplode_outer(_unknown) AS (place, unknown_name)",
    )
    # The explode emits one row per unknown column, so count only each line's first row to avoid double counting.
    count_condition = "is_good AND coalesce(place, 0) = 0"
    counts_df = lines_df.groupBy(*FILE).agg(
        F.expr(f"count_if({count_condition}) AS good_lines"),
        F.expr("count_if(is_bad) AS bad_lines"),
        F.expr(f"sum(IF({count_condition}, missing, 0)) AS missing_values"),
        F.expr(f"sum(IF({count_condition}, mistyped, 0)) AS type_errors"),
        F.expr("count(DISTINCT unknown_name) AS unknown_columns"),
    )
    return counts_df.withColumn(
        "accepted", F.expr("bad_lines + missing_values + type_errors = 0")
    )


def stage_accepted(
    lake: Lake, run: Run, files: DataFrame, columns: Sequence[RegisteredColumn]
) -> DataFrame:
    """Validate `files`, stage the accepted ones and record the rejected ones. Return all validation results."""
    lake.staged(CHECKED_FILES).append(validate_files(files, columns), run)
    validation_df = lake.staged(CHECKED_FILES).read(run).drop("run_id")
    accepted_df = files.join(validation_df.filter("accepted"), "file_path", "left_semi")
    side_by_side(
        lake.spark,
        [
            lambda: lake.staged(UPLOADS).append(
                good_lines(parse_lines(accepted_df)), run
            ),
            lambda: lake.rejected(CHECKED_FILES).append(
                validation_df.filter("NOT accepted"), run
            ),
        ],
    )
    return validation_df


def merge_staged(lake: Lake, run: Run, layout: Layout = REFERRALS) -> VersionedTable:
    """Upsert the run's staged lines into the curated table and quarantine those with a missing or invalid key.

    A column is added when a file first populates it, and is retained if later files omit it.
    Fields that are not in the layout are stored in the `other_fields` map.
    """
    staged_df = lake.staged(UPLOADS).read(run)
    table = curated_table(lake, layout)
    _evolve_schema(table, layout)
    key_column = layout.columns[layout.names.index(layout.key)]
    has_valid_key = F.expr(
        f"{typed(key_column.text_in('fields'), key_column.data_type)} IS NOT NULL"
    )

    def upsert_valid_rows() -> None:
        non_null_counts = staged_df.selectExpr(
            *(f"count({column.text_in('fields')})" for column in layout.columns)
        ).first()
        present_columns = [
            column
            for column, count in zip(layout.columns, non_null_counts)
            if count or column is key_column
        ]
        is_known = f"array_contains({_known_names_sql(layout.columns)}, name)"
        updates_df = staged_df.filter(has_valid_key).selectExpr(
            *(column.value_of(column.text_in("fields")) for column in present_columns),
            f"map_filter(fields, (name, text) -> NOT {is_known}) AS other_fields",
            *FILE,
            "line_no",
        )
        table.merge(updates_df, once=(CURATE_JOB, run.id))

    side_by_side(
        lake.spark,
        [
            upsert_valid_rows,
            lambda: lake.quarantine(UPLOADS).append(
                staged_df.filter(~has_valid_key), run
            ),
        ],
    )
    return table


def run_upload_chain(
    lake: Lake,
    registered_columns: Sequence[RegisteredColumn],
    run: Run | None = None,
    files: DataFrame | None = None,
    layout: Layout = REFERRALS,
) -> VersionedTable:
    """Validate `files` (default: the raw zone) against `registered_columns`, then stage and curate them.

    A rejected file is skipped entirely, including its valid lines, and does not block other files.
    """
    run = lake.begin(run)
    stage_accepted(
        lake,
        run,
        _read_raw_files(lake, run) if files is None else files,
        registered_columns,
    )
    return merge_staged(lake, run, layout)


def build_file_report(
    lake: Lake, sum_column: str, layout: Layout = REFERRALS
) -> DataFrame:
    """Report each file's validation result, staged and curated row counts, and curated `total` of `sum_column`."""
    dfs = [
        lake.staged(CHECKED_FILES)
        .read()
        .select("file_path", "sender", "accepted", "landed_at"),
        lake.staged(UPLOADS).read().selectExpr("file_path", "1 AS staged"),
        read_curated(curated_table(lake, layout), layout).selectExpr(
            "file_path", "1 AS curated", quoted(sum_column)
        ),
    ]
    return (
        union_by_name(dfs)
        .groupBy("file_path")
        .agg(
            F.max("sender").alias("sender"),
            F.max_by("accepted", "landed_at").alias("accepted"),
            F.count("staged").alias("staged_rows"),
            F.count("curated").alias("curated_rows"),
            F.sum(quoted(sum_column)).alias("total"),
        )
    )


def read_curated(table: VersionedTable, layout: Layout = REFERRALS) -> DataFrame:
    """Read all layout columns plus `file_path`. Columns that no file has populated are null."""
    df = table.read()
    for column in layout.columns:
        df = with_missing_columns(df, [column.column_name], column.stored_type)
    return df.select(*map(quoted, layout.names), "file_path")


def _read_raw_files(lake: Lake, run: Run) -> DataFrame:
    return read_uploads(lake.spark, lake.raw_paths(UPLOADS), run.since)


def _known_names_sql(columns: Sequence[RegisteredColumn]) -> str:
    names_sql = ", ".join(literal(name) for column in columns for name in column.names)
    return f"CAST(array({names_sql}) AS ARRAY<STRING>)"


def _evolve_schema(table: VersionedTable, layout: Layout) -> None:
    """Rewrite the table to apply any column renames and type widenings made in `layout` since the last run."""
    if not table.exists():
        return
    stored_types = dict(table.read().dtypes)
    renames = {
        column.former_name: column.column_name
        for column in layout.columns
        if column.former_name in stored_types and column.column_name not in stored_types
    }
    stored_types = {
        renames.get(name, name): data_type for name, data_type in stored_types.items()
    }
    casts = {
        column.column_name: F.col(quoted(column.column_name)).cast(column.stored_type)
        for column in layout.columns
        if stored_types.get(column.column_name, column.stored_type)
        != column.stored_type
    }
    if renames or casts:
        table.rewrite(lambda df: df.withColumnsRenamed(renames).withColumns(casts))
