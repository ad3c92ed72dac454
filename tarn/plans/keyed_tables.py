"""Typed, current-state copies of replicated tables, rebuilt from full loads and CDC files by primary key.

Keying on all fields turns every update into a new row; these tables mirror the source's current state instead.
Records are applied by file timestamp, then by position within the file. A CDC file uses the write time in its name,
however late it arrives. A full load uses its ingestion time, so a redelivered full load overwrites earlier changes
to the rows it contains and leaves other rows unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.forms import FORMS, has_form, typed
from tarn.functions.sql_text import literal, quoted
from tarn.operators.columns import create_small_dataframe, union_by_name
from tarn.plans import db_chain
from tarn.session import side_by_side
from tarn.sources.registry import RegisteredColumn, registered_columns
from tarn.sources.replica import DATABASE, with_row_values
from tarn.storage.lake import Lake
from tarn.storage.table import TableSpec
from tarn.storage.zone import Run

JOB = "tables_by_primary_key"

_FILENAME_TIMESTAMP = (
    r"regexp_extract(file_path, r'(?:^|/)([0-9]{8}-[0-9]{9})[^/]*\z') || 'Z'"
)
_WRITTEN_AT = f"coalesce(try_to_timestamp({_FILENAME_TIMESTAMP}, 'yyyyMMdd-HHmmssSSSX'), ingestion_timestamp)"


@dataclass(frozen=True)
class KeyedTable:
    """A source table's columns and primary key. Without a primary key, all columns form a nullable composite key.

    `stored_as` overrides a column's registered type with an exact type, such as a decimal for money.
    """

    source_table: str
    columns: Sequence[RegisteredColumn]
    key: Sequence[str] = ()
    stored_as: Mapping[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [column.column_name for column in self.columns]

    @property
    def ordinals(self) -> list[int]:
        """Each column's 1-based field position: its registered ordinal, falling back to its position in `columns`."""
        return [
            position if column.ordinal is None else column.ordinal
            for position, column in enumerate(self.columns, 1)
        ]

    @property
    def spec(self) -> TableSpec:
        """The target table spec. Each row also stores the `_position` and `_extra_fields` of its latest record."""
        name = f"current_{db_chain.view_name(self.source_table)}"
        return TableSpec(
            name,
            tuple(self.key or self.names),
            order_by=("_position",),
            visible="NOT _is_deleted",
        )

    def values(self) -> dict[str, str]:
        """Return SQL that parses each column from a record's `values`. Missing or malformed values become null."""
        column_exprs = {}
        for column, ordinal in zip(self.columns, self.ordinals):
            name, raw_expr = column.column_name, f"get(values, {ordinal - 1})"
            override_expr = f"IF({has_form(raw_expr, column.data_type)}, try_cast({raw_expr} AS {self.stored_as.get(name)}), NULL)"
            column_exprs[name] = (
                override_expr
                if name in self.stored_as
                else typed(raw_expr, column.data_type)
            )
        return column_exprs | {
            name: "string(NULL)" for name in self.key if name not in column_exprs
        }


PAYMENTS = KeyedTable(
    "billing/payments",
    columns=(
        RegisteredColumn("payment_id", "bigint"),
        RegisteredColumn("account_id", "bigint"),
        RegisteredColumn("paid_at", "timestamp"),
        RegisteredColumn("amount", "double"),
        RegisteredColumn("method"),
        RegisteredColumn("reference"),
        RegisteredColumn("settled", "boolean"),
    ),
    key=("payment_id",),
    stored_as={"amount": "decimal(26, 8)"},
)


def get_registered_tables(
    catalog_df: DataFrame, records: DataFrame, primary_keys: Mapping[str, Sequence[str]]
) -> list[KeyedTable]:
    """Return the source tables in `records` that are registered in `catalog_df`, with keys from `primary_keys`."""
    registered_df = catalog_df.selectExpr("dataset AS source_table").intersect(
        records.select("source_table").distinct()
    )
    table_names = sorted(row[0] for row in registered_df.collect())
    return [
        KeyedTable(
            name, registered_columns(catalog_df, name), primary_keys.get(name, ())
        )
        for name in table_names
    ]


def apply_staged(lake: Lake, run: Run, tables: Sequence[KeyedTable]) -> None:
    """Merge the run's staged records into their tables, and quarantine invalid records with a `reason`.

    Invalid records are CDC records without an I, U or D operation code, records missing their primary key, and
    truncated non-delete records, which would null out the rest of a valid row. Runs can be applied in any order.
    """
    staged_df = with_row_values(lake.staged(DATABASE).read(run))
    validated_dfs = [
        staged_df.filter(F.col("source_table") == table.source_table).withColumn(
            "reason", F.expr(_rejection_reason_sql(table))
        )
        for table in tables
    ]
    merge_tasks = [
        partial(_merge, lake, run, table, df.filter("reason IS NULL"))
        for table, df in zip(tables, validated_dfs)
    ]
    if validated_dfs:
        quarantine_df = (
            union_by_name(validated_dfs)
            .filter("reason IS NOT NULL")
            .drop("values", "is_full_load", "change_letter")
        )
        side_by_side(
            lake.spark,
            [
                *merge_tasks,
                partial(lake.quarantine(DATABASE).append, quarantine_df, run),
            ],
        )


def read_current_values(lake: Lake, tables: Sequence[KeyedTable]) -> DataFrame:
    """Unpivot all tables into one schema: one row per cell, with its source record and value in `<type>_value`."""
    data_types = (*FORMS, "string")
    base_schema = (
        "source_table string, file_path string, record_no bigint, column_name string"
    )
    dfs = [
        create_small_dataframe(
            lake.spark,
            [],
            ", ".join(
                [base_schema, *(f"{dtype}_value {dtype}" for dtype in data_types)]
            ),
        )
    ]

    def build_cell_sql(column: RegisteredColumn) -> str:
        values = (
            quoted(column.column_name) if dtype == column.stored_type else "NULL"
            for dtype in data_types
        )
        cast_exprs = (
            f"CAST({value} AS {dtype}) AS {dtype}_value"
            for value, dtype in zip(values, data_types)
        )
        return f"struct({literal(column.column_name)} AS column_name, {', '.join(cast_exprs)})"

    for table in tables:
        lineage_exprs = (
            f"{literal(table.source_table)} AS source_table",
            "_position.file_path",
            "_position.record_no",
        )
        unpivot_expr = f"inline(array({', '.join(map(build_cell_sql, table.columns))}))"
        dfs.append(
            lake.table(table.spec).read().selectExpr(*lineage_exprs, unpivot_expr)
        )
    return union_by_name(dfs)


def _rejection_reason_sql(table: KeyedTable) -> str:
    null_key_condition = " OR ".join(
        ["FALSE", *(f"{table.values()[name]} IS NULL" for name in table.key)]
    )
    return f"""CASE WHEN NOT is_full_load AND coalesce(change_letter, '') NOT IN ('I', 'U', 'D') THEN 'no_change_letter'
                    WHEN {null_key_condition} THEN 'no_key'
                    WHEN NOT change_letter <=> 'D' AND size(values) < {len(table.columns)} THEN 'cut_off' END"""


def _merge(lake: Lake, run: Run, table: KeyedTable, records: DataFrame) -> None:
    ordinals_sql = ", ".join(map(str, table.ordinals))
    updates_df = records.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in table.values().items()),
        f"filter(values, (text, place) -> place + 1 NOT IN ({ordinals_sql})) AS _extra_fields",
        f"struct({_WRITTEN_AT} AS written_at, NOT is_full_load AS is_change, file_path, record_no) AS _position",
        "change_letter <=> 'D' AS _is_deleted",
    )
    lake.table(table.spec).merge(updates_df, once=(JOB, run.id))
