"""Load a source table's replicated files, in any supported landing format, into a typed curated table."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarn.functions.csv_text import is_csv_record
from tarn.operators.columns import with_columns_computed_once, union_by_name
from tarn.plans.onboarding import TableConfig, onboard_tables, table_source
from tarn.sources.csv_files import DIALECT
from tarn.sources.replica import PARQUET_FILES, csv_records, unknown_files
from tarn.storage.files import Files, listing_options
from tarn.storage.lake import Lake
from tarn.storage.zone import Run


class TableFiles(NamedTuple):
    """A table's landing directory and its schema, with columns in CSV field order."""

    folder: str
    schema: StructType


def curate_table_files(
    lake: Lake, tables: Mapping[str, TableFiles], run: Run | None = None
) -> DataFrame:
    """Stage, audit and curate each table's Parquet, CSV and compressed CSV files. Return row counts per table.

    Identical rows are deduplicated. Files in unsupported formats and CSV records that don't match the schema are
    written to the table's rejected zone.
    """
    run = lake.begin(run)
    return onboard_tables(
        lake,
        list(map(TableConfig, tables)),
        lambda name: _read_table_files(lake, run, name, *tables[name]),
        run,
    )


def _read_table_files(
    lake: Lake, run: Run, table_name: str, folder: str, schema: StructType
) -> DataFrame:
    spark = lake.spark
    paths = Files(lake.spark).existing(folder)
    schema = schema.toNullable()
    schema_ddl = StructType(list(schema)).add("_misfit", "string").toDDL()
    parsed_row = F.from_csv(
        "record_text", schema_ddl, {**DIALECT, "columnNameOfCorruptRecord": "_misfit"}
    )
    parsed_df = with_columns_computed_once(
        csv_records(spark, paths, run.since).withColumn("parsed", parsed_row),
        row="parsed",
    )
    is_valid = F.expr(f"{is_csv_record('record_text')} AND row._misfit IS NULL")
    rejected_df = union_by_name(
        [
            parsed_df.filter(~is_valid).drop("parsed", "row"),
            unknown_files(spark, paths, run.since),
        ]
    )
    lake.rejected(table_source(table_name)).append(rejected_df, run)

    reader = spark.read.schema(schema).options(
        **listing_options(run.since), pathGlobFilter=PARQUET_FILES
    )
    return (
        parsed_df.filter(is_valid)
        .select("row.*")
        .drop("_misfit")
        .union(reader.parquet(*paths))
    )
