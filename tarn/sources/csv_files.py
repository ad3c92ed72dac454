"""CSV reading and writing that round-trips text losslessly.

Spark applies the first file's header to all files by position, which misaligns columns when a later file adds
or reorders them. This module parses each file with its own header, so different schemas can be read together.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tarn.functions.csv_text import FIELD, is_csv_record, split_csv_record
from tarn.functions.sql_text import literal, quoted
from tarn.operators.columns import with_columns_computed_once, make_unique_names
from tarn.operators.lookup import join_lookup
from tarn.sources.csv_records import (
    SPLIT_KEY,
    TextFile,
    iter_files,
    is_well_formed,
    scan_csv,
    split_records,
)

# RFC 4180. Spark's defaults would trim spaces and treat backslashes as escapes.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
WRITE_OPTIONS = {
    **DIALECT,
    "quoteAll": "true",
    # Files with quoted line breaks aren't splittable, so cap their size.
    "maxRecordsPerFile": "2000000",
    # The default formats drop microseconds. Readers need no explicit format for these, and are faster without one.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
READ_OPTIONS = {**DIALECT, "multiLine": "true"}

_TEXT_MAP = pa.map_(pa.string(), pa.string())


def read_with_headers(
    spark: SparkSession,
    paths: Sequence[str],
    column_names: Sequence[str],
    since: datetime | None = None,
) -> DataFrame:
    """Read the CSV files in or under `paths`, returning one row per record with its `source_path`.

    Header names are trimmed and lowercased, and duplicates get a numeric suffix. Those in `column_names` become
    string columns, null where the field is empty or missing from the file. All other values go into the
    `other_fields` map, so extra columns in a file never change the output schema.

    A record with invalid quoting, or whose field count differs from its header's, is returned only as raw text in
    `malformed`.
    """
    schema = pa.schema(
        {
            **dict.fromkeys([*column_names, "malformed", "source_path"], pa.string()),
            "other_fields": _TEXT_MAP,
        }
    )

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in iter_files(batches):
            for columns in _parse_file(file, column_names):
                num_rows = len(next(iter(columns.values())))
                columns["source_path"] = pa.repeat(file.path, num_rows)
                arrays = [
                    columns.get(field.name, pa.nulls(num_rows, field.type))
                    for field in schema
                ]
                yield pa.record_batch(arrays, schema=schema)

    lines_df, splits_df, chunks_df = scan_csv(spark, paths, since, headed=True)
    parsed_df = _parse_lines(lines_df, splits_df, column_names)
    return (
        parsed_df
        if chunks_df is None
        else parsed_df.unionByName(
            chunks_df.mapInArrow(parse_partition, from_arrow_schema(schema))
        )
    )


def _parse_lines(
    lines_df: DataFrame, splits_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Parse files that have one record per line. Only their headers are processed in Python."""

    def parse_headers(first_lines: pa.Array) -> pa.Array:
        pairs = zip(first_lines.to_pylist(), is_well_formed(first_lines).to_pylist())
        return pa.array(
            [_parse_header(text) if is_header else [] for text, is_header in pairs],
            pa.list_(pa.string()),
        )

    column_names = list(dict.fromkeys(column_names))
    known_names_sql = (
        f"CAST(array({', '.join(map(literal, column_names))}) AS ARRAY<STRING>)"
    )
    indexed_header_sql = "transform(header, (name, number) -> struct(name, number))"
    schemas_df = splits_df.withColumn(
        "header", F.arrow_udf(parse_headers, "array<string>")("first_text")
    ).selectExpr(
        *SPLIT_KEY,
        "path",
        "first_text_place",
        "size(header) AS width",
        f"transform({known_names_sql}, name -> int(array_position(header, name)) - 1) AS numbers",
        f"filter({indexed_header_sql}, other -> NOT array_contains({known_names_sql}, other.name)) AS others",
    )
    records_df = join_lookup(lines_df, schemas_df, SPLIT_KEY, "inner").where(
        "text != '' AND NOT place <=> first_text_place"
    )
    # Fast path: most files quote every field and have no embedded quotes, so their lines can skip the CSV regex.
    is_quoted_sql = """text != '"' AND startswith(text, '"') AND endswith(text, '"')"""
    unquoted_sql = rf"""IF({is_quoted_sql}, replace(substr(text, 2, length(text) - 2), '","', '\n'), NULL)"""
    strict_split_sql = f"IF({is_csv_record('text')}, {split_csv_record('text')}, NULL)"
    fields_sql = (
        rf"""IF(NOT contains(bare, '"'), split(bare, '\n'), {strict_split_sql})"""
    )
    parsed_df = with_columns_computed_once(
        with_columns_computed_once(records_df, bare=unquoted_sql), fields=fields_sql
    )
    is_valid_sql = "array_size(fields) = width"
    value_exprs = (
        f"IF({is_valid_sql}, nullif(get(fields, numbers[{index}]), ''), NULL)"
        for index in range(len(column_names))
    )
    other_fields_sql = (
        "transform(others, other -> struct(other.name, fields[other.number] AS value))"
    )
    return parsed_df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for expr, name in zip(value_exprs, column_names)),
        f"IF({is_valid_sql}, NULL, text) AS malformed",
        "path AS source_path",
        f"IF({is_valid_sql}, map_from_entries(filter({other_fields_sql}, other -> other.value != '')), NULL) AS other_fields",
    )


def _parse_file(
    file: TextFile, column_names: Sequence[str]
) -> Iterator[dict[str, pa.Array]]:
    """Parse a file in batches, yielding columns for well-formed records and raw `malformed` text for the rest."""
    header = None
    for records in split_records(file.lines):
        records = records.filter(pc.not_equal(records, ""))
        if header is None and len(records):
            header = (
                _parse_header(records[0].as_py())
                if is_well_formed(records[:1]).true_count
                else []
            )
            records = records[bool(header) :]
        if not header:
            yield {"malformed": records}
            continue
        well_formed = is_well_formed(records)
        fields, invalid_records = _split_fields(records.filter(well_formed), header)
        yield {
            "malformed": pa.concat_arrays(
                [records.filter(pc.invert(well_formed)), invalid_records]
            )
        }
        num_rows = len(fields[header[0]])
        known_columns = {
            name: fields.pop(name) for name in column_names if name in fields
        }
        yield known_columns | {"other_fields": _as_maps(fields, num_rows)}


def _parse_header(header: str) -> list[str]:
    fields = re.findall(f",({FIELD})", f",{header}")
    names = (
        field[1:-1].replace('""', '"') if field.startswith('"') else field
        for field in fields
    )
    return make_unique_names(name.strip().lower() for name in names)


def _split_fields(
    records: pa.Array, header: list[str]
) -> tuple[dict[str, pa.Array], pa.Array]:
    """Parse well-formed `records` into columns, and return those whose field count differs from `header` as text."""
    invalid_records = []

    def handle_invalid_row(row: csv.InvalidRow) -> str:
        invalid_records.append(row.text)
        return "skip"

    # Prepend an empty line so the start of the first field isn't mistaken for a byte-order mark.
    csv_bytes = (
        b"\n"
        + pc.binary_join(pa.ListArray.from_arrays([0, len(records)], records), "\n")[
            0
        ].as_buffer()
    )
    table = csv.read_csv(
        pa.py_buffer(csv_bytes),
        csv.ReadOptions(
            column_names=header, use_threads=False, block_size=len(csv_bytes) + 1
        ),
        csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        csv.ConvertOptions(
            column_types=dict.fromkeys(header, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    return {
        name: column.combine_chunks() for name, column in zip(header, table.columns)
    }, pa.array(invalid_records, pa.string())


def _as_maps(columns: Mapping[str, pa.Array], num_rows: int) -> pa.Array:
    """Build one map of column name to value per row, omitting nulls."""
    column_major_values = pa.concat_arrays(
        [pa.array([], pa.string()), *columns.values()]
    )
    row_indices, column_indices = np.nonzero(
        column_major_values.is_valid()
        .to_numpy(zero_copy_only=False)
        .reshape(len(columns), num_rows)
        .T
    )
    keys = pa.array(list(columns), pa.string()).take(column_indices)
    values = column_major_values.take(column_indices * num_rows + row_indices)
    return pa.MapArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), keys, values
    )
