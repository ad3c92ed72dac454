"""DataFrame and column helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarn.functions.sql_text import quoted


def with_columns_computed_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns that are evaluated once, however often later steps reference them.

    Catalyst inlines a projected expression into every filter that references it, so a record would be
    parsed once per condition. Generator output isn't inlined, and a single-row generator
    stays inside whole-stage code generation.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def run_sql_on(rows: DataFrame, build_query: Callable[[str], str]) -> DataFrame:
    """Run a SQL query against `rows`. `build_query` takes a table name and returns the query text."""
    placeholder = "\0"
    escaped_sql = build_query(placeholder).replace("{", "{{").replace("}", "}}")
    return rows.sparkSession.sql(escaped_sql.replace(placeholder, "{rows}"), rows=rows)


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind `rows` to `spark` from another session in the same application."""
    return create_small_dataframe(spark, [], rows.schema).union(rows)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_frames_by_key(key: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per `key`, including null, with one column per named DataFrame. Uses one shuffle and no join."""
    tagged_df = union_by_name(
        df.select(key, F.lit(i).alias("_frame")) for i, df in enumerate(dfs.values())
    )
    counts = (
        F.count_if(F.col("_frame") == i).alias(name) for i, name in enumerate(dfs)
    )
    return tagged_df.groupBy(key).agg(*counts)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as counts or statuses."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def make_unique_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Add numeric suffixes to `names` as needed to avoid case-insensitive collisions with each other or `reserved`."""
    used_names = {name.lower() for name in reserved}
    result = []
    for name in names:
        candidate, suffix = name, 1
        while not candidate or candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        result.append(candidate)
    return result


def with_missing_columns(
    rows: DataFrame, names: Iterable[str], data_type: str = "string"
) -> DataFrame:
    """Add a null column for each of `names` that is missing from `rows`."""
    missing = [name for name in names if name not in rows.columns]
    null_exprs = [f"CAST(NULL AS {data_type}) AS {quoted(name)}" for name in missing]
    return rows.selectExpr("*", *null_exprs) if null_exprs else rows
