"""Register lake data in the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from tarn.functions.sql_text import literal, quoted
from tarn.storage.files import parse_partition_values

SESSION_CATALOG = "spark_catalog"

_PARTITION_BATCH_SIZE_KEY = "spark.sql.addPartitionInBatch.size"


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or alter a view. Unlike `CREATE OR REPLACE`, this never temporarily drops the view."""
    try:
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
        )
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
        spark.sql(f"ALTER VIEW {name} AS {query}")


def define_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str],
    path: str,
) -> None:
    """Create or update an external, partitioned Parquet table to match `schema`. Data files are not modified."""
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    if spark.catalog.tableExists(name):
        existing_types = dict(spark.table(name).dtypes)
        if existing_types.items() <= target_types.items():
            if new_fields := [
                field for field in schema if field.name not in existing_types
            ]:
                spark.sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({_fields_to_ddl(new_fields)})"
                )
            return
        spark.sql(f"DROP TABLE {name}")
    storage_clauses = f"PARTITIONED BY ({', '.join(map(quoted, partition_by))}) LOCATION {literal(path)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_fields_to_ddl(schema)}) USING parquet {storage_clauses}"
    )


def define_table_function(
    spark: SparkSession, name: str, parameters: str, schema: StructType, query: str
) -> None:
    """Create or replace a SQL table-valued function that returns the result of `query`."""
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {name}({parameters}) RETURNS TABLE ({_fields_to_ddl(schema)}) RETURN {query}"
    )


def add_partitions(
    spark: SparkSession, name: str, path: str, partition_dirs: Sequence[str]
) -> None:
    """Register Hive-style partition directories under `path` in a single batch."""

    def build_partition_clause(partition_dir: str) -> str:
        partition_spec = ", ".join(
            f"{quoted(column)} = {literal(value)}"
            for column, value in parse_partition_values(partition_dir).items()
        )
        return f"PARTITION ({partition_spec}) LOCATION {literal(f'{path}/{partition_dir}')}"

    if len(partition_dirs) > int(spark.conf.get(_PARTITION_BATCH_SIZE_KEY)):
        spark.conf.set(_PARTITION_BATCH_SIZE_KEY, len(partition_dirs))
    if partition_dirs:
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(build_partition_clause, partition_dirs))}"
        )


def _fields_to_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )
