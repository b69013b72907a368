"""Read tables by name from a data directory or a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotflow.folder import literal_path
from depotflow.schemas import Schema, TableSpec
from depotflow.sinks.database import Database, DatabaseTable
from depotflow.sinks.parquet import ParquetTable


def export_path(data_dir: str, schema: Schema) -> str:
    return f"{data_dir}/{schema.name}.parquet"


def scan_table(
    spark: SparkSession, source: str | Database, schema: Schema
) -> DataFrame:
    """Read a table with its declared schema from a warehouse, a folder of ``<name>.parquet`` exports or a database."""
    if isinstance(source, Database):
        if (
            not isinstance(schema, TableSpec)
            or not DatabaseTable(spark, schema, source).exists()
        ):
            raise LookupError(f"the database has no table {schema.name}")
        return DatabaseTable(spark, schema, source).read()
    if isinstance(schema, TableSpec):
        table = ParquetTable(spark, schema, f"{source}/{schema.name}")
        if table.exists():
            return table.read()
    return spark.read.schema(schema.ddl).parquet(
        literal_path(export_path(source, schema))
    )


def scan_tables(
    spark: SparkSession, source: str | Database, *schemas: Schema
) -> list[DataFrame]:
    return [scan_table(spark, source, schema) for schema in schemas]
