"""Helpers for building small tables from Python values. Data goes through Arrow to avoid time zone conversion."""

import re

import pyarrow as pa
import pyarrow.parquet as pq

from depotflow.schemas import INPUTS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,6)": pa.decimal128(9, 6),
}


def create_arrow_table(schema, rows):
    """Create an Arrow table from a ``Schema`` or DDL string. Rows are tuples or dicts; missing keys become null."""
    columns = (
        dict(re.findall(r"(\w+) (\S+?)(?:, |$)", schema))
        if isinstance(schema, str)
        else schema.columns
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def create_dataframe(spark, schema, rows):
    return spark.createDataFrame(
        create_arrow_table(schema, rows),
        schema if isinstance(schema, str) else schema.ddl,
    )


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in ascending order, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_records(df):
    return df.toArrow().to_pylist()


def write_tables(output_dir, tables):
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for schema in INPUTS:
        pq.write_table(
            create_arrow_table(schema, tables.get(schema.name, [])),
            output_dir / f"{schema.name}.parquet",
        )
    return str(output_dir)


def read_records(data_dir, schema):
    return pq.read_table(f"{data_dir}/{schema.name}.parquet").to_pylist()
