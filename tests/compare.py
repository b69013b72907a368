"""Helpers for comparing a DataFrame with a DuckDB reference result computed from the same tables."""

import math
from collections import Counter

import duckdb

from depotflow.queries.sql import get_equivalent_sql
from depotflow.schemas import INPUTS
from tests import delivered

REFERENCE_SQL = get_equivalent_sql()
EXACT_QUERIES = [*REFERENCE_SQL, *delivered.STATEMENTS]

DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "map(date, bigint)": "map<date,bigint>",
}


def connect(data_dir):
    connection = duckdb.connect(config={"threads": 2})
    for schema in INPUTS:
        connection.execute(
            f"CREATE VIEW {schema.name} AS SELECT * FROM '{data_dir}/{schema.name}.parquet'"
        )
    return connection


def get_expected_result(connection, data_dir, query_name):
    """Return the expected result of the named query as a DuckDB relation."""
    if query_name in REFERENCE_SQL:
        return connection.sql(REFERENCE_SQL[query_name])
    return delivered.expected_result(connection, data_dir, query_name)


def _split(table):
    """Yield each row as a string key of its non-float values and a list of its floats."""
    for row in zip(*(column.to_pylist() for column in table.columns)):
        row_key = repr([float if isinstance(value, float) else value for value in row])
        yield row_key, [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same rows in any order, counting duplicates, within a float tolerance."""
    actual, expected = sorted(_split(actual)), sorted(_split(expected))
    actual_values, expected_values = (
        Counter(row_key for row_key, _ in rows) for rows in (actual, expected)
    )
    extra = list(actual_values - expected_values)
    missing = list(expected_values - actual_values)
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"

    for (row, actual_values), (_, expected_values) in zip(actual, expected):
        is_close = (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
            for a, b in zip(actual_values, expected_values)
        )
        assert all(is_close), f"{row}: {actual_values} is not {expected_values}"


def assert_matches_relation(df, relation):
    """Assert that a DataFrame has the same schema and rows as a DuckDB relation, and return the row count."""
    types = [str(sql_type).lower() for sql_type in relation.types]
    expected_dtypes = [
        (name, DUCKDB_TO_SPARK_TYPES.get(sql_type, sql_type))
        for name, sql_type in zip(relation.columns, types)
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    expected = relation.to_arrow_table()
    assert_same_rows(df.toArrow(), expected)
    return len(expected)
