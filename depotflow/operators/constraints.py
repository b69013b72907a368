"""Validation of rows against a table's key and length constraints before writing."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.errors import RejectedRowsError
from depotflow.schemas import TableSpec


class ValidationResult(NamedTuple):
    """Valid and rejected rows, which together make up the input. Rejected rows have a ``reason`` column."""

    good: DataFrame
    rejected: DataFrame


def split_on_reason(df: DataFrame) -> ValidationResult:
    """Split rows by whether their ``reason`` column is null."""
    reason = F.col("reason")
    return ValidationResult(
        df.filter(reason.isNull()).drop("reason"), df.filter(reason.isNotNull())
    )


def check_constraints(df: DataFrame, spec: TableSpec) -> ValidationResult:
    """Reject rows with a null key or over-length text, annotated as in ``flag_constraint_violations``."""
    valid_df, rejected_df = split_on_reason(flag_constraint_violations(df, spec))
    return ValidationResult(valid_df.drop("bad_column"), rejected_df)


def flag_constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``bad_column`` (the first failing column in table order) and ``reason`` (``null_key`` or ``too_long``).

    Both are null for valid rows. Non-key columns missing from ``df`` are not checked.
    """
    checks = []
    for name in spec.columns:
        if name in spec.keys:
            checks.append((f"`{name}` IS NULL", name, "null_key"))
        if name in spec.max_lengths and name in df.columns:
            checks.append(
                (f"length(`{name}`) > {spec.max_lengths[name]}", name, "too_long")
            )
    when_clauses = " ".join(
        f"WHEN {condition} THEN array('{name}', '{reason}')"
        for condition, name, reason in checks
    )
    violation = F.expr(f"CASE {when_clauses} END")
    return df.withColumns({"bad_column": violation[0], "reason": violation[1]})


def refuse(rejected: DataFrame) -> None:
    """Raise ``RejectedRowsError`` with up to three example rows if any rows were rejected."""
    examples = [row.asDict() for row in rejected.take(3)]
    if examples:
        raise RejectedRowsError(f"some input cannot be stored, for example {examples}")
