"""Parse dates from manually entered text, sheet names and typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from depotflow.functions import ColumnOrName

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

# Date formats found in manually entered logs. Non-ISO numeric dates are month-first.
ISO_DATE_PATTERN = r"^(\d{4})-(\d\d)-(\d\d)(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
LONG_YEAR_DATE_PATTERN = r"^(\d\d?)([-/.])(\d\d?)\2(\d{4})\z"
SHORT_YEAR_DATE_PATTERN = r"^(\d\d?)([-/.])(\d\d?)\2(\d\d)\z"
NAMED_MONTH_DATE_PATTERN = r"^([A-Za-z]+) (\d\d?), (\d{4})\z"

# Dispatch sheets are named month.day.year; two-digit years of 69 and above map to the 1900s.
SHEET_DATE_PATTERN = r"^(\d\d?)\.(\d\d?)\.(\d\d)\z"
TWO_DIGIT_YEAR_PIVOT = "69"


def parse_date(text: ColumnOrName) -> Column:
    """Parse dates like ``2024-03-02``, ``3/2/2024``, ``3.2.24`` or ``Mar 2, 2024``; otherwise return null.

    Each format is matched explicitly because a plain cast would interpret ``44622`` as a year.
    """
    text = F.trim(text)
    month_name = F.regexp_extract(text, NAMED_MONTH_DATE_PATTERN, 1)
    month_lookup = " ".join(MONTH_NAMES + [month[:3] for month in MONTH_NAMES]).lower()
    month = (
        F.array_position(F.split(F.lit(month_lookup), " "), F.lower(month_name)) - 1
    ) % 12 + 1
    iso_text = (
        F.when(text.rlike(ISO_DATE_PATTERN), F.substring(text, 1, 10))
        .when(
            text.rlike(LONG_YEAR_DATE_PATTERN),
            F.regexp_replace(text, LONG_YEAR_DATE_PATTERN, "$4-$1-$3"),
        )
        .when(
            text.rlike(SHORT_YEAR_DATE_PATTERN),
            F.regexp_replace(text, SHORT_YEAR_DATE_PATTERN, "20$4-$1-$3"),
        )
        .when(
            month > 0,
            F.regexp_replace(
                text, NAMED_MONTH_DATE_PATTERN, F.format_string("$3-%d-$2", month)
            ),
        )
    )
    return F.when(~text.contains("0000"), iso_text.try_cast("date"))


def sheet_date(sheet_name: ColumnOrName) -> Column:
    """Parse a sheet name like ``3.4.24`` as a date. Return null for ``3.4.2024`` or ``3.4.24 (2)``."""
    name = F.trim(sheet_name)
    template = F.when(
        F.substring(name, -2, 2) >= TWO_DIGIT_YEAR_PIVOT, "19$3-$1-$2"
    ).otherwise("20$3-$1-$2")
    return F.when(
        name.rlike(SHEET_DATE_PATTERN),
        F.regexp_replace(name, SHEET_DATE_PATTERN, template).try_cast("date"),
    )


def as_date_column(df: DataFrame, column: str) -> Column:
    """Cast a date or timestamp column to date. Raise ``TypeError`` for any other type."""
    data_type = df.schema[column].dataType
    if not isinstance(data_type, (DateType, TimestampNTZType, TimestampType)):
        raise TypeError(
            f"{column} is {data_type.simpleString()}, not a date or timestamp"
        )
    return F.col(column).cast("date")


def month_start(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")
