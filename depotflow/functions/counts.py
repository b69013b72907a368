"""Parse and aggregate rider counts from workbook cells and door counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotflow.functions import ColumnOrName, as_column


def truncate_count(number: ColumnOrName) -> Column:
    """Truncate a numeric cell toward zero. Return null if it does not fit in an int."""
    return as_column(number).try_cast("double").try_cast("int")


def lenient_count(kind: ColumnOrName, val: ColumnOrName) -> Column:
    """Coerce a cell to a count: truncate numbers, parse integer text, else 0 (even for the text ``12.7``)."""
    kind, text = as_column(kind), F.trim(val)
    is_integer_text = (kind == "text") & text.rlike(r"^[+-]?\d+\z")
    count = F.when(kind == "number", truncate_count(val)).when(
        is_integer_text, text.try_cast("int")
    )
    return F.coalesce(count, F.lit(0))


def clean_count(count: ColumnOrName) -> Column:
    """Replace null and negative counts with 0, and cast to bigint to avoid overflow in sums."""
    return F.greatest(as_column(count).cast("bigint"), F.lit(0))


def sum_where(condition: Column, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over the rows that match ``condition``. Return 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(amount))), F.lit(0))
