"""Date-based train/test split."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame

from depotflow.operators.days import collect_days, loaded_dates


def find_holdout_start(
    df: DataFrame, day_column: str = "service_date", holdout_divisor: int = 5
) -> date:
    """Return the first holdout date (by default, of the latest 20% of distinct days). Train only on earlier days."""
    days = collect_days(loaded_dates(df, day_column))
    return days[-math.ceil(len(days) / holdout_divisor)] if days else date.max
