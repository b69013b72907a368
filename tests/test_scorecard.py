"""Tests for the incremental refresh of the daily scorecard, which recomputes only the days that changed."""

from dataclasses import replace
from datetime import date

import pytest
from depotflow.plans.scorecard import SCORECARD, refresh_scorecard
from depotflow.schemas import FERRY_RIDERS, RUNTIME_LINES
from depotflow.sinks.partitions import PartitionPeriod
from tests.frames import create_dataframe, collect_sorted_rows

FIRST = date(2024, 3, 1)
SECOND = date(2024, 3, 2)
APRIL = date(2024, 4, 9)


def read_scorecard_metrics(warehouse):
    return collect_sorted_rows(
        warehouse.table(SCORECARD).read(), "service_date", "buses", "ferry_riders"
    )


@pytest.mark.parametrize("period", list(PartitionPeriod))
def test_refresh_removes_days_deleted_from_source_tables(spark, warehouse, period):
    warehouse = replace(warehouse, period=period)
    for days in ([FIRST, SECOND, APRIL], [SECOND]):
        warehouse.table(FERRY_RIDERS).overwrite(
            create_dataframe(spark, FERRY_RIDERS, [(1, day, 7) for day in days])
        )
        refresh_scorecard(warehouse)
        assert read_scorecard_metrics(warehouse) == [(day, 0, 7) for day in days]
