"""Helpers that measure the rows and bytes a physical plan actually shuffles, using its exchange metrics."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


def _walk_plan(plan):
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        children = [plan.executedPlan()]
    elif node_type.endswith("QueryStageExec"):
        children = [plan.plan()]
    else:
        children = [plan.children().apply(i) for i in range(plan.children().size())]
    yield node_type, plan
    for child in children:
        yield from _walk_plan(child)


def _sum_exchange_metric(dataframe, metric_name):
    plan = dataframe.select("*")._jdf.queryExecution().executedPlan()
    plan.execute().count()
    exchanges = (
        node
        for node_type, node in _walk_plan(plan)
        if node_type == "ShuffleExchangeExec"
    )
    return sum(exchange.longMetric(metric_name).value() for exchange in exchanges)


def shuffled_rows(dataframe):
    return _sum_exchange_metric(dataframe, "shuffleRecordsWritten")


def shuffled_bytes(dataframe):
    return _sum_exchange_metric(dataframe, "dataSize")


def broadcasts(dataframe):
    plan = dataframe.select("*")._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return sum(
        node_type == "BroadcastExchangeExec" for node_type, _ in _walk_plan(plan)
    )


@contextmanager
def shuffles_of_writes(measure=shuffled_rows):
    """Yield a list that collects ``measure(df)`` for each DataFrame written to Parquet inside the ``with`` block."""
    measurements = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs):
        measurements.append(measure(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", measure_and_write):
        yield measurements
