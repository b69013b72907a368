"""Read and write Parquet directories partitioned by day or month."""

from __future__ import annotations

import threading
from calendar import monthrange
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.folder import literal_path
from depotflow.functions.dates import month_start
from depotflow.schemas import Schema

_PARTITION_DISCOVERY_CONF = "spark.sql.sources.parallelPartitionDiscovery"
_listing_lock = threading.Lock()


class PartitionPeriod(StrEnum):
    """Partition granularity, which is also the smallest unit that an upsert rewrites."""

    DAY = "day"
    MONTH = "month"

    def partition(self, day: date) -> str:
        """Return the name of the partition directory that contains ``day``."""
        return f"{self}={day if self is PartitionPeriod.DAY else day.replace(day=1)}"

    def partitions(self, days: Iterable[date]) -> set[str]:
        return set(map(self.partition, days))


def partition_days(name: str) -> list[date]:
    """Return the days covered by the named partition directory."""
    period, _, value = name.partition("=")
    first_day = date.fromisoformat(value)
    if period == PartitionPeriod.DAY:
        return [first_day]
    return [
        first_day.replace(day=offset + 1)
        for offset in range(monthrange(first_day.year, first_day.month)[1])
    ]


def write_partitions(
    rows: DataFrame,
    day_column: str,
    period: PartitionPeriod,
    folder: str,
    shared_out: bool = False,
    carried: DataFrame | None = None,
) -> None:
    """Append rows to the partitions under ``folder``.

    Each task writes one file per partition it has rows for, which is acceptable for monthly partitions.
    Daily partitions are rebalanced first, so a large day spans many tasks and a small day uses one.
    Set ``shared_out`` to skip the rebalance if the rows are already distributed that way.
    ``carried`` rows come from files that are already partitioned, so they are written without a shuffle.
    """
    day_expr = F.col(day_column).cast("date")
    partition_expr = (
        day_expr if period is PartitionPeriod.DAY else month_start(day_expr)
    )
    output_df = rows.withColumn(period.value, partition_expr)
    if period is PartitionPeriod.DAY and not shared_out:
        output_df = output_df.hint("rebalance", "day")
    if carried is not None:
        output_df = output_df.unionByName(
            carried.withColumn(period.value, partition_expr)
        )
    output_df.write.partitionBy(period.value).parquet(folder, mode="append")


def estimate_scan_tasks(df: DataFrame, bytes_per_task: int | None = None) -> int:
    """Estimate the tasks a scan needs from its file size. Spark itself creates at least one per idle core."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        size_bytes
        // (bytes_per_task or df.sparkSession._jconf.filesMaxPartitionBytes())
        + 1
    )


def read_partitions(
    spark: SparkSession, schema: Schema, folders: Iterable[str]
) -> DataFrame:
    """Read ``folders`` recursively without listing other directories. Return an empty DataFrame if there are none."""
    paths = sorted(map(literal_path, folders))
    if not paths:
        return schema.no_rows(spark)
    with _limit_listing_parallelism(spark, len(paths)):
        return spark.read.schema(schema.ddl).parquet(*paths, recursiveFileLookup=True)


@contextmanager
def _limit_listing_parallelism(spark: SparkSession, folders: int) -> Iterator[None]:
    """Limit parallel file listing to one task per core, unless the session sets its own parallelism.

    By default Spark starts a task per directory, which costs far more than the listing. No reader option controls this.
    """
    if folders <= int(spark.conf.get(f"{_PARTITION_DISCOVERY_CONF}.threshold")):
        yield
        return
    with _listing_lock:
        conf_key = f"{_PARTITION_DISCOVERY_CONF}.parallelism"
        if is_default := spark.conf.get(conf_key, None) is None:
            spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
        try:
            yield
        finally:
            if is_default:
                spark.conf.unset(conf_key)
