"""Start streaming queries and replay static tables through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from depotflow.folder import AppendOnlyFolder
from depotflow.operators.ranks import build_range_filters
from depotflow.session import run_concurrently, new_scratch_path
from depotflow.sinks.warehouse import Warehouse
from depotflow.sources.extracts import get_read_options


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream rows from the files that land in a folder, reading at most ``max_files`` files per micro-batch.

    Reports land in ``report_date=`` partitions, which do not need to exist yet. CSV files may contain
    that column instead, provided that at least one such file exists when the stream starts.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    is_flat = AppendOnlyFolder(spark, path).last_name(f"*.{file_format}*") is not None
    # Spark returns partition columns last, regardless of their position in the declared schema.
    read_schema = (
        schema
        if is_flat
        else StructType(sorted(schema, key=lambda field: field.name == "report_date"))
    )
    reader = (
        spark.readStream.format(file_format)
        .schema(read_schema)
        .options(**get_read_options(file_format))
    )
    return (
        (reader.option("maxFilesPerTrigger", max_files) if max_files else reader)
        .load(path)
        .select(*schema.names)
    )


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint for ``name``.

    ``every`` is a trigger interval such as ``"5 minutes"``. Without it, the query processes available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", warehouse.stream_progress(name)).start()


def replay(
    tables: Sequence[DataFrame],
    order_by: str,
    start: Callable[..., StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay static tables through a streaming job in chunks, in ascending order of the ``order_by`` column.

    ``start`` takes one stream per table. The job starts after each chunk lands, processes it and
    stops, so every chunk after the first is handled by a restart from the checkpoint.
    """
    spark = tables[0].sparkSession
    sources = [(table, new_scratch_path(spark, "landing")) for table in tables]
    for chunk_filter in build_range_filters(tables[0], order_by, num_chunks):
        writes = (
            partial(table.filter(chunk_filter).write.parquet, folder, "append")
            for table, folder in sources
        )
        run_concurrently(spark, *writes)
        start(
            *(watch_folder(spark, folder, table.schema) for table, folder in sources)
        ).awaitTermination()
