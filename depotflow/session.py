"""Spark session setup and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from depotflow.folder import AppendOnlyFolder

T = TypeVar("T")

_LIBRARY_ARCHIVE = "depotflow-for-tasks.zip"
_library_upload_lock = threading.Lock()

# These settings only reduce run time and storage; they do not affect results.
SPARK_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loads and streams run the same plans repeatedly, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tasks and file listings are cheap in local mode, so parallelize even small workloads across cores.
LOCAL_MODE_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.hadoop.parquet.block.row.count.limit": "25000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for depotflow jobs. Leave ``master`` unset under ``spark-submit``."""
    defaults = (
        SPARK_DEFAULTS | LOCAL_MODE_DEFAULTS
        if (master or "").startswith("local")
        else SPARK_DEFAULTS
    )
    builder = SparkSession.builder.appName("depotflow").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="depotflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so tasks can import it without installing it."""
    with _library_upload_lock:
        if any(
            name.endswith(_LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            return
        buffer, pending = io.BytesIO(), [(__package__, files(__package__))]
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            while pending:
                name, entry = pending.pop()
                if entry.is_dir():
                    pending += [
                        (f"{name}/{child.name}", child) for child in entry.iterdir()
                    ]
                elif name.endswith(".py"):
                    archive.writestr(name, entry.read_bytes())
        upload_dir = new_scratch_path(spark, "library")
        AppendOnlyFolder(spark, upload_dir).create_file(
            _LIBRARY_ARCHIVE, buffer.getvalue()
        )
        spark.sparkContext.addPyFile(f"{upload_dir}/{_LIBRARY_ARCHIVE}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    Use this for results that are large or read by several queries. Unlike a checkpoint, Parquet is
    compressed, supports pruning in later steps, and gives the optimizer accurate size statistics.
    """
    staging_path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin for work that costs far more than the shuffle. Spark sizes tasks by bytes only."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently to keep the cluster fully utilized.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
