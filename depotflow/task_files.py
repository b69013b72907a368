"""Executor-side file I/O for formats that Spark has no writer for."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from depotflow.folder import AppendOnlyFolder

# Maps PyArrow S3 options to the corresponding Hadoop configuration keys.
S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}


@dataclass(frozen=True)
class TaskFolder:
    """A shared folder accessed through PyArrow. Unlike ``AppendOnlyFolder``, it can be serialized to executors."""

    file_system: fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> TaskFolder:
        """Resolve a path as Spark would, failing before any task starts if PyArrow cannot access it."""
        uri = AppendOnlyFolder(spark, path).uri
        if uri.startswith("s3a://"):
            hadoop_conf = spark._jsc.hadoopConfiguration()
            options = {
                option: value
                for option, key in S3_SETTINGS.items()
                if (value := hadoop_conf.get(key))
            }
            return cls(fs.S3FileSystem(**options), uri.removeprefix("s3a://"))
        try:
            return cls(*fs.FileSystem.from_uri(quote(uri, safe="/:@")))
        except (pa.ArrowException, OSError) as error:
            raise ValueError(
                f"tasks open their files through PyArrow, which cannot reach {uri}: {error}"
            ) from error

    def write(self, name: str, content: bytes) -> None:
        """Write a file atomically. Retries must write identical content."""
        temp_path = f"{self.root}/_draft-{uuid.uuid4().hex}"
        with self.file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self.file_system.move(temp_path, f"{self.root}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self.file_system.open_input_file(f"{self.root}/{name}")
