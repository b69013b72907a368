"""Web archives stored as seekable Zstandard bundles of WARC/1.1 records.

A bundle is a sequence of independent frames, each containing complete records, followed by the seek
table of Zstandard's seekable format. Any Zstandard decoder can therefore read it as a plain WARC
file. The archive's index stores each record's frame and its offset within that frame, so reading a
single record only requires decompressing one frame.
"""

from __future__ import annotations

import base64
import hashlib
import string
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.folder import AppendOnlyFolder, literal_path
from depotflow.llm.arrays import lengths_to_offsets
from depotflow.llm.frames import (
    Columns,
    Materializer,
    digest,
    map_arrow_batches,
    materialize,
    get_shuffle_partitions,
    to_utf8_bytes,
    workspace,
)
from depotflow.llm.texts import split_batches
from depotflow.operators.joins import join_totals, split_by_bloom_filter
from depotflow.operators.keyed import union_batches
from depotflow.task_files import TaskFolder

# Magic numbers and struct layouts of the seek table, which is a skippable frame ending in a footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_PAIR = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END_OF_HEADERS = b"\r\n\r\n"
_INDEX_SCHEMA = "record_id string, page_id bigint, frame int, offset bigint, length bigint, bundle string"
_RECORD_SCHEMA = (
    "record_id string, page_id bigint, url string, record_type string, refers_to_record string, "
    "payload_digest string, payload binary"
)


@dataclass(frozen=True)
class WebArchive:
    """A folder of ``*.warc.zst`` bundles with a Parquet ``index``. Bundles not listed in the index are ignored."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        frame_bytes: int = 256 << 10,
        bundle_bytes: int = 32 << 20,
        sieve_bytes: int = 32 << 20,
    ) -> WebArchive:
        """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is
        written as a response and the others as revisits of it. Null ids sort last, and the record id
        breaks ties. The record id is derived from all three columns, so duplicate rows produce
        identical records.

        Null html becomes an empty payload, and pages are never truncated. A null URL is written as
        ``about:blank``, and characters that are invalid in a URI are percent-encoded. Other columns
        are ignored, and empty input produces an archive with no bundles.

        Revisits are detected by comparing digests. Other pages are written without a shuffle, except
        for false positives of a broadcast Bloom filter of at most ``sieve_bytes``. At the default size,
        the false positive rate is 1% for eight million revisits and increases beyond that.
        """
        spark = pages.sparkSession
        warc_date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        AppendOnlyFolder(spark, folder).create()
        executor_folder = TaskFolder.at(spark, folder)

        def write_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            rows = (
                row
                for batch in split_batches(batches, "html")
                for row in batch.to_pylist()
            )
            for content, entries in _build_bundles(
                _build_frames(rows, warc_date, frame_bytes), bundle_bytes
            ):
                filename = (
                    f"{hashlib.blake2b(content, digest_size=16).hexdigest()}.warc.zst"
                )
                executor_folder.write(filename, content)
                yield *map(list, zip(*entries)), [filename] * len(entries)

        with workspace(spark) as materializer:
            records = _with_original_ids(
                pages, min_revisit_bytes, sieve_bytes, materializer
            )
            materialize(
                map_arrow_batches(records, write_bundles, _INDEX_SCHEMA),
                f"{folder}/index",
            )
        return cls(spark, folder)

    @property
    def index(self) -> DataFrame:
        """The location (``bundle``, ``frame``, ``offset``, ``length``) of each ``record_id`` and ``page_id``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            literal_path(f"{self.folder}/index")
        )

    def read(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Parse all records, or those whose ``record_id`` is in ``record_ids``, reading only the required frames.

        A revisit has a null ``payload`` and references its response in ``refers_to_record``. A corrupt
        frame or a payload digest mismatch fails the job.
        """
        executor_folder = TaskFolder.at(self.spark, self.folder)

        def read_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for bundle, bundle_entries in groupby(rows, itemgetter("bundle")):
                with executor_folder.open(bundle) as file:
                    offsets = _read_frame_offsets(file)
                    for frame, entries in groupby(bundle_entries, itemgetter("frame")):
                        data = zstandard.decompress(
                            file.read_at(
                                offsets[frame + 1] - offsets[frame], offsets[frame]
                            )
                        )
                        records = [
                            _parse_record(data[e["offset"] : e["offset"] + e["length"]])
                            for e in entries
                        ]
                        yield list(map(list, zip(*records)))

        index_df = self.index
        if record_ids is not None:
            index_df = index_df.join(
                record_ids.select("record_id"), "record_id", "left_semi"
            )
        index_df = index_df.select("bundle", "frame", "offset", "length")
        # Put adjacent frames in the same partition so that the task reads their bundle's seek table only once.
        partitioned_df = index_df.repartition(
            get_shuffle_partitions(self.spark), "bundle", F.expr("frame div 16")
        )
        return map_arrow_batches(
            partitioned_df.sortWithinPartitions("bundle", "frame"),
            read_frames,
            _RECORD_SCHEMA,
        )


def _with_original_ids(
    pages: DataFrame,
    min_revisit_bytes: int,
    sieve_bytes: int,
    materializer: Materializer,
) -> DataFrame:
    """Add each page's ``record_id`` and, for revisits, the record id of the ``original`` response."""
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        to_utf8_bytes("html"),
    )
    # The Bloom filter key is cheap to compute, so each side of the split only hashes its own payloads.
    rows = rows.withColumn("address", F.xxhash64("page_id", "url"))
    digests = materializer(
        _with_record_id(rows.filter(F.length("html") >= min_revisit_bytes)).drop(
            "url", "html"
        )
    )
    original_id = F.min(F.struct(F.col("page_id").isNull(), "page_id", "record_id"))[
        "record_id"
    ].alias("original")
    duplicates = join_totals(
        digests,
        ["payload"],
        ["address"],
        original_id,
        F.count("*").alias("pages"),
        having="pages > 1",
    )
    revisits = materializer(
        duplicates.filter("original != record_id")
        .select("address", "record_id", "original")
        .distinct()
    )

    responses, candidates = map(
        _with_record_id,
        split_by_bloom_filter(
            rows, revisits.select("address"), words=sieve_bytes // 16 + 1
        ),
    )
    candidates = candidates.join(revisits.drop("address"), "record_id", "left")
    return union_batches([responses, candidates]).select(
        "record_id", "page_id", "url", "html", "original"
    )


def _with_record_id(rows: DataFrame) -> DataFrame:
    """Add ``payload``, the SHA-256 hash of the html, and ``record_id``."""
    rows = rows.withColumn("payload", F.sha2("html", 256))
    return rows.withColumn(
        "record_id", _to_uuid_urn(digest("page_id", "url", "payload"))
    )


def _to_uuid_urn(hash_bytes: Column) -> Column:
    """Format a 128-bit hash as a UUID URN, using version 8 (application-defined identifiers)."""
    return F.regexp_replace(
        F.lower(F.hex(hash_bytes)),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "urn:uuid:$1-$2-8$3-8$4-$5",
    )


def _sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def _serialize_record(page: dict, warc_date: str) -> bytes:
    payload = page["html"]
    original_id = page["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if original_id else payload
    headers = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_id and f"<{original_id}>",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), _END_OF_HEADERS, block, _END_OF_HEADERS]
    )


def _parse_record(record: bytes) -> tuple:
    raw_headers, _, body = record.partition(_END_OF_HEADERS)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    record_id = headers["WARC-Record-ID"].strip("<>")
    expected_digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    original_id = headers.get("WARC-Refers-To", "").strip("<>") or None
    payload = (
        None
        if original_id
        else body[: int(headers["Content-Length"])].partition(_END_OF_HEADERS)[2]
    )
    if payload is not None and _sha1_base32(payload) != expected_digest:
        raise ValueError(f"the payload of {record_id} does not match its digest")
    page_id = int(headers["Page-ID"]) if "Page-ID" in headers else None
    return (
        record_id,
        page_id,
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
        original_id,
        expected_digest,
        payload,
    )


def _build_frames(
    pages: Iterable[dict], warc_date: str, frame_bytes: int
) -> Iterator[tuple[bytearray, list[tuple]]]:
    """Pack complete records into frames of about ``frame_bytes``, with each record's ids, offset and length."""
    frame, entries = bytearray(), []
    for page in pages:
        record = _serialize_record(page, warc_date)
        entries.append((page["record_id"], page["page_id"], len(frame), len(record)))
        frame += record
        if len(frame) >= frame_bytes:
            yield frame, entries
            frame, entries = bytearray(), []
    if entries:
        yield frame, entries


def _build_bundles(
    frames: Iterator[tuple[bytearray, list[tuple]]], bundle_bytes: int
) -> Iterator[tuple[bytearray, list]]:
    """Compress frames into bundles of about ``bundle_bytes`` plus a seek table, and yield each with its index entries."""
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    while True:
        content = bytearray()
        seek_table = bytearray()
        index_entries = []
        for frame_idx, (frame, entries) in enumerate(frames):
            compressed = compressor.compress(frame)
            content += compressed
            seek_table += _PAIR.pack(len(compressed), len(frame))
            index_entries += [
                (record_id, page_id, frame_idx, offset, length)
                for record_id, page_id, offset, length in entries
            ]
            if len(content) >= bundle_bytes:
                break
        if not index_entries:
            return
        seek_table += _FOOTER.pack(len(seek_table) // _PAIR.size, 0, _SEEKABLE_MAGIC)
        content += _PAIR.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        yield content, index_entries


def _read_frame_offsets(file: pa.NativeFile) -> list[int]:
    """Return the start offset of each frame in a bundle, followed by the end offset of the last frame."""
    footer_offset = file.size() - _FOOTER.size
    num_frames, _, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, footer_offset))
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("the bundle does not end in a seek table")
    seek_table = file.read_at(
        num_frames * _PAIR.size, footer_offset - num_frames * _PAIR.size
    )
    return lengths_to_offsets(np.frombuffer(seek_table, "<u4")[::2]).tolist()
