"""Tests for web archive round trips and WARC and seekable Zstandard format compliance. All pages are synthetic."""

import random
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from depotflow.llm.warc import WebArchive
from tests.frames import create_dataframe, collect_records, collect_sorted_rows
from tests.llm.corpus import prose
from tests.shuffles import shuffled_bytes, shuffles_of_writes

PAGES_SCHEMA = "page_id bigint, url string, html string"


def write_archive(spark, rows, output_dir, **options):
    pages_df = create_dataframe(spark, PAGES_SCHEMA, rows).selectExpr(
        "*", "1 AS payload", "2 AS record_id", "3 AS salt", "4 AS first"
    )
    return WebArchive.write(pages_df, str(output_dir), **options)


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(1, 300)) for _ in range(120)] + [
        "a\r\n\r\nWARC/1.1\r\n\0",
        prose(rng, 50_000),
    ]
    return [(i, f"https://example.org/{i}", text) for i, text in enumerate(texts)]


def test_pages_round_trip_across_multiple_frames_and_bundles(spark, pages, tmp_path):
    archive = write_archive(
        spark, pages, tmp_path, frame_bytes=4000, bundle_bytes=10_000
    )
    assert collect_sorted_rows(archive.read(), "page_id", "url", "payload") == [
        (i, url, text.encode()) for i, url, text in pages
    ]
    assert collect_sorted_rows(
        archive.read(archive.index.filter("page_id = 77")), "payload"
    ) == [(pages[77][2].encode(),)]
    assert len(list(tmp_path.glob("*.warc.zst"))) > 3


def test_bundle_is_valid_zstandard_with_correct_seek_table(spark, pages, tmp_path):
    for entry in collect_records(
        write_archive(spark, pages, tmp_path, frame_bytes=4000).index
    ):
        data = (tmp_path / entry["bundle"]).read_bytes()
        num_frames, descriptor, magic = struct.unpack("<IBI", data[-9:])
        header, *frame_sizes = struct.iter_unpack(
            "<II", data[-17 - 8 * num_frames : -9]
        )
        assert (descriptor, magic, header) == (
            0,
            0x8F92EAB1,
            (0x184D2A5E, 8 * num_frames + 9),
        )
        assert (
            sum(compressed_size for compressed_size, _ in frame_sizes)
            == len(data) - 17 - 8 * num_frames
        )
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        start = sum(size for _, size in frame_sizes[: entry["frame"]]) + entry["offset"]
        record = decompressed[start : start + entry["length"]]
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{entry['record_id']}>".encode()
        )
        assert record.endswith(pages[entry["page_id"]][2].encode() + b"\r\n\r\n")


@pytest.mark.parametrize("sieve_bytes", [0, 1 << 20])
def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path, sieve_bytes
):
    rows = [
        (7, "u", "same"),
        (3, "a b\r\nX: é", "same"),
        (None, None, "same"),
        (7, "u", "same"),
    ]
    rows += [(4, "u", None), (5, "u", "")]
    records = collect_records(
        write_archive(spark, rows, tmp_path, sieve_bytes=sieve_bytes).read()
    )
    page_id_by_record_id = {
        record["record_id"]: record["page_id"] for record in records
    }
    actual = [
        (
            record["page_id"] or 0,
            record["url"],
            record["record_type"],
            page_id_by_record_id.get(record["refers_to_record"]),
            record["payload"],
        )
        for record in records
    ]
    assert sorted(actual) == [
        (0, "about:blank", "revisit", 3, None),
        (3, "a%20b%0D%0AX:%20%C3%A9", "response", None, b"same"),
        (4, "u", "response", None, b""),
        (5, "u", "revisit", 4, None),
        *[(7, "u", "revisit", 3, None)] * 2,
    ]


@pytest.mark.parametrize("sieve_bytes", [0, 1 << 20])
def test_unique_page_sharing_id_with_revisit_keeps_its_payload(
    spark, tmp_path, sieve_bytes
):
    rows = [(i, "u", text) for i in range(300) for text in ("same", f"page {i}")]
    records_df = write_archive(spark, rows, tmp_path, sieve_bytes=sieve_bytes).read()
    expected_responses = [(0, b"same"), *((i, b"page %d" % i) for i in range(300))]
    assert collect_sorted_rows(
        records_df.filter("record_type = 'response'"), "page_id", "payload"
    ) == sorted(expected_responses)
    assert collect_sorted_rows(
        records_df.filter("record_type = 'revisit'"), "page_id"
    ) == [(i,) for i in range(1, 300)]


def test_only_revisit_payloads_are_shuffled(spark, tmp_path, no_broadcasts_by_size):
    rng = random.Random(1)
    texts = [rng.randbytes(20_000).hex() for _ in range(100)]
    with shuffles_of_writes(shuffled_bytes) as shuffle_sizes:
        archive = write_archive(
            spark,
            [(i, "u", text) for i, text in enumerate([*texts, texts[0]])],
            tmp_path,
        )
    assert sum(shuffle_sizes) < 5 * len(texts[0])
    assert collect_sorted_rows(
        archive.read().filter("record_type = 'revisit'"), "page_id"
    ) == [(100,)]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    records_df = write_archive(spark, rows, tmp_path, min_revisit_bytes=4).read()
    assert collect_sorted_rows(
        records_df.filter("record_type = 'revisit'"), "page_id"
    ) == [(4,)]


def test_corrupt_bundle_raises_and_empty_input_writes_no_bundle(spark, pages, tmp_path):
    assert write_archive(spark, [], tmp_path / "empty").read().count() == 0
    archive = write_archive(spark, pages[:1], tmp_path / "full")
    (bundle_path,) = tmp_path.glob("*/*.warc.zst")
    # Deliberately corrupt the bundle by overwriting four bytes.
    bundle_path.write_bytes(
        bundle_path.read_bytes()[:100] + b"????" + bundle_path.read_bytes()[104:]
    )
    with pytest.raises(PythonException):
        archive.read().collect()
