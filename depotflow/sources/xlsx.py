"""Executor-side ``.xlsx`` parser that unzips a file and extracts its stored cell values.

Type conversion and cleaning are done in Spark; see ``depotflow.sources.workbooks``.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa

RAW_CELL_SCHEMA = pa.schema(
    [
        ("sheet_idx", pa.int32()),
        ("sheet_name", pa.string()),
        ("row_idx", pa.int32()),
        ("col_idx", pa.int32()),
        ("kind", pa.string()),
        ("val", pa.string()),
    ]
)

# ``kind`` values of the marker rows (row and column index -1) for sheets and unreadable files.
SHEET_MARKER = "sheet"
UNREADABLE_MARKER = "unreadable"

# From the Office Open XML standard: cell types, built-in date and time formats, and maximum sheet dimensions.
CELL_KINDS = {
    "s": "text",
    "str": "text",
    "inlineStr": "text",
    "n": "number",
    "b": "bool",
    "d": "iso_date",
}
DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
ALL_ROWS, ALL_COLUMNS = 1_048_576, 16_384

# Format code tokens ignored during date detection: quoted literals, escapes, padding and colours.
_FORMAT_DECORATION = re.compile(
    r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE
)
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-F]{2})_")

# Exceptions raised by corrupt ZIP archives and by malformed XML.
_ZIP_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
_XML_ERRORS = (ElementTree.ParseError, LookupError, ValueError, OverflowError)

_CELLS_PER_BATCH = 50_000


def is_date_format(format_code: str) -> bool:
    """Return whether a number format displays a date or a time."""
    return (
        re.search("[dmyhs]", _FORMAT_DECORATION.sub("", format_code), re.IGNORECASE)
        is not None
    )


def _parse_xml_part(archive: zipfile.ZipFile, part: str | None) -> ElementTree.Element:
    return ElementTree.fromstring(archive.read(part) if part else "<absent/>")


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both ID and the last segment of the type URI."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in _parse_xml_part(
        archive, posixpath.join(folder, "_rels", f"{name}.rels")
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    codes = {
        int(f.attrib["numFmtId"]): f.get("formatCode", "")
        for f in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    date_fmt_ids = (DATE_FORMAT_IDS - codes.keys()) | {
        fmt_id for fmt_id, code in codes.items() if is_date_format(code)
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if int(style.get("numFmtId", 0)) in date_fmt_ids
    }


def _parse_rich_text(item: ElementTree.Element, ns: str) -> str:
    """Concatenate and unescape a string's rich text runs, omitting phonetic hints."""
    text = "".join(
        run.findtext(f"{ns}t", "") for run in (item, *item.findall(f"{ns}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(letters: str) -> int:
    return (
        sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        - 1
    )


def _iter_rows(sheet: IO[bytes], row_tag: str) -> Iterator[ElementTree.Element]:
    """Parse a sheet incrementally and yield its rows, holding only a few in memory at a time."""
    parser = ElementTree.XMLPullParser()
    while chunk := sheet.read(1 << 16):
        parser.feed(chunk)
        for row in [
            element for _, element in parser.read_events() if element.tag == row_tag
        ]:
            yield row
            row.clear()
    parser.close()


def _iter_sheet_cells(
    sheet: IO[bytes], ns: str, strings: list[str], date_kinds: dict[str, str]
) -> Iterator[tuple]:
    value_tag, inline_tag = f"{ns}v", f"{ns}is"
    row_idx, col_idx_cache = -1, {}
    for row in _iter_rows(sheet, f"{ns}row"):
        row_idx = int(row.get("r", row_idx + 2)) - 1
        col_idx = -1
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            cell_type = cell.get("t", "n")
            if letters and letters not in col_idx_cache:
                col_idx_cache[letters] = _column_index(letters)
            col_idx = col_idx_cache.get(letters, col_idx + 1)
            if not (0 <= row_idx < ALL_ROWS and 0 <= col_idx < ALL_COLUMNS):
                raise ValueError("a cell lies outside its sheet")
            inline = cell.find(inline_tag) if cell_type == "inlineStr" else None
            value = (
                cell.findtext(value_tag)
                if inline is None
                else _parse_rich_text(inline, ns)
            )
            if value and cell_type == "n":
                yield row_idx, col_idx, date_kinds.get(
                    cell.get("s", "0"), "number"
                ), value
            elif value and cell_type in CELL_KINDS:
                yield row_idx, col_idx, CELL_KINDS[cell_type], (
                    strings[int(value)] if cell_type == "s" else value
                )


def iter_raw_cells(content: bytes, sheet_pattern: str, width: int) -> Iterator[tuple]:
    """Yield ``RAW_CELL_SCHEMA`` rows: a marker per sheet, and cells in the first ``width`` columns of matching sheets."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = _parse_xml_part(archive, workbook_part)
        parts = _read_relationships(archive, workbook_part)
        ns = workbook.tag.removesuffix("workbook")
        sheets = workbook.findall("{*}sheets/{*}sheet")
        if not sheets:
            raise ValueError("the file has no sheets")
        strings = [
            _parse_rich_text(item, ns)
            for item in _parse_xml_part(archive, parts.get("sharedStrings"))
        ]
        is_date1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        date_styles = _find_date_styles(_parse_xml_part(archive, parts.get("styles")))
        date_kinds = dict.fromkeys(
            date_styles, "serial_1904" if is_date1904 else "serial_1900"
        )
        for sheet_idx, sheet in enumerate(sheets):
            sheet_attrs = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            yield sheet_idx, sheet_attrs["name"], -1, -1, SHEET_MARKER, ""
            max_columns = (
                width if re.match(sheet_pattern, sheet_attrs["name"], re.ASCII) else 0
            )
            with archive.open(parts[sheet_attrs["id"]]) as part:
                # Parse every cell, because a file's readability must not depend on which cells are requested.
                for cell in _iter_sheet_cells(part, ns, strings, date_kinds):
                    if cell[1] < max_columns:
                        yield sheet_idx, sheet_attrs["name"], *cell


def decode_files(
    files: Iterable[pa.RecordBatch], sheet_pattern: str, width: int
) -> Iterator[pa.RecordBatch]:
    """Decode ``file_bytes`` into raw cells. Any corruption in a file yields only an ``UNREADABLE_MARKER`` row."""
    for batch in files:
        metadata = batch.drop_columns(["file_bytes"])
        for index, content in enumerate(batch["file_bytes"]):
            try:
                chunks = list(
                    _iter_column_batches(
                        iter_raw_cells(content.as_py(), sheet_pattern, width)
                    )
                )
            except (*_ZIP_ERRORS, *_XML_ERRORS) as error:
                chunks = _iter_column_batches(
                    iter(
                        [
                            (
                                -1,
                                "",
                                -1,
                                -1,
                                UNREADABLE_MARKER,
                                f"{type(error).__name__}: {error}",
                            )
                        ]
                    )
                )
            for cell_arrays in chunks:
                metadata_arrays = [
                    pa.repeat(column[index], len(cell_arrays[0]))
                    for column in metadata.columns
                ]
                yield pa.record_batch(
                    metadata_arrays + cell_arrays,
                    names=metadata.schema.names + RAW_CELL_SCHEMA.names,
                )


def _iter_column_batches(rows: Iterator[tuple]) -> Iterator[list[pa.Array]]:
    while chunk := list(islice(rows, _CELLS_PER_BATCH)):
        yield [
            pa.array(values, field.type)
            for values, field in zip(zip(*chunk), RAW_CELL_SCHEMA)
        ]
