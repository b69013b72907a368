"""Tests for scanning workbook files and decoding them into typed cells."""

from datetime import date, datetime, time

import pytest

from depotflow.queries.workbooks import unreadable_workbooks
from depotflow.schemas import CELLS, DELIVERIES
from depotflow.sources.inbox import land_files
from depotflow.sources.workbooks import (
    drop_markers,
    filter_readable,
    scan_files,
    scan_workbook_cells,
    get_unreadable_files,
)
from depotflow.sources.xlsx import is_date_format
from tests.delivered import decoded_deliveries
from tests.frames import create_dataframe, read_records, collect_sorted_rows
from tests.workbooks import (
    DATE_STYLE,
    FIRST_CUSTOM_STYLE,
    SPREADSHEET_NS,
    RawCellXml,
    build_cell_rows,
    build_workbook,
    build_workbook_parts,
    zip_parts,
)

FILES_SCHEMA = "file_path string, file_bytes binary"


def decode(spark, files, **options):
    return scan_workbook_cells(
        create_dataframe(spark, FILES_SCHEMA, files.items()), **options
    )


def decode_first_row(spark, cells, **options):
    """Return the decoded ``(kind, val)`` for each of ``cells``, or None for a cell treated as empty."""
    cells_df = drop_markers(
        decode(spark, {"book": build_workbook({"Sheet": [cells]}, **options)})
    )
    cells_by_col_idx = {
        col_idx: (kind, val)
        for col_idx, kind, val in collect_sorted_rows(
            cells_df, "col_idx", "kind", "val"
        )
    }
    return [cells_by_col_idx.get(col_idx) for col_idx in range(len(cells))]


def make_styled_cell(number, style=DATE_STYLE):
    return RawCellXml(f's="{style}"><v>{number}</v>')


def test_preserves_cell_types_and_positions(spark):
    sheets = {
        "Zebra & <co>": [
            [" text ", None, -20.5],
            [],
            [True, False, date(2024, 3, 2), time(8, 5)],
        ],
        "Empty": [],
        "Apple": [[*[None] * 26, "AA", datetime(2024, 3, 10, 2, 30, 59)]],
        "Long": [[row_idx, "x"] for row_idx in range(30_000)],
    }
    decoded_df = decode(spark, {"book": build_workbook(sheets)})
    assert collect_sorted_rows(drop_markers(decoded_df), *CELLS.columns) == sorted(
        build_cell_rows("book", sheets)
    )
    assert collect_sorted_rows(
        filter_readable(decoded_df).filter("row_idx < 0"), "sheet_idx", "sheet_name"
    ) == list(enumerate(sheets))


def test_decodes_strings_formulas_and_errors(spark):
    shared_strings = [
        "<t>plain</t>",
        "<r><t>bold </t></r><r><t>and not</t></r><rPh><t>hint</t></rPh>",
        "<t/>",
    ]
    cases = [
        (RawCellXml('t="s"><v>0</v>'), ("text", "plain")),
        (RawCellXml('t="s"><v>1</v>'), ("text", "bold and not")),
        (RawCellXml('t="s"><v>2</v>'), None),
        (RawCellXml("><f>1+1</f><v>2</v>"), ("number", "2")),
        (RawCellXml('t="str"><f>A1</f><v>plain</v>'), ("text", "plain")),
        (RawCellXml("><f>1+1</f>"), None),
        (RawCellXml('t="e"><v>#DIV/0!</v>'), None),
        (RawCellXml(f's="{DATE_STYLE}">'), None),
        (RawCellXml("><v>1.50E-3</v>"), ("number", "1.50E-3")),
        (
            RawCellXml('t="d"><v>2024-03-02T08:05:00</v>'),
            ("datetime", "2024-03-02 08:05:00"),
        ),
        ("a_x000D_b", ("text", "a\rb")),
        ("N/A", None),
        ("N/A ", ("text", "N/A ")),
        (" ", ("text", " ")),
    ]
    assert decode_first_row(
        spark, [cell for cell, _ in cases], shared_strings=shared_strings
    ) == [expected for _, expected in cases]


def test_decodes_serial_dates_using_date_system_and_number_format(spark):
    cells = [
        make_styled_cell(45353.999999),
        make_styled_cell(0.5),
        make_styled_cell(1),
        make_styled_cell(61),
        make_styled_cell(1e9),
    ]
    cells += [
        make_styled_cell(45353, FIRST_CUSTOM_STYLE),
        make_styled_cell(45353, FIRST_CUSTOM_STYLE + 1),
    ]
    assert decode_first_row(spark, cells, formats=[r"ddd\ m/d", '0" days";[Red]0']) == [
        ("datetime", "2024-03-03 00:00:00"),
        ("time", "12:00:00"),
        ("datetime", "1900-01-01 00:00:00"),
        ("datetime", "1900-03-01 00:00:00"),
        ("number", "1000000000.0"),
        ("datetime", "2024-03-02 00:00:00"),
        ("number", "45353"),
    ]
    assert decode_first_row(spark, [make_styled_cell(43891)], from_1904=True) == [
        ("datetime", "2024-03-02 00:00:00")
    ]


@pytest.mark.parametrize(
    "code", ["yyyy-mm-dd", "[$-409]d-mmm", "[h]:mm", "[hh]", "[Blue]H:MM AM/PM"]
)
def test_is_date_format_accepts_date_formats(code):
    assert is_date_format(code)


@pytest.mark.parametrize(
    "code", ["General", "0.00E+00", '0" riders"', "[Red]0", r"0\h", "0_s", "@"]
)
def test_is_date_format_rejects_other_formats(code):
    assert not is_date_format(code)


def test_cells_without_references_get_sequential_positions(spark):
    rows_xml = '<row><c><v>1</v></c><c><v>2</v></c></row><row r="5"><c r="C5"><v>3</v></c><c><v>4</v></c></row>'
    sheet_part = {
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
    }
    cells_df = drop_markers(
        decode(
            spark, {"book": zip_parts(build_workbook_parts({"Sheet": []}) | sheet_part)}
        )
    )
    assert collect_sorted_rows(cells_df, "row_idx", "col_idx") == [
        (0, 0),
        (0, 1),
        (4, 2),
        (4, 3),
    ]


def test_sheet_pattern_and_width_prune_sheets_and_columns(spark):
    files = {"book": build_workbook({"3.1.24": [[1, 2, 3]], "Notes": [[4]]})}
    assert collect_sorted_rows(
        drop_markers(decode(spark, files, sheet_pattern=r"\d", width=2)), "val"
    ) == [("1",), ("2",)]


@pytest.mark.parametrize(
    "options", [{}, {"sheet_pattern": "First"}, {"width": 0}], ids=str
)
def test_corrupt_files_are_reported_and_yield_no_cells(spark, options):
    parts = build_workbook_parts({"First": [[1]], "Second": [[2]]})
    # These corruption cases are synthetic.
    corrupt_files = {
        "cut off": zip_parts(parts)[:400],
        "empty": b"",
        "other archive": zip_parts({"notes.txt": "text"}),
        "second sheet broken": zip_parts(
            parts | {"xl/worksheets/sheet1.xml": "<worksheet><sheetData>"}
        ),
        "string missing": build_workbook(
            {"First": [[1]], "Second": [[2, RawCellXml('t="s"><v>9</v>')]]}
        ),
    }
    decoded_df = decode(spark, corrupt_files | {"sound": zip_parts(parts)}, **options)
    unreadable_rows = collect_sorted_rows(
        get_unreadable_files(decoded_df), "file_path", "reason", "detail"
    )
    assert [row[:2] for row in unreadable_rows] == [
        (name, "unreadable") for name in corrupt_files
    ]
    assert unreadable_rows[0][2].startswith("BadZipFile")
    assert set(collect_sorted_rows(filter_readable(decoded_df), "file_path")) == {
        ("sound",)
    }


def test_unreadable_workbooks_match_reference_reader_failures(spark, data_dirs):
    data_dir = data_dirs["awkward"]
    xlsx_ids = {
        delivery["delivery_id"]
        for delivery in read_records(data_dir, DELIVERIES)
        if delivery["file_path"].endswith(".xlsx")
    }
    unreadable_ids = xlsx_ids - set(
        decoded_deliveries(data_dir)["delivery_id"].to_pylist()
    )
    assert unreadable_ids and collect_sorted_rows(
        unreadable_workbooks(spark, data_dir), "delivery_id"
    ) == sorted(zip(unreadable_ids))


def test_scan_files_preserves_original_names_of_landed_files(spark, tmp_path):
    file_names = [
        "März 50%+.xlsx",
        "_hidden.xlsx",
        ".hidden.xlsx",
        "a: [1]*.xlsx",
        "%%%41.xlsx",
        "~$lock.xlsx",
    ]
    empty_file_names = ["empty.xlsx", "no + bytes.xlsx", "là 5%.xlsx"]
    files = sorted(
        [(name, name.encode()) for name in file_names]
        + [(name, b"") for name in empty_file_names]
    )
    inbox_dir = str(tmp_path / "in box [1]")
    land_files(create_dataframe(spark, FILES_SCHEMA, files), inbox_dir)
    assert collect_sorted_rows(scan_files(spark, inbox_dir)) == files


def test_scan_files_reads_single_file_or_directory_non_recursively(spark, tmp_path):
    for name in ("%62.xlsx", "b.xlsx", "c.csv", "old/d.xlsx", "year=2023/e.xlsx"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"content")
    assert collect_sorted_rows(scan_files(spark, str(tmp_path)), "file_path") == [
        ("%62.xlsx",),
        ("b.xlsx",),
    ]
    assert collect_sorted_rows(
        scan_files(spark, str(tmp_path / "b.xlsx")), "file_path"
    ) == [("b.xlsx",)]
