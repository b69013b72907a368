"""Helpers to build small ``.xlsx`` files, plus a slow, simple reference reader to validate the library's decoder.

A sheet is a list of rows of Python values, in which ``None`` is an empty cell.
"""

import io
import re
import zipfile
from datetime import date, datetime, time, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

EXCEL_EPOCH = datetime(1899, 12, 30)
DATE_STYLE = 1
TIME_STYLE = 2
FIRST_CUSTOM_STYLE = 3
NULL_STRINGS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan")


class RawCellXml(str):
    """Raw XML written verbatim after the cell reference, such as ``t="e"><v>#REF!</v>``."""


def _build_cell_xml(value):
    if isinstance(value, RawCellXml):
        return value
    if isinstance(value, str):
        return f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
    if isinstance(value, bool):
        return f't="b"><v>{value:d}</v>'
    if isinstance(value, time):
        return f's="{TIME_STYLE}"><v>{(datetime.combine(EXCEL_EPOCH, value) - EXCEL_EPOCH) / timedelta(days=1)}</v>'
    if isinstance(value, date):
        return f's="{DATE_STYLE}"><v>{(datetime.fromisoformat(value.isoformat()) - EXCEL_EPOCH) / timedelta(days=1)}</v>'
    return f"><v>{value}</v>"


def _to_column_letters(col_idx):
    return (_to_column_letters(col_idx // 26 - 1) if col_idx >= 26 else "") + chr(
        ord("A") + col_idx % 26
    )


def _build_sheet_xml(rows):
    def build_row_xml(row_num, row):
        non_empty_cells = [
            (col_idx, value) for col_idx, value in enumerate(row) if value is not None
        ]
        return "".join(
            f'<c r="{_to_column_letters(col_idx)}{row_num}" {_build_cell_xml(value)}</c>'
            for col_idx, value in non_empty_cells
        )

    rows_xml = "".join(
        f'<row r="{row_num}">{build_row_xml(row_num, row)}</row>'
        for row_num, row in enumerate(rows, 1)
        if row
    )
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _build_relationships_xml(relationships):
    elements = (
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{"".join(elements)}</Relationships>'


def build_workbook_parts(sheets, shared_strings=(), formats=(), from_1904=False):
    """Return a workbook's XML parts by path. Sheet parts are numbered in reverse to simulate reordered tabs."""
    sheet_ids = range(len(sheets), 0, -1)
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="tab{n}"/>'
        for name, n in zip(sheets, sheet_ids)
    )
    custom_formats = dict(enumerate(formats, 164))
    formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode={quoteattr(code)}/>'
        for n, code in custom_formats.items()
    )
    styles_xml = "".join(f'<xf numFmtId="{n}"/>' for n in (0, 14, 21, *custom_formats))
    strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    return {
        "_rels/.rels": _build_relationships_xml(
            [("book", "officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{from_1904:d}"/>'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            [(f"tab{n}", "worksheet", f"worksheets/sheet{n}.xml") for n in sheet_ids]
            + [
                ("looks", "styles", "styles.xml"),
                ("texts", "sharedStrings", "/xl/sharedStrings.xml"),
            ]
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>{formats_xml}</numFmts>'
        f"<cellXfs>{styles_xml}</cellXfs></styleSheet>",
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings_xml}</sst>',
        **{
            f"xl/worksheets/sheet{n}.xml": _build_sheet_xml(rows)
            for rows, n in zip(sheets.values(), sheet_ids)
        },
    }


def zip_parts(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_workbook(sheets, **options):
    """Build ``.xlsx`` bytes from a mapping of sheet names to rows."""
    return zip_parts(build_workbook_parts(sheets, **options))


def build_grid_sheet(header, *data_rows):
    """Build a ridership grid sheet with the header and data rows between the template's title and footer rows."""
    return [
        ["Monthly ridership"],
        *[[]] * 6,
        header,
        *data_rows,
        ["Grand total", None, 999],
        ["Prepared by"],
    ]


def _get_kind_and_text(value):
    if isinstance(value, bool):
        return "bool", str(value).upper()
    if isinstance(value, date):
        return "datetime", f"{value:%Y-%m-%d %H:%M:%S}"
    return {str: "text", time: "time"}.get(type(value), "number"), str(value)


def build_cell_rows(path, sheets):
    """Flatten sheets into rows of the cell table, skipping empty cells."""
    return [
        (path, sheet_idx, sheet_name, row_idx, col_idx, *_get_kind_and_text(value))
        for sheet_idx, (sheet_name, rows) in enumerate(sheets.items())
        for row_idx, row in enumerate(rows)
        for col_idx, value in enumerate(row)
        if value is not None
    ]


def _extract_text(element, tag):
    return "".join(
        node.data
        for descendant in element.getElementsByTagName(tag)
        for node in descendant.childNodes
    )


def _decode_cell(cell, shared_strings, is_date_style, epoch):
    cell_type = cell.getAttribute("t") or "n"
    raw_value = _extract_text(cell, "v")
    if cell_type in ("s", "str", "inlineStr"):
        text = (
            shared_strings[int(raw_value)]
            if cell_type == "s"
            else raw_value or _extract_text(cell, "t")
        )
        return None if text in NULL_STRINGS else ("text", text)
    if cell_type == "e" or not raw_value:
        return None
    if cell_type == "b":
        return _get_kind_and_text(raw_value == "1")
    if not is_date_style[int(cell.getAttribute("s") or 0)]:
        return "number", raw_value
    timestamp = epoch + timedelta(seconds=int(float(raw_value) * 86400 + 0.5))
    return _get_kind_and_text(timestamp.time() if float(raw_value) < 1 else timestamp)


def read_workbook(content):
    """Return ``(sheet_idx, sheet_name, row_idx, col_idx, kind, val)`` per cell, plus a marker row at -1 per sheet.

    Return an empty list if the file is not a workbook.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def build_lookup(part, tag, key_attr, value_attr):
        return {
            element.getAttribute(key_attr): element.getAttribute(value_attr)
            for element in find_elements(part, tag)
        }

    def is_date_format(format_id):
        if format_id not in format_codes:
            return 14 <= int(format_id) <= 22 or 45 <= int(format_id) <= 47
        return bool(
            set("dmyhs")
            & set(re.sub(r'".*?"|\[\w\w+\]|\\.', "", format_codes[format_id]).lower())
        )

    format_codes = build_lookup("xl/styles.xml", "numFmt", "numFmtId", "formatCode")
    styles = [
        style
        for style in find_elements("xl/styles.xml", "xf")
        if style.parentNode.tagName == "cellXfs"
    ]
    is_date_style = [is_date_format(style.getAttribute("numFmtId")) for style in styles]
    shared_strings = [
        _extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    date1904_flags = [
        element.getAttribute("date1904")
        for element in find_elements("xl/workbook.xml", "workbookPr")
    ]
    epoch = datetime(1904, 1, 1) if {"1", "true"} & set(date1904_flags) else EXCEL_EPOCH
    targets = build_lookup("xl/_rels/workbook.xml.rels", "Relationship", "Id", "Target")
    col_idx_by_letters = {
        _to_column_letters(col_idx): col_idx for col_idx in range(1000)
    }

    cells = []
    for sheet_idx, (rel_id, sheet_name) in enumerate(
        build_lookup("xl/workbook.xml", "sheet", "r:id", "name").items()
    ):
        cells.append((sheet_idx, sheet_name, -1, -1, "sheet", ""))
        for cell in find_elements("xl/" + targets[rel_id].removeprefix("/xl/"), "c"):
            col_letters, row_num = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            if decoded := _decode_cell(cell, shared_strings, is_date_style, epoch):
                cells.append(
                    (
                        sheet_idx,
                        sheet_name,
                        int(row_num) - 1,
                        col_idx_by_letters[col_letters],
                        *decoded,
                    )
                )
    return cells
