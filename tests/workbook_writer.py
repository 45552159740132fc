"""Helpers for building minimal .xlsx files in tests."""

import io
from datetime import datetime, timedelta
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZipFile

from tallyhouse.sources.extracts import SHEET_HEADERS

HEADERS = list(SHEET_HEADERS)
MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_sheet(lines):
    """Convert staging rows to worksheet rows, preceded by a header row."""
    return [HEADERS, *[[row[name] for name in SHEET_HEADERS.values()] for row in lines]]


def build_workbook(sheets, shared=False, properties="", leave_out=(), link_kinds=None):
    """Build .xlsx bytes from a mapping of sheet name to rows.

    A cell given as bytes is written as raw XML: its attributes, '>' and content.
    `link_kinds` overrides the default "worksheet" relationship type by sheet name; None omits the relationship.
    """
    shared_strings = {}

    def render_cell(address, value):
        if isinstance(value, bytes):
            return f'<c r="{address}" {value.decode()}</c>'
        if isinstance(value, datetime):
            value = (value - datetime(1899, 12, 30)) / timedelta(days=1)
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if shared:
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    def render_row(row_number, values):
        cells = [
            render_cell(f"{column}{row_number}", value)
            for column, value in zip(ascii_uppercase, values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>' if values else ""

    def render_relationships(targets):
        entries = [
            f'<Relationship Id="{path}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{path}"/>'
            for path, rel_type in targets.items()
        ]
        return f"<Relationships>{''.join(entries)}</Relationships>"

    paths = {name: f"worksheets/sheet{i}.xml" for i, name in enumerate(sheets)}
    parts = {}
    for name, rows in sheets.items():
        rows_xml = "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
        parts[f"xl/{paths[name]}"] = (
            f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{path}"/>' for name, path in paths.items()
    )
    workbook_xml = f"{properties}<sheets>{sheets_xml}</sheets>"
    rel_types = dict.fromkeys(sheets, "worksheet") | (link_kinds or {})
    parts |= {
        "_rels/.rels": render_relationships({"/xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">{workbook_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            {paths[name]: rel_type for name, rel_type in rel_types.items() if rel_type}
            | {"strings.xml": "sharedStrings"}
        ),
        "xl/strings.xml": f'<sst xmlns="{MAIN_NAMESPACE}">{"".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for path in parts.keys() - set(leave_out):
            archive.writestr(path, parts[path])
    return buffer.getvalue()
