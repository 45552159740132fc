"""Extract cell text from .xlsx workbooks, the only step that needs Python on the executors.

Spark handles all later steps (casting, validation, rejecting files). This module imports nothing from
the package, so it can be pickled by value with the task and need not be installed on the executors.
"""

from __future__ import annotations

import io
import itertools
import lzma
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from xml.etree.ElementTree import Element, ParseError, XMLPullParser
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("damage", pa.string()),
        ("source_sheet", pa.string()),
        ("counts_from_1904", pa.bool_()),
        ("kind", pa.string()),
        ("missing_headers", pa.list_(pa.string())),
        ("cells", pa.list_(pa.string())),
        ("is_number", pa.list_(pa.bool_())),
    ]
)
BATCH_RECORDS = 10_000
BLOCK_BYTES = 1 << 16

# Exceptions the standard library raises for malformed zip or XML data. Only caught around standard library calls.
_ZIP_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    KeyError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)
_XML_ERRORS = (ParseError, LookupError, ValueError)
_UP_TO_LAST_ROW_END = re.compile(rb".*</(?:\w+:)?row>", re.DOTALL)


class CorruptWorkbookError(Exception):
    """Raised when a file is not a valid, complete workbook."""


def unpack_workbooks(
    batches: Iterable[pa.RecordBatch], headers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of records: 'sheet' per sheet, 'row' per data row, and 'damage' with the error for corrupt files.

    Each input row is split number `share` out of `shares`. Together the splits emit each sheet and row exactly once.
    """

    def read_split(
        file_name: str, content: bytes | None, share: int, shares: int
    ) -> Iterator[tuple]:
        try:
            yield from (
                (file_name, None, *record)
                for record in _read_workbook_records(content, headers, share, shares)
            )
        except CorruptWorkbookError as error:
            yield file_name, str(error), None, None, "damage", None, None, None

    splits = (
        row
        for batch in batches
        for row in zip(*batch.select(["file_name", "file_bytes", "share", "shares"]))
    )
    records = (
        record
        for split in splits
        for record in read_split(*(scalar.as_py() for scalar in split))
    )
    for chunk in itertools.batched(records, BATCH_RECORDS):
        yield pa.record_batch(list(zip(*chunk)), schema=RECORD_SCHEMA)


@contextmanager
def _reraise_as_corrupt(faults: tuple[type[Exception], ...]) -> Iterator[None]:
    try:
        yield
    except faults as error:
        raise CorruptWorkbookError(f"{type(error).__name__}: {error}") from error


def _read_workbook_records(
    content: bytes | None, headers: Sequence[str], share: int, shares: int
) -> Iterator[tuple]:
    if content is None:
        raise CorruptWorkbookError("A file whose name starts with _ or . can't be read")
    with _reraise_as_corrupt(_ZIP_ERRORS):
        archive = ZipFile(io.BytesIO(content))
        if share == 0 and archive.testzip():
            raise CorruptWorkbookError("A part of the workbook fails its checksum")
    main_part = next(iter(_related_parts(archive, "", "officeDocument").values()), "")
    workbook = _parse_document(archive, main_part)
    uses_1904_dates = any(
        item.get("date1904") in ("1", "true")
        for item in workbook.iterfind("{*}workbookPr")
    )
    string_parts = _related_parts(archive, main_part, "sharedStrings").values()
    shared_strings = [
        text for part in string_parts for text in _read_shared_strings(archive, part)
    ]
    for sheet_name, part in _list_worksheets(archive, main_part, workbook):
        for record in _read_sheet_records(
            _parse_rows(_read_blocks(archive, part), share, shares),
            shared_strings,
            headers,
        ):
            if share == 0 or record[0] == "row":
                yield sheet_name, uses_1904_dates, *record


def _read_blocks(archive: ZipFile, part: str) -> Iterator[bytes]:
    with _reraise_as_corrupt(_ZIP_ERRORS), archive.open(part) as stream:
        while block := stream.read(BLOCK_BYTES):
            yield block


def _parse(parser: XMLPullParser, xml: bytes, is_last: bool = False) -> list[Element]:
    """Feed a chunk of XML to the parser and return the elements it completes."""
    with _reraise_as_corrupt(_XML_ERRORS):
        parser.feed(xml)
        if is_last:
            parser.close()
        else:
            parser.flush()
        return [element for _, element in parser.read_events()]


def _parse_document(archive: ZipFile, part: str) -> Element:
    return _parse(XMLPullParser(), b"".join(_read_blocks(archive, part)), is_last=True)[
        -1
    ]


def _read_shared_strings(archive: ZipFile, part: str) -> Iterator[str]:
    parser = XMLPullParser()
    for block in itertools.chain(_read_blocks(archive, part), [b""]):
        for element in _parse(parser, block, is_last=not block):
            if element.tag.endswith("si"):
                yield _extract_text(element)
                element.clear()


def _related_parts(archive: ZipFile, part: str, kind: str) -> dict[str, str]:
    """Return the target paths of the relationships of type `kind` from `part`, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    return {
        rel.get("Id", ""): posixpath.normpath(
            posixpath.join(folder, rel.get("Target", ""))
        ).lstrip("/")
        for rel in _parse_document(
            archive, posixpath.join(folder, "_rels", f"{name}.rels")
        )
        if rel.get("Type", "").endswith(f"/{kind}")
    }


def _list_worksheets(
    archive: ZipFile, main_part: str, workbook: Element
) -> list[tuple[str, str]]:
    """Return the name and path of each declared sheet. Skip chart sheets and treat a missing sheet as corruption."""
    worksheet_parts, chart_parts = (
        _related_parts(archive, main_part, kind) for kind in ("worksheet", "chartsheet")
    )
    sheets = []
    for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
        rel_id = next(
            (value for attribute, value in sheet.items() if attribute.endswith("}id")),
            None,
        )
        if rel_id in worksheet_parts and "name" in sheet.attrib:
            sheets.append((sheet.attrib["name"], worksheet_parts[rel_id]))
        elif rel_id not in chart_parts:
            raise CorruptWorkbookError(
                f"The sheet {sheet.get('name')!r} is declared but absent"
            )
    if not sheets:
        raise CorruptWorkbookError("The workbook has no worksheet")
    return sheets


def _parse_rows(chunks: Iterable[bytes], share: int, shares: int) -> Iterator[Element]:
    """Yield the sheet's first row, followed by the rows assigned to this split.

    The XML is divided into blocks at row boundaries, which are assigned to splits round-robin. A skipped block
    only needs decompressing, which is much faster than parsing it.
    """

    def parse_block(xml: bytes, is_last: bool = False) -> list[Element]:
        return [
            element
            for element in _parse(parser, xml, is_last)
            if element.tag.endswith("row")
        ]

    parser, buffer, block_no = XMLPullParser(), b"", 0
    for chunk in chunks:
        buffer += chunk
        if block := _UP_TO_LAST_ROW_END.match(buffer):
            if block_no % shares == share:
                yield from parse_block(block.group())
            elif block_no == 0:
                yield from parse_block(block.group())[:1]
            buffer = buffer[block.end() :]
            block_no = block_no + 1
    last_rows = parse_block(buffer, is_last=True)
    yield from last_rows if share == 0 else []


def _read_sheet_records(
    rows: Iterator[Element], shared_strings: Sequence[str], headers: Sequence[str]
) -> Iterator[tuple]:
    first_row = next(rows, None)
    header_cells = (
        _consume_cells(first_row, shared_strings)
        if first_row is not None and first_row.get("r", "1") == "1"
        else {}
    )
    column_by_header = {
        header: column
        for column, (header, _) in sorted(header_cells.items(), reverse=True)
    }
    yield "sheet", [
        header for header in headers if header not in column_by_header
    ], None, None
    selected_columns = [column_by_header.get(header) for header in headers]
    for row in rows:
        cells_by_column = _consume_cells(row, shared_strings)
        cells, is_number = zip(
            *[cells_by_column.get(column, (None, None)) for column in selected_columns]
        )
        if any(cells):
            yield "row", None, cells, is_number


def _consume_cells(
    row: Element, shared_strings: Sequence[str]
) -> dict[int, tuple[str, bool]]:
    """Return (text, is_number) for each non-empty cell, keyed by column, and clear the row to free memory."""
    cells, column = {}, 0
    for cell in row:
        column = _column_number(cell.get("r", "")) or column + 1
        kind = cell.get("t", "n")
        text = _extract_text(cell)
        if text and kind == "s":
            if not (
                text.strip().isdecimal()
                and len(text) < 20
                and int(text) < len(shared_strings)
            ):
                raise CorruptWorkbookError(
                    f"Cell {cell.get('r')} names a shared string that doesn't exist"
                )
            text = shared_strings[int(text)]
        if text:
            cells[column] = (text, kind == "n")
    row.clear()
    return cells


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(element: Element) -> str:
    """Return the text of a cell or shared string, joining rich text runs and ignoring formulas and phonetics."""
    text = ""
    for child in element:
        tag = child.tag.rpartition("}")[2]
        if tag in ("v", "t"):
            text += child.text or ""
        elif tag in ("is", "r"):
            text += _extract_text(child)
    return text
