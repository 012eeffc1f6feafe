"""Split the first sheet of an XLSX file into chunks and extract raw cell values. Spark handles type conversion."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple
from xml.etree.ElementTree import Element, ParseError, XMLPullParser, fromstring
from xml.parsers import expat

# Each cell is encoded as one of these type prefixes followed by its raw value.
TEXT, NUMBER, ISO_DATE = "t", "n", "d"
_CELL_TYPES = {"n": NUMBER, "d": ISO_DATE, "s": TEXT, "str": TEXT, "inlineStr": TEXT}

_ARCHIVE_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
_CONTENT_ERRORS = (expat.ExpatError, ParseError, LookupError, ValueError)
_ROW_START_PATTERN = re.compile(rb"<(?:\w+:)?row[\s/>]")


class RejectedWorkbook(Exception):
    """Raised when a workbook fails validation. The message is the rejection reason."""


class Piece(NamedTuple):
    """Consecutive sheet rows, with the context needed to parse them independently."""

    rows_before: int
    xml: bytes
    shared_texts: Sequence[str]
    columns: Sequence[int]


def split_sheet(
    content: bytes | None, headers: Sequence[str], piece_bytes: int
) -> Iterator[Piece]:
    """Validate the whole sheet and its header row, then return a lazy iterator over its chunks."""
    if not content or content.isspace():
        raise RejectedWorkbook("empty file")
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        sheet_path, shared_strings = _resolve_first_sheet(archive)
        # Every chunk includes a copy of the shared strings, so use their total size as the minimum chunk size.
        chunk_bytes = (
            max(piece_bytes, sum(map(len, shared_strings)))
            if _is_plain_markup(archive, sheet_path)
            else -1
        )
        chunks = _split_at_row_boundaries(archive, sheet_path, chunk_bytes)
        first_chunk = next(chunks)
        row_number, header_cells = next(
            _parse_rows(*first_chunk, shared_strings), (1, {})
        )
    except _ARCHIVE_ERRORS + _CONTENT_ERRORS as error:
        raise RejectedWorkbook(f"unreadable: {error}") from error
    header_positions = {
        cell[1:]: column for column, cell in sorted(header_cells.items(), reverse=True)
    }
    missing_headers = [
        header
        for header in headers
        if row_number != 1 or header not in header_positions
    ]
    if missing_headers:
        raise RejectedWorkbook(f"missing headers: {', '.join(missing_headers)}")
    return (
        Piece(*chunk, shared_strings, [header_positions[header] for header in headers])
        for chunk in chain([first_chunk], chunks)
    )


def read_piece(chunk: Piece) -> list[tuple[int, list[str | None]]]:
    """Return the row number and selected cells for each row in the chunk, skipping the header row."""
    rows = _parse_rows(chunk.rows_before, chunk.xml, chunk.shared_texts)
    return [
        (row_number, [cells.get(column) for column in chunk.columns])
        for row_number, cells in rows
        if row_number > 1
    ]


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship target paths, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            path
        )
    return targets


def _resolve_first_sheet(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the path of the first sheet and the workbook's shared string table."""
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    targets = _read_relationships(archive, workbook_path)
    first_sheet = fromstring(archive.read(workbook_path)).findall("{*}sheets/{*}sheet")[
        0
    ]
    rel_id = {name.rpartition("}")[2]: value for name, value in first_sheet.items()}[
        "id"
    ]
    items = (
        fromstring(archive.read(targets["sharedStrings"])).findall("{*}si")
        if "sharedStrings" in targets
        else []
    )
    return targets[rel_id], [
        _extract_text(item, item.tag.removesuffix("si")) for item in items
    ]


def _is_plain_markup(archive: zipfile.ZipFile, sheet_path: str) -> bool:
    """Return whether the sheet is free of comments, CDATA and processing instructions, which may hold tag-like text.

    Raises ``ExpatError`` if the XML is malformed.
    """
    special_nodes = []
    parser = expat.ParserCreate(namespace_separator="}")
    parser.CommentHandler = parser.StartCdataSectionHandler = (
        parser.ProcessingInstructionHandler
    ) = lambda *args: special_nodes.append(args)
    with archive.open(sheet_path) as stream:
        while block := stream.read(1 << 20):
            parser.Parse(block)
    parser.Parse(b"", True)
    return not special_nodes


def _split_at_row_boundaries(
    archive: zipfile.ZipFile, sheet_path: str, chunk_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(rows_before, xml)`` for about ``chunk_bytes`` of whole rows at a time, prefixed with the sheet's opening tags."""
    with archive.open(sheet_path) as stream:
        rows_before, xml_prefix, buffer = 0, b"", stream.read(chunk_bytes)
        while block := stream.read(chunk_bytes):
            row_starts = [
                match.start() for match in _ROW_START_PATTERN.finditer(buffer)
            ]
            if len(row_starts) > 1:
                yield rows_before, xml_prefix + buffer[: row_starts[-1]]
                rows_before += len(row_starts) - 1
                xml_prefix, buffer = (
                    xml_prefix or buffer[: row_starts[0]],
                    buffer[row_starts[-1] :],
                )
            buffer += block
        yield rows_before, xml_prefix + buffer


def _parse_rows(
    row_number: int, xml: bytes, shared_strings: Sequence[str]
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's number and its non-empty cells, keyed by column number.

    Rows and cells without an explicit reference take the position after the previous one.
    """
    for row in _iter_row_elements(xml):
        ns = row.tag.removesuffix("row")
        row_number = _parse_small_int(row.get("r", ""), row_number + 1)
        column = 0
        cells = {}
        for cell in row.findall(f"{ns}c"):
            cell_ref = cell.get("r")
            cell_type = cell.get("t", "n")
            column = (
                _column_number(cell_ref.rstrip("0123456789"))
                if cell_ref
                else column + 1
            )
            inline_string = cell.find(f"{ns}is")
            value = (
                cell.findtext(f"{ns}v", "")
                if inline_string is None
                else _extract_text(inline_string, ns)
            )
            if cell_type == "s":
                index = _parse_small_int(value, len(shared_strings))
                value = shared_strings[index] if index < len(shared_strings) else ""
            if value and cell_type in _CELL_TYPES:
                cells[column] = _CELL_TYPES[cell_type] + value
        yield row_number, cells


def _iter_row_elements(xml: bytes, block_size: int = 2048) -> Iterator[Element]:
    """Lazily parse and yield row elements. The sheet's closing tags may be missing."""
    parser = XMLPullParser()
    for start in range(0, len(xml), block_size):
        parser.feed(xml[start : start + block_size])
        parser.flush()
        for _, element in parser.read_events():
            if element.tag.endswith("}row"):
                yield element
                element.clear()


def _extract_text(item: Element, ns: str) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic hints."""
    return item.findtext(f"{ns}t", "") + "".join(
        run.findtext(f"{ns}t", "") for run in item.findall(f"{ns}r")
    )


def _parse_small_int(text: str, default: int) -> int:
    return int(text) if text.isdecimal() and len(text) < 10 else default


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters[:3]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
