"""Parse cell text from a single xlsx file. Runs inside the tasks of ``statloom.sources.workbook_source``."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import islice
from typing import BinaryIO
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)
from xml.parsers import expat

# Exceptions raised by the zip and XML libraries for truncated, encrypted or otherwise corrupt files.
_LIBRARY_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    expat.ExpatError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Characters that are invalid in XML are escaped as _xHHHH_. Surrogate code points are left escaped.
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

_CHUNK_BYTES = 32 * 1024

# Maps column number to text for the non-empty cells of a row.
Cells = dict[int, str]


class CorruptWorkbookError(Exception):
    """Raised when a file is not a complete, valid xlsx workbook."""


@contextmanager
def _translate_read_errors() -> Iterator[None]:
    """Re-raise zip and XML errors as ``CorruptWorkbookError``.

    Cells are decoded outside this context so that decoder bugs are not reported as file corruption.
    """
    try:
        yield
    except _LIBRARY_ERRORS as error:
        raise CorruptWorkbookError(f"{type(error).__name__}: {error}") from error


def count_sheets(file: BinaryIO) -> int:
    """Return the number of sheets, reading only the workbook index."""
    with _translate_read_errors(), zipfile.ZipFile(file) as archive:
        return len(_read_workbook_index(archive)[1])


def iter_sheets(
    content: bytes | BinaryIO, max_rows: int | None = None
) -> Iterator[tuple[str, Iterator[Cells]]]:
    """Yield each sheet's name and a lazy iterator over up to ``max_rows`` non-empty rows, in tab order.

    A sheet is decompressed only if its rows are consumed. Only the shared strings are held in memory.
    """
    with _translate_read_errors():
        archive = zipfile.ZipFile(
            io.BytesIO(content) if isinstance(content, bytes) else content
        )
        strings_part, sheets = _read_workbook_index(archive)
    with archive:
        shared_strings = _SharedStrings(
            map(_extract_text, _iter_elements(archive, strings_part, "*", "si"))
            if strings_part
            else ()
        )
        for name, part in sheets:
            yield name, _rows(archive, part, shared_strings, max_rows)


class _SharedStrings:
    """The shared string table, stored in one contiguous buffer to use far less memory than a list."""

    def __init__(self, strings: Iterable[str]) -> None:
        self._encoded = bytearray()
        self._offsets = array("q", [0])
        for text in strings:
            self._encoded += text.encode()
            self._offsets.append(len(self._encoded))

    def __getitem__(self, index: str) -> str:
        try:
            start, stop = self._offsets[int(index) : int(index) + 2]
        except ValueError as error:
            raise CorruptWorkbookError(f"There is no shared string {index}.") from error
        return self._encoded[start:stop].decode()


def _read_workbook_index(
    archive: zipfile.ZipFile,
) -> tuple[str | None, list[tuple[str, str]]]:
    """Return the path of the shared strings part, if any, and the name and part path of each sheet."""
    workbook_part = _find_part_by_type(
        _read_relationships(archive, ""), "officeDocument"
    )
    if workbook_part is None:
        raise CorruptWorkbookError("The archive holds no workbook.")
    relationships = _read_relationships(archive, workbook_part)
    sheets = []
    for sheet in fromstring(archive.read(workbook_part)).iterfind("{*}sheets/{*}sheet"):
        (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
        sheets.append((sheet.attrib["name"], relationships[rel_id][1]))
    return _find_part_by_type(relationships, "sharedStrings"), sheets


def _rows(
    archive: zipfile.ZipFile,
    part: str,
    shared_strings: _SharedStrings,
    most: int | None,
) -> Iterator[Cells]:
    rows = filter(
        None,
        (
            _cells(row, shared_strings)
            for row in _iter_elements(archive, part, "*/{*}sheetData", "row")
        ),
    )
    yield from islice(rows, most)
    if next(rows, None):
        # Corruption past the row limit must still be detected. Parsing without handlers is fast.
        with _translate_read_errors(), archive.open(part) as stream:
            expat.ParserCreate().ParseFile(stream)


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of ``part``, keyed by relationship ID."""
    directory, name = posixpath.split(part)
    relationships = fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(directory, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in relationships
    }


def _find_part_by_type(
    relationships: dict[str, tuple[str, str]], part_type: str
) -> str | None:
    return next(
        (path for rel_type, path in relationships.values() if rel_type == part_type),
        None,
    )


def _iter_elements(
    archive: zipfile.ZipFile, part: str, parent_path: str, name: str
) -> Iterator[Element]:
    """Incrementally parse and yield the ``name`` children of ``parent_path``, removing them from the tree."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    chunk = True
    with _translate_read_errors(), archive.open(part) as stream:
        while chunk:
            if chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
            else:
                parser.close()
            for parent in document.iterfind(parent_path):
                parsed_children = parent[:-1] if chunk else parent[:]
                del parent[: len(parsed_children)]
                yield from (
                    child for child in parsed_children if child.tag.endswith("}" + name)
                )


def _cells(row: Element, shared_strings: _SharedStrings) -> Cells:
    cells, column_number = {}, 0
    namespace = row.tag.removesuffix("row")
    for cell in row:
        address = cell.get("r")
        column_number = _parse_column_number(address) if address else column_number + 1
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            value = "".join(
                _extract_text(item) for item in cell.iterfind(namespace + "is")
            )
        elif not raw_value or cell_type == "e":
            continue
        elif cell_type == "s":
            value = shared_strings[raw_value]
        elif cell_type == "n":
            value = _number_text(raw_value)
        elif cell_type == "b":
            value = str(raw_value == "1")
        else:
            value = raw_value
        if value:
            cells[column_number] = value
    return cells


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _number_text(raw_value: str) -> str:
    """Format a number so that a code such as 85123 does not become 85123.0. Non-numeric text is unchanged."""
    if raw_value.removeprefix("-").isdigit():
        return raw_value
    try:
        number = float(raw_value)
    except ValueError:
        return raw_value
    return str(int(number)) if number.is_integer() else repr(number)


def _extract_text(item: Element) -> str:
    """Extract a plain or rich text string, ignoring child elements that hold phonetic hints."""
    fragments = []
    for child in item:
        if child.tag.endswith("}t"):
            fragments.append(child.text or "")
        elif child.tag.endswith("}r"):
            fragments.append(child.findtext("{*}t") or "")
    return _ESCAPED_CHARACTER.sub(
        lambda match: chr(int(match[1], 16)), "".join(fragments)
    )
