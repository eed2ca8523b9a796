"""A Spark data source for xlsx workbooks that reads each sheet of a large workbook as a separate partition.

    spark.dataSource.register(WorkbookSource)
    df = spark.read.format("xlsx").option("columns", '["invoice", "price"]').load("/inbox/*.xlsx")

Tasks read files directly from storage, decompress only their assigned sheets, and emit rows in batches while decoding.
Corruption may be detected after rows have been emitted, or by another task, so it is reported as a row with ``error``
set. Use ``statloom.sources.workbooks.drop_corrupt_file_rows`` to remove the rows read from corrupt files.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fnmatch import fnmatchcase
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from statloom.frames import make_names_unique
from statloom.runtime import DEFAULT_LIMITS
from statloom.sources import xlsx
from statloom.sources.files import resolve_arrow_path, open_input_file

METADATA_FIELDS = {
    "file_name": pa.string(),
    "sheet_no": pa.int32(),
    "sheet_name": pa.string(),
    "row_no": pa.int32(),
    "error": pa.string(),
}
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SheetDecoder:
    """Decodes sheets into rows of ``METADATA_FIELDS`` plus a string value for each header in ``columns``."""

    columns: tuple[str, ...]
    max_rows: int | None = None

    @property
    def schema(self) -> StructType:
        """The output schema. A header that collides with an earlier column name gets a trailing underscore."""
        return from_arrow_schema(self._arrow_schema)

    @property
    def _arrow_schema(self) -> pa.Schema:
        return pa.schema(
            [
                (name, METADATA_FIELDS.get(name, pa.string()))
                for name in make_names_unique([*METADATA_FIELDS, *self.columns])
            ]
        )

    def batches(
        self,
        file_name: str,
        content: bytes | BinaryIO,
        sheet_no: int | None = None,
        buffered: bool = False,
    ) -> Iterator[pa.RecordBatch]:
        """Yield record batches for one sheet or all sheets, ending with an error row if the file is corrupt.

        With ``buffered``, all batches are decoded up front, so a corrupt file yields only the error row.
        """
        try:
            batches = self._batched(self._rows(file_name, content, sheet_no))
            yield from list(batches) if buffered else batches
        except xlsx.CorruptWorkbookError as error:
            yield from self._batched(
                iter([self._report(file_name, None, None, None, str(error))])
            )

    def _rows(
        self, file_name: str, content: bytes | BinaryIO, target_sheet_no: int | None
    ) -> Iterator[tuple]:
        # Read two extra rows: the header, and one more to detect truncation.
        read_limit = None if self.max_rows is None else self.max_rows + 2
        for sheet_no, (sheet_name, rows) in enumerate(
            xlsx.iter_sheets(content, read_limit), 1
        ):
            if target_sheet_no not in (None, sheet_no):
                continue
            # For duplicate headers, use the leftmost column.
            header_positions = {
                header: position
                for position, header in sorted(next(rows, {}).items(), reverse=True)
            }
            positions = [header_positions.get(name) for name in self.columns]
            for row_no, cells in enumerate(rows, 1):
                if self.max_rows is None or row_no <= self.max_rows:
                    yield (
                        file_name,
                        sheet_no,
                        sheet_name,
                        row_no,
                        None,
                        *map(cells.get, positions),
                    )
                else:
                    yield self._report(
                        file_name,
                        sheet_no,
                        sheet_name,
                        self.max_rows,
                        "Later rows were left out.",
                    )

    def _report(self, *metadata: object) -> tuple:
        return metadata + (None,) * len(self.columns)

    def _batched(self, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk)], schema=self._arrow_schema
            )


def list_sheet_numbers(file: BinaryIO) -> list[int | None]:
    """Return the 1-based sheet numbers, or ``[None]`` for a corrupt file so that decoding reports the error."""
    try:
        return list(range(1, xlsx.count_sheets(file) + 1))
    except xlsx.CorruptWorkbookError:
        return [None]


def read_headers(content: bytes | BinaryIO) -> dict[str, int]:
    """Map each header to its leftmost column position across all sheets. Return ``{}`` for a corrupt workbook."""
    try:
        cells = [
            cell
            for _, rows in xlsx.iter_sheets(content)
            for cell in next(rows, {}).items()
        ]
    except xlsx.CorruptWorkbookError:
        return {}
    return {header: position for position, header in sorted(cells, reverse=True)}


class WorkbookSource(DataSource):
    """The ``xlsx`` data source. Takes a fully qualified path to a file, a directory or a file name glob.

    Options:
        columns: JSON list of headers to read. Defaults to the headers of the first readable workbook.
        maxRowsPerSheet: Row limit per sheet. Longer sheets are truncated and reported with an error row.
        workbookBytes: Files up to this size are packed into partitions of roughly this size, because task startup
            would take longer than decoding their sheets.
        files: JSON list with the name, path and size of each workbook. Can be used instead of the path.
    """

    @classmethod
    def name(cls) -> str:
        return "xlsx"

    def schema(self) -> StructType:
        return self._decoder().schema

    def reader(self, schema: StructType) -> DataSourceReader:
        decoder = self._decoder()
        if schema.simpleString() != decoder.schema.simpleString():
            raise ValueError(
                "Cells are read as text. Choose their headings with the option 'columns', not a schema."
            )
        partition_bytes = int(
            self.options.get("workbookBytes", DEFAULT_LIMITS["workbookBytes"])
        )
        return _WorkbookReader(self.options, decoder, partition_bytes)

    def _decoder(self) -> SheetDecoder:
        columns = (
            json.loads(self.options["columns"])
            if "columns" in self.options
            else self._first_headings()
        )
        return SheetDecoder(
            tuple(columns), json.loads(self.options.get("maxRowsPerSheet", "null"))
        )

    def _first_headings(self) -> list[str]:
        for _, path, _ in _listed(self.options):
            with open_input_file(path) as file:
                if header_positions := read_headers(file):
                    return sorted(
                        header_positions,
                        key=lambda header: (header_positions[header], header),
                    )
        return []


class _WorkbookReader(DataSourceReader):
    def __init__(
        self, options: Mapping[str, str], decoder: SheetDecoder, partition_bytes: int
    ) -> None:
        self._options = options
        self._decoder = decoder
        self._whole_bytes = partition_bytes

    def partitions(self) -> list[InputPartition]:
        """Plan partitions as lists of ``(name, path, sheet_no)``. Only large files are opened during planning."""
        splits, small_files, small_file_bytes = [], [], 0
        for name, path, size in _listed(self._options):
            if size > self._whole_bytes:
                with open_input_file(path) as file:
                    splits += [
                        [(name, path, sheet_no)]
                        for sheet_no in list_sheet_numbers(file)
                    ]
                continue
            if small_file_bytes + size > self._whole_bytes:
                splits.append(small_files)
                small_files, small_file_bytes = [], 0
            small_files.append((name, path, None))
            small_file_bytes += size
        return [InputPartition(split) for split in (*splits, small_files) if split] or [
            InputPartition([])
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for name, path, sheet_no in partition.value:
            with open_input_file(path) as file:
                yield from self._decoder.batches(name, file, sheet_no)


def _listed(options: Mapping[str, str]) -> list[tuple[str, str, int]]:
    """List each workbook as ``(name, path, size)``. Like Spark, skip names that start with ``.`` or ``_``."""
    if "files" in options:
        return json.loads(options["files"])
    directory, pattern = options["path"].rstrip("/"), "*"
    filesystem, path = resolve_arrow_path(directory)
    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        (directory, pattern), path = posixpath.split(directory), posixpath.dirname(path)
    file_infos = (
        entry
        for entry in filesystem.get_file_info(fs.FileSelector(path))
        if entry.is_file
    )
    return sorted(
        (f"{directory}/{entry.base_name}", f"{directory}/{entry.base_name}", entry.size)
        for entry in file_infos
        if entry.base_name == pattern
        or (fnmatchcase(entry.base_name, pattern) and entry.base_name[0] not in "._")
    )
