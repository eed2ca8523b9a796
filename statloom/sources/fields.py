"""Parse chunks of a large CSV file into fields. Runs inside the tasks of ``statloom.sources.ranges``."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyarrow import csv as arrow_csv

from statloom.sources.quoting import Dialect
from statloom.sources.ranges import FileChunk

_MAX_FIELD_SIZE = 2**31 - 1


def checked_fields(piece: FileChunk, names: Sequence[str], sep: str) -> pa.RecordBatch:
    """Parse a chunk and validate its header and field counts against ``names``.

    Each output row holds the fields, the raw record if it has too many fields, the file path, and a validity flag.
    Empty and missing fields are null, and invalid UTF-8 becomes U+FFFD. Raises ``ValueError`` on a header mismatch.
    """
    content = (
        piece.content
        if piece.content.isascii()
        else piece.content.decode(errors="replace").encode()
    )
    *columns, malformed = _parse_with_arrow(
        content, len(names), sep
    ) or _parse_by_record(content, len(names), sep)
    header = [
        (column[0].as_py() or name).lower() for column, name in zip(columns, names)
    ]
    if malformed[0].is_valid or header != [name.lower() for name in names]:
        raise ValueError(f"The header of {piece.path} is not {sep.join(names)}.")
    arrays = [
        *columns,
        malformed,
        pa.repeat(piece.path, len(malformed)),
        malformed.is_null(),
    ]
    return pa.record_batch(arrays, list(map(str, range(len(arrays)))))[1:]


def _parse_with_arrow(content: bytes, width: int, sep: str) -> list[pa.Array] | None:
    """Parse with Arrow, or return None if any record does not have ``width`` fields or contains a NUL byte.

    Arrow's vectorised search may stop at a NUL byte.
    """
    if b"\x00" in content:
        return None
    types = dict.fromkeys(map(str, range(width)), pa.string())
    try:
        table = arrow_csv.read_csv(
            pa.py_buffer(content),
            arrow_csv.ReadOptions(
                column_names=list(types), block_size=len(content) + 1, use_threads=False
            ),
            arrow_csv.ParseOptions(delimiter=sep, newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=types, null_values=[""], strings_can_be_null=True
            ),
        )
    except pa.ArrowInvalid:
        return None
    return [
        *(column.combine_chunks() for column in table.columns),
        pa.nulls(table.num_rows, pa.string()),
    ]


def _parse_by_record(content: bytes, width: int, sep: str) -> list[pa.Array]:
    csv.field_size_limit(_MAX_FIELD_SIZE)
    bounds = [*Dialect(sep).layout(content, inside=False).starts.tolist(), len(content)]
    records = [content[start:stop].decode() for start, stop in pairwise(bounds)]
    parsed = list(csv.reader(records, delimiter=sep))
    columns = [
        [fields[i] or None if i < len(fields) else None for fields in parsed]
        for i in range(width)
    ]
    malformed = [
        record.rstrip("\r\n") if len(fields) > width else None
        for record, fields in zip(records, parsed)
    ]
    return [pa.array(values, pa.string()) for values in (*columns, malformed)]
