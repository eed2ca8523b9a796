"""Find record boundaries in delimited text. Runs inside the tasks of ``statloom.sources.ranges``.

A line terminator ends a record unless it is quoted, and the quote state depends on all preceding text. Only
odd-length runs of quotes change that state. At the start of a field, such a run toggles it. Anywhere else, it either
closes an open quote or is literal text, as in ``5" nail``. These rules match Python's ``csv`` module.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_QUOTE, _CR = b'"\r'
_SEARCH_BYTES = 16 * 1024


class Layout(NamedTuple):
    """A block's record start offsets, mask of quoted bytes, and final quote state."""

    starts: np.ndarray
    quoted: np.ndarray
    ends_inside: bool


@dataclass(frozen=True)
class Dialect:
    """A single-byte field separator and a set of single-byte line terminators."""

    sep: str = ","
    line_ends: bytes = b"\r\n"

    def layout(self, block: bytes, inside: bool) -> Layout:
        """Find the record starts and quoted bytes in a block of complete lines, skipping blank lines.

        ``inside`` indicates whether the block starts inside quotes.
        """
        data = np.frombuffer(block, np.uint8)
        terminators = list(self.line_ends)
        quote_offsets = np.flatnonzero(data == _QUOTE)
        run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        odd_run_offsets = quote_offsets[
            run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
        ]
        is_flip = (odd_run_offsets == 0) | np.isin(
            data[odd_run_offsets - 1], [ord(self.sep), *terminators]
        )
        flip_counts = np.cumsum(is_flip)
        states = np.r_[
            inside,
            (
                flip_counts
                - np.maximum.accumulate(np.where(is_flip, -inside, flip_counts))
            )
            % 2
            == 1,
        ]
        quoted = np.repeat(states, np.diff(np.r_[0, odd_run_offsets, len(data)]))

        line_starts = (
            np.flatnonzero(
                np.logical_or.reduce([data[:-1] == eol for eol in terminators])
                & ~quoted[:-1]
            )
            + 1
        )
        line_starts = line_starts if inside else np.r_[0, line_starts]
        first_bytes = data[line_starts]
        second_bytes = data.take(line_starts + 1, mode="clip")
        is_blank = np.isin(first_bytes, terminators) | (
            (first_bytes == _CR) & np.isin(second_bytes, terminators)
        )
        return Layout(line_starts[~is_blank], quoted, bool(states[-1]))


@dataclass
class RangeScan:
    """Scan statistics for a byte range, given an assumed initial quote state.

    ``start`` is the offset of the first record. The separator counts cover the text before it (``head``), the
    ``widest`` record that ends in the range, and the text after the last record start (``tail``).
    """

    inside: bool
    start: int | None = None
    records: int = 0
    head: int = 0
    widest: int = 0
    tail: int = 0

    def extend(self, offset: int, block: bytes, dialect: Dialect) -> None:
        """Update the quote state and statistics with the next block."""
        starts, quoted, self.inside = dialect.layout(block, self.inside)
        sep_offsets = np.flatnonzero(
            (np.frombuffer(block, np.uint8) == ord(dialect.sep)) & ~quoted
        )
        sep_counts = np.diff(
            np.r_[-self.tail, sep_offsets.searchsorted(starts), len(sep_offsets)]
        )
        if self.start is None and len(starts):
            self.start, self.head = offset + int(starts[0]), int(sep_counts[0])
        self.records += len(starts)
        self.widest, self.tail = int(sep_counts[:-1].max(initial=self.widest)), int(
            sep_counts[-1]
        )


class DelimitedFileReader:
    """Reads an open delimited file in line-aligned blocks of roughly ``block_bytes``."""

    def __init__(self, file: pa.NativeFile, dialect: Dialect, block_bytes: int) -> None:
        self._file = file
        self._size = file.size()
        self._dialect = dialect
        self._block_bytes = block_bytes
        self._line_end = re.compile(b"[" + dialect.line_ends + b"]")
        self._begin = (
            len(codecs.BOM_UTF8)
            if file.read_at(len(codecs.BOM_UTF8), 0) == codecs.BOM_UTF8
            else 0
        )

    def readings(self, start: int, stop: int) -> list[RangeScan]:
        """Scan the lines that start in a byte range under both initial quote states: unquoted, then quoted."""
        scans = [RangeScan(False), RangeScan(True)]
        for offset, block in self._blocks(start, stop, self._block_bytes):
            for scan in scans:
                scan.extend(offset, block, self._dialect)
        return scans

    def header(self) -> bytes:
        """Return the first record, including its line terminator."""
        chunk, _ = next(self.pieces(0, self._size, _SEARCH_BYTES))
        starts = self._dialect.layout(chunk, False).starts
        return chunk[starts[0] : starts[1] if len(starts) > 1 else None]

    def pieces(
        self, start: int, stop: int, block_bytes: int | None = None
    ) -> Iterator[tuple[bytes, int]]:
        """Yield chunks of complete records between two record boundaries, each with its record count."""
        buffer, record_count, inside = [], 0, False
        for _, block in self._blocks(start, stop, block_bytes or self._block_bytes):
            starts, _, inside = self._dialect.layout(block, inside)
            if len(starts) and record_count:
                yield b"".join([*buffer, block[: starts[0]]]), record_count
                buffer = []
                record_count = 0
                block = block[starts[0] :]
            buffer.append(block)
            record_count += len(starts)
        if record_count:
            yield b"".join(buffer), record_count

    def _blocks(
        self, start: int, stop: int, block_bytes: int
    ) -> Iterator[tuple[int, bytes]]:
        offset = self._line_start(start, stop)
        while offset < stop:
            end = self._line_start(min(offset + block_bytes, stop), self._size)
            yield offset, self._file.read_at(end - offset, offset)
            offset = end

    def _line_start(self, offset: int, stop: int) -> int:
        """Return the first line start at or after ``offset``, or ``stop`` if there is none before it."""
        if offset <= self._begin:
            return self._begin
        for position in range(offset - 1, stop, _SEARCH_BYTES):
            if match := self._line_end.search(
                self._file.read_at(_SEARCH_BYTES, position)
            ):
                return min(position + match.end(), stop)
        return stop
