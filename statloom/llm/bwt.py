"""Column-wise suffix sorting of many short strings in external memory.

Implements the construction of Bauer, Cox and Rosone (2013), with longest common prefixes (LCP) as in Cox, Garofalo,
Rosone and Sciortino (2016). The index has one cell per suffix inserted so far, in sorted order. A cell holds the
symbol preceding the suffix (the Burrows-Wheeler transform) and the LCP length with the previous suffix. Each
iteration inserts one more symbol of every string while copying the index from one sequential file to the next.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np

from statloom.llm.arrays import lengths_to_offsets, range_minima
from statloom.llm.corpus import resolve_file_system

_SYMBOLS = np.arange(256, dtype=np.uint8)
_NO_STRING = -1


class SortedSuffixes(NamedTuple):
    """Suffixes in sorted order. ``common`` is the LCP length of each suffix with the previous one."""

    string: np.ndarray
    offset: np.ndarray
    common: np.ndarray


class _IndexUpdates(NamedTuple):
    """Cells to insert or update in the next index: new suffixes of a ``string``, and their successors."""

    row: np.ndarray
    common: np.ndarray
    string: np.ndarray


def sort_suffixes(
    strings: np.ndarray,
    lengths: np.ndarray,
    min_length: int,
    folder: str,
    chunk_cells: int = 1 << 17,
) -> SortedSuffixes:
    """Sort all suffixes of the rows of a byte matrix, and return those of at least ``min_length`` symbols.

    Row i is a string of ``lengths[i]`` symbols. Each string ends in a distinct sentinel, so no common prefix extends
    past its end. Only ``chunk_cells`` index cells are in memory at a time. Index files are written to a temporary
    subfolder of ``folder``, which is deleted afterwards.
    """
    longest_first = np.argsort(-lengths.astype(np.int64), kind="stable")
    lengths = lengths[longest_first].astype(np.int64)
    columns = np.ascontiguousarray(strings[longest_first].T)
    empty = np.zeros(0, np.int64)
    updates = _IndexUpdates(empty, empty, empty)
    n_active = 0
    rows, string_ids, offsets = empty, empty, empty

    with _IndexFiles(
        folder, np.uint16 if len(columns) < 255 else np.uint32, chunk_cells
    ) as index:
        for column in range(lengths.max(initial=0), -1, -1):
            # Strings become active when the scan reaches their end. Their empty suffixes sort before all others.
            activated = np.arange(n_active, np.count_nonzero(lengths >= column))
            n_active += len(activated)
            updates = _IndexUpdates(
                np.concatenate([activated, n_active + updates.row]),
                np.concatenate([np.zeros_like(activated), updates.common]),
                np.concatenate([activated, updates.string]),
            )
            is_new = updates.string != _NO_STRING
            new_rows, new_strings = updates.row[is_new], updates.string[is_new]
            is_long_enough = lengths[new_strings] - column >= min_length
            rows += np.searchsorted(new_rows - np.arange(n_active), rows, side="right")
            rows, string_ids = np.concatenate(
                [rows, new_rows[is_long_enough]]
            ), np.concatenate([string_ids, new_strings[is_long_enough]])
            offsets = np.concatenate(
                [offsets, np.full(len(rows) - len(offsets), column)]
            )

            preceding_symbols = (
                columns[column - 1][new_strings]
                if column
                else np.zeros(n_active, np.uint8)
            )
            chunks = index.rewrite(updates, new_rows, preceding_symbols)
            if column:
                updates = _extend_left(chunks, new_strings)
            else:
                order = np.argsort(rows)
                lcp = _get_lcp_at_rows(chunks, rows[order])
    return SortedSuffixes(longest_first[string_ids[order]], offsets[order], lcp)


class _IndexFiles:
    """File-backed index. Each cell stores the symbol in its low byte and the LCP length in the higher bytes."""

    def __init__(self, folder: str, cell_dtype: type, chunk_cells: int) -> None:
        self._system, root = resolve_file_system(folder)
        self._folder = f"{root}/index-{uuid.uuid4().hex}"
        self._cell = np.dtype(cell_dtype)
        self._chunk_cells = chunk_cells
        self._round = self._size = 0

    def __enter__(self) -> _IndexFiles:
        self._system.create_dir(self._folder)
        return self

    def __exit__(self, *_: object) -> None:
        self._system.delete_dir(self._folder)

    def rewrite(
        self, updates: _IndexUpdates, new_rows: np.ndarray, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Write the updated index to the next file, yielding each chunk and the positions of its new cells."""
        previous_path, self._round = f"{self._folder}/{self._round}", self._round + 1
        self._size += len(new_rows)
        with ExitStack() as stack:
            if self._round > 1:
                stack.callback(self._system.delete_file, previous_path)
                source = stack.enter_context(
                    self._system.open_input_stream(previous_path)
                )
            target = stack.enter_context(
                self._system.open_output_stream(f"{self._folder}/{self._round}")
            )
            for start in range(0, self._size, self._chunk_cells):
                bounds = start, min(start + self._chunk_cells, self._size)
                inserted, updated = slice(*np.searchsorted(new_rows, bounds)), slice(
                    *np.searchsorted(updates.row, bounds)
                )
                new_positions, updated_positions = (
                    new_rows[inserted] - start,
                    updates.row[updated] - start,
                )
                cells, is_existing = np.empty(bounds[1] - start, self._cell), np.ones(
                    bounds[1] - start, bool
                )
                cells[new_positions], is_existing[new_positions] = (
                    symbols[inserted],
                    False,
                )
                if len(new_positions) < len(cells):
                    cells[is_existing] = np.frombuffer(
                        source.read((len(cells) - len(new_positions)) * cells.itemsize),
                        self._cell,
                    )
                cells[updated_positions] = (
                    cells[updated_positions] & 255 | updates.common[updated] << 8
                )
                target.write(cells.view(np.uint8))
                yield cells, new_positions


def _extend_left(
    chunks: Iterator[tuple[np.ndarray, ...]], new_strings: np.ndarray
) -> _IndexUpdates:
    """Compute the index updates that extend each newly inserted suffix by its preceding symbol (LF mapping).

    Positions are relative to the non-empty suffixes. A suffix preceded by c maps to the bucket for c, at its cell's
    rank among the cells holding c. Its LCP with its neighbour there is one plus the minimum LCP between the two cells.
    """
    symbol_counts = np.zeros(256, np.int64)
    # Minimum LCP since each symbol's last occurrence; -1 for unseen symbols, so that their resulting LCP is 0.
    running_min_lcp = np.full(256, -1)
    chunk_updates, n_processed = [], 0
    for cells, new_positions in chunks:
        symbols = cells.astype(np.uint8)
        padded = np.append(cells, np.full(2, np.iinfo(cells.dtype).max, cells.dtype))
        by_symbol = np.argsort(symbols, kind="stable")
        bounds = np.append(
            np.searchsorted(symbols, _SYMBOLS, sorter=by_symbol), len(cells)
        )
        present = np.flatnonzero(np.diff(bounds))
        cell_string_ids = np.full(len(cells), _NO_STRING, np.int32)
        cell_string_ids[new_positions] = new_strings[
            n_processed : n_processed + len(new_positions)
        ]
        n_processed += len(new_positions)

        # A symbol's first cell in the chunk may follow a new cell in an earlier chunk, so it is always recomputed.
        needs_update = (cell_string_ids != _NO_STRING).take(by_symbol)
        needs_update[1:] |= needs_update[:-1].copy()
        needs_update[bounds[present]] = True
        indices = np.flatnonzero(needs_update)
        rows = by_symbol[indices]
        starts = by_symbol[indices - 1] + 1
        group_starts = np.searchsorted(indices, bounds[present])
        starts[group_starts] = 0
        lcp = (range_minima(padded, starts, rows + 1) >> 8).astype(np.int32)
        lcp[group_starts] = np.minimum(lcp[group_starts], running_min_lcp[present])
        symbol = symbols[rows]
        chunk_updates.append(
            (
                symbol,
                indices + (symbol_counts - bounds[:-1])[symbol],
                lcp + 1,
                cell_string_ids[rows],
            )
        )

        symbol_counts += np.diff(bounds)
        running_min_lcp = np.minimum(running_min_lcp, cells.min() >> 8)
        tail_starts = by_symbol[bounds[present + 1] - 1] + 1
        running_min_lcp[present] = (
            range_minima(padded, tail_starts, np.full_like(tail_starts, len(cells) + 1))
            >> 8
        )

    symbol, rank, lcp, string_ids = (
        np.concatenate(parts) for parts in zip(*chunk_updates)
    )
    order = np.argsort(symbol, kind="stable")
    return _IndexUpdates(
        (lengths_to_offsets(symbol_counts)[symbol] + rank)[order],
        lcp[order],
        string_ids[order],
    )


def _get_lcp_at_rows(
    chunks: Iterator[tuple[np.ndarray, ...]], rows: np.ndarray
) -> np.ndarray:
    lcp, start = np.zeros(len(rows), np.int64), 0
    for cells, _ in chunks:
        in_chunk = slice(*np.searchsorted(rows, [start, start + len(cells)]))
        lcp[in_chunk] = cells[rows[in_chunk] - start] >> 8
        start += len(cells)
    return lcp
