"""Read large delimited files in parallel by byte range, even if they contain multiline fields.

Spark reads such a file in a single task, because a reader starting mid-file cannot know whether it is inside quotes.
Here, a first pass scans each range under both initial quote states and records the final states. A prefix scan over
those results gives each range's actual initial state, and therefore the offset and index of its first record (Ge et
al., 2019). A second pass then reads between record boundaries. No text is shuffled, and each task holds one block in
memory at a time, or one record if that is larger.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.frames import create_local_df
from statloom.runtime import limit, task_count
from statloom.sources.compressed import decompress_large_files
from statloom.sources.files import (
    StoredFile,
    list_files,
    escape_glob,
    open_input_file,
    opens_directly,
)
from statloom.sources.fingerprint import with_lineage, compute_input_fingerprint
from statloom.sources.quoting import Dialect, DelimitedFileReader
from statloom.sources.scratch import stash

_MIN_RANGE_BYTES = 256 * 1024
_BLOCK_BYTES = 2 * 1024 * 1024
# File extensions that Spark treats as compressed text, which cannot be read by byte range.
_COMPRESSED_SUFFIXES = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_RANGE_SCAN_SCHEMA = """
    range_no int, path string, size bigint,
    readings array<struct<inside: boolean, start: bigint, records: bigint, head: bigint, widest: bigint, tail: bigint>>
"""


class FileChunk(NamedTuple):
    """Consecutive records from a file, prefixed with its header. The header is record 0."""

    path: str
    first_record: int
    content: bytes


@dataclass(frozen=True)
class FileSplits:
    """Record-aligned splits of the large files at a location, with the remaining file paths in ``others``.

    A compressed file keeps its original path in ``spans`` but is read from its decompressed copy in ``copies``.
    """

    spans: DataFrame
    tasks: int
    dialect: Dialect
    block_bytes: int
    origin: str | None
    others: list[str]
    copies: Mapping[str, str]

    @classmethod
    def find(
        cls, spark: SparkSession, path: str, dialect: Dialect, unpack: bool = False
    ) -> FileSplits | None:
        """Compute splits for files larger than one range, or return None if no file can be split.

        Ranges are at most ``spark.statloom.rangeBytes``, or smaller if that improves parallelism. Compressed files
        go in ``others`` unless ``unpack`` is set and ``decompress_large_files`` selects them.
        """
        if len(dialect.sep.encode()) != 1 or limit(spark, "rangeBytes") <= 0:
            return None
        files = list_files(spark, path)
        decompressed = (
            decompress_large_files(spark, files, _compute_range_bytes(spark, files))
            if unpack
            else {}
        )
        files = [
            StoredFile(file.path, decompressed.get(file.path, file).size)
            for file in files
        ]
        range_bytes = _compute_range_bytes(spark, files)
        copies = {src: copy.path for src, copy in decompressed.items()}
        splittable = (
            file
            for file in files
            if file.path in copies or not file.path.endswith(_COMPRESSED_SUFFIXES)
        )
        large_files = [file for file in splittable if file.size > range_bytes]
        if not large_files or not opens_directly(large_files[0].path):
            return None
        block_bytes = min(range_bytes, _BLOCK_BYTES)
        ranges_df = _build_byte_ranges(spark, large_files, range_bytes)
        spans_df = stash(
            _resolve_record_spans(_scan_ranges(ranges_df, dialect, block_bytes, copies))
        )
        fingerprint = compute_input_fingerprint(spark.read.text(path))
        unsplit_paths = [
            escape_glob(file.path) for file in sorted(set(files) - set(large_files))
        ]
        return cls(
            spans_df,
            _cumulative_range_counts(large_files, range_bytes)[-1],
            dialect,
            block_bytes,
            fingerprint,
            unsplit_paths,
            copies,
        )

    def wider_than(self, max_fields: int) -> FileSplits:
        """Filter to the spans that may contain a record with more than ``max_fields`` fields."""
        candidates_df = self.spans.where(
            f"separators IS NULL OR separators >= {max_fields}"
        )
        return replace(self, spans=candidates_df, tasks=candidates_df.count())

    def read(
        self, parse_chunk: Callable[[FileChunk], pa.RecordBatch], schema: StructType
    ) -> DataFrame:
        """Read the splits into a DataFrame by applying ``parse_chunk`` to each chunk.

        The output of ``parse_chunk`` must depend only on the chunk and the schema.
        """
        dialect = self.dialect
        block_bytes = self.block_bytes
        copies = self.copies

        def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for span in _rows(batches):
                with open_input_file(copies.get(span["path"], span["path"])) as file:
                    reader, record_no = (
                        DelimitedFileReader(file, dialect, block_bytes),
                        span["first_record"],
                    )
                    header = reader.header()
                    for content, record_count in reader.pieces(
                        span["start"], span["stop"]
                    ):
                        yield parse_chunk(
                            FileChunk(
                                span["path"],
                                record_no,
                                header + content if record_no else content,
                            )
                        )
                        record_no += record_count

        partitioned_df = self.spans.repartitionById(
            max(self.tasks, 1), F.col("range_no")
        )
        return partitioned_df.mapInArrow(
            read_spans, with_lineage(schema, self.origin and f"{self.origin} {dialect}")
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _compute_range_bytes(spark: SparkSession, files: Sequence[StoredFile]) -> int:
    bytes_per_task = math.ceil(sum(file.size for file in files) / task_count(spark))
    return min(limit(spark, "rangeBytes"), max(bytes_per_task, _MIN_RANGE_BYTES))


def _cumulative_range_counts(files: Sequence[StoredFile], step: int) -> list[int]:
    return list(accumulate((math.ceil(file.size / step) for file in files), initial=0))


def _build_byte_ranges(
    spark: SparkSession, files: Sequence[StoredFile], step: int
) -> DataFrame:
    """Build a DataFrame with one row and one partition per byte range of each file."""
    range_counts = _cumulative_range_counts(files, step)
    files_df = create_local_df(
        spark,
        [(*file, n) for file, n in zip(files, range_counts)],
        "path string, size bigint, at int",
    )
    return (
        files_df.selectExpr(
            "*", f"posexplode(sequence(0L, size - 1, {step}L)) AS (index, start)"
        )
        .selectExpr(
            "at + index AS range_no",
            "path",
            "size",
            "start",
            f"least(start + {step}L, size) AS stop",
        )
        .repartitionById(range_counts[-1], F.col("range_no"))
    )


def _scan_ranges(
    ranges_df: DataFrame, dialect: Dialect, block_bytes: int, copies: Mapping[str, str]
) -> DataFrame:
    schema = StructType.fromDDL(_RANGE_SCAN_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            with open_input_file(copies.get(row["path"], row["path"])) as file:
                scans = DelimitedFileReader(file, dialect, block_bytes).readings(
                    row["start"], row["stop"]
                )
            yield pa.RecordBatch.from_pylist(
                [{**row, "readings": list(map(asdict, scans))}], arrow_schema
            )

    return ranges_df.mapInArrow(scan_partition, schema)


def _resolve_record_spans(scans_df: DataFrame) -> DataFrame:
    """Resolve range scans into spans that run from each range's first record to the next range's.

    ``separators`` is the maximum separator count of any record in the span, or null if unknown.

    A range either resets the quote state (its final state is independent of its initial state), preserves it, or
    flips it. A range's initial state is therefore the parity of the flips since the last reset. Each window
    partition holds one row per range of a file.
    """
    file_window = Window.partitionBy("path").orderBy("range_no")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_if_unquoted, end_if_quoted = (
        F.col("readings")[index].inside for index in (0, 1)
    )
    flips_before_reset = F.zeroifnull(
        F.max(F.when(end_if_unquoted == end_if_quoted, F.col("flips"))).over(preceding)
    )
    # A range's last record ends in the head of the next range, unless it extends past that range too.
    last_record_seps = F.col("tail") + F.lead(
        F.when(F.isnotnull("start"), F.col("head")), 1, 0
    ).over(file_window)
    return (
        scans_df.withColumn(
            "flips", F.zeroifnull(F.sum(end_if_unquoted.cast("int")).over(preceding))
        )
        .withColumn(
            "reading",
            F.get("readings", ((F.col("flips") - flips_before_reset) % 2).cast("int")),
        )
        .select("range_no", "path", "size", "reading.*")
        .withColumn("first_record", F.zeroifnull(F.sum("records").over(preceding)))
        .withColumn(
            "separators",
            F.when(
                last_record_seps.isNotNull(), F.greatest(last_record_seps, "widest")
            ),
        )
        .where("start IS NOT NULL")
        .withColumn("stop", F.coalesce(F.lead("start").over(file_window), "size"))
        .select("range_no", "path", "start", "stop", "first_record", "separators")
    )
