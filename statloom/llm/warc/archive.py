"""Read and write folders of WARC files that are byte-identical regardless of input order or partitioning.

Records are sorted by URL and sharded at exact byte counts, unlike Spark's sampling-based range partitioning. Each
file is written under a temporary name and renamed when complete. Task retries are idempotent: they write the same
bytes to the same paths. The manifest is written last, and readers ignore any file that it does not list.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.llm.corpus import resolve_file_system, deduplicate_by_id, workspace
from statloom.llm.warc.records import (
    PAGE_SCHEMA,
    DamagedArchiveError,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from statloom.llm.words import encode_utf8
from statloom.operators.groups import PRECEDING_COUNT_COL, GroupedTable
from statloom.operators.joins import join_lookup, is_broadcastable
from statloom.sources.files import HadoopFileSystem, escape_glob
from statloom.sources.scratch import TempFolder

_MANIFEST_NAME = "manifest"
_MANIFEST_SCHEMA = (
    "file_name string, shard int, n_records bigint, n_bytes bigint, sha256 string"
)
_MAX_SHARDS = 100_000
# Maximum file size recommended by the WARC standard.
_MAX_FILE_BYTES = 10**9
# Approximate size of a record's headers.
_HEADER_BYTES = 500
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Layout:
    """Sharding and file layout options for an archive.

    A shard holds about ``shard_bytes`` of uncompressed records, or more if there would be over 100,000 shards.
    A file rolls over before its compressed size would exceed ``file_bytes``, but always holds at least one page. The
    default limit is an eighth of a shard, capped at 1 GB, so a shard of web pages spans a few files at any scale.
    Payloads smaller than ``min_revisit_bytes`` are not deduplicated. All records are timestamped with ``date``.
    """

    prefix: str = "pages"
    date: str = "1970-01-01T00:00:00Z"
    shard_bytes: int = 8 << 20
    file_bytes: int | None = None
    min_revisit_bytes: int = 0
    compression_level: int = 6

    def sized_for(self, total_bytes: int) -> Layout:
        """Return a copy with shard and file sizes resolved for ``total_bytes`` of records."""
        shard_bytes = max(self.shard_bytes, total_bytes // _MAX_SHARDS + 1)
        file_bytes = self.file_bytes or min(shard_bytes // 8, _MAX_FILE_BYTES)
        return replace(self, shard_bytes=shard_bytes, file_bytes=file_bytes)


def write_warc(pages: DataFrame, folder: str, layout: Layout = Layout()) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a new or empty folder, and return the manifest.

    Among pages with identical payloads, the one with the largest id is written as a response record and the rest as
    revisit records. A null ``html`` becomes an empty payload. A null or empty ``url`` becomes ``urn:page:<id>``, and
    pages with the same URL are ordered by id. Rows with a null id are dropped, and the rest are deduplicated by id,
    keeping the greatest ``html``. Empty input produces an empty manifest. Executors must be able to access the folder
    through PyArrow.

    A page is never split across records, even if its file then exceeds the size limit. Extra columns are ignored
    regardless of their names.
    """
    spark = pages.sparkSession
    fs = HadoopFileSystem(spark, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty.")
    folder = fs.qualified(folder)
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        encode_utf8("url").alias("url"),
        encode_utf8("html").alias("payload"),
    )
    pages = deduplicate_by_id(pages, "page_id", "payload", "url")

    with workspace(spark) as scratch:
        page_index = scratch.stash(
            pages.selectExpr(
                "url",
                "page_id",
                "length(payload) AS size",
                "unhex(sha2(payload, 256)) AS digest",
            )
        )
        record_sizes = page_index.select(
            "url",
            "page_id",
            (F.col("size").cast("bigint") + _HEADER_BYTES).alias("size"),
        )
        layout = layout.sized_for(record_sizes.agg(F.sum("size")).first()[0] or 0)
        boundaries = _shard_boundaries(record_sizes, layout.shard_bytes, scratch)
        # Each revisit marker row sorts immediately before its page, which avoids a join involving the payloads.
        records = (
            pages.unionByName(
                _find_revisit_pages(page_index, layout.min_revisit_bytes),
                allowMissingColumns=True,
            )
            .withColumn("shard", _shard_id_column(spark, boundaries))
            .repartitionById(len(boundaries) + 1, F.col("shard"))
            .sortWithinPartitions("url", "page_id", F.col("original").isNull())
        )
        write_partition = partial(
            _write_shards,
            folder=folder,
            layout=layout,
            schema=_arrow_schema(_MANIFEST_SCHEMA),
        )
        manifest = scratch.stash(records.mapInArrow(write_partition, _MANIFEST_SCHEMA))
        manifest.coalesce(1).sortWithinPartitions("file_name").write.json(
            f"{folder}/{_MANIFEST_NAME}"
        )
    fs.write_text(f"{folder}/{_MANIFEST_NAME}/_COMMITTED", "")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive's manifest: ``file_name``, ``shard``, ``n_records``, ``n_bytes`` and ``sha256``."""
    if not HadoopFileSystem(spark, folder).exists(
        f"{folder}/{_MANIFEST_NAME}/_COMMITTED"
    ):
        raise FileNotFoundError(f"There is no finished archive in {folder}.")
    return spark.read.json(
        escape_glob(f"{folder}/{_MANIFEST_NAME}"), _MANIFEST_SCHEMA, mode="FAILFAST"
    )


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Stream an archive's files into a DataFrame with one row per page. Raises on any length or digest mismatch.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``,
    ``payload`` and ``file_name``. ``payload`` is null for revisit records, and for all rows if ``payloads`` is false.
    """
    manifest = read_manifest(spark, folder)
    schema_ddl = f"{PAGE_SCHEMA}, file_name string"
    qualified_path = HadoopFileSystem(spark, folder).qualified(folder)
    read_partition = partial(
        _read_files,
        folder=qualified_path,
        payloads=payloads,
        schema=_arrow_schema(schema_ddl),
    )
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema_ddl
    )


def _arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def _find_revisit_pages(page_index: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with duplicate payloads, each with its ``original``: the matching page with the largest id."""
    eligible = page_index.where(F.col("size") >= min_bytes)
    original = F.max(F.struct("page_id", "url")).alias("original")
    originals = eligible.groupBy("digest").agg(
        original, F.count("page_id").alias("copies")
    )
    duplicates = join_lookup(eligible, originals.where("copies > 1"), ["digest"])
    return duplicates.where("page_id != original.page_id").select(
        "url", "page_id", "original"
    )


def _shard_boundaries(
    record_sizes: DataFrame, shard_bytes: int, scratch: TempFolder
) -> list[tuple[bytes, int]]:
    """Return the starting (URL, page id) key of every shard except the first.

    The boundaries are sent to every task, so adjacent shards are merged until the list is small enough to broadcast.
    """
    ranked = GroupedTable.of(record_sizes).rank("url", "page_id", weight="size").rows()
    start_keys = ranked.groupBy(
        F.expr(f"{PRECEDING_COUNT_COL} div {shard_bytes} AS shard")
    )
    start_keys = start_keys.agg(
        F.min(F.struct("url", "page_id")).alias("first")
    ).select("shard", "first.*")
    start_keys = scratch.stash(start_keys.where("shard > 0"))
    merge_factor = 1
    while not is_broadcastable(
        boundaries := start_keys.where(F.col("shard") % merge_factor == 0).drop("shard")
    ):
        merge_factor *= 2
    return sorted((bytes(url), page_id) for url, page_id in boundaries.collect())


def _shard_id_column(
    spark: SparkSession, boundaries: list[tuple[bytes, int]]
) -> Column:
    broadcast_boundaries = spark.sparkContext.broadcast(boundaries)

    def assign_shard_ids(urls, page_ids):
        return pa.array(
            [
                bisect_right(broadcast_boundaries.value, key)
                for key in zip(urls.to_pylist(), page_ids.to_pylist())
            ],
            pa.int32(),
        )

    return F.arrow_udf(assign_shard_ids, "int")("url", "page_id")


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, layout: Layout, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        entries = _write_files(
            _compress_records(shard_rows, layout), folder, shard, layout
        )
        yield pa.RecordBatch.from_pylist(list(entries), schema)


def _compress_records(rows: Iterable[dict], layout: Layout) -> Iterator[bytes]:
    original = None
    for row in rows:
        if row["original"] is None:
            yield _to_gzip_member(
                build_page_record(
                    row["page_id"], row["url"], row["payload"], layout.date, original
                ),
                layout,
            )
        original = row["original"]


def _to_gzip_member(record: bytes, layout: Layout) -> bytes:
    """Compress a record as a separate gzip member, so that readers can seek to it."""
    return gzip.compress(record, layout.compression_level, mtime=0)


def _write_files(
    members: Iterator[bytes], folder: str, shard: int, layout: Layout
) -> Iterator[dict]:
    """Write one shard's records, and yield the manifest entry of each file."""
    fs, root = resolve_file_system(folder)
    fs.create_dir(root)
    member = next(members, None)
    file_counter = count()
    while member is not None:
        name = f"{layout.prefix}-{shard:05d}-{next(file_counter):05d}.warc.gz"
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
        warcinfo = _to_gzip_member(build_warcinfo_record(name, layout.date), layout)
        checksum = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        num_records = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as file:
            file.write(warcinfo)
            while member is not None and (
                not num_records or size + len(member) <= layout.file_bytes
            ):
                file.write(member)
                checksum.update(member)
                size, num_records, member = (
                    size + len(member),
                    num_records + 1,
                    next(members, None),
                )
        fs.move(temp_path, f"{root}/{name}")
        yield {
            "file_name": name,
            "shard": shard,
            "n_records": num_records,
            "n_bytes": size,
            "sha256": checksum.hexdigest(),
        }


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, payloads: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for page in _read_file(folder, entry):
            rows.append(
                page
                | {"file_name": entry["file_name"]}
                | ({} if payloads else {"payload": None})
            )
            buffered_bytes += page["payload_bytes"] + _HEADER_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_file(folder: str, entry: dict) -> Iterator[dict]:
    fs, root = resolve_file_system(folder)
    with fs.open_input_stream(f"{root}/{entry['file_name']}", compression=None) as file:
        reader = _ChecksumReader(file)
        try:
            yield from read_pages(gzip.GzipFile(fileobj=reader, mode="rb"))
        except (EOFError, gzip.BadGzipFile, zlib.error, UnicodeDecodeError) as error:
            raise DamagedArchiveError(
                f"{entry['file_name']} cannot be decompressed: {error}"
            ) from error
    if reader.checksum.hexdigest() != entry["sha256"]:
        raise DamagedArchiveError(
            f"{entry['file_name']} is not the file that the manifest lists."
        )


class _ChecksumReader(io.RawIOBase):
    """A stream wrapper that computes a running SHA-256 checksum of the bytes read."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        self.checksum = hashlib.sha256()

    def read(self, size: int | None = None) -> bytes:
        data = self._stream.read(size)
        self.checksum.update(data)
        return data
