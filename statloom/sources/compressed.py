"""Decompression of large text files that would otherwise cause straggler tasks.

A compressed stream is not splittable, but decompressing it is much faster than parsing it. One task therefore
decompresses each such file to the shared folder, and all tasks then parse the copy in byte ranges.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator, Sequence
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import SparkSession

from statloom.frames import create_local_df
from statloom.runtime import task_count
from statloom.sources.files import (
    HadoopFileSystem,
    StoredFile,
    resolve_arrow_path,
    open_input_file,
    opens_directly,
)
from statloom.sources.scratch import TempFolder

# Maps file extensions to PyArrow codec names, for the formats that both Spark and PyArrow support.
CODECS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}

_BUFFER_BYTES = 4 * 1024 * 1024


def decompress_large_files(
    spark: SparkSession, files: Sequence[StoredFile], least_bytes: int
) -> dict[str, StoredFile]:
    """Decompress each compressed file larger than both ``least_bytes`` and the per-core share of all ``files``.

    Returns the copies keyed by original path. There are always fewer copies than cores, and none for a folder of many
    similar-sized files, which already parallelises well. Nothing is decompressed on storage that PyArrow cannot
    access. Copies last for the lifetime of the application. A corrupt or truncated file raises an error.
    """
    least_bytes = max(
        least_bytes, sum(file.size for file in files) // task_count(spark)
    )
    paths = [
        file.path
        for file in files
        if file.size > least_bytes and file.path.endswith(tuple(CODECS))
    ]
    if not paths or not opens_directly(paths[0]):
        return {}
    folder = TempFolder(spark).folder
    HadoopFileSystem(spark, folder).write_text(f"{folder}/probe", "")
    if not opens_directly(f"{folder}/probe"):
        return {}

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in batches for path in batch["original"].to_pylist()
        ):
            yield pa.RecordBatch.from_pylist(
                [{"original": path, **_decompress_file(path, folder)._asdict()}]
            )

    paths_df = create_local_df(spark, zip(paths), "original string")
    decompressed_files = paths_df.mapInArrow(
        decompress_partition, "original string, path string, size bigint"
    ).collect()
    return {
        original: StoredFile(path, size) for original, path, size in decompressed_files
    }


def _decompress_file(path: str, folder: str) -> StoredFile:
    """Decompress a file to a unique path per attempt, so that a failed or retried task cannot corrupt the output."""
    output_path = f"{folder}/{uuid.uuid4().hex}"
    filesystem, arrow_path = resolve_arrow_path(output_path)
    with pa.CompressedInputStream(
        open_input_file(path), CODECS[PurePosixPath(path).suffix]
    ) as input_stream:
        with filesystem.open_output_stream(
            arrow_path, compression=None
        ) as output_stream:
            shutil.copyfileobj(input_stream, output_stream, _BUFFER_BYTES)
            return StoredFile(output_path, output_stream.tell())
