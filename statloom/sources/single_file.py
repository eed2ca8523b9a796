"""Write a DataFrame as a single CSV file, for tools that cannot read a folder of part files."""

from __future__ import annotations

import gzip
import os
import shutil
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.frames import any_of, col, create_local_df
from statloom.sources.files import (
    HadoopFileSystem,
    StoredFile,
    list_files,
    mounted_path,
    open_input_file,
    opens_directly,
)
from statloom.sources.scratch import TempFolder


def write_single_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a new UTF-8 CSV file with one header row. Nulls become empty fields, and quotes are escaped by doubling.

    Each task writes its rows to a part file. On a mounted file system, tasks also copy the parts to their offsets in
    the output file. Other storage allows only one writer per file, so the parts are concatenated sequentially.

    If ``path`` ends in ``.gz``, each task also compresses its part, since concatenated gzip streams are valid gzip.
    """
    spark = df.sparkSession
    gzipped = path.endswith(".gz")
    target_fs = HadoopFileSystem(spark, path)
    header = (
        spark.range(0, 1, 1, 1)
        .select(_record(map(F.lit, df.columns), sep))
        .first()[0]
        .encode()
        + b"\n"
    )
    with TempFolder(spark) as scratch:
        folder = scratch.new_path()
        scratch_fs = HadoopFileSystem(spark, scratch.folder)
        records_df = df.select(_record(map(col, df.columns), sep))
        records_df.write.text(
            folder, compression="gzip" if gzipped else "none", lineSep="\n"
        )
        scratch_fs.write_bytes(
            f"{folder}/header", gzip.compress(header, mtime=0) if gzipped else header
        )
        parts = list_files(spark, folder)
        if (local_path := mounted_path(target_fs.qualified(path))) and opens_directly(
            parts[0].path
        ):
            _copy_parts_at_offsets(spark, parts, Path(local_path))
        else:
            scratch_fs.concatenate([part.path for part in parts], target_fs, path)


def _record(values: Iterable[Column], sep: str) -> Column:
    def format_field(value: Column) -> Column:
        text = F.coalesce(value.cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(
            any_of(text.contains(special) for special in (sep, '"', "\r", "\n")), quoted
        ).otherwise(text)

    fields = [format_field(value) for value in values]
    # Quote an empty field in a single-column record so it is not mistaken for a blank line.
    return (
        F.concat_ws(sep, *fields)
        if len(fields) > 1
        else F.coalesce(F.nullif(fields[0], F.lit("")), F.lit('""'))
    )


def _copy_parts_at_offsets(
    spark: SparkSession, parts: Sequence[StoredFile], target: Path
) -> None:
    """Copy part files into ``target`` in parallel.

    Tasks are idempotent: a retry writes the same bytes to the same offset.
    """
    offsets = list(accumulate((part.size for part in parts), initial=0))
    target.parent.mkdir(parents=True, exist_ok=True)
    with target.open("xb") as file:
        file.truncate(offsets[-1])

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_input_file(row["path"]) as part, open(
                    os.open(target, os.O_WRONLY), "wb"
                ) as file:
                    file.seek(row["offset"])
                    shutil.copyfileobj(part, file)
            yield batch

    offsets_df = create_local_df(
        spark, zip((part.path for part in parts), offsets), "path string, offset bigint"
    )
    offsets_df.mapInArrow(copy_parts, offsets_df.schema).write.format("noop").mode(
        "append"
    ).save()
