"""Reading input files into a DataFrame of ``file_name`` and ``content`` for the bulk loaders."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.operators.joins import broadcast_if_small
from statloom.operators.shaping import union_all
from statloom.sources.delimited import FIRST_RECORD
from statloom.sources.files import HadoopFileSystem
from statloom.sources.quoting import Dialect
from statloom.sources.ranges import FileSplits
from statloom.sources.tables import Table

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_CHUNK_SCHEMA = f"path string, {FIRST_RECORD} bigint, content binary"


@dataclass(frozen=True)
class FileSource:
    """Input files of one type, stored either as rows of ``<name>.parquet`` or as raw files in the folder ``<name>``."""

    name: str
    content_type: str = "string"
    sep: str = ","

    @property
    def _table(self) -> Table:
        return Table(self.name, f"file_name string, content {self.content_type}")

    def read(self, spark: SparkSession, source: str, dated: bool = False) -> DataFrame:
        """Read one row per input file. ``dated`` adds ``delivered_at``, which is the modification time for raw files.

        Large raw text files are chunked into multiple rows; see ``delimited.FIRST_RECORD``. Raw binary files include
        ``path`` and ``length`` so they can be opened in place. Either way, no task has to hold a whole file in memory.
        """
        if self._is_loose(spark, source):
            files = self._loose_files(spark, f"{source}/{self.name}")
            date_columns = (
                [F.col("modificationTime").cast("timestamp_ntz").alias("delivered_at")]
                if dated
                else []
            )
            location_columns = (
                ["path", "length"] if self.content_type == "binary" else [FIRST_RECORD]
            )
            return self._as_table(
                files,
                *date_columns,
                *(F.col(name) for name in location_columns if name in files.columns),
            )
        table = (
            Table(self.name, f"{self._table.columns}, delivered_at timestamp_ntz")
            if dated
            else self._table
        )
        return table.read(spark, source)

    def read_stream(
        self, spark: SparkSession, source: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the input files as a stream that also picks up new files as they arrive."""
        if not self._is_loose(spark, source):
            return self._table.read_stream(spark, source, files_per_batch)
        reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._as_table(reader.load(f"{source}/{self.name}"))

    def _loose_files(self, spark: SparkSession, folder: str) -> DataFrame:
        files = spark.read.format("binaryFile").load(folder)
        ranges = self.content_type == "string" and FileSplits.find(
            spark, folder, Dialect(self.sep, line_ends=b"\n")
        )
        if not ranges:
            return files
        chunks = ranges.read(
            lambda chunk: pa.RecordBatch.from_pylist([chunk._asdict()]),
            StructType.fromDDL(_CHUNK_SCHEMA),
        )
        chunks = chunks.join(
            broadcast_if_small(files.select("path", "modificationTime")), "path"
        )
        unsplit_files = (
            [spark.read.format("binaryFile").load(ranges.others)]
            if ranges.others
            else []
        )
        return union_all([chunks, *unsplit_files]).fillna(0, FIRST_RECORD)

    def _is_loose(self, spark: SparkSession, source: str) -> bool:
        return HadoopFileSystem(spark, source).exists(f"{source}/{self.name}")

    def _as_table(self, files: DataFrame, *extra_columns: Column) -> DataFrame:
        return files.select(
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("content").cast(self.content_type).alias("content"),
            *extra_columns,
        )
