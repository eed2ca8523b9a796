"""Locate an input table in a folder and read it with its declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statloom.sources.compressed import CODECS
from statloom.sources.delimited import read_csv
from statloom.sources.files import HadoopFileSystem, escape_glob
from statloom.sources.schema import conform_to_schema
from statloom.sources.store import ResultStore

_TEXT_SUFFIXES = [
    extension + codec_suffix
    for codec_suffix in ("", *CODECS)
    for extension in (".csv", ".tsv")
]
_FORMAT_BY_SUFFIX = {".parquet": "parquet", **dict.fromkeys(_TEXT_SUFFIXES, "csv")}


@dataclass(frozen=True)
class Table:
    """An input table definition: name, DDL schema, CSV separator, and the date format used in string columns."""

    name: str
    columns: str
    sep: str = ","
    date_format: str = "yyyy-MM-dd"

    @property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self.columns)

    @property
    def csv_name(self) -> str:
        """The name under which a job saves this table as CSV."""
        return f"{self.name}_csv"

    def locate(self, spark: SparkSession, source: str) -> tuple[str, str] | None:
        """Return the table's path and format in ``source``, or None if it is not found.

        ``source`` is a folder containing ``<name>.parquet``, ``<name>.csv`` or ``<name>.tsv`` (each a file or
        a folder of files), the output folder of a job that loaded the table, or the table's own path. Text
        files may also have a ``.gz``, ``.bz2`` or ``.zst`` suffix.
        """
        source = str(source).rstrip("/")
        fs = HadoopFileSystem(spark, source)
        for suffix, file_format in _FORMAT_BY_SUFFIX.items():
            if source.endswith(suffix):
                return source, file_format
            if fs.exists(f"{source}/{self.name}{suffix}"):
                return f"{source}/{self.name}{suffix}", file_format
        store = ResultStore(spark, source)
        for name, file_format in ((self.name, "parquet"), (self.csv_name, "csv")):
            if path := store.current(name):
                return path, file_format
        return None

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the table with its declared schema. Raises ``SchemaError`` on missing or incompatible columns."""
        path, file_format = self._require(spark, source)
        if file_format == "csv":
            return read_csv(spark, path, self.schema, sep=self.sep)
        return self.conformed(spark.read.parquet(path))

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select, order and cast the columns of a batch or streaming DataFrame to match the declared schema."""
        return conform_to_schema(df, self.schema, self.name, self.date_format)

    def read_stream(
        self, spark: SparkSession, source: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the Parquet table as a stream of existing and newly arriving files."""
        path, file_format = self._require(spark, source)
        if file_format != "parquet":
            raise ValueError(
                f"Only Parquet tables can be streamed, but {path} is text."
            )
        has_files = bool(spark.read.schema(self.schema).parquet(path).inputFiles())
        reader = spark.readStream.schema(
            spark.read.parquet(path).schema if has_files else self.schema
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source accepts folders and globs but not single files; a {name} glob matches a file or a folder.
        folder, _, name = escape_glob(path).rpartition("/")
        return self.conformed(reader.parquet(f"{folder or '.'}/{{{name}}}"))

    def _require(self, spark: SparkSession, source: str) -> tuple[str, str]:
        location = self.locate(spark, source)
        if location is None:
            raise FileNotFoundError(f"There is no table {self.name} in {source}.")
        return location
