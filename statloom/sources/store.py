"""A versioned output store for named tables and models, each replaced atomically."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statloom.frames import create_local_df
from statloom.runtime import run_concurrently, new_output_path
from statloom.sources.files import HadoopFileSystem

_VERSION_PATTERN = re.compile(r"v\d{8}")
_PUBLISHED = "_PUBLISHED"
_COLUMNS = "_COLUMNS"
_DOCUMENT_FILE_NAME = "document.json"

# Maps table names to builder functions so that the tables can be built concurrently.
Reports = Mapping[str, Callable[[], DataFrame]]


class ResultStore:
    """Named, versioned results under one root folder.

    Each write goes to a new ``<root>/<name>/v<number>`` and is published by a marker file once it is
    complete. Reads return the latest published version. Writes are therefore atomic: readers never see
    partial output, a failed run leaves the previous version in place, and a job can overwrite a table
    that it is reading. Versions from earlier runs are never deleted; see ``superseded``.

    ``root`` defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root or new_output_path(spark)).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._schemas: dict[str, StructType] = {}
        self._own_versions: dict[str, list[str]] = defaultdict(list)

    def names(self) -> list[str]:
        """List the names of results that have a published version."""
        return sorted(
            name for name in self._files.names(self.root) if self.current(name)
        )

    def current(self, name: str) -> str | None:
        """Return the path of a result's latest published version, or None if it has none."""
        folders = (
            f"{self.root}/{name}/{version}"
            for version in reversed(self._versions(name))
        )
        return next(
            (
                folder
                for folder in folders
                if self._files.exists(f"{folder}/{_PUBLISHED}")
            ),
            None,
        )

    def path(self, name: str) -> str:
        """Return the path of a result's latest published version, or raise ``FileNotFoundError``."""
        folder = self.current(name)
        if folder is None:
            raise FileNotFoundError(
                f"There is no finished result '{name}' in {self.root}."
            )
        return folder

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield the path for a new version of ``name``, and publish it if the block exits without error."""
        versions = self._versions(name)
        folder = (
            f"{self.root}/{name}/v{int(versions[-1][1:]) + 1 if versions else 1:08d}"
        )
        yield folder
        self._files.write_text(f"{folder}/{_PUBLISHED}", "")
        self._own_versions[name].append(folder)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as Parquet and read it back."""
        with self.publishing(name) as folder:
            (df.coalesce(1) if df.isLocal() else df).write.parquet(folder)
        self._schemas[folder] = df.schema
        return self._table(folder)

    def adopt(self, name: str, staging_path: str, schema: StructType) -> DataFrame:
        """Publish Parquet files that this run staged in the store, without copying them.

        Only the columns in ``schema`` are exposed.
        """
        if not self._files.exists(staging_path):
            return self.write(name, create_local_df(self.spark, [], schema))
        with self.publishing(name) as folder:
            self._files.move(staging_path, folder)
            self._files.write_text(f"{folder}/{_COLUMNS}", schema.json())
        return self._table(folder)

    def write_all(self, reports: Reports) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def write_report(name: str) -> DataFrame:
            return self.write(name, reports[name]())

        return run_concurrently(
            self.spark, {name: partial(write_report, name) for name in reports}
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table."""
        return self._table(self.path(name))

    def write_json(self, name: str, document: Any) -> None:
        """Publish a small JSON document, such as a fitted model."""
        with self.publishing(name) as folder:
            self.add_json(folder, document)

    def add_json(self, folder: str, document: Any) -> None:
        """Add a JSON document to a version that is being published, for ``read_json`` to load later."""
        self._files.write_text(
            f"{folder}/{_DOCUMENT_FILE_NAME}", json.dumps(document, indent=1)
        )

    def read_json(self, name: str) -> Any:
        """Read the latest published version of a JSON document."""
        return json.loads(
            self._files.read_text(f"{self.path(name)}/{_DOCUMENT_FILE_NAME}")
        )

    def retire(self, name: str, keep: int = 3) -> None:
        """Delete versions written by this instance, retaining the latest ``keep`` (at least one)."""
        own_versions = self._own_versions[name]
        while len(own_versions) > max(keep, 1):
            self._files.remove(own_versions.pop(0))

    def superseded(self) -> list[str]:
        """List the paths of all superseded versions, for use by a retention job."""
        current = {name: self.path(name) for name in self.names()}
        folders = (
            (name, f"{self.root}/{name}/{version}")
            for name in current
            for version in self._versions(name)
        )
        return [folder for name, folder in folders if folder < current[name]]

    def _versions(self, name: str) -> list[str]:
        return sorted(
            filter(_VERSION_PATTERN.fullmatch, self._files.names(f"{self.root}/{name}"))
        )

    def _table(self, folder: str) -> DataFrame:
        schema = self._schemas.get(folder)
        if schema is None and self._files.exists(f"{folder}/{_COLUMNS}"):
            schema = StructType.fromJson(
                json.loads(self._files.read_text(f"{folder}/{_COLUMNS}"))
            )
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            folder
        )
