"""Materialise intermediate DataFrames as Parquet in the shared folder.

Like a checkpoint, this truncates the lineage and survives executor loss. Unlike a checkpoint, the data is computed
only once, and downstream reads benefit from column pruning and row group skipping.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from statloom.runtime import get_shared_folder
from statloom.sources.files import HadoopFileSystem


class TempFolder:
    """A temporary folder, deleted when its ``with`` block exits or otherwise when Spark shuts down.

    ``parent`` defaults to the shared folder.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        self.spark = spark
        self.folder = f"{parent or get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
        self._files = HadoopFileSystem(spark, self.folder)
        self._files.make_temporary(self.folder)

    def __enter__(self) -> TempFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.remove(self.folder)

    def new_path(self) -> str:
        """Return a unique path inside the folder."""
        return f"{self.folder}/{uuid.uuid4().hex}"

    def stash(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the folder as Parquet and read it back."""
        path = self.new_path()
        renamed_df = df.toDF(*[f"c{index}" for index in range(len(df.columns))])
        renamed_df.write.parquet(path, compression="zstd")
        return self.spark.read.schema(renamed_df.schema).parquet(path).toDF(*df.columns)


def stash(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as temporary Parquet files that last until the application exits."""
    return TempFolder(df.sparkSession).stash(df)
