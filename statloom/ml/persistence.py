"""Persistence for fitted pipelines and for models whose fitted state includes a DataFrame."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Model, PipelineModel
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from statloom.sources.store import ResultStore


def save_pipeline(fitted: PipelineModel | None, store: ResultStore, name: str) -> None:
    """Publish a fitted pipeline as a single result. None means no model could be fitted and is recorded as untrained."""
    with store.publishing(name) as output_dir:
        if fitted:
            fitted.save(f"{output_dir}/pipeline")
        store.add_json(output_dir, {"trained": fitted is not None})


def saved_pipeline(store: ResultStore, name: str) -> PipelineModel | None:
    """Load a pipeline written by ``save_pipeline``, or return None if it was recorded as untrained."""
    return (
        PipelineModel.load(f"{store.path(name)}/pipeline")
        if store.read_json(name)["trained"]
        else None
    )


class TableModel(Model, MLReadable, MLWritable):
    """A model persisted in the standard MLlib layout: params under ``metadata`` and ``table`` under ``data``."""

    def __init__(self, table: DataFrame | None = None, **fitted: Any) -> None:
        super().__init__()
        self.table = table
        self._set(**fitted)

    def write(self) -> DefaultParamsWriter:
        return _TableModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableModelReader(cls)


class _TableModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/data")


class _TableModelReader(DefaultParamsReader):
    def load(self, path: str) -> TableModel:
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/data")
        return model
