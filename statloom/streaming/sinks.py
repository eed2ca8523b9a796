"""Snapshot and append streaming sinks for a ``ResultStore``. Both resume from a checkpoint next to the output."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from statloom.frames import create_local_df
from statloom.runtime import task_count
from statloom.session import session_settings
from statloom.sources.files import HadoopFileSystem
from statloom.sources.store import ResultStore

_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming job.

    By default the job processes all available input and returns, which suits scheduled runs. If ``every`` is
    set to a trigger interval such as ``"1 minute"``, the job runs until its query is stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


def write_stream_snapshot(
    aggregated_df: DataFrame,
    store: ResultStore,
    name: str,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    every: str | None = None,
    growing_state: bool = False,
) -> DataFrame:
    """Overwrite the table ``name`` with a streaming aggregate after each micro-batch, and return the table.

    ``finish`` transforms the aggregate before each write. Writes are idempotent: a micro-batch retried after a
    failure publishes the same totals, so nothing is double counted. Set ``growing_state`` if the query's state
    grows with its input, for example when it tracks every row seen.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.write(name, finish(batch_df))
        store.retire(name)

    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    _run_query(writer, store, name, every, _state_settings(store.spark, growing_state))
    if store.current(name) is None:
        write_batch(create_local_df(store.spark, [], aggregated_df.schema), 0)
    return store.read(name)


def append_stream(
    df: DataFrame,
    store: ResultStore,
    name: str,
    partition_by: Sequence[str] = (),
    every: str | None = None,
) -> DataFrame:
    """Append a stream exactly once to the Parquet table in ``<root>/<name>``, and return the table."""
    table_path = f"{store.root}/{name}"
    writer = df.writeStream.format("parquet").option("path", table_path)
    _run_query(
        writer.partitionBy(*partition_by) if partition_by else writer,
        store,
        name,
        every,
        {},
    )
    if not HadoopFileSystem(store.spark, table_path).exists(table_path):
        return create_local_df(store.spark, [], df.schema)
    return store.spark.read.schema(df.schema).parquet(table_path)


def _state_settings(spark: SparkSession, growing_state: bool) -> dict[str, object]:
    """Default to RocksDB to keep growing state off-heap; otherwise cap state partitions at the core count."""
    if growing_state:
        return {
            _STATE_STORE_PROVIDER_KEY: spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            or _ROCKSDB_PROVIDER
        }
    return {
        _STATE_PARTITIONS_KEY: min(
            int(spark.conf.get(_STATE_PARTITIONS_KEY)), task_count(spark)
        )
    }


def _run_query(
    writer: DataStreamWriter,
    store: ResultStore,
    name: str,
    every: str | None,
    settings: Mapping,
) -> None:
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session configuration when it starts.
    with _QUERY_START_LOCK, session_settings(store.spark, settings):
        query = triggered_writer.option(
            "checkpointLocation", f"{store.root}/checkpoints/{name}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
