"""Cluster runtime utilities: size limits, the shared folder, checkpoints and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from statloom.sources.files import HadoopFileSystem

T = TypeVar("T")

# Each limit can be overridden per session with ``spark.statloom.<name>``.
DEFAULT_LIMITS = {
    # Max rows per group for a single task to sort. Larger groups are range-partitioned.
    "windowRows": 100_000,
    # Max size of a broadcast lookup table. Larger tables use a shuffle join.
    # Also applies to forest models, but tasks read larger forests from the shared folder.
    "broadcastBytes": 32 * 1024 * 1024,
    # Max rows of an intermediate summary to collect to the driver. Larger ones are reduced on the cluster first.
    "collectRows": 200_000,
    # Max size of partial results to collect at once. Larger results are merged on the cluster first.
    "collectBytes": 256 * 1024 * 1024,
    # Max categorical levels to use as features or matrix axes. Higher cardinality is rejected.
    "levels": 20_000,
    # Max logistic model weights exchanged per pass. Above this, rare features' weights stay co-located with their rows.
    "sharedWeights": 20_000,
    # Max nodes in a tree model sent to every task. Larger models are rejected.
    "modelNodes": 1_000_000,
    # The same limit for trained classifier trees, whose nodes are far smaller. Larger forests score in multiple passes.
    "classifierNodes": 10_000_000,
    # Max rows times features for growing a subtree in a single task. Larger nodes are split across the cluster.
    "subtreeValues": 2_000_000,
    # Max bytes of a delimited file per task. Larger files are split into byte ranges; 0 disables splitting.
    "rangeBytes": 128 * 1024 * 1024,
    # Max size of a workbook decoded by a single task. Larger workbooks use one task per sheet.
    "workbookBytes": 1024 * 1024,
}

_BYTES_PER_SCAN_TASK = 128 * 1024 * 1024
_FOLDER_LOCK = threading.Lock()


def limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for a limit, falling back to ``DEFAULT_LIMITS``."""
    return int(spark.conf.get(f"spark.statloom.{name}", str(DEFAULT_LIMITS[name])))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    context = spark.sparkContext
    with _FOLDER_LOCK:
        if context.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            context.setCheckpointDir(
                configured_dir or _get_local_folder(context.master)
            )
        return context.getCheckpointDir()


def _get_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="statloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_output_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for a job with no output location."""
    return f"{get_shared_folder(spark)}/results-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, so that it is cheap to reuse and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage whose small input Spark would otherwise coalesce."""
    return spark.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table that has too few input files to parallelise per-row work across all cores.

    A table whose scan takes more than one wave of tasks is returned without a shuffle.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    num_tasks = task_count(spark)
    if not 0 < len(paths) <= num_tasks // 2:
        return df
    input_bytes = sum(
        HadoopFileSystem(spark, path).size(path) for path in map(unquote, paths)
    )
    return (
        df.repartition(num_tasks)
        if input_bytes <= num_tasks * _BYTES_PER_SCAN_TASK
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            name: pool.submit(_inherit_job_group(spark, action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def _inherit_job_group(spark: SparkSession, action: Callable[[], T]) -> Callable[[], T]:
    # With pinned thread mode disabled there is nothing to inherit, and PySpark returns its argument unchanged.
    decorator = inheritable_thread_target(spark)
    return decorator(action) if callable(decorator) else action
