"""Matrix operations on DataFrame rows, one Arrow batch at a time.

Cross products, Newton steps and distances to many centroids would take hundreds of SQL expressions each, but
are a single matrix product per batch. Spark still partitions the rows and combines the partial results.
"""

from __future__ import annotations

import gc
import math
import operator
import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate, groupby
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.runtime import limit, get_shared_folder

B = TypeVar("B")
R = TypeVar("R")
T = TypeVar("T")

# Maximum number of partial results merged by a single task or by the driver.
_MAX_PARTIAL_RESULTS = 128
# A fit takes hundreds of passes. If one pass's partial results exceed this size in total, the executors merge them.
_BYTES_PER_PASS = 1 << 20
# In a multi-pass aggregation with at most this many tasks, a merge stage would take as long as the pass itself.
_SMALL_TASK_COUNT = 2
_MATRICES_PER_SUMMARY = 8
_UPDATES_PER_CHECKPOINT = 25
_PACKED_SCHEMA = "packed binary"


def select_matrix_columns(df: DataFrame, columns: Iterable[Column]) -> DataFrame:
    """Select the given numeric expressions and name them by position (``x0``, ``x1``, ...)."""
    columns = list(columns)
    return df.select(columns).toDF(*[f"x{index}" for index in range(len(columns))])


def to_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert Arrow columns to a column-major matrix of doubles, with nulls as NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    ).T


def require_complete(matrix: np.ndarray) -> np.ndarray:
    """Return the matrix unchanged, or raise ``ValueError`` if it contains a missing or non-finite value."""
    if not np.isfinite(matrix).all():
        raise ValueError(
            "A value that the model needs is missing. Drop or fill incomplete rows first."
        )
    return matrix


def reduce_batches(
    df: DataFrame,
    summarise: Callable[[np.ndarray], T],
    merge: Callable[[T, T], T] = operator.add,
) -> T | None:
    """Summarise each batch of an all-numeric DataFrame and merge the summaries. Return None if it is empty.

    A summary may be as large as a few n-by-n matrices, where n is the number of columns in ``df``.
    """
    summary_bytes = _MATRICES_PER_SUMMARY * 8 * len(df.columns) ** 2
    return _tree_reduce(
        df,
        lambda batches: map(summarise, _iter_matrices(batches)),
        merge,
        summary_bytes,
    )


class CachedBlocks(Generic[B]):
    """A DataFrame cached on the executors as blocks of NumPy arrays, for iterative fitting.

    Use it as a context manager. Blocks lost with an executor are recomputed from the DataFrame. They are stored in
    an RDD because a fit takes hundreds of passes, and query planning would often take longer than the pass itself.
    """

    def __init__(self, df: DataFrame, prepare: Callable[[pa.RecordBatch], B]) -> None:
        serialised_df = df.mapInArrow(
            lambda batches: _pack(
                prepare(batch) for batch in batches if batch.num_rows
            ),
            _PACKED_SCHEMA,
        )
        self._spark, self._updates = df.sparkSession, 0
        self._blocks = serialised_df.rdd.map(lambda row: pickle.loads(row.packed))
        self._outdated: list[RDD] = []

    def __enter__(self) -> CachedBlocks[B]:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_: object) -> None:
        self._outdated.append(self._blocks)
        self._release()

    def sum(
        self,
        summarise: Callable[[B], T],
        merge: Callable[[T, T], T] = operator.add,
        summary_bytes: int = 1,
        finalise: Callable[[T], R] = lambda total: total,
    ) -> R | None:
        """Sum ``summarise`` over all blocks in one pass. Set ``summary_bytes`` if a summary can be large.

        Large summaries are merged on the executors, and only the result of ``finalise`` on their sum is collected.
        """
        return self._total(
            partial(_reduce_blocks, summarise, merge), merge, summary_bytes, finalise
        )

    def tally(self, numbers: Callable[[B], np.ndarray], size: int) -> np.ndarray | None:
        """Count the occurrences of each integer below ``size`` in ``numbers(block)`` over all blocks, in one pass."""

        def count_partition(blocks: Iterator[B]) -> list[np.ndarray]:
            counts = np.zeros(size, np.int64)
            for block in blocks:
                np.add.at(counts, numbers(block), 1)
            return [counts]

        return self._total(count_partition, operator.add, 8 * size, np.asarray)

    def update(self, transform: Callable[[B], B]) -> None:
        """Apply ``transform`` to each block lazily, during the next pass. Periodic checkpoints truncate the lineage."""
        self._outdated.append(self._blocks)
        self._blocks = self._blocks.map(transform).persist(StorageLevel.MEMORY_AND_DISK)
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            get_shared_folder(self._spark)
            self._blocks.checkpoint()

    def regroup(
        self,
        split_blocks: Callable[[Iterator[B]], Iterable[tuple[int, T]]],
        combine_chunks: Callable[[list[T]], Iterable],
        tasks: int,
    ) -> None:
        """Shuffle the rows into new blocks lazily, during the next pass.

        ``split_blocks`` splits a partition's blocks into (target partition, chunk) pairs. In each target partition,
        ``combine_chunks`` builds new blocks from all of its chunks, which are ordered by source partition.
        """

        def emit_chunks(source_id: int, blocks: Iterator[B]) -> Iterator[tuple]:
            return (
                (target_id, (source_id, index, chunk))
                for index, (target_id, chunk) in enumerate(split_blocks(blocks))
            )

        def rebuild_blocks(records: Iterator[tuple]) -> Iterable:
            chunks = [chunk for *_, chunk in sorted(records)]
            return combine_chunks(chunks) if chunks else []

        self._outdated.append(self._blocks)
        shuffled_rdd = self._blocks.mapPartitionsWithIndex(emit_chunks).partitionBy(
            tasks, int
        )
        self._blocks = (
            shuffled_rdd.values()
            .mapPartitions(rebuild_blocks)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )

    def _total(
        self,
        aggregate_partition: Callable[[Iterator[B]], Iterable[T]],
        merge: Callable[[T, T], T],
        summary_bytes: int,
        finalise: Callable[[T], R],
    ) -> R | None:
        partials = self._partials(aggregate_partition)
        num_partitions = partials.getNumPartitions()
        fan_in = _max_collectable_partials(self._spark, summary_bytes)
        if num_partitions <= min(fan_in, _BYTES_PER_PASS // summary_bytes):
            results = [
                finalise(total)
                for _, total in _merge_in_order(merge, partials.collect())
            ]
        else:
            while num_partitions > 1:
                num_partitions = math.ceil(num_partitions / max(fan_in, 2))
                partials = partials.repartition(num_partitions).mapPartitions(
                    partial(_merge_in_order, merge)
                )
            results = partials.values().map(finalise).collect()
        self._release()
        return results[0] if results else None

    def _partials(
        self, aggregate_partition: Callable[[Iterator[B]], Iterable[T]]
    ) -> RDD[tuple[int, T]]:
        def aggregate_with_index(
            partition_id: int, blocks: Iterator[B]
        ) -> list[tuple[int, T]]:
            _exclude_modules_from_gc()
            return [(partition_id, total) for total in aggregate_partition(blocks)]

        return self._blocks.mapPartitionsWithIndex(aggregate_with_index)

    def _release(self) -> None:
        while self._outdated:
            self._outdated.pop().unpersist()


class CachedMatrix(CachedBlocks[np.ndarray]):
    """``CachedBlocks`` for an all-numeric DataFrame, where each block is a matrix of rows."""

    def __init__(self, df: DataFrame) -> None:
        super().__init__(df, lambda batch: to_matrix(batch.columns))


class MultiPassAggregator(Generic[B, T]):
    """Aggregates non-empty blocks over a few passes, finalising each pass's sum together with the earlier ones.

    Use it as a context manager. Unless there are very few partitions, the sums stay on the executors as shuffle
    output, and only the finalised results are collected.
    """

    def __init__(self, blocks: CachedBlocks[B]) -> None:
        self._cached, self._passes = blocks, 0
        self._collected: list[T] = []
        self._shuffled: RDD | None = None

    def __enter__(self) -> MultiPassAggregator[B, T]:
        return self

    def __exit__(self, *_: object) -> None:
        if self._shuffled:
            self._shuffled.cleanShuffleDependencies()

    def extend(
        self,
        summarise: Callable[[B], T],
        summary_bytes: int,
        finalise: Callable[[list[T]], R],
    ) -> R:
        """Sum ``summarise`` over all blocks in one pass, then apply ``finalise`` to the sums of all passes so far."""
        cached = self._cached
        pass_index = self._passes
        num_partitions = self._cached._blocks.getNumPartitions()
        self._passes += 1
        if num_partitions <= _SMALL_TASK_COUNT:
            self._collected.append(cached.sum(summarise, summary_bytes=summary_bytes))
            return finalise(self._collected)

        def merge_and_finalise(records: Iterator[tuple[int, tuple[int, T]]]) -> list[R]:
            passes = groupby(
                sorted(records, key=operator.itemgetter(0)), operator.itemgetter(0)
            )
            return [
                finalise(
                    [
                        _merge_in_order(operator.add, (part for _, part in parts))[0][1]
                        for _, parts in passes
                    ]
                )
            ]

        partials = cached._partials(partial(_reduce_blocks, summarise, operator.add))
        fan_in = max(_max_collectable_partials(cached._spark, summary_bytes), 2)
        while num_partitions > fan_in:
            num_partitions = math.ceil(num_partitions / fan_in)
            partials = partials.repartition(num_partitions).mapPartitions(
                partial(_merge_in_order, operator.add)
            )
        pass_rdd = partials.map(lambda part: (pass_index, part)).repartition(1)
        self._shuffled = self._shuffled.union(pass_rdd) if self._shuffled else pass_rdd
        (result,) = (
            self._shuffled.coalesce(1).mapPartitions(merge_and_finalise).collect()
        )
        cached._release()
        return result


def _reduce_blocks(
    summarise: Callable[[B], T], merge: Callable[[T, T], T], blocks: Iterator[B]
) -> Iterable[T]:
    return deque(accumulate(map(summarise, blocks), merge), 1)


def _exclude_modules_from_gc() -> None:
    """Freeze existing objects so that garbage collection skips the loaded modules.

    Workers collect garbage after every task, and scanning all loaded modules takes longer than a short pass.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def _merge_in_order(
    merge: Callable[[T, T], T], partials: Iterable[tuple[int, T]]
) -> list[tuple[int, T]]:
    """Merge any partial results into one in index order, so that rounding does not depend on arrival order."""
    ordered = sorted(partials, key=operator.itemgetter(0))
    return (
        [(ordered[0][0], reduce(merge, (total for _, total in ordered)))]
        if ordered
        else []
    )


def _max_collectable_partials(spark: SparkSession, summary_bytes: int) -> int:
    return min(
        max(limit(spark, "collectBytes") // summary_bytes, 1), _MAX_PARTIAL_RESULTS
    )


def _plan_merge_stages(
    spark: SparkSession, partials: int, summary_bytes: int
) -> Iterator[int]:
    """The tasks of each level of a merge tree whose top fits ``spark.statloom.collectBytes`` or is one summary."""
    max_collectable = _max_collectable_partials(spark, summary_bytes)
    while partials > max_collectable:
        partials = max(partials // _MAX_PARTIAL_RESULTS, max_collectable)
        yield partials


def _iter_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (to_matrix(batch.columns) for batch in batches if batch.num_rows)


def _pack(values: Iterable) -> Iterator[pa.RecordBatch]:
    return (pa.record_batch({"packed": [pickle.dumps(value)]}) for value in values)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(cell.as_buffer()) for batch in batches for cell in batch.column(0)
    )


def _tree_reduce(
    df: DataFrame,
    summarise_batches: Callable[[Iterator], Iterator[T]],
    merge: Callable[[T, T], T],
    summary_bytes: int,
) -> T | None:
    """Merge the summaries within each partition, tree-reduce them on the executors, and finish on the driver."""

    def reduce_partitions(
        input_df: DataFrame, values: Callable[[Iterator], Iterator[T]]
    ) -> DataFrame:
        return input_df.mapInArrow(
            lambda batches: _pack(deque(accumulate(values(batches), merge), 1)),
            _PACKED_SCHEMA,
        )

    partials = reduce_partitions(df, summarise_batches)
    for num_partitions in _plan_merge_stages(
        df.sparkSession, partials.rdd.getNumPartitions(), summary_bytes
    ):
        partials = reduce_partitions(partials.repartition(num_partitions), _unpack)
    collected = [pickle.loads(row.packed) for row in partials.collect()]
    return reduce(merge, collected) if collected else None


def map_matrix(
    columns: Iterable[Column], compute: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply ``compute`` to each batch of ``columns`` as a matrix, without a shuffle.

    The rows of the result are returned as an ``array<double>`` column.
    """

    def apply(*arrays):
        result = np.ascontiguousarray(compute(to_matrix(arrays)), dtype=np.float64)
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return F.arrow_udf(apply, "array<double>")(*columns)
