"""Bucketed storage of text blocks, with packed array messages for exchanging data between them.

Operators that find shared passages generate a key every few words and read the texts several times. The
texts are therefore shuffled once into a bucketed table that later steps read without a shuffle. Keys are
shuffled as packed arrays, with one row per source block and destination hash partition.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.arrays import (
    HashGroups,
    to_binary_array,
    run_start_mask,
    flatten_binary_array,
)
from statloom.runtime import task_count
from statloom.sources.scratch import TempFolder

# Block size scales with the corpus within this range, since a key found in every block is shuffled once per block.
_BLOCK_BYTES_RANGE = 2 << 20, 16 << 20
_BLOCKS_PER_BUCKET = 12
# Spark's limit on buckets per table, and roughly the most tasks a stage should have.
MAX_TASKS = 100_000
_KEYS_PER_PARTITION = 1 << 20


class MessageSchema:
    """Schema of rows that carry parallel arrays from a ``sender`` to an ``address`` (block or partition IDs)."""

    def __init__(self, **fields: DTypeLike) -> None:
        self._fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        self.columns = ", ".join(f"{name} binary" for name in fields)
        self.schema = f"address int, sender int, {self.columns}"

    def pack(
        self, sender: int, addresses: np.ndarray, **arrays: np.ndarray
    ) -> pa.Table:
        """Pack the arrays into one row per address, preserving element order within each row."""
        order = np.argsort(addresses, kind="stable")
        starts = np.flatnonzero(run_start_mask(addresses[order]))
        table = {
            "address": addresses[order[starts]].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
        }
        for name, dtype in self._fields.items():
            values = arrays[name][order].astype(dtype.base, copy=False)
            table[name] = to_binary_array(
                np.append(starts, len(order)) * dtype.itemsize, values
            )
        return pa.table(table)

    def unpack(self, rows: pa.Table | pa.RecordBatch) -> SimpleNamespace:
        """Unpack rows matching this schema into arrays ordered by sender, plus a parallel ``sender`` array."""
        rows = rows.select(["sender", *self._fields]).drop_null().sort_by("sender")
        arrays = {}
        for name, dtype in self._fields.items():
            offsets, data = flatten_binary_array(rows[name])
            arrays[name], lengths = (
                data.view(dtype.base).reshape(-1, *dtype.shape),
                np.diff(offsets) // dtype.itemsize,
            )
        return SimpleNamespace(
            sender=np.repeat(np.asarray(rows["sender"]), lengths), **arrays
        )


@dataclass(frozen=True)
class HashRangePartitioner:
    """Partitions 64-bit hashes into equal ranges, each small enough for its data to fit in a task's memory."""

    count: int

    @classmethod
    def for_keys(
        cls, df: DataFrame, n_keys: float, keys_per_partition: int = _KEYS_PER_PARTITION
    ) -> HashRangePartitioner:
        """Create a partitioner sized for ``n_keys`` keys, with at least one partition per core."""
        return cls(
            max(math.ceil(n_keys / keys_per_partition), task_count(df.sparkSession))
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the partition ID of each key. The mapping preserves key order."""
        return (keys >> 32) * np.uint64(self.count) >> 32

    def gather(
        self, parcels: DataFrame, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Group the messages in ``parcels`` by partition and call ``func(partition_id, rows)`` on each group."""
        grouped = parcels.repartitionById(
            min(self.count, MAX_TASKS), F.col("address")
        ).groupBy("address")
        return grouped.applyInArrow(
            lambda key, rows: func(key[0].as_py(), rows), schema
        )


_COUNT_REQUESTS = MessageSchema(key=np.uint64, count=np.uint32)
COUNT_RESPONSES = MessageSchema(count=np.uint32)


@dataclass(frozen=True)
class TextBlocks:
    """Rows with a binary ``text`` column, hash-partitioned into blocks of a few megabytes and ordered by ``keys``."""

    table: DataFrame
    keys: tuple[str, ...]
    n_bytes: int

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        scratch: TempFolder,
        keys: Sequence[str] = ("doc_id",),
        n_bytes: int | None = None,
    ) -> TextBlocks:
        """Write rows with unique ``keys`` to a bucketed table. Pass an ``n_bytes`` estimate to skip the size scan."""
        spark = texts.sparkSession
        n_cores = task_count(texts.sparkSession)
        n_bytes = total_text_bytes(texts) if n_bytes is None else n_bytes
        n_blocks = max(
            math.ceil(n_bytes / np.clip(n_bytes / MAX_TASKS, *_BLOCK_BYTES_RANGE)),
            4 * n_cores,
        )
        n_buckets = min(max(n_blocks // _BLOCKS_PER_BUCKET, n_cores), MAX_TASKS)
        with_block_ids = texts.withColumn(
            "block", F.pmod(F.xxhash64(*keys), F.lit(n_blocks)).cast("int")
        )
        # Bucketing metadata requires a catalog table. The DataFrame retains it after the table is dropped.
        table_name = f"statloom_blocks_{uuid.uuid4().hex}"
        writer = with_block_ids.repartition(n_buckets, "block").write.bucketBy(
            n_buckets, "block"
        )
        writer.saveAsTable(
            table_name, "parquet", path=scratch.new_path(), compression="zstd"
        )
        table = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        return cls(table, tuple(keys), n_bytes)

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Call ``func(block_id, rows)`` on each block, with rows sorted by ``keys``."""
        sort_keys = [(key, "ascending") for key in self.keys]
        blocks = self.table.groupBy("block")
        return blocks.applyInArrow(
            lambda key, rows: func(key[0].as_py(), rows.sort_by(sort_keys)), schema
        )

    def meet(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``map``, but cogroup with ``messages`` on ``address`` and pass them to ``func`` as a third argument."""
        sort_keys = [(key, "ascending") for key in self.keys]
        cogrouped = self.table.groupBy("block").cogroup(messages.groupBy("address"))
        return cogrouped.applyInArrow(
            lambda key, rows, msgs: func(key[0].as_py(), rows.sort_by(sort_keys), msgs),
            schema,
        )

    def count_keys(
        self, extract_keys: Callable[[pa.Table], np.ndarray], keys_per_byte: float
    ) -> DataFrame:
        """Return messages with the corpus-wide counts of each block's 64-bit keys; see ``unpack_corpus_counts``."""
        partitioner = HashRangePartitioner.for_keys(
            self.table, self.n_bytes * keys_per_byte
        )

        def build_requests(block_id: int, rows: pa.Table) -> pa.Table:
            groups = HashGroups(extract_keys(rows))
            return _COUNT_REQUESTS.pack(
                block_id,
                partitioner.of(groups.keys),
                key=groups.keys,
                count=groups.sizes,
            )

        return partitioner.gather(
            self.map(build_requests, _COUNT_REQUESTS.schema),
            _aggregate_key_counts,
            COUNT_RESPONSES.schema,
        )


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def unpack_corpus_counts(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each key that a block supplied to ``TextBlocks.count_keys``."""
    return HashGroups(keys).spread(COUNT_RESPONSES.unpack(responses).count)


def _aggregate_key_counts(lane: int, parcels: pa.Table) -> pa.Table:
    # Responses preserve request order, so the keys do not need to be shuffled back.
    requests = _COUNT_REQUESTS.unpack(parcels)
    groups = HashGroups(requests.key)
    totals = groups.reduce(np.add, requests.count.astype(np.int64)).clip(
        max=np.iinfo(np.uint32).max
    )
    return COUNT_RESPONSES.pack(lane, requests.sender, count=groups.spread(totals))
