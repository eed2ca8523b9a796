"""Corpus table definitions and shared utilities for document comparison operators."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.frames import quote_columns
from statloom.llm.words import encode_utf8
from statloom.session import session_settings
from statloom.sources.scratch import TempFolder
from statloom.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Table("pages", "page_id bigint, url string, html string")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
LABELS = Table("labels", "doc_id bigint, toxic int")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<double>")


def deduplicate_by_id(df: DataFrame, key: str, *content_cols: str) -> DataFrame:
    """Return one row per ``key``, since pairwise comparisons require unique IDs.

    Rows with a null ``key`` are dropped. Among duplicates, the row with the greatest ``content_cols`` values is kept,
    and the other columns break ties. The duplicate check reads only the key column, so full rows are not shuffled
    if the keys are already unique.
    """
    df = df.where(F.col(key).isNotNull())
    if df.select(key).groupBy(key).count().where("count > 1").isEmpty():
        return df
    tiebreaker = F.to_json(F.struct(quote_columns(df.drop(*content_cols).columns)))
    selected_row = F.max_by(F.struct("*"), F.struct(*content_cols, tiebreaker))
    return df.groupBy(key).agg(selected_row.alias("chosen")).select("chosen.*")


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and UTF-8 encoded ``text``, with one row per ID; see ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), encode_utf8("text").alias("text")),
        "doc_id",
        "text",
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[TempFolder]:
    """Provide a temporary folder for a multi-step job's intermediate tables, and delete it on exit.

    Each step materialises a table, so within this context Spark deletes a step's shuffle files as soon as it finishes.
    The job then needs only enough disk space for its largest step rather than for all steps combined.
    """
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with session_settings(spark, shuffle_cleanup_conf), TempFolder(spark) as scratch:
        yield scratch


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size using cloudpickle, so its code need not be installed on the executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow file system and path for use inside a task."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", location):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))
