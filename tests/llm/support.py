"""Test helpers for synthetic corpora and pure-Python reference implementations."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.frames import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block key count spans kept keep_id class_id score position epoch n_tokens host lines a b cluster piece address "
    "chosen _rows _before weight toxic votes offset chunk shard original place part entry digest hit"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with those the operators use."""
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows, with conflicting columns added."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row.pop(key): row for row in rows}


def read_sample_texts(
    folder: str, table: str = "documents", column: str = "text"
) -> dict:
    """Read a sample table into a dict mapping id to text."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate random words of varying length, some with uppercase and accented characters."""
    syllables = [
        "ka",
        "Lo",
        "mi",
        "né",
        "ru",
        "sha",
        "tö",
        "vex",
        "zu",
        "7",
        "qua",
        "b",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 3, 4, 9])))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, delete or insert words in a text."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [random_text(rng, 1)], [words[index], random_text(rng, 1)]]
        )
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    """Split a text into words with a regular expression, lowercasing ASCII letters."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def ngrams(words: list[str], width: int) -> list[tuple]:
    """Return all n-grams of ``width`` words."""
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def positions_to_spans(positions: set[int]) -> list[dict]:
    """Merge consecutive positions into half-open spans, in the operators' output format."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    stops = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [{"start": start, "stop": stop} for start, stop in zip(starts, stops)]


def covered(spans: list[dict]) -> set[int]:
    """Return the positions covered by the spans; the inverse of ``positions_to_spans``."""
    return {
        position for span in spans for position in range(span["start"], span["stop"])
    }
