"""Remove boilerplate lines repeated across a website's pages, such as menus, banners and footers."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.words import map_texts
from statloom.operators.joins import join_lookup
from statloom.runtime import materialize
from statloom.sources.scratch import stash

# HTML elements that introduce a line break.
_BLOCK_ELEMENTS = (
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 head "
    "header hr li main nav ol option p pre section table td th title tr ul"
).split()
_TAG_NAME_END_PATTERN = r"(?=[\s/>])"
# Matches the rest of a tag after its name. Quoted attribute values may contain any character.
_ATTRIBUTES_PATTERN = r"""[^<>=]*(?:=(?:\s*"[^"]*"|\s*'[^']*'|(?!\s*["']))[^<>=]*)*>"""
_MARKUP_PATTERN = re.compile(
    (
        r"<(?:!--.*?(?:-->|\Z)"
        rf"|(script|style){_TAG_NAME_END_PATTERN}.*?(?:</\1\s*>|\Z)"
        rf"|/?(?P<block>{'|'.join(_BLOCK_ELEMENTS)}){_TAG_NAME_END_PATTERN}{_ATTRIBUTES_PATTERN}"
        rf"|[/!?]?[a-z]{_ATTRIBUTES_PATTERN})"
    ).encode(),
    re.DOTALL | re.IGNORECASE,
)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def drop_boilerplate_lines(
    pages: DataFrame, ratio: float = 0.02, min_pages: int = 3
) -> DataFrame:
    """Remove each host's boilerplate lines from ``pages`` (``page_id``, ``url``, ``text``).

    A line is boilerplate if the fraction of the host's pages containing it exceeds ``ratio`` and it appears on at
    least ``min_pages`` pages, which protects small sites. Lines are trimmed and compared by a 64-bit hash. Blank
    lines are dropped and not counted. A line repeated within a page counts once.

    Returns ``page_id``, ``host``, ``n_lines``, ``n_dropped`` and the remaining ``text`` for each input row. Every row
    counts as a page, even with a null or duplicate id. Null text is treated as empty and still counts towards the
    host's total. Pages without a host are not checked for boilerplate. Empty input returns no rows.

    Long texts are not truncated, so memory use is proportional to text length. Other columns are ignored, regardless
    of their names.
    """
    if not 0 < ratio <= 1:
        raise ValueError("The ratio must be above 0 and at most 1.")
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    lines = F.array_remove(
        F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), _trim_line), ""
    )
    page_lines = stash(
        pages.select("page_id", host.alias("host"), lines.alias("lines")).withColumn(
            "keys", F.transform("lines", lambda line: F.xxhash64("host", line))
        )
    )
    joined = join_lookup(
        page_lines,
        _find_boilerplate_keys(page_lines.where("host IS NOT NULL"), ratio, min_pages),
        ["host"],
        "left",
    )
    content_lines = F.filter(
        "lines", lambda _, index: ~_is_boilerplate(F.col("keys")[index])
    )
    return joined.withColumn("kept", content_lines).selectExpr(
        "page_id",
        "host",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(kept)) AS n_dropped",
        r"array_join(kept, '\n') AS text",
    )


def extract_visible_text(html_col: Column | str) -> Column:
    """Strip scripts, styles, comments and tags from HTML, inserting line breaks at block elements."""

    def html_to_text(markup: bytes) -> str:
        text = _MARKUP_PATTERN.sub(
            lambda match: b"\n" if match["block"] else b"", markup
        ).decode(errors="replace")
        # Python's int conversion rejects thousands of digits, and no code point needs more than seven.
        return html.unescape(re.sub(r"&#\d{20,};?", "�", text))

    return map_texts(
        lambda pages: pa.array(map(html_to_text, pages.to_pylist()), pa.string()),
        "string",
        html_col,
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _find_boilerplate_keys(
    page_lines: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return sorted boilerplate line hashes per host. Array size is below the host's mean lines per page / ``ratio``."""
    occurrences = page_lines.select(
        "host", F.explode(F.array_distinct("keys")).alias("key")
    )
    candidates = materialize(
        occurrences.groupBy("host", "key").count().where(F.col("count") >= min_pages)
    )
    with_totals = join_lookup(
        candidates,
        page_lines.groupBy("host").agg(F.count("keys").alias("pages")),
        ["host"],
    )
    frequent_keys = with_totals.where(F.col("count") / F.col("pages") > ratio)
    keys_by_host = frequent_keys.groupBy("host").agg(
        F.sort_array(F.collect_list("key")).alias("boilerplate")
    )
    strides = "transform(sequence(length(bin(size(boilerplate))) - 1, 0, -1), power -> shiftleft(1, power))"
    return keys_by_host.withColumn("strides", F.expr(strides))


def _is_boilerplate(key: Column) -> Column:
    """Binary search the row's ``boilerplate`` array for ``key``, using the descending powers of two in ``strides``."""

    def advance(low: Column, stride: Column) -> Column:
        return F.when(
            F.get("boilerplate", low + stride) <= key, low + stride
        ).otherwise(low)

    return F.get("boilerplate", F.aggregate("strides", F.lit(0), advance)).eqNullSafe(
        key
    )
