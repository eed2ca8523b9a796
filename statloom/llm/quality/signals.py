"""Word, symbol and repetition counts used as inputs to the quality rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import let

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW_WORDS = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]+"


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, computed exactly over the full ``text``, replacing any columns with those names.

    A word is a run of characters other than ASCII whitespace, and ``word_chars`` counts the code points in words.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by n-grams of ``WINDOW_WORDS`` words that occur more than once. Null text is treated as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def build_counts_struct(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.length(text) - F.length(F.regexp_replace(text, _SYMBOL_PATTERN, "")),
            let(lines, _count_duplicates),
            F.when(
                F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        )
        return F.struct(
            [
                value.cast("bigint").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            ]
        )

    # Use a generator: with a plain projection, Spark would split the text again for every filter on a count.
    counts = F.inline(
        F.transform(
            F.array(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)),
            build_counts_struct,
        )
    )
    return docs.drop(*COUNT_COLUMNS).select("*", counts)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent.

    Hashing avoids the sort for most texts, as well as most full n-gram comparisons.
    """

    def get_ngram(start: Column) -> Column:
        return F.array([words[start + offset] for offset in range(WINDOW_WORDS)])

    def count_covered_words(starts: Column) -> Column:
        next_starts = F.slice(starts, 2, F.size(starts))
        lengths = F.zip_with(
            starts,
            next_starts,
            lambda start, next_start: F.least(next_start - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)

    def count_from_hashes(hashes: Column) -> Column:
        def compare(left: Column, right: Column) -> Column:
            by_hash = F.when(hashes[left] < hashes[right], -1).when(
                hashes[left] > hashes[right], 1
            )
            return (
                by_hash.when(get_ngram(left) == get_ngram(right), 0)
                .when(get_ngram(left) < get_ngram(right), -1)
                .otherwise(1)
            )

        def find_duplicate_starts(order: Column) -> Column:
            def has_duplicate(start: Column, idx: Column) -> Column:
                return (compare(start, F.get(order, idx - 1)) == 0) | (
                    compare(start, F.get(order, idx + 1)) == 0
                )

            return F.sort_array(F.filter(order, has_duplicate))

        order = F.array_sort(F.sequence(F.lit(0), F.size(hashes) - 1), compare)
        return F.when(
            _count_duplicates(hashes) > 0,
            let(let(order, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    return let(
        F.transform(starts, lambda start: F.xxhash64(get_ngram(start))),
        count_from_hashes,
    )
