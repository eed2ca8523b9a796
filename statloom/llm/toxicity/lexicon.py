"""Learn cues from training examples to detect corpus-specific abuse that the general lexicons miss."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm import arrays
from statloom.llm.arrays import HashGroups
from statloom.llm.corpus import share
from statloom.llm.toxicity.voters import (
    LONGEST_CUE,
    SHORTEST_CUE,
    CueMatcher,
    tokenize_lowercase,
)
from statloom.llm.words import map_texts, iter_chunk_slices
from statloom.runtime import limit, materialize

# Number of word prefixes counted per pass. Larger candidate sets take multiple passes.
_BEGINNINGS_PER_PASS = 200_000
_BYTES_PER_OCCURRENCE = 48
_LEAST_USES, _LEAST_TEXTS = 5, 2
_MIN_PRECISION = 0.5
# Each distinct word that starts with a cue counts as one occurrence, up to this limit per text.
_MAX_WORD_FORMS = 4
# A toxic text with this many selected cues is covered and no longer contributes to the scores of other cues.
_SUFFICIENT_CUE_COUNT = 3
# Significance margin: the odds against selecting any spurious cue are about exp(_MARGIN).
_MARGIN = 4


def learn_cues(examples: DataFrame) -> dict[str, float]:
    """Learn cues that indicate toxicity from a bounded set of examples, and return each with its precision.

    Each example has a ``text``, a ``toxic`` probability and a sample ``weight``. A cue must occur mostly in toxic
    texts, and significantly more often than expected by chance. Cues are selected greedily, ignoring texts that are
    already covered, which excludes the rare words of a heavily duplicated toxic text. There is no fixed limit on the
    number of cues: selection stops when no candidate reaches the log-likelihood ratio threshold.

    Raises ``ValueError`` if the occurrences of all qualifying cues exceed ``spark.statloom.collectBytes``. Use fewer
    examples in that case.
    """
    spark = examples.sparkSession
    prefixes = materialize(_find_frequent_prefixes(examples))
    if not (num_prefixes := prefixes.count()):
        return {}
    base_rate = examples.selectExpr(
        "(sum(toxic * length(text)) + 1) / (sum(length(text)) + 2)"
    ).first()[0]
    min_score = math.log(num_prefixes) + _MARGIN
    num_passes = math.ceil(num_prefixes / _BEGINNINGS_PER_PASS)
    precision, total_occurrences = {}, 0
    for pass_idx in range(num_passes):
        cues = (
            prefixes.where(F.pmod(F.xxhash64("cue"), num_passes) == pass_idx)
            .toArrow()["cue"]
            .to_pylist()
        )
        totals = (
            _count_cue_occurrences(examples, cues, summed=True)
            .groupBy("cue")
            .sum("toxic", "uses", "toxic_weight", "weight")
        )
        cue_ids, toxic, counts, toxic_weight, weight = (
            column.to_numpy() for column in totals.toArrow().columns
        )
        is_candidate = (toxic_weight >= _MIN_PRECISION * weight) & (
            _log_likelihood_ratio(toxic, counts, base_rate) >= min_score
        )
        precision |= {
            cues[cue_ids[row]]: float(toxic_weight[row] / weight[row])
            for row in np.flatnonzero(is_candidate)
        }
        total_occurrences += counts[is_candidate].sum()
        if total_occurrences * _BYTES_PER_OCCURRENCE > limit(spark, "collectBytes"):
            raise ValueError(
                "The uses of possible cues exceed spark.statloom.collectBytes. Lower max_training_rows."
            )
    # Break ties in favour of the longest cue, which is the least likely to be a prefix of a harmless word.
    candidates = sorted(precision, key=lambda cue: (-len(cue), cue))
    selected = (
        _select_cues(
            candidates,
            _count_cue_occurrences(examples, candidates, summed=False).toArrow(),
            base_rate,
            min_score,
        )
        if candidates
        else []
    )
    return {cue: precision[cue] for cue in selected}


def _find_frequent_prefixes(examples: DataFrame) -> DataFrame:
    def tokenize(texts: pa.Array) -> pa.Array:
        words = tokenize_lowercase(texts)
        return arrays.to_list_array(
            words.offsets,
            words.spelling(np.arange(words.offsets[-1])).view(pa.string()),
        )

    word = F.explode(F.array_distinct(map_texts(tokenize, "array<string>", "text")))
    vocabulary = (
        examples.where("toxic >= 0.5")
        .select(word.alias("word"))
        .groupBy("word")
        .count()
    )
    lengths = f"sequence(1, least(length(word) + 1, {LONGEST_CUE}))"
    cues = vocabulary.selectExpr(
        f"explode(transform({lengths}, n -> left(word || ' ', n))) AS cue", "count"
    )
    cues = cues.where(F.octet_length("cue").between(SHORTEST_CUE, LONGEST_CUE))
    frequent_cues = (
        cues.groupBy("cue")
        .agg(F.sum("count").alias("uses"))
        .where(F.col("uses") >= _LEAST_USES)
    )
    return frequent_cues.select("cue")


def _count_cue_occurrences(
    examples: DataFrame, cues: list[str], summed: bool
) -> DataFrame:
    """Count each cue's total and toxicity-weighted occurrences per text, or per partition if ``summed`` is true."""
    broadcast_matcher = share(examples.sparkSession, CueMatcher(cues))
    num_cues = len(cues)

    def count_per_text(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = tokenize_lowercase(batch["text"])
        positions, cue_ids = broadcast_matcher.value.find(words)
        pair_keys = (
            arrays.lengths_to_segment_ids(words.counts)[positions] * num_cues + cue_ids
        )
        distinct_forms = HashGroups(
            words.hashes()[positions]
            + pair_keys.view(np.uint64) * arrays.GOLDEN_RATIO_64
        ).firsts()
        pair_keys, counts = np.unique(pair_keys[distinct_forms], return_counts=True)
        (row_ids, cue_ids), counts = np.divmod(pair_keys, num_cues), np.minimum(
            counts, _MAX_WORD_FORMS
        )
        text_ids, toxic, weight = (
            np.asarray(batch[name])[row_ids] for name in ("text_no", "toxic", "weight")
        )
        return (
            text_ids,
            cue_ids,
            counts * np.stack([toxic, np.ones_like(toxic), toxic * weight, weight]),
        )

    def to_record_batch(
        text_ids: np.ndarray, cue_ids: np.ndarray, stats: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [text_ids, cue_ids, *stats],
            ["text_no", "cue", "toxic", "uses", "toxic_weight", "weight"],
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_counts = (
            count_per_text(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        )
        if not summed:
            yield from (to_record_batch(*counts) for counts in chunk_counts)
            return
        totals = np.zeros((4, num_cues))
        for _, cue_ids, stats in chunk_counts:
            totals += [np.bincount(cue_ids, stat, num_cues) for stat in stats]
        matched_cue_ids = np.flatnonzero(totals[1])
        yield to_record_batch(
            np.zeros_like(matched_cue_ids), matched_cue_ids, totals[:, matched_cue_ids]
        )

    schema = "text_no bigint, cue bigint, toxic double, uses double, toxic_weight double, weight double"
    return examples.withColumn("text_no", F.xxhash64("text")).mapInArrow(
        count_partition, schema
    )


def _log_likelihood_ratio(
    toxic: np.ndarray, counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of the toxic occurrence counts under their observed rate versus the base rate."""
    rate = np.clip(toxic / np.maximum(counts, 1), base_rate, max(base_rate, 1 - 1e-9))
    return toxic * np.log(rate / base_rate) + (counts - toxic) * np.log(
        (1 - rate) / (1 - base_rate)
    )


def _select_cues(
    cues: list[str], occurrences: pa.Table, base_rate: float, min_score: float
) -> list[str]:
    cue_ids, toxic, counts = (
        occurrences[name].to_numpy() for name in ("cue", "toxic", "uses")
    )
    text_ids, text_idx = np.unique(
        occurrences["text_no"].to_numpy(), return_inverse=True
    )
    coverage = np.zeros(len(text_ids), int)
    is_available = np.ones(len(cues), bool)
    selected = []
    is_toxic = toxic >= counts / 2
    while is_available.any():
        is_counted = ~is_toxic | (coverage[text_idx] < _SUFFICIENT_CUE_COUNT)
        sums = [
            np.bincount(cue_ids, is_counted * stat, len(cues))
            for stat in (toxic, counts, is_toxic)
        ]
        scores = np.where(
            is_available & (sums[2] >= _LEAST_TEXTS),
            _log_likelihood_ratio(*sums[:2], base_rate),
            0,
        )
        best = scores.round(6).argmax()
        if scores[best] < min_score:
            break
        selected.append(cues[best])
        coverage[text_idx[cue_ids == best]] += 1
        is_available &= [
            not (other.startswith(cues[best]) or cues[best].startswith(other))
            for other in cues
        ]
    return selected
