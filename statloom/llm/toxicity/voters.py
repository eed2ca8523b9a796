"""Lexicon and regex labelling functions (voters), each of which either flags a text as toxic or abstains.

A lexicon is a list of lowercase cues of 3 to 16 bytes. A cue with a trailing space matches a whole word or phrase;
any other cue matches the prefix of a longer one. Each lexicon produces two votes: one for any match and one for
frequent matches. The second distinguishes abuse from the occasional harmless use of an ambiguous word.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statloom.llm import arrays
from statloom.llm.arrays import LOW_BYTE_MASKS, HashSet
from statloom.llm.words import TokenisedTexts

SHORTEST_CUE, LONGEST_CUE = 3, 16
# Matches are frequent if there are at least two, averaging at least one per this many words. Three matches within
# a window of this many words also count as frequent, regardless of text length.
_OFTEN_WORDS = 200

# Common insults, curses and threats by theme and language. A trailing asterisk matches any suffix.
_LEXICONS = {
    "stupidity": "cretin*, dimwit*, dumb, dumbass*, halfwit*, idiot*, imbecil*, moron*, nitwit*, stupid*",
    "ridicule": "buffoon*, clown*, coward*, creep, freak, jerk, loser*, pathetic*, weirdo*",
    "contempt": "despicable, disgusting, filth*, lowlife*, repulsive, scum*, trash, vermin, vile, worthless",
    "profanity": "asshole*, bastard*, bitch*, bullshit*, dickhead*, fuck*, motherfuck*, shithead*, wanker*",
    "hostility": "drop dead, go to hell, i hate you, kill yourself, piss off, screw you, shut up",
    "german": "abschaum, arschloch*, drecksau*, dummkopf*, mistkerl*, scheiße, trottel*, vollidiot*, wichser*",
    "french": "abruti*, connard*, connasse*, crétin*, enculé*, imbécile*, salaud*, salope*, ta gueule",
    "spanish": "cabrón, escoria, estúpid*, gilipollas, hijo de puta, imbécil, mierda, pendej*",
}
# Forms of abuse that word lists miss, in RE2 syntax.
_PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|a total|a complete|an utter|nothing but) ",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will| am going to| are going to) (?:kill|hurt|beat|destroy|find) you\b",
    "masked_curse": r"(?i)\b(?:f[*#@]+c?k|f\*\*\*|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole|[1!]d[1!i][0o]t)",
    "shouting": r"[A-Z]{3,} [A-Z]{2,} [A-Z]{3,}!",
    "outburst": r"(?i)\byour?\b[^.!?\n]*[!?]{3}",
}


def tokenize_lowercase(texts: pa.Array) -> TokenisedTexts:
    """Apply Unicode lowercasing to valid UTF-8 texts and split them into words."""
    return TokenisedTexts(pc.utf8_lower(texts.view(pa.string())).view(pa.binary()))


class CueMatcher:
    """Vectorised matcher that searches texts for any number of distinct cues at once."""

    def __init__(self, cues: Sequence[str]) -> None:
        encoded = [cue.encode() for cue in cues]
        self._lengths = sorted({len(cue) for cue in encoded})
        if not all(SHORTEST_CUE <= length <= LONGEST_CUE for length in self._lengths):
            raise ValueError(f"A cue must have {SHORTEST_CUE} to {LONGEST_CUE} bytes.")
        halves = (
            np.frombuffer(b"".join(cue.ljust(LONGEST_CUE) for cue in encoded), "<u8")
            .reshape(-1, 2)
            .T
        )
        keys = _hash_cues(*halves, np.array([len(cue) for cue in encoded], dtype=int))
        self._order = np.argsort(keys)
        # Offset of the byte that must not be a space: just past a prefix cue, or 0 for a whole word (always passes).
        self._goes_on_at = np.array(
            [0 if cue.endswith(b" ") else len(cue) for cue in encoded], dtype=int
        )
        self._keys = HashSet(keys[self._order])
        self._openings = HashSet(np.unique(_openings(halves[0])))

    def find(self, words: TokenisedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and the cue index of each match."""
        windows = arrays.sliding_uint64_view(words.data)
        candidates = self._openings.find(_openings(windows[words.starts]))[0]
        halves = (
            windows[words.starts[candidates]],
            windows[words.starts[candidates] + 8],
        )
        matches = [
            self._keys.find(_hash_cues(*halves, length)) for length in self._lengths
        ]
        positions, slots = np.hstack([np.zeros((2, 0), np.int64), *matches])
        positions = candidates[positions]
        cue_ids = self._order[slots]
        is_valid = words.data[
            words.starts[positions] + self._goes_on_at[cue_ids]
        ] != ord(" ")
        return positions[is_valid], cue_ids[is_valid]


def _openings(first_half: np.ndarray) -> np.ndarray:
    return (first_half & LOW_BYTE_MASKS[SHORTEST_CUE]) * arrays.GOLDEN_RATIO_64


def _hash_cues(
    first_half: np.ndarray, second_half: np.ndarray, length: np.ndarray | int
) -> np.ndarray:
    first_hash = arrays.mix64(first_half & LOW_BYTE_MASKS[np.minimum(length, 8)])
    return arrays.mix64(
        first_hash + (second_half & LOW_BYTE_MASKS[np.maximum(length, 8) - 8])
    )


class Voters:
    """A collection of named cue ``lexicons`` and RE2 ``patterns``. Vote columns follow the order of ``names``."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ) -> None:
        self.lexicons = {name: list(cues) for name, cues in lexicons.items()}
        self.patterns = dict(patterns)
        self.names = [*lexicons, *(f"{name}, often" for name in lexicons), *patterns]
        cue_to_id = {
            cue: cue_id
            for cue_id, cue in enumerate(sorted(set().union(*lexicons.values())))
        }
        self._cues = CueMatcher(list(cue_to_id))
        self._listed = np.zeros((len(cue_to_id), len(lexicons)), bool)
        for lexicon_id, lexicon_cues in enumerate(lexicons.values()):
            self._listed[[cue_to_id[cue] for cue in lexicon_cues], lexicon_id] = True

    def with_lexicons(self, lexicons: Mapping[str, Sequence[str]]) -> Voters:
        """Return a copy with the given lexicons added."""
        return Voters({**self.lexicons, **lexicons}, self.patterns)

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean text-by-voter matrix of toxicity votes for a binary array of valid UTF-8 texts."""
        words = tokenize_lowercase(texts)
        match_counts = np.zeros((len(texts), len(self.lexicons)), np.int32)
        positions, cue_ids = self._cues.find(words)
        match_idx, lexicon_ids = np.nonzero(self._listed[cue_ids])
        order = np.lexsort((positions[match_idx], lexicon_ids))
        positions = positions[match_idx[order]]
        lexicon_ids = lexicon_ids[order]
        row_ids = arrays.locate(words.offsets, positions)
        np.add.at(match_counts, (row_ids, lexicon_ids), 1)
        is_frequent = (
            match_counts >= np.maximum(words.counts / _OFTEN_WORDS, 2)[:, None]
        )
        is_dense = (
            (lexicon_ids[2:] == lexicon_ids[:-2])
            & (row_ids[2:] == row_ids[:-2])
            & (positions[2:] - positions[:-2] < _OFTEN_WORDS)
        )
        is_frequent[row_ids[2:][is_dense], lexicon_ids[2:][is_dense]] = True
        return np.hstack(
            [match_counts > 0, is_frequent, self._matches(texts.view(pa.string()))]
        )

    def _matches(self, texts: pa.Array) -> np.ndarray:
        matches = np.zeros((len(texts), len(self.patterns)), bool)
        # Most texts match no pattern, so prefilter with a single combined regex.
        any_pattern = "|".join(f"(?:{pattern})" for pattern in self.patterns.values())
        if len(
            candidates := np.flatnonzero(pc.match_substring_regex(texts, any_pattern))
        ):
            for pattern_id, pattern in enumerate(self.patterns.values()):
                matches[candidates, pattern_id] = pc.match_substring_regex(
                    texts.take(candidates), pattern
                )
        return matches


def _parse_cues(entries: str) -> list[str]:
    terms = entries.split(", ")
    return [f"{term.rstrip('*')} " for term in terms] + [
        term[:-1] for term in terms if term.endswith("*")
    ]


GENERAL_VOTERS = Voters(
    {name: _parse_cues(entries) for name, entries in _LEXICONS.items()}, _PATTERNS
)
