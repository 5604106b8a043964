"""Lexicon-based toxicity scoring. A single Aho-Corasick pass over each normalised text matches all entries."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from dimkit.llm.arrays import apply_in_slices
from dimkit.llm.folding import fold

DEFAULT_THRESHOLD = 0.7

# Added to every text's term count so that one borderline word does not flag a very short text.
_PRIOR_TERMS = 100


@dataclass(frozen=True)
class Lexicon:
    """Words or phrases with positive ``weights``. A trailing ``*`` is a wildcard for the rest of the word.

    Matches inside a phrase in ``exceptions`` are ignored. A text's score is the logistic function of
    ``bias + slope * normalised_weight`` (see ``normalise_match_weight``). With the defaults, one match of weight 1 in
    up to 100 words scores above 0.7. A lower ``length_power`` reduces how much surrounding benign text dilutes a
    toxic passage.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()
    bias: float = -6.0
    slope: float = 100.0
    length_power: float = 1.0


class LexiconMatch(NamedTuple):
    entry: str
    start: int
    end: int


class LexiconMatcher:
    """Matches lexicon entries in text normalised by ``fold``. The automaton is built lazily on first use."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon

    def hits(self, normalised_text: str) -> list[LexiconMatch]:
        """Return all matches not covered by an exception, with their offsets in ``normalised_text``."""
        raw_matches = (
            self._automaton.iter(f" {normalised_text} ") if len(self._automaton) else []
        )
        matches = [
            (end_index - whole_word, entry is None, length, entry)
            for end_index, payloads in raw_matches
            for entry, length, whole_word in payloads
        ]
        # Scan right to left so that each exception is seen before the matches it covers.
        hits, exception_start = [], len(normalised_text)
        for end, is_exception, length, entry in sorted(
            matches, key=lambda match: match[:3], reverse=True
        ):
            if is_exception:
                exception_start = min(exception_start, end - length)
            elif end - length < exception_start:
                hits.append(LexiconMatch(entry, end - length, end))
        return hits

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries = [(entry, entry) for entry in self._lexicon.weights]
        for phrase, entry in entries + [
            (phrase, None) for phrase in self._lexicon.exceptions
        ]:
            whole_word = not phrase.endswith("*")
            for variant in _iter_spelling_variants(fold(phrase)):
                key = f" {variant} " if whole_word else f" {variant}"
                automaton.add_word(
                    key, [*automaton.get(key, ()), (entry, len(variant), whole_word)]
                )
        automaton.make_automaton()
        return automaton


def normalise_match_weight(
    weight: Column | np.ndarray, term_count: Column | np.ndarray, length_power: float
) -> Column | np.ndarray:
    """Normalise the matched weight by text length. The square root stabilises the variance across weights."""
    return (weight / (term_count + _PRIOR_TERMS) ** length_power) ** 0.5


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Return a toxicity score from 0 to 1. Null, empty and unmatched texts get the minimum score."""
    matcher = LexiconMatcher(lexicon)

    def compute_match_stats(text: str | None) -> dict:
        normalised_text = fold(text)
        weight = sum(
            lexicon.weights[hit.entry] for hit in matcher.hits(normalised_text)
        )
        return {"weight": weight, "terms": normalised_text.count(" ") + 1}

    def compute_batch_stats(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_match_stats, texts.to_pylist()),
            pa.struct({"weight": pa.float64(), "terms": pa.int64()}),
        )

    stats = apply_in_slices(
        compute_batch_stats, text, "struct<weight: double, terms: bigint>"
    )
    normalised_weight = normalise_match_weight(
        stats["weight"], stats["terms"], lexicon.length_power
    )
    return 1 / (1 + exp(-lexicon.bias - lexicon.slope * normalised_weight))


def with_toxicity(
    docs: DataFrame, lexicon: Lexicon, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Scores depend only on ``text``. Duplicate rows are preserved.
    """
    scored = docs.withColumn("score", toxicity(col("text"), lexicon))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity(col("text"), lexicon) < threshold)


def _iter_spelling_variants(normalised_phrase: str) -> Iterator[str]:
    """Iterate over the phrase and its l-to-i variant: ``fold`` maps 1 to i, but 1 is also used for l."""
    return filter(None, {normalised_phrase, normalised_phrase.replace("l", "i")})
