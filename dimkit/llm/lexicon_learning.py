"""Learn a toxicity lexicon (weights, exceptions and calibration) from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_union,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    log2,
    size,
    split,
    sqrt,
    substring,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from dimkit.llm.arrays import apply_in_slices, iter_slices
from dimkit.llm.folding import fold
from dimkit.llm.shingles import shingle_set
from dimkit.llm.toxicity import (
    LexiconMatch,
    Lexicon,
    LexiconMatcher,
    normalise_match_weight,
)
from dimkit.llm.workspace import workspace

_STEM_LENGTH = 6
# Z-score for the Wilson lower bound. Set high because many terms are tested, so some will look toxic by chance.
_WILSON_Z_SCORE = 4.0
_MIN_EXCEPTION_SUPPORT = 5
# Size of the bottom-k sketch of shingle hashes. Examples with the same sketch are likely duplicates.
_SKETCH_SIZE = 2
_LENGTH_POWERS = (0.25, 0.5, 0.75, 1.0)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_entries: int = 20_000,
) -> Lexicon:
    """Fit a lexicon to the ``docs`` that have a row in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Samples up to ``max_examples`` labelled ids by hash and removes near-duplicates. Entries are terms and their stems.
    Weights range from 0 (toxic rate not significantly above the base rate) to 1 (always toxic, with high confidence).
    A phrase made of an entry and an adjacent word becomes an exception if it occurs only in clean documents.
    Entries and exceptions are each capped at ``max_entries``.

    Label rows with nulls are ignored, and an id with conflicting labels is treated as toxic. If either class has no
    examples, the lexicon is empty and flags nothing.
    """
    with workspace(docs.sparkSession, "lexicon") as store:
        examples = store(_build_training_examples(docs, labels, max_examples))
        entry_counts = store(_count_candidate_entries(examples))
        base_rate = entry_counts.agg(F.sum("in_toxic") / F.sum("in_all")).first()[0]
        if not base_rate or base_rate == 1:
            return Lexicon({})
        weighted = entry_counts.withColumn(
            "weight", _entry_weight(col("in_toxic"), col("in_all"), base_rate)
        )
        entries = store(
            weighted.filter("weight > 0")
            .orderBy(desc("weight"), "entry")
            .limit(max_entries)
        )
        lexicon = Lexicon(dict(sorted(entries.select("entry", "weight").collect())))
        matches = store(_find_matches(examples, lexicon))
        exceptions = _learn_exceptions(matches, max_entries)
        if exceptions:
            lexicon = replace(lexicon, exceptions=exceptions)
            matches = _find_matches(examples, lexicon)
        return _calibrate_lexicon(
            lexicon, examples, matches.join(broadcast(entries), "entry"), base_rate
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return one row per deduplicated ``example``: its ``toxic`` label, ``folded`` text and term count ``terms``."""
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    folded = apply_in_slices(_fold_texts, col("text"), "string")
    example_id = xxhash64(
        "toxic", F.slice(shingle_set(col("text"), 5), 1, _SKETCH_SIZE)
    )
    prepared = labelled.select(
        example_id.alias("example"), "toxic", folded.alias("folded")
    )
    deduplicated = prepared.groupBy("example", "toxic").agg(
        F.min("folded").alias("folded")
    )
    return deduplicated.withColumn("terms", size(split("folded", " ")))


def _fold_texts(texts: pa.Array) -> pa.Array:
    return pa.array(map(fold, texts.to_pylist()), pa.string())


def _count_candidate_entries(examples: DataFrame) -> DataFrame:
    """Count the toxic and total examples that contain each candidate term or stem."""
    terms = array_remove(array_distinct(split("folded", " ")), "")
    long_terms = F.filter("terms", lambda term: length(term) >= _STEM_LENGTH)
    stems = transform(
        long_terms, lambda term: concat(substring(term, 1, _STEM_LENGTH), lit("*"))
    )
    entries = examples.withColumn("terms", terms).withColumn(
        "entry", explode(array_union("terms", stems))
    )
    return entries.groupBy("entry").agg(
        F.sum("toxic").alias("in_toxic"), count("*").alias("in_all")
    )


def _entry_weight(toxic_count: Column, total_count: Column, base_rate: float) -> Column:
    """Rescale the Wilson lower bound of an entry's toxic rate from [``base_rate``, 1] to [0, 1], clipping at 0."""
    z = _WILSON_Z_SCORE
    margin = z * sqrt(
        try_divide(toxic_count * (total_count - toxic_count), total_count) + z * z / 4
    )
    lower_bound = (toxic_count + z * z / 2 - margin) / (total_count + z * z)
    return greatest((lower_bound - base_rate) / (1 - base_rate), lit(0.0))


def _find_matches(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per ``entry`` match, with the ``phrases`` it forms with the previous and the next word."""
    matcher = LexiconMatcher(lexicon)
    output_fields = {
        "example": pa.int64(),
        "toxic": pa.int32(),
        "entry": pa.string(),
        "phrases": pa.list_(pa.string()),
    }

    def extract_phrases(text: str, match: LexiconMatch) -> list[str]:
        end = text.index(" ", match.end)
        left_phrases = (
            [text[text.rfind(" ", 0, match.start - 1) + 1 : end]] if match.start else []
        )
        return left_phrases + (
            [text[match.start : text.index(" ", end + 1)]]
            if end + 1 < len(text)
            else []
        )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice].to_pylist()
            for batch in batches
            for row_slice in iter_slices(batch["folded"])
        ):
            matches = [
                row
                | {"entry": match.entry, "phrases": extract_phrases(padded_text, match)}
                for row, padded_text in ((row, row["folded"] + " ") for row in rows)
                for match in matcher.hits(row["folded"])
            ]
            yield pa.RecordBatch.from_pylist(matches, pa.schema(output_fields))

    return examples.mapInArrow(
        match_batches, "example bigint, toxic int, entry string, phrases array<string>"
    )


def _learn_exceptions(matches: DataFrame, limit: int) -> tuple[str, ...]:
    example_phrases = matches.select(
        "example", "toxic", explode("phrases").alias("phrase")
    ).distinct()
    phrase_counts = example_phrases.groupBy("phrase").agg(
        F.sum("toxic").alias("in_toxic"), count("*").alias("in_all")
    )
    clean_phrases = phrase_counts.filter(
        (col("in_toxic") == 0) & (col("in_all") >= _MIN_EXCEPTION_SUPPORT)
    )
    return tuple(
        row.phrase
        for row in clean_phrases.orderBy(desc("in_all"), "phrase").take(limit)
    )


def _calibrate_lexicon(
    lexicon: Lexicon, examples: DataFrame, matches: DataFrame, base_rate: float
) -> Lexicon:
    """Fit the score's bias, slope and length normalisation, using leave-one-out weights to avoid label leakage."""
    loo_weight = _entry_weight(
        col("in_toxic") - col("toxic"), col("in_all") - 1, base_rate
    )
    weighted = examples.join(
        matches.groupBy("example").agg(F.sum(loo_weight).alias("weight")),
        "example",
        "left",
    )
    bin_keys = F.round(sqrt(zeroifnull("weight")), 2) ** 2, 2 ** F.round(
        log2("terms"), 1
    )
    histogram = weighted.groupBy(*bin_keys).agg(F.sum("toxic"), count("*")).collect()
    weight, terms, toxic, total = np.array(sorted(histogram), float).T
    fits = (
        (
            *_fit_platt_scaling(
                normalise_match_weight(weight, terms, power), toxic, total
            ),
            power,
        )
        for power in _LENGTH_POWERS
    )
    _, bias, slope, length_power = min(fits)
    return (
        replace(lexicon, bias=bias, slope=slope, length_power=length_power)
        if slope > 0
        else lexicon
    )


def _fit_platt_scaling(
    scores: np.ndarray, toxic: np.ndarray, total: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression and return its loss, bias and slope. Label smoothing keeps the slope finite."""
    clean = total - toxic
    targets = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + clean / (clean.sum() + 2)
    features = np.stack([np.ones_like(scores), scores])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = (1 + np.tanh(coefficients @ features / 2)) / 2
        hessian = features * (
            total * probabilities * (1 - probabilities)
        ) @ features.T + 1e-9 * np.eye(2)
        coefficients += (
            np.linalg.solve(hessian, features @ (targets - total * probabilities)) / 2
        )
    logits = coefficients @ features
    return total @ np.logaddexp(0, logits) - targets @ logits, *coefficients.tolist()
