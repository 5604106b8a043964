"""Similarity self-join: find all pairs of strings within edit distance 2 without a cross join.

Split the shorter string of a pair into segments. Two edits affect at most two of them, so with those two
masked, the rest also occurs in the longer string: the prefix at its start, the suffix at its end, and the
middle shifted by at most one position. Strings are joined on hashes of the unmasked parts (signatures), and
the distance is only computed for pairs that share one. With three segments this is the partition filter of
Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2012).

A skewed signature, such as one from a common surname in a large firm, is excluded from the join. Its strings go
into another pass with twice the segments, where more characters must match, so no pair is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    left,
    levenshtein,
    substr,
    xxhash64,
)

from dimkit.operators.joins import join_on_id
from dimkit.sources.storage import materialize

MAX_EDIT_DISTANCE = 2

# Possible (length difference, shift) pairs, where the shift applies to the part between the two masked segments.
_ALIGNMENTS = ((0, 0), (0, -1), (0, 1), (1, 0), (1, 1), (2, 1))


def find_near_duplicates(
    df: DataFrame, group_col: str, text_col: str, skew_factor: float = 4
) -> DataFrame:
    """Return each pair ``text_a < text_b`` within a group whose ``edit_distance`` is 1 or 2.

    A signature is skewed if more than ``skew_factor * num_segments ** 2`` strings share it, roughly where another
    pass becomes cheaper than comparing them. The threshold quadruples with each pass, so few passes are needed. It
    does not affect the result.
    """
    texts = df.select(group_col, text_col).toDF("group", "text").distinct()
    num_segments, pairs = MAX_EDIT_DISTANCE + 1, []
    while True:
        shorter = _build_signatures(texts, num_segments, _ALIGNMENTS[:1])
        longer = _build_signatures(texts, num_segments, _ALIGNMENTS)
        skewed = (
            shorter.groupBy("group", "signature")
            .count()
            .filter(col("count") > skew_factor * num_segments**2)
        )
        deferred = join_on_id(longer, skewed, ["group", "signature"], "left_semi")
        texts = materialize(deferred.select("group", "text").distinct(), "crowded")
        if texts.isEmpty():
            all_pairs = reduce(
                DataFrame.union, pairs, _join_similar_pairs(shorter, longer)
            )
            return all_pairs.distinct().withColumnRenamed("group", group_col)
        pairs.append(
            _join_similar_pairs(
                join_on_id(shorter, skewed, ["group", "signature"], "left_anti"), longer
            )
        )
        num_segments *= 2


def _join_similar_pairs(shorter: DataFrame, longer: DataFrame) -> DataFrame:
    return (
        shorter.join(longer.withColumnRenamed("text", "longer"), ["signature", "group"])
        .filter("(length(text), text) < (length(longer), longer)")
        .select(
            "group",
            least("text", "longer").alias("text_a"),
            greatest("text", "longer").alias("text_b"),
            levenshtein("text", "longer", MAX_EDIT_DISTANCE).alias("edit_distance"),
        )
        .filter("edit_distance > 0")
    )


def _build_signatures(
    texts: DataFrame, num_segments: int, alignments: tuple[tuple[int, int], ...]
) -> DataFrame:
    """Return one hash per string, pair of masked segments, and alignment with a shorter string."""
    alignments_sql = ", ".join(f"struct{alignment}" for alignment in alignments)
    exploded = (
        texts.selectExpr(
            "*",
            "length(text) AS size",
            f"inline(array({alignments_sql})) AS (excess, shift)",
        )
        .filter("size >= excess")
        .selectExpr("*", f"explode(sequence(0, {num_segments - 2})) AS blank_a")
        .selectExpr(
            "*", f"explode(sequence(blank_a + 1, {num_segments - 1})) AS blank_b"
        )
        # Adjacent masked segments have nothing between them to shift, so one shift per length difference is enough.
        .filter("blank_b > blank_a + 1 OR shift = sign(excess)")
    )

    def offset(segment: str) -> Column:
        return expr(f"int((size - excess) * bigint({segment}) div {num_segments})")

    prefix = left("text", offset("blank_a"))
    middle = substr(
        "text",
        offset("blank_a + 1") + col("shift") + 1,
        offset("blank_b") - offset("blank_a + 1"),
    )
    suffix = substr("text", offset("blank_b + 1") + col("excess") + 1)
    signature = xxhash64(
        expr("size - excess"), "blank_a", "blank_b", prefix, middle, suffix
    )
    return exploded.select(signature.alias("signature"), "group", "text")
