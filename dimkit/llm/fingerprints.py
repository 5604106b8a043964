"""Incremental fingerprints of a text's paragraph multiset, which can be updated without rereading the text.

Each paragraph is hashed to a vector of 128 lanes, and a fingerprint is the hex-encoded sum of those vectors modulo
2**16 (Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997). The sum is order-independent and
invertible, so inserting or deleting a paragraph takes one addition or subtraction.

The first 64 lanes are uniformly distributed and determine equality. The other 64 are +1 or -1, so the dot product of
two sums estimates how many paragraphs they share (Alon, Matias and Szegedy, 1996). The lanes protect against accidental
collisions, not adversarial ones. All functions here are column expressions and require no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    split,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from dimkit.llm.columns import evaluate_once

_UNIFORM_LANES = 64
_SIGN_LANES = 64
_LANE_DIGITS = 4
_MODULUS = 16**_LANE_DIGITS


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``. Ids are ignored and duplicate rows are preserved."""
    return docs.withColumn("fingerprint", fingerprint(col("text")))


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a text's paragraphs (non-empty lines). All zeros if the text is null or has none."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))
    zeros = array_repeat(lit(0).cast("bigint"), _UNIFORM_LANES + _SIGN_LANES)

    def add_digest(sums: Column, digest: Column) -> Column:
        return transform(sums, lambda total, lane: total + _lane_value(digest, lane))

    return aggregate(digests, zeros, add_digest, _to_hex)


def inserted(base: Column, delta: Column) -> Column:
    """Return the fingerprint ``base`` after adding the paragraphs whose fingerprint is ``delta``."""
    return _to_hex(
        zip_with(_parse_lanes(base), _parse_lanes(delta), lambda a, b: a + b)
    )


def subtract_fingerprint(base: Column, delta: Column) -> Column:
    """Return the fingerprint ``base`` after removing the paragraphs whose fingerprint is ``delta``."""
    return _to_hex(
        zip_with(_parse_lanes(base), _parse_lanes(delta), lambda a, b: a - b)
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' paragraphs from their fingerprints.

    Returns 1 for equal fingerprints. Otherwise the standard error is below 0.1 for texts of any length.
    """

    def tanimoto(signs: Column) -> Column:
        intersection = _dot(signs[0], signs[1])
        union = _dot(signs[0], signs[0]) + _dot(signs[1], signs[1]) - intersection
        return greatest(try_divide(intersection, union), lit(0.0))

    return when(left == right, 1.0).when(
        left != right,
        evaluate_once(
            array(_parse_sign_lanes(left), _parse_sign_lanes(right)), tanimoto
        ),
    )


def _lane_value(digest: Column, lane: Column) -> Column:
    bits = xxhash64(lane, digest)
    return when(lane < _UNIFORM_LANES, bits.bitwiseAND(_MODULUS - 1)).otherwise(
        bits.bitwiseAND(2) - 1
    )


def _to_hex(lanes: Column) -> Column:
    hex_lanes = transform(
        lanes,
        lambda lane: lpad(F.hex(lane.bitwiseAND(_MODULUS - 1)), _LANE_DIGITS, "0"),
    )
    return lower(array_join(hex_lanes, ""))


def _parse_lanes(hex_string: Column) -> Column:
    hex_lanes = regexp_extract_all(hex_string, lit("." * _LANE_DIGITS), 0)
    return transform(hex_lanes, lambda hex_lane: conv(hex_lane, 16, 10).cast("bigint"))


def _parse_sign_lanes(hex_string: Column) -> Column:
    """Parse the sums in the sign lanes as signed integers."""
    lanes = _parse_lanes(F.right(hex_string, lit(_SIGN_LANES * _LANE_DIGITS)))
    return transform(
        lanes, lambda lane: (lane + _MODULUS // 2) % _MODULUS - _MODULUS // 2
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(
        products, lit(0).cast("bigint"), lambda total, product: total + product
    )
