import pytest
from pyspark.sql.functions import col

from dimkit.llm.fingerprints import (
    subtract_fingerprint,
    fingerprint,
    inserted,
    estimate_jaccard,
    with_fingerprints,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import create_dataframe


def paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    numbers = range(5000)
    texts = [
        "a\nb",
        "b\n\na\n",
        "a\nb\na",
        "a b",
        "A\nb",
        *map(paragraphs, [numbers, numbers[::-1], numbers[1:]]),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = with_fingerprints(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    pairs = {
        (row.fingerprint, tuple(sorted(filter(None, (row.text or "").split("\n")))))
        for row in result
    }
    assert len(result) == len(rows)
    assert len(pairs) == len(dict(pairs)) == len({multiset for _, multiset in pairs})
    assert {row.fingerprint.strip("0") for row in result if not row.text} == {""}


def test_fingerprint_updates_incrementally_on_paragraph_insert_and_delete(spark):
    edits = [("a\nb", "c\na", "a\nc\na\nb"), (None, "x", "x")]
    texts = create_dataframe(spark, "before string, part string, after string", edits)
    before, delta, after = (fingerprint(col(name)) for name in texts.columns)
    assert (
        texts.select(
            inserted(before, delta) == after,
            subtract_fingerprint(after, delta) == before,
        ).collect()
        == [(True, True)] * 2
    )


def test_estimate_jaccard_approximates_paragraph_overlap(spark):
    pairs = [
        (shift, paragraphs(range(60)), paragraphs(range(shift, shift + 60)))
        for shift in (0, 3, 20, 40, 60)
    ]
    texts = create_dataframe(
        spark,
        "shift bigint, first string, second string",
        [*pairs, (-1, None, ""), (-2, None, "x")],
    )
    estimates = dict(
        texts.select(
            "shift",
            estimate_jaccard(fingerprint(col("first")), fingerprint(col("second"))),
        ).collect()
    )
    assert (estimates.pop(0), estimates.pop(-1), estimates.pop(-2)) == (1, 1, 0)
    assert estimates == pytest.approx(
        {shift: (60 - shift) / (60 + shift) for shift in estimates}, abs=0.2
    )
