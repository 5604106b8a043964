import random
from collections import Counter

import pytest

from dimkit.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows_of


def normalize_line(line):
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def brute_force(rows, min_documents, keep_first):
    doc_counts, first_occurrences = Counter(), {}
    distinct_docs = {(doc_id, text or "") for doc_id, text in rows}
    for doc_id, text in sorted(
        distinct_docs, key=lambda row: (row[0] is not None, row[0])
    ):
        doc_counts.update({normalize_line(line) for line in text.split("\n")} - {""})
        for index, line in enumerate(text.split("\n")):
            first_occurrences.setdefault(normalize_line(line), (doc_id, index))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for index, line in enumerate(lines)
            if doc_counts[normalize_line(line)] < min_documents
            or (
                keep_first
                and first_occurrences[normalize_line(line)] == (doc_id, index)
            )
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(
            kept_lines
        ), "mine"


@pytest.mark.parametrize("keep_first", [False, True])
def test_removes_duplicate_lines_spanning_multiple_ranges(
    spark, uncoalesced, keep_first
):
    rng = random.Random(12)

    def generate_text(doc_id, num_lines):
        random_lines = [
            rng.choice(
                ["menu", " MENU\r", "", " ", "É", "é", *generate_words(rng, 4, 80)]
            )
            for _ in range(num_lines)
        ]
        return "\n".join(
            random_lines + ["in nine"] * 3 * (doc_id < 9) + ["in ten"] * (doc_id < 10)
        )

    rows = [(doc_id, generate_text(doc_id, 12)) for doc_id in range(70)] + [
        (70, generate_text(70, 5000))
    ]
    rows += [rows[0], rows[0], *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = apply_bitmaps(
        docs_df, build_keep_bitmaps(docs_df, min_documents=10, keep_first=keep_first)
    )
    actual = rows_of(
        deduplicated_df, "doc_id", "n_lines", "n_dropped", "kept_text", "key"
    )
    assert actual == Counter(brute_force(rows, 10, keep_first))


def test_bitmap_stores_only_words_with_dropped_lines(spark):
    rows = [
        (1, "footer"),
        (2, "".join(f"{i}\n" for i in range(130)) + "footer"),
        (3, "its own"),
    ]
    bitmaps_df = build_keep_bitmaps(documents(spark, rows), min_documents=2)
    assert dict(bitmaps_df.select("doc_id", "keep_bitmap").collect()) == {
        1: {0: ~0b1},
        2: {2: ~0b100},
    }
