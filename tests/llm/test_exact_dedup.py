import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from dimkit.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.brute_force import group_by
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    digest,
    documents,
    ascii_lower,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows_of


@pytest.mark.parametrize("tuning", [{}, {"chunk_words": 2, "identifier_bits": 2}])
def test_duplicate_groups_are_exact_despite_chunk_hash_collisions(spark, tuning):
    rng = random.Random(10)
    long_text = " ".join(generate_words(rng, 30_000))
    texts = [" ".join(generate_words(rng, rng.randrange(5), 2)) for _ in range(60)]
    texts += [
        long_text,
        long_text.upper(),
        f"{long_text} ",
        long_text[:-1],
        "É",
        "é",
        "a  b",
        "a b",
        "a\nb",
        "W" * 40_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    groups = group_by(rows, lambda row: ascii_lower(row[1]))
    keep_ids = {
        text: max(dict(group).keys() - {None}, default=None)
        for text, group in groups.items()
    }
    result = find_exact_duplicates(documents(spark, rows), **tuning).collect()
    assert Counter(
        (row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in result
    ) == Counter(
        (doc_id, keep_ids[text], len(group), digest(text))
        for text, group in groups.items()
        for doc_id, _ in group
    )
    retained_rows = Counter((row.doc_id, row.text_sha256) for row in result if row.kept)
    assert retained_rows == Counter(
        (doc_id, digest(text)) for text, doc_id in keep_ids.items()
    )


def test_insertion_changes_only_adjacent_chunks(spark):
    text = " ".join(generate_words(random.Random(11), 3000))
    docs = documents(spark, [(1, text), (2, f"a new beginning {text}")])
    chunks = dict(
        docs.select("doc_id", content_defined_chunks(col("text"), 64)).collect()
    )
    assert "".join(chunks[1]) == f"{text} " and len(chunks[1]) > 20
    assert len(set(chunks[1]) - set(chunks[2])) <= 2


def test_drop_exact_duplicates_preserves_all_columns(spark):
    rows = [(1, "Same"), (2, "sAME"), (2, "sAME"), (3, "other"), (4, None), (None, "")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated, "doc_id", "text", "row") == Counter(
        (*row, "mine") for row in rows[2:5]
    )
