import random
from collections import Counter

import pytest

from dimkit.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    ascii_lower,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows_of


def brute_force(rows, width=5, percent=80):
    def extract_shingles(text):
        words = split_words(ascii_lower(text))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [extract_shingles(text) for _, text in rows]
    neighbours = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    for index, (doc_id, _) in enumerate(rows):
        component = [index]
        for node in component:
            component += set(neighbours[node]) - set(component)
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        yield doc_id, len(shingle_sets[index]), min(ids, default=None), len(
            neighbours[index]
        )


def run_jaccard_join(docs, *args):
    return rows_of(
        find_near_duplicates(docs, *args),
        "doc_id",
        "n_shingles",
        "component_id",
        "n_links",
    )


def test_matches_brute_force_on_clusters_chains_borderline_pairs_and_edge_cases(spark):
    rng = random.Random(3)
    base, chain, footer, borderline, long_doc = (
        generate_words(rng, length) for length in (150, 400, 60, 14, 12_000)
    )
    texts = [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(50)]
    texts += [chain[start : start + 200] for start in range(0, 200, 15)]
    texts += [generate_words(rng, rng.randrange(1, 40)) + footer for _ in range(30)]
    texts += [
        borderline,
        borderline[:12],
        borderline[3:],
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        ["Few", "WORDS"],
        ["few", "words"],
        ["É"],
        ["é"],
    ]
    rng.shuffle(texts)
    rows = [
        *((doc_id, " ".join(words)) for doc_id, words in enumerate(texts)),
        *EDGE_CASE_ROWS,
    ]
    assert run_jaccard_join(documents(spark, rows), 5, 80, 8) == Counter(
        brute_force(rows)
    )


@pytest.mark.parametrize(("width", "percent"), [(1, 80), (2, 40), (1, 100)])
def test_matches_brute_force_on_dense_sets_across_thresholds(
    spark, nothing_is_small, width, percent
):
    rng = random.Random(percent)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(30), 14 // width)))
        for doc_id in range(150)
    ]
    assert run_jaccard_join(documents(spark, rows), width, percent, 16) == Counter(
        brute_force(rows, width, percent)
    )


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    text = " ".join(generate_words(random.Random(4), 100))
    rows = [(2, text), (2, text), (3, f"{text} more"), (None, text), (4, ""), (5, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated, "doc_id", "node") == Counter(
        [(2, "mine"), (4, "mine"), (5, "mine")]
    )
