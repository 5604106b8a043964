import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dimkit.llm.substring_dedup import remove_spans, find_repeated_spans
from dimkit.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def brute_force(rows, window_size):
    def enumerate_windows(text):
        words = split_words(text)
        return enumerate(zip(*(words[offset:] for offset in range(window_size))))

    first_doc_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window in enumerate_windows(text):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        starts = [
            start
            for start, window in enumerate_windows(text)
            if doc_id is not None and first_doc_by_window[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        yield doc_id, len(removed_indices), tuple(
            word
            for index, word in enumerate(split_words(text))
            if index not in removed_indices
        )


def run_substring_dedup(docs_df, window_size, **tuning):
    return remove_spans(
        docs_df, find_repeated_spans(docs_df, window_size, **tuning)
    ).collect()


def assert_matches_brute_force(result, rows, window_size):
    assert Counter(
        (row.doc_id, row.n_removed, tuple(split_words(row.kept_text))) for row in result
    ) == Counter(brute_force(rows, window_size))
    assert all(
        left.end < right.start
        for row in result
        for left, right in zip(row.spans, row.spans[1:])
    )


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_returns_longest_match_lengths(passages, text):
    automaton = SuffixAutomaton.from_bytes(SuffixAutomaton.of(passages).to_bytes())
    expected = [
        max(
            (
                end - start
                for start in range(end)
                if any(text[start:end] in passage for passage in passages)
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert list(automaton.matching_statistics(text)) == expected


def test_handles_shared_passages_near_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    passage = generate_words(rng, 70)
    base_words = generate_words(rng, 400)
    long_doc_words = generate_words(rng, 30_000)
    texts = [
        generate_words(rng, 30, 3)
        + passage[: rng.choice([49, 50, 70])]
        + generate_words(rng, 30, 3)
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, base_words, 3) for _ in range(10)] + [
        long_doc_words,
        apply_random_edits(rng, long_doc_words, 40),
        ["echo"] * 300,
        ["echo"] * 50,
    ]
    rng.shuffle(texts)
    rows = [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(words))
        for doc_id, words in enumerate(texts)
    ]
    repeated_text = " ".join(generate_words(rng, 60) * 2)
    rows += [
        *EDGE_CASE_ROWS,
        rows[-1],
        (None, " ".join(base_words)),
        (100, repeated_text),
        (100, f"other {repeated_text}"),
    ]
    result = run_substring_dedup(
        with_conflicting_columns(documents(spark, rows)),
        50,
        shard_words=4000,
        broadcast_bytes=200_000,
    )
    assert_matches_brute_force(result, rows, 50)
    assert {(row.start, row.text_hash) for row in result} == {("mine", "mine")}


@pytest.mark.parametrize(
    "tuning",
    [{"shard_words": 20, "broadcast_bytes": 0}, {"anchor_bits": 12, "shard_words": 50}],
)
def test_result_is_independent_of_sharding_and_hash_collisions(
    spark, nothing_is_small, tuning
):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(60), 3)))
        for doc_id in range(40)
    ]
    assert_matches_brute_force(
        run_substring_dedup(documents(spark, rows), 6, **tuning), rows, 6
    )


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, "a b c"), (2, "\n keep\tthis  a\nb c\n\nand this "), (3, "a b c")]
    result = {
        row.doc_id: (row.kept_text, row.spans)
        for row in run_substring_dedup(documents(spark, rows), 3)
    }
    assert result == {
        1: ("a b c", []),
        2: ("\n keep\tthis  and this ", [(2, 5)]),
        3: ("", [(0, 3)]),
    }
