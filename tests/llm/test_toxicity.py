"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import random
from collections import Counter

import pytest

from dimkit.llm.folding import fold
from dimkit.llm.lexicon_learning import learn_lexicon
from dimkit.llm.toxicity import Lexicon, LexiconMatcher, drop_toxic, with_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows_of, create_dataframe

LEXICON = Lexicon(
    {"idiot*": 1.0, "loser": 1.0, "trash": 1.0, "shut up": 0.5},
    ("trash can", "take out the trash"),
)


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You IDIOT!!", "you idiot"),
        ("1d10t id!ot $tup1d l0$3r!", "idiot idiot stupid loser"),
        ("іdіοt ｉｄｉｏｔ ídïöt id​iot 𝐢𝐝𝐢𝐨𝐭", "idiot idiot idiot idiot idiot"),
        ("room 101, $5 @ 7!", "room 101 5 7"),
        (None, ""),
    ],
)
def test_fold_normalises_text_and_is_idempotent(text, folded):
    assert fold(text) == folded
    assert fold(folded) == folded


@pytest.mark.parametrize(
    ("text", "entries"),
    [
        ("Idiotic 1oser, SHUT  up", ["idiot*", "loser", "shut up"]),
        ("closer to the trashy losers", []),
        ("trash can", []),
        ("take out the tr4sh, you trash; the trash can is full", ["trash"]),
        ("trash cannot trash", ["trash", "trash"]),
    ],
)
def test_entries_match_whole_words_outside_exceptions(text, entries):
    assert (
        sorted(hit.entry for hit in LexiconMatcher(LEXICON).hits(fold(text))) == entries
    )


def test_scores_decrease_with_length_and_edge_cases_are_not_flagged(spark):
    rows = [(1, "you 1d10t"), (2, "you idiot" + " word" * 100_000), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scores = {
        row.doc_id: (row.score, row.predicted)
        for row in with_toxicity(docs_df, LEXICON).collect()
    }
    assert (
        1 > scores[1][0] > 0.7 > scores[2][0] > scores[9001][0] == scores[9002][0] > 0
    )
    assert [doc_id for doc_id, (_, predicted) in scores.items() if predicted] == [1]
    non_toxic_df = drop_toxic(docs_df, LEXICON)
    assert non_toxic_df.columns == docs_df.columns and rows_of(
        non_toxic_df, "doc_id", "text"
    ) == Counter(rows[1:])


def test_learns_weights_and_exceptions_counting_duplicates_once(spark):
    rng = random.Random(5)

    def generate_text(*phrases):
        return " ".join(
            word
            for phrase in phrases
            for word in (*generate_words(rng, 20, 200), phrase)
        )

    duplicate_text = generate_text("grok", "grok", "bystander")
    toxic_texts = [generate_text("grok", "gr0k", "today") for _ in range(60)] + [
        duplicate_text
    ] * 100
    clean_texts = [generate_text("good", "fine", "today") for _ in range(400)] + [
        generate_text("grok fish", "grok fish") for _ in range(8)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(toxic_texts + clean_texts), *EDGE_CASE_ROWS])
    )
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9004, 0),
        (9004, 0),
        (0, 0),
        (77777, 1),
    ]
    lexicon = learn_lexicon(
        docs_df,
        create_dataframe(
            spark, "doc_id bigint, toxic bigint", labels + edge_case_labels
        ),
    )
    assert (list(lexicon.weights), lexicon.exceptions) == (["grok"], ("grok fish",))
    unseen_df = documents(
        spark,
        list(
            enumerate(
                [
                    generate_text("GR0K", "grοk"),
                    generate_text("grok fish", "grok fish"),
                    generate_text("bystander"),
                ]
            )
        ),
    )
    assert rows_of(with_toxicity(unseen_df, lexicon), "doc_id", "predicted") == Counter(
        [(0, 1), (1, 0), (2, 0)]
    )


@pytest.mark.parametrize(
    "labels", [[(1, 0), (2, 0)], [(1, 1), (2, 1)], [(1, 1), (2, 0)]]
)
def test_insufficient_labels_produce_empty_lexicon(spark, labels):
    docs_df = documents(spark, [(1, "some words"), (2, "other words")])
    lexicon = learn_lexicon(
        docs_df, create_dataframe(spark, "doc_id bigint, toxic bigint", labels)
    )
    assert not lexicon.weights and drop_toxic(docs_df, lexicon).count() == 2
