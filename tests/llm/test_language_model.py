import random
from collections import Counter, defaultdict
from math import isfinite, log10
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from dimkit.llm.context_mixing import (
    ENTRY_DTYPE,
    NgramCache,
    CountTrees,
    _predict,
    _compute_adaptation_inputs,
    compute_code_lengths,
    extract_ngrams,
)
from dimkit.llm.language_model import train_language_model, with_model_scores
from dimkit.llm.unigram_model import count_tokens, with_unigram_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, read_rows


@pytest.fixture(scope="module")
def texts(small_data):
    return list(
        dict.fromkeys(row["text"] for row in read_rows(small_data, "documents"))
    )


@pytest.fixture(scope="module")
def model(spark, texts):
    return train_language_model(
        documents(spark, [*enumerate(texts[30:]), *EDGE_CASE_ROWS])
    )


def bits(model, texts):
    return compute_code_lengths(model.trees, model.mixer, pa.array(texts, pa.string()))


def test_held_out_text_is_more_likely_than_shuffled_text(model, texts):
    held_out = "\n".join(texts[:30])
    shuffled = "".join(random.Random(6).sample(held_out, len(held_out)))
    held_out_bits_per_byte, shuffled_bits_per_byte = bits(
        model, [held_out, shuffled]
    ) / len(held_out.encode())
    assert held_out_bits_per_byte < 2.8 and shuffled_bits_per_byte > 4.5


def test_model_adapts_online_to_out_of_domain_text(model):
    rng = random.Random(7)
    random_text = "".join(rng.choices("etaoinshr ", k=8000))
    prefix_bits, total_bits = bits(model, [random_text[:250], random_text])
    assert total_bits / 8000 < 0.85 * prefix_bits / 250


def test_adaptation_inputs_include_all_predictors_at_full_precision(model, texts):
    ngrams = extract_ngrams(pa.array([texts[0][:300]]))
    odds, gates = _predict(model.trees, ngrams)
    refined, *predictor_inputs = _compute_adaptation_inputs(
        model.trees, model.mixer, ngrams
    ).T.reshape(-1, 8, len(ngrams))
    assert np.array_equal(predictor_inputs, odds) and np.array_equal(
        refined, model.mixer.mix(odds, gates)[2]
    )


@pytest.mark.parametrize("capacity", [100, 100_000])
def test_ngram_cache_skips_repeat_predictions_without_changing_scores(
    model, texts, capacity
):
    cache = NgramCache(capacity)
    for batch in (texts[:1], [*texts[:20], "", None], texts[10:15]):
        expected = bits(model, batch)
        with patch("dimkit.llm.context_mixing._predict", wraps=_predict) as predict_spy:
            assert np.array_equal(
                compute_code_lengths(model.trees, model.mixer, pa.array(batch), cache),
                expected,
            )
    assert predict_spy.called == (capacity == 100)


def test_padding_between_texts_is_not_cached_as_empty_text(model):
    cache = NgramCache()
    compute_code_lengths(
        CountTrees(np.zeros(0, ENTRY_DTYPE)), model.mixer, pa.array(["a", "b"]), cache
    )
    assert compute_code_lengths(
        model.trees, model.mixer, pa.array([""]), cache
    ) == bits(model, [""])


def test_probabilities_sum_to_at_most_one(spark):
    rng = random.Random(8)
    short_text_model = train_language_model(
        documents(
            spark, [(n, "".join(rng.choices("ab", k=n % 3))) for n in range(3000)]
        )
    )
    all_strings = [
        "",
        *(
            format(number, "b")[1:].translate({48: "a", 49: "b"})
            for number in range(2, 128)
        ),
    ]
    assert 0.9 < np.exp2(-bits(short_text_model, all_strings)).sum() <= 1


def test_score_is_independent_of_other_documents(spark, model, texts):
    rows = [
        *enumerate(texts[:30]),
        *EDGE_CASE_ROWS,
        (-1, texts[0].upper()),
        (-2, "\n".join(texts) * 6),
    ]
    scored = with_model_scores(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert len(scored) == len(rows)
    for row in scored:
        (expected_bits,) = bits(model, [ascii_lower(row.text)])
        assert (
            isfinite(expected_bits)
            and row.score == pytest.approx(-expected_bits * log10(2), rel=1e-6)
            and row.score < 0
        )
        assert row.bits_per_byte == pytest.approx(
            expected_bits / (len((row.text or "").encode()) + 1), rel=1e-6
        )


def test_training_is_independent_of_partitioning(spark, model, texts):
    retrained = train_language_model(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts[30:])], partitions=1)
    )
    assert sorted(retrained.trees.contexts) == sorted(model.trees.contexts)
    row_indices = retrained.trees.rows_of(model.trees.contexts.to_numpy())
    assert np.array_equal(retrained.trees.counts[row_indices], model.trees.counts[:-1])
    assert np.array_equal(retrained.mixer.weights, model.mixer.weights)


def test_context_counts_are_exact_regardless_of_broadcast_limit(spark, model, texts):
    rows = [*enumerate(texts[30:]), *EDGE_CASE_ROWS]
    padded_texts = [
        b"\xff" * 5 + ascii_lower(text).encode() + b"\xff" for _, text in rows
    ]
    expected = defaultdict(lambda: [0] * 16)
    for ngram, count in Counter(
        data[i : i + 6] for data in padded_texts for i in range(len(data) - 5)
    ).items():
        high_nibble, low_nibble = divmod(ngram[5], 16)
        for start in range(5):
            expected[ngram[start:5], None][high_nibble] += count
            expected[ngram[start:5], high_nibble][low_nibble] += count
    split_model = train_language_model(documents(spark, rows), most_broadcast=500)
    rare_counts = np.frombuffer(
        b"".join(split_model.rare.toArrow()["entry"].to_pylist()), ENTRY_DTYPE
    )["tree"]
    assert 0 < len(split_model.trees.contexts) <= 500
    assert sorted(
        np.concatenate([split_model.trees.counts[:-1], rare_counts])[:, 16:].tolist()
    ) == sorted(expected.values())
    assert np.array_equal(split_model.mixer.weights, model.mixer.weights)

    scored = with_model_scores(
        documents(spark, [*enumerate(texts[20:40]), *EDGE_CASE_ROWS]), split_model
    ).collect()
    assert len(scored) == 20 + len(EDGE_CASE_ROWS)
    expected_bits = bits(model, [row.text for row in scored])
    assert [row.score for row in scored] == pytest.approx(
        -expected_bits * log10(2), rel=1e-6
    )


def test_untrained_model_uses_eight_bits_per_byte(spark):
    assert bits(
        train_language_model(documents(spark, [])), ["abc", None]
    ) == pytest.approx([32, 8])


@pytest.mark.parametrize("most_broadcast", [1, 50, 1 << 22])
def test_unigram_scores_match_brute_force_regardless_of_broadcast_limit(
    spark, most_broadcast
):
    rng = random.Random(9)
    rows = [
        (
            n,
            " ".join(
                generate_words(rng, 30, rng.choice([5, 500]))
                + ["The", "THE", "É", "é"][: n % 5]
            ),
        )
        for n in range(60)
    ]
    rows += EDGE_CASE_ROWS
    tokenized_docs = [[*split_words(ascii_lower(text)), None] for _, text in rows]
    counts = Counter(token for tokens in tokenized_docs[::2] for token in tokens)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scores = [
        sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        for tokens in tokenized_docs
    ]
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            score,
        )
        for (doc_id, _), tokens, score in zip(rows, tokenized_docs, scores)
    ]
    vocabulary = count_tokens(documents(spark, rows[::2]))
    scored = with_unigram_scores(
        with_conflicting_columns(documents(spark, rows)),
        vocabulary,
        0.5,
        most_broadcast,
    )
    assert_same_rows(
        scored.select(
            "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
        ).collect(),
        expected,
    )
