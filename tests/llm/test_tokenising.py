import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from dimkit.llm.piece_model import PieceModel
from dimkit.llm.piece_transducer import PieceTransducer
from dimkit.llm.tokenising import DEFAULT_MODEL, decode, encode, load_transducer
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import get_executed_plan, read_rows

FRAGMENTS = [
    *" \n\r\taeinst.;)=-_0▁梦é😀\x00",
    "  ",
    " " * 9,
    "the",
    "tion",
    "<s>",
    "<0x41>",
]
# Characters that the standard normalisation maps expand, compose, replace with spaces or delete.
FRAGMENTS += [*"AÉｶﾞﬁ㍿¨\u0301\u0323\u0302\u1100\u1161\u11a8\xa0\u200b\x01"]
TEXTS = st.lists(
    st.one_of(
        st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=50).map("".join)
    ),
    min_size=1,
)
TOKENIZER_VARIANTS = [
    "as it is",
    "trimming spaces",
    "without a first space",
    "as a unigram model",
    "folding case",
    "without byte fallback",
    "as a unigram model, in NFKC, trimming spaces, without byte fallback",
    "as a unigram model, lacking letters",
]


@pytest.fixture(scope="module")
def model_bytes():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module", params=TOKENIZER_VARIANTS)
def both(request, model_bytes):
    """Return a transducer and a reference SentencePiece processor built from the same model."""
    model = ModelProto.FromString(model_bytes)
    options = request.param.split(", ")
    model.normalizer_spec.remove_extra_whitespaces = "trimming spaces" in options
    model.normalizer_spec.add_dummy_prefix = "without a first space" not in options
    for option, rule in {"in NFKC": "nmt_nfkc", "folding case": "nmt_nfkc_cf"}.items():
        if option in options:
            normalizer_model = ModelProto.FromString(
                SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
            )
            model.normalizer_spec.precompiled_charsmap = (
                normalizer_model.normalizer_spec.precompiled_charsmap
            )
    if "without byte fallback" in options:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    if "as a unigram model" in options:
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        rng = random.Random(0)
        for piece in model.pieces:
            piece.score = -rng.randrange(64, 1024) / 64
            if "lacking letters" in options and piece.piece in ("e", "t", "é"):
                piece.piece += "-gone"
    serialized_model = model.SerializeToString()
    return PieceTransducer(
        PieceModel.from_bytes(serialized_model)
    ), SentencePieceProcessor(model_proto=serialized_model)


@settings(deadline=None, max_examples=60)
@given(TEXTS)
def test_encode_matches_sentencepiece(both, texts):
    transducer, reference = both
    assert transducer.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.one_of(st.integers(3, 300), st.integers(3, 31999), st.just(0))),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(model_bytes, encoded):
    reference = SentencePieceProcessor(model_proto=model_bytes)
    ids_with_bos_eos = [[1, *ids, 2] for ids in encoded]
    assert load_transducer().decode(
        pa.array(ids_with_bos_eos)
    ).to_pylist() == reference.decode(ids_with_bos_eos)


def test_corpus_with_edge_cases_round_trips(spark, small_data, model_bytes):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_data, "documents")
    ] + EDGE_CASE_ROWS
    rows.append((-1, "a very long text " * 150_000))
    encoded_df = encode(
        with_conflicting_columns(documents(spark, rows)), load_transducer()
    )
    reference = SentencePieceProcessor(model_proto=model_bytes)
    result = decode(
        encoded_df.withColumnRenamed("text", "given"), load_transducer()
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.text, row.round_trip, row.n_tokens) == (
            row.given or "",
            True,
            len(row.token_ids),
        )
        assert row.token_ids == reference.encode(row.text)


def test_flags_lossy_normalisation_in_single_pass(spark):
    encoded_df = encode(documents(spark, [(1, "a▁b")]), load_transducer())
    assert get_executed_plan(encoded_df).count("ArrowEvalPython") == 1
    assert not encoded_df.first().round_trip


def test_out_of_vocabulary_ids_decode_as_unknown(spark):
    edge_case_df = spark.createDataFrame(
        pa.table({"token_ids": pa.array([None, [], [None], [-5], [32000], [258]])})
    )
    assert [row.text for row in decode(edge_case_df, load_transducer()).collect()] == [
        "",
        "",
        " ⁇ ",
        " ⁇ ",
        " ⁇ ",
        "�",
    ]


def test_rejects_unsupported_model(model_bytes):
    model = ModelProto.FromString(model_bytes)
    model.trainer_spec.treat_whitespace_as_suffix = True
    model.denormalizer_spec.precompiled_charsmap = b"rules"
    with pytest.raises(
        ValueError, match="spaces as suffixes, a character map for decoding"
    ):
        PieceModel.from_bytes(model.SerializeToString())
