"""SentencePiece encoding and decoding. The compiled model (a few megabytes) is sent to every task, with no shuffle."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from dimkit.llm.arrays import SLICE_BYTES, apply_in_slices
from dimkit.llm.columns import text_or_empty
from dimkit.llm.piece_model import PieceModel
from dimkit.llm.piece_transducer import PieceTransducer
from dimkit.llm.workspace import limit_arrow_batch_size

DEFAULT_MODEL = "piece_bpe_32k.model"

# A lattice uses about 40 times the memory of its input text.
_LATTICE_BYTES = SLICE_BYTES // 4


def load_transducer(model_path: str | None = None) -> PieceTransducer:
    """Load and compile a model file. Defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    if not model_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a SentencePiece model, or set TOKENIZER_DIR")
    return _compile_transducer(
        Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
    )


def encode(docs: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if the ids decode to exactly the original text.

    The round trip fails only if normalisation changes the text, or a model without byte fallback encounters an
    out-of-vocabulary character; every SentencePiece model treats U+2581 as a space. Null and empty texts have no
    tokens. Control piece literals in the input are encoded as ordinary text. Document ids are ignored and duplicate
    rows are preserved.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = transducer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(transducer.decode(ids), texts)], ["ids", "same"]
        )

    limit_arrow_batch_size(docs.sparkSession)
    encoded = apply_in_slices(
        encode_and_verify,
        text_or_empty(),
        "struct<ids: array<int>, same: boolean>",
        _LATTICE_BYTES,
    )
    result = col("token_ids")
    return docs.withColumn("token_ids", encoded).withColumns(
        {
            "token_ids": result["ids"],
            "n_tokens": size(result["ids"]).cast("bigint"),
            "round_trip": result["same"],
        }
    )


def decode(encoded: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. Null decodes to empty text, and invalid ids to the unknown piece."""
    limit_arrow_batch_size(encoded.sparkSession)
    return encoded.withColumn(
        "text", apply_in_slices(transducer.decode, col("token_ids"), "string")
    )


@lru_cache(maxsize=4)
def _compile_transducer(content: bytes) -> PieceTransducer:
    return PieceTransducer(PieceModel.from_bytes(content))
