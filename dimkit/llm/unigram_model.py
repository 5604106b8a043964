"""A smoothed unigram model, used as a baseline for language model scores.

The vocabulary grows with the corpus, so only a bounded set of common tokens is broadcast. This scores most words
without a shuffle and removes the hot keys. The remaining words are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
)

from dimkit.llm.arrays import (
    SLICE_BYTES,
    apply_in_slices,
    lengths_to_offsets,
    iter_slices,
    hash_words,
)
from dimkit.llm.columns import alias_columns
from dimkit.llm.decisions import pack_documents
from dimkit.llm.workspace import workspace
from dimkit.sources.storage import materialize

_END_TOKEN = 0


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token``, a 64-bit hash.

    Each text is tokenised into ASCII-lowercased words followed by one end token.
    """

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            for batch_slice in iter_slices(texts, 2 * SLICE_BYTES):
                yield pa.record_batch(
                    list(np.unique_counts(_hash_tokens(texts[batch_slice])[0])),
                    ["token", "count"],
                )

    partial_counts = docs.select("text").mapInArrow(
        count_batch_tokens, "token bigint, count bigint"
    )
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "vocabulary"
    )


def with_unigram_scores(
    docs: DataFrame,
    vocabulary: DataFrame,
    smoothing: float = 0.5,
    max_broadcast_tokens: int = 1 << 22,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` (its log10 probability).

    ``smoothing`` is added to the count of every ``vocabulary`` token and of a single out-of-vocabulary token.
    Null and empty texts contain only the end token. IDs are ignored and duplicate rows are preserved.
    """
    total_tokens, vocab_size = vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    gains = vocabulary.withColumn("gain", F.log10(col("count") / smoothing + 1))
    is_common = col("count") > total_tokens // max_broadcast_tokens
    common_tokens = gains.where(is_common).select("token", "gain").toArrow()
    gain_lookup = docs.sparkSession.sparkContext.broadcast(
        pd.Series(common_tokens["gain"].to_numpy(), common_tokens["token"].to_numpy())
    )
    packed_docs = pack_documents(
        docs.withColumn("text", _score_common_tokens(gain_lookup)),
        {"number": monotonically_increasing_id()},
    )
    oov_log_prob = log10(smoothing / (total_tokens + smoothing * (vocab_size + 1)))
    score_columns = {
        "n_tokens": col("doc.text.tokens"),
        "n_known": col("doc.text.known") + coalesce("known", lit(0)),
        "train_tokens": lit(total_tokens).cast("bigint"),
        "base_score": col("doc.text.tokens") * oov_log_prob
        + col("doc.text.gain")
        + coalesce("gain", lit(0.0)),
    }
    passthrough_columns = [
        col("doc")[name].alias(name)
        for name in docs.drop("text", *score_columns).columns
    ]
    with workspace(docs.sparkSession, "tokens") as checkpoint:
        packed_docs = checkpoint(packed_docs)
        rare_tokens = packed_docs.select(
            "number", explode("doc.text.others").alias("token")
        ).join(gains.where(~is_common), "token")
        rare_stats = rare_tokens.groupBy("number").agg(
            count("*").alias("known"), F.sum("gain").alias("gain")
        )
        return materialize(
            packed_docs.join(rare_stats, "number", "left").select(
                *passthrough_columns, *alias_columns(score_columns)
            ),
            "scores",
        )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_words(pc.ascii_lower(texts))
    return np.insert(
        hashes.view(np.int64), offsets[1:], _END_TOKEN
    ), offsets + np.arange(len(offsets))


def _score_common_tokens(gain_lookup: Broadcast[pd.Series]) -> Column:
    """Score each text against the broadcast lookup.

    The struct holds the token count (``tokens``), the number found in the lookup (``known``), their total ``gain``
    and the unmatched tokens (``others``).
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens, offsets = _hash_tokens(texts)
        gains = gain_lookup.value.reindex(tokens, fill_value=0.0).to_numpy()
        unmatched = pa.ListArray.from_arrays(
            lengths_to_offsets(gains == 0)[offsets], tokens[gains == 0]
        )
        fields = [
            np.diff(offsets),
            np.diff(offsets - unmatched.offsets),
            np.add.reduceat(gains, offsets[:-1]),
            unmatched,
        ]
        return pa.StructArray.from_arrays(fields, ["tokens", "known", "gain", "others"])

    schema = (
        "struct<tokens: bigint, known: bigint, gain: double, others: array<bigint>>"
    )
    return apply_in_slices(score_batch, col("text"), schema)
