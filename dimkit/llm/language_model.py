"""Train the ``context_mixing`` model on a corpus and use it to score texts.

Predictor counts are additive, so they are computed over all training texts in two pre-aggregated shuffles and do not
depend on the partitioning. The mixer is trained online on disjoint shards of the distinct n-grams, and the per-shard
weights are averaged.

Every context has its own counts, in a table that grows with the corpus. Only a bounded number of common contexts are
broadcast. The rest are joined to the texts and training shards that need them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from dimkit.llm.arrays import (
    SLICE_BYTES,
    from_byte_buffer,
    lengths_to_offsets,
    release_memory,
    iter_slices,
)
from dimkit.llm.columns import text_or_empty
from dimkit.llm.context_mixing import (
    ENTRY_DTYPE,
    NgramCache,
    Mixer,
    CountTrees,
    compute_code_lengths,
    extract_contexts,
    build_count_trees,
    extract_ngrams,
    train_mixer,
    find_missing_contexts,
)
from dimkit.llm.decisions import join_annotations
from dimkit.llm.workspace import Materialiser, workspace
from dimkit.operators.joins import join_on_id
from dimkit.sources.storage import materialize

_GRAMS_PER_LEARNER = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Broadcast count trees for ``common`` contexts, a table with each ``rare`` context's ``entry``, and the mixer."""

    common: Broadcast[CountTrees]
    rare: DataFrame
    mixer: Mixer

    @property
    def trees(self) -> CountTrees:
        return self.common.value


@dataclass(frozen=True)
class _CompressedTrees:
    """Pickles as compressed entries and unpickles as ``CountTrees``, as Spark stores broadcast files uncompressed."""

    entries: np.ndarray

    def __reduce__(self) -> tuple:
        return _decompress_trees, (zlib.compress(self.entries, 1),)


def _decompress_trees(entries: bytes) -> CountTrees:
    return CountTrees(np.frombuffer(zlib.decompress(entries), ENTRY_DTYPE))


def train_language_model(
    docs: DataFrame, most_broadcast: int = 1 << 19
) -> LanguageModel:
    """Train on every row of ``docs``, including duplicates. Null texts are treated as empty.

    At most ``most_broadcast`` contexts are broadcast, which affects speed and memory but not scores. If ``docs`` is
    empty, the model starts each text with a probability of 0.5 for every bit.
    """
    spark = docs.sparkSession
    with workspace(spark, "grams") as checkpoint:
        grams = checkpoint(_count_ngrams(docs))
        n_distinct = grams.count()
        entries = materialize(_build_context_entries(grams), "contexts")
        is_common = col("magnitude") > _find_broadcast_cutoff(entries, most_broadcast)
        chunks = entries.filter(is_common).select("entry").toArrow()["entry"].chunks
        common_entries = np.frombuffer(
            b"".join(b"".join(chunk.to_pylist()) for chunk in chunks), np.uint8
        )
        rare_entries = entries.filter(~is_common).select("context", "entry")
        model = LanguageModel(
            spark.sparkContext.broadcast(_CompressedTrees(common_entries)),
            rare_entries,
            Mixer.untrained(),
        )
        return (
            replace(model, mixer=_fit_mixer(grams, n_distinct, model, checkpoint))
            if n_distinct
            else model
        )


def with_model_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score`` (the log10 probability of the ASCII-lowercased text) and ``bits_per_byte``.

    The end-of-text marker is also predicted and counts as one byte, so null and empty texts have finite scores. Ids
    are ignored and duplicate rows are preserved.
    """
    common_trees, mixer = model.common, model.mixer
    # Broadcast empty. Each worker populates its own copy and releases it when it moves on to other work.
    cache = docs.sparkSession.sparkContext.broadcast(NgramCache())

    def emit_missing_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in iter_slices(batch["text"], SLICE_BYTES // 8)
            ):
                gram_indices, contexts = find_missing_contexts(
                    common_trees.value, extract_ngrams(rows["text"])
                )
                row_indices = (
                    np.searchsorted(
                        lengths_to_offsets(rows["grams"].to_numpy()),
                        gram_indices,
                        side="right",
                    )
                    - 1
                )
                yield pa.record_batch(
                    [rows["text_hash"].to_numpy()[row_indices], contexts],
                    ["text_hash", "context"],
                )

    def compute_bits(texts: pa.Array, entries: pa.Array) -> pa.Array:
        bits = np.zeros(len(texts))
        # Each distinct n-gram is looked up once per slice, so larger slices need fewer lookups.
        for row_slice in iter_slices(texts, 2 * SLICE_BYTES):
            trees = common_trees.value.with_entries(entries[row_slice].flatten())
            bits[row_slice] = compute_code_lengths(
                trees, mixer, texts[row_slice], cache.value
            )
        release_memory()
        return pa.array(bits)

    # Hash collisions are harmless: colliding texts just receive each other's entries as well.
    text_hash = xxhash64(text_or_empty())
    length = octet_length(text_or_empty()) + 1
    with workspace(docs.sparkSession, "contexts"):
        texts = docs.select("text", text_hash.alias("text_hash"), length.alias("grams"))
        matched = join_on_id(
            texts.mapInArrow(emit_missing_contexts, "text_hash bigint, context bigint"),
            model.rare,
            "context",
            "inner",
        )
        entries = matched.groupBy("text_hash").agg(collect_set("entry").alias("score"))
        docs_with_entries = join_annotations(docs, entries, {"text_hash": text_hash})
    scored = docs_with_entries.withColumn(
        "score", arrow_udf(compute_bits, "double")("text", "score")
    )
    bits = col("score")
    return scored.withColumns(
        {"score": -bits * log10(2), "bits_per_byte": bits / length}
    )


def _count_ngrams(docs: DataFrame) -> DataFrame:
    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            for row_slice in iter_slices(texts, 2 * SLICE_BYTES):
                yield pa.record_batch(
                    list(np.unique_counts(extract_ngrams(texts[row_slice]))),
                    ["gram", "occurrences"],
                )

    partial_counts = docs.select("text").mapInArrow(
        emit_partial_counts, "gram bigint, occurrences bigint"
    )
    return partial_counts.groupBy("gram").agg(F.sum("occurrences").alias("occurrences"))


def _build_context_entries(grams: DataFrame) -> DataFrame:
    """Return each ``context`` with its serialised ``entry`` and ``magnitude`` (bit length of its occurrence count)."""

    def count_nibbles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts, nibbles = extract_contexts(batch["gram"].to_numpy())
            leaf_keys, inverse_indices = np.unique_inverse(
                (16 * contexts + nibbles).ravel()
            )
            counts = np.bincount(
                inverse_indices,
                np.broadcast_to(batch["occurrences"], contexts.shape).ravel(),
            )
            yield pa.record_batch(
                [leaf_keys >> 4, leaf_keys & 15, counts], ["context", "half", "count"]
            )

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts, *columns = (column.to_numpy() for column in batch.columns)
            leaf_counts = np.column_stack(columns)
            entries = np.empty(len(batch), ENTRY_DTYPE)
            entries["context"], entries["tree"] = contexts, build_count_trees(
                leaf_counts
            )
            packed = from_byte_buffer(
                entries.view(np.uint8), ENTRY_DTYPE.itemsize * np.arange(len(batch) + 1)
            )
            magnitudes = np.frexp(leaf_counts.sum(axis=1))[1]
            yield pa.record_batch(
                [contexts, packed, magnitudes], ["context", "entry", "magnitude"]
            )

    sums = (
        F.sum(when(col("half") == nibble, col("count")).otherwise(0)).alias(
            f"n{nibble}"
        )
        for nibble in range(16)
    )
    nibble_counts = (
        grams.mapInArrow(count_nibbles, "context bigint, half bigint, count double")
        .groupBy("context")
        .agg(*sums)
    )
    return nibble_counts.mapInArrow(
        build_entries, "context bigint, entry binary, magnitude int"
    )


def _find_broadcast_cutoff(entries: DataFrame, most_broadcast: int) -> int:
    """Return the smallest magnitude exceeded by at most ``most_broadcast`` contexts."""
    remaining = most_broadcast
    for magnitude, n_contexts in sorted(
        entries.groupBy("magnitude").count().collect(), reverse=True
    ):
        remaining -= n_contexts
        if remaining < 0:
            return magnitude
    return 0


def _fit_mixer(
    grams: DataFrame, n_distinct: int, model: LanguageModel, checkpoint: Materialiser
) -> Mixer:
    common_trees = model.common

    def emit_missing_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram_indices, contexts = find_missing_contexts(
                common_trees.value, batch["gram"].to_numpy()
            )
            yield pa.record_batch(
                [batch["learner"].to_numpy()[gram_indices], contexts],
                ["learner", "context"],
            )

    def train_shard(shard: pa.Table, rare_entries: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        trees = common_trees.value.with_entries(rare_entries["entry"].combine_chunks())
        params = np.append(
            *train_mixer(
                trees, shard["gram"].to_numpy(), shard["occurrences"].to_numpy()
            )
        )
        return pa.table({"place": np.arange(len(params)), "value": params})

    hashed = grams.withColumn("order", xxhash64("gram"))
    shards = hashed.withColumn(
        "learner", pmod("order", ceil(n_distinct / _GRAMS_PER_LEARNER))
    )
    missing_contexts = shards.mapInArrow(
        emit_missing_contexts, "learner bigint, context bigint"
    ).distinct()
    matched = checkpoint(
        join_on_id(missing_contexts, model.rare, "context", "inner").select(
            "learner", "entry"
        )
    )
    cogrouped = shards.groupBy("learner").cogroup(matched.groupBy("learner"))
    means = (
        cogrouped.applyInArrow(train_shard, "place bigint, value float")
        .groupBy("place")
        .avg("value")
    )
    params = np.array([value for _, value in sorted(means.collect())], np.float32)
    weights = model.mixer.weights
    return Mixer(params[: weights.size].reshape(weights.shape), params[weights.size :])
