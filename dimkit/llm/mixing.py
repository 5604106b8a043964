"""Mix sources according to target weights, producing a shuffled sequence of equal-sized shards.

Each source's documents are concatenated in pseudo-random order, and repeated if necessary, up to the source's target.
That stream is split into blocks, and the block count is the source's exact quota. A binary tree over the output shards
then distributes the quotas: each node splits its blocks between its children with one multivariate hypergeometric
draw. Each shard therefore gets the counts a global shuffle would give it, while only counts are processed. A shard's
share of a source is a disjoint range of draws, and a permutation maps draws to blocks. Finally, documents are shuffled
within each shard. All randomness comes from seeded hashes, so reruns and task retries are deterministic.

No task holds all sources or all documents of one source. This supports both high cardinality (such as one source per
website) and arbitrary skew between sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from dimkit.llm.columns import (
    WORD_PATTERN,
    alias_columns,
    row_key_columns,
    text_or_empty,
)
from dimkit.llm.decisions import join_null_safe, pack_documents
from dimkit.llm.splitting_tree import assign_blocks_to_shards
from dimkit.operators.keys import assign_dense_keys
from dimkit.sources.storage import materialize

_BLOCKS_PER_SHARD = 256
_MIN_SHARDS = 64
_RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class MixPlan:
    """The assignment of documents to shards, without the document texts.

    ``documents`` has one row per input row: ``number``, ``doc_id``, ``row_hash``, ``source``, ``size``,
    ``source_size`` and ``target``. ``placements`` has one row per sampled copy of a document: the first three of those
    columns, plus ``epoch``, ``shard`` and ``shuffle_key``.
    """

    documents: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with the sampled word count ``taken`` (including repeats) and assigned ``shards``."""
        doc_shards = self.placements.groupBy("number").agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        shards = coalesce("shards", array())
        joined = self.documents.join(doc_shards, "number", "left")
        return joined.withColumns(
            {"taken": size(shards) * col("size"), "shards": shards}
        ).drop("number")

    def mixed(self, docs: DataFrame, shard_column: str | None = None) -> DataFrame:
        """Apply the plan to ``docs``, returning one row per placement, partitioned by shard and in final order."""
        # A struct join key is null-safe and lets the join reuse the partitioning from the deduplication.
        unique_docs = pack_documents(
            docs, {"row": struct(*alias_columns(row_key_columns()))}
        ).dropDuplicates(["row"])
        assigned = unique_docs.join(
            self.placements.withColumn("row", struct(*row_key_columns())), "row"
        )
        shuffled = assigned.repartition("shard").sortWithinPartitions(
            "shard", "shuffle_key"
        )
        doc = (
            col("doc").withField(shard_column, col("shard"))
            if shard_column
            else col("doc")
        )
        return shuffled.select(doc.alias("doc")).select("doc.*")


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_share: float = 1.0,
    max_epochs: int = 2,
    *,
    block_words: int = 4096,
    shards: int | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` weighted by ``source``, with a budget of ``total_share`` times the input word count.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence that is cycled over the
    sources in code point order. Null is a valid source and sorts last. Each target is capped at ``max_epochs`` times
    the source's size, and the excess is redistributed to the other sources by weight. Documents are sampled whole and
    at most ``max_epochs`` times, so a source deviates from its target by at most half a document. By default a shard
    has about 256 blocks.

    Every row counts as a document, even if its id is null or duplicated. Texts without words are never sampled.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or total_share < 0:
        raise ValueError(
            "weights must be given, and neither they nor total_share may be negative"
        )
    if max_epochs < 1 or block_words < 1 or (shards is not None and shards < 1):
        raise ValueError("max_epochs, block_words and shards must be positive")
    doc_metadata = docs.select(
        *alias_columns(row_key_columns()),
        "source",
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("order"),
        monotonically_increasing_id().alias("number"),
    )
    sizes = materialize(doc_metadata, "sizes")
    targets = _compute_source_targets(sizes, weights, total_share, max_epochs)
    sources = materialize(
        targets.withColumn("quota", F.ceil(col("target") / block_words)), "sources"
    )
    documents = materialize(join_null_safe(sizes, sources, ["source"]), "documents")
    if shards is None:
        total_blocks = sources.agg(F.sum("quota")).first()[0] or 0
        shards = max(_MIN_SHARDS, ceil(total_blocks / _BLOCKS_PER_SHARD))
    block_shards = assign_blocks_to_shards(
        sources.select("source_number", "quota"), shards, seed
    )
    placements = _assign_blocks(documents, max_epochs, block_words).join(
        block_shards, ["source_number", "block"]
    )
    shuffle_key = xxhash64("order", "offset", "epoch").alias("shuffle_key")
    return MixPlan(
        documents.select(
            "number", "doc_id", "row_hash", "source", "size", "source_size", "target"
        ),
        placements.select(
            "number", "doc_id", "row_hash", "epoch", "shard", shuffle_key
        ),
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    """Return the source's weight, cast to decimal so that sums do not depend on row order."""
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        weight = coalesce(*cases, lit(0.0))
    else:
        weight = lit([float(weight) for weight in weights])[
            col("source_number") % len(weights)
        ]
    return weight.cast("decimal(36,18)")


def _compute_source_targets(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_share: float,
    max_epochs: int,
) -> DataFrame:
    """Compute each source's ``target``: its weight times a shared scale factor, capped at ``max_epochs`` epochs.

    Each iteration redistributes the budget that the capped sources leave unused, raising the scale until no more
    sources reach their cap. This is Newton's method on a concave function, so it converges in a few aggregations.
    """
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("unnamed", isnull("source"))
    )
    numbered = assign_dense_keys(
        sources, "source_number", ["unnamed", "source"], after=-1
    ).drop("unnamed")
    weight = _source_weight(weights)
    cap = col("source_size") * float(max_epochs)
    budget = F.sum("source_size") * float(total_share)
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        capped_words = zeroifnull(F.sum(when(is_capped, cap)))
        uncapped_weight = F.sum(when(~is_capped, weight))
        next_scale = (
            numbered.agg(try_divide(budget - capped_words, uncapped_weight)).first()[0]
            or 0.0
        )
        if next_scale <= scale:
            return numbered.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def _with_offsets(documents: DataFrame) -> DataFrame:
    """Add each document's word ``offset`` in its source, using a two-level prefix sum over ranges of ``order``."""
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (_RANGES_PER_PARTITION * partitions).bit_length()
    bucketed = documents.withColumn("stretch", shiftright("order", 64 - range_bits))
    key = ["source_number", "stretch"]

    def sum_preceding(partition_cols: list[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    range_sizes = bucketed.groupBy(*key).agg(F.sum("size").alias("size"))
    starts = range_sizes.select(
        *key, sum_preceding(["source_number"], "stretch").alias("start")
    )
    return bucketed.join(starts, key).withColumn(
        "offset", col("start") + sum_preceding(key, "order", "row_hash")
    )


def _assign_blocks(
    documents: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Assign each (document, epoch) to the block containing its midpoint, if the midpoint is within the target."""
    doc_epochs = _with_offsets(documents.filter("size > 0")).withColumn(
        "epoch", explode(lit(list(range(max_epochs))))
    )
    midpoint = col("epoch") * col("source_size") + col("offset") + col("size") / 2
    return doc_epochs.filter(midpoint < col("target")).withColumn(
        "block", floor(midpoint / block_words)
    )
