"""Assign blocks from multiple sources to balanced shards using a tree of multivariate hypergeometric draws.

Each tree node is one row: the shard range [``low``, ``high``) and one share per source with blocks in that range.
A share is ``count`` consecutive draws starting at ``first``. To keep rows small, each tree holds a bounded number of
sources; additional sources use separate trees over the same shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from dimkit.llm.columns import evaluate_once
from dimkit.sources.storage import materialize

_LEVELS_PER_JOB = 8
# Outcomes more than this many standard deviations from the mean have probabilities below double precision.
_WALK_RADIUS = 10
# A prime larger than any quota, so multiplying by it modulo the quota is a permutation.
_PRIME = 2**61 - 31


def assign_blocks_to_shards(
    quotas: DataFrame, shards: int, seed: int, tree_sources: int = 512
) -> DataFrame:
    """Assign a ``shard`` to every ``block`` in [0, ``quota``) for each ``source_number``.

    Shard sizes differ by at most one block per tree of ``tree_sources`` sources.
    """
    root_share = struct(
        "source_number",
        "quota",
        lit(0).cast("bigint").alias("first"),
        col("quota").alias("count"),
    )
    trees = quotas.filter("quota > 0").groupBy(
        floor(col("source_number") / tree_sources).alias("tree")
    )
    roots = trees.agg(
        F.sum("quota").alias("blocks"),
        sort_array(collect_list(root_share)).alias("shares"),
    )
    nodes = _repartition_nodes(roots.withColumns({"low": lit(0), "high": lit(shards)}))
    depth = (shards - 1).bit_length()
    for level in range(1, depth + 1):
        nodes = _split_nodes(nodes, shards, seed)
        if level % _LEVELS_PER_JOB == 0 or level == depth:
            nodes = _repartition_nodes(materialize(nodes, "tree"))
    shares = nodes.select(col("low").alias("shard"), inline("shares"))
    draws = shares.withColumn(
        "draw", explode(sequence("first", col("first") + col("count") - 1))
    )
    return draws.select("source_number", _permuted_draw(seed).alias("block"), "shard")


def sample_hypergeometric(
    population: Column, successes: Column, sample_size: Column, rng_key: Column
) -> Column:
    """Sample from a hypergeometric distribution, deterministically for a given ``rng_key``.

    Returns the number of successes in ``sample_size`` draws without replacement from ``population`` items, of which
    ``successes`` count as a success. Log probabilities are accumulated from the ratios of consecutive probabilities,
    and the outcome is selected with the Gumbel-max trick. This samples exactly and needs no factorials.
    """
    mean = coalesce(
        try_divide(sample_size.cast("double") * successes, population), lit(0.0)
    )
    radius = _WALK_RADIUS * (sqrt(mean) + 2)
    min_outcome = greatest(
        lit(0), sample_size + successes - population, floor(mean - radius)
    )
    max_outcome = least(successes, sample_size, ceil(mean + radius))

    def score_outcome(acc: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(rng_key, outcome), 12) + 0.5) / 2**52
        candidate = struct(
            (acc["log_odds"] - log(-log(uniform))).alias("score"),
            outcome.alias("outcome"),
        )
        numerator = (successes - outcome).cast("double") * (sample_size - outcome)
        denominator = (outcome + 1).cast("double") * (
            population - successes - sample_size + outcome + 1
        )
        log_odds = acc["log_odds"] + log(numerator / denominator)
        return struct(
            log_odds.alias("log_odds"), greatest(acc["best"], candidate).alias("best")
        )

    initial_best = struct(
        lit(float("-inf")).alias("score"), min_outcome.alias("outcome")
    )
    initial_state = struct(lit(0.0).alias("log_odds"), initial_best.alias("best"))
    return aggregate(
        sequence(min_outcome, max_outcome),
        initial_state,
        score_outcome,
        lambda acc: acc["best"]["outcome"],
    )


def _split_nodes(nodes: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each node in two and drop empty children. A single-shard node passes all its blocks to its right child."""
    low = col("low")
    high = col("high")
    shares = col("shares")
    left_counts = col("left")
    middle = shiftright(low + high, 1)
    # Assign slots round-robin from a per-tree offset, so no shard gets the remainder blocks of every tree.
    first_slot = pmod(xxhash64(lit(seed), "tree"), shards)

    def compute_capacity(end: Column) -> Column:
        def count_slots_before(slot: Column) -> Column:
            full_rounds = call_function("div", slot, lit(shards))
            return full_rounds * (end - low) + least(greatest(slot % shards, low), end)

        return count_slots_before(first_slot + col("blocks")) - count_slots_before(
            first_slot
        )

    def build_child(start: Column, end: Column, child_shares: Column) -> Column:
        non_empty = F.filter(child_shares, lambda share: share["count"] > 0)
        return struct(start.alias("low"), end.alias("high"), non_empty.alias("shares"))

    def get_remaining_share(share: Column, count: Column) -> Column:
        return share.withField("first", share["first"] + count).withField(
            "count", share["count"] - count
        )

    sampled_counts = _sample_multivariate_hypergeometric(
        shares["count"],
        compute_capacity(high),
        compute_capacity(middle),
        xxhash64(lit(seed), "tree", low, high),
    )
    children = array(
        build_child(
            low,
            middle,
            zip_with(
                shares,
                left_counts,
                lambda share, count: share.withField("count", count),
            ),
        ),
        build_child(middle, high, zip_with(shares, left_counts, get_remaining_share)),
    )
    return (
        nodes.withColumn("left", sampled_counts)
        .select("tree", "blocks", inline_outer(children))
        .filter(size("shares") > 0)
    )


def _sample_multivariate_hypergeometric(
    counts: Column, population: Column, sample_size: Column, rng_key: Column
) -> Column:
    """Draw one multivariate hypergeometric sample as a sequence of conditional univariate draws."""

    def build_state(
        remaining_items: Column, remaining_draws: Column, outcomes: Column
    ) -> Column:
        return struct(
            remaining_items.alias("remaining"),
            remaining_draws.alias("wanted"),
            outcomes.alias("outcomes"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        remaining_items = acc["remaining"]
        remaining_draws = acc["wanted"]
        outcomes = acc["outcomes"]
        draw = sample_hypergeometric(
            remaining_items, count, remaining_draws, xxhash64(rng_key, remaining_items)
        )
        return evaluate_once(
            draw,
            lambda outcome: build_state(
                remaining_items - count,
                remaining_draws - outcome,
                array_append(outcomes, outcome),
            ),
        )

    initial_state = build_state(population, sample_size, array().cast("array<bigint>"))
    return aggregate(
        counts, initial_state, sample_category, lambda acc: acc["outcomes"]
    )


def _repartition_nodes(nodes: DataFrame) -> DataFrame:
    """Repartition to a fixed count. Nodes are small but compute-heavy, so Spark must not coalesce partitions by size."""
    return nodes.repartition(
        int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "tree", "low"
    )


def _permuted_draw(seed: int) -> Column:
    """Map each draw to a block with an affine permutation of [0, ``quota``) for its source."""
    stride = (lit(_PRIME) % col("quota")).cast("decimal(18,0)")
    shift = pmod(xxhash64(lit(seed), "source_number"), col("quota"))
    return ((col("draw").cast("decimal(18,0)") * stride + shift) % col("quota")).cast(
        "bigint"
    )
