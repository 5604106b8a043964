import random
from collections import Counter
from math import comb

import pytest
from pyspark.sql.functions import col, lit

from dimkit.llm.mixing import plan_mix
from dimkit.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tests.brute_force import group_by
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows_of, create_dataframe


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(15)
    sources = rng.choices(
        ["B", "a", "b", "é", "😀", None], weights=[1, 20, 6, 4, 1, 8], k=600
    )
    regular_rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(60))), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *regular_rows,
        *((*row, "a") for row in EDGE_CASE_ROWS),
        (9100, "", "without words"),
    ]


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source in weights
                if weights[source] * words_per_weight > 2 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_source_usage_approximates_targets_regardless_of_partitioning(spark, rows):
    usage_df, single_partition_df = (
        plan_mix(
            documents(spark, rows, num_partitions), (5, 2, 1), 1.5, block_words=64
        ).usage()
        for num_partitions in (3, 1)
    )
    by_source = group_by(usage_df.collect(), lambda row: row.source)
    sizes = {
        source: sum(
            len(split_words(text))
            for _, text, row_source in rows
            if row_source == source
        )
        for source in by_source
    }
    assert sum(map(len, by_source.values())) == len(rows)
    for source, target in compute_expected_targets(sizes).items():
        assert abs(sum(row.taken for row in by_source[source]) - target) <= 30
        for row in by_source[source]:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken in (0, row.size, 2 * row.size)
    columns = ["doc_id", "taken", col("shards").cast("string")]
    assert rows_of(usage_df, *columns) == rows_of(single_partition_df, *columns)


def test_mix_matches_planned_placements_and_interleaves_sources(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, rows))
    plan = plan_mix(
        docs_df, {"a": 3, None: 1}, total_share=1.2, block_words=64, shards=3
    )
    mixed_df = plan.mixed(docs_df, shard_column="part")
    assert mixed_df.columns == [*docs_df.columns, "part"]
    assert rows_of(mixed_df, "doc_id", "part") == rows_of(
        plan.placements, "doc_id", "shard"
    )
    for shard_rows in group_by(
        mixed_df.select("part", "source", "shard").collect(), lambda row: row.part
    ).values():
        assert {(row.source, row.shard) for row in shard_rows[:50]} == {
            ("a", "mine"),
            (None, "mine"),
        }


def test_assigns_each_block_once_and_balances_shards(spark):
    quotas = [(0, 1000), (1, 0), (2, 1), (3, 256)]
    assignments = assign_blocks_to_shards(
        create_dataframe(spark, "source_number int, quota bigint", quotas),
        shards=11,
        seed=1,
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (source, block) for source, quota in quotas for block in range(quota)
    ]
    assert set(Counter(row.shard for row in assignments).values()) == {114, 115}


def test_balances_shards_when_sources_span_multiple_trees(spark):
    quotas = [(source, source % 4) for source in range(600)]
    quotas_df = create_dataframe(spark, "source_number bigint, quota bigint", quotas)
    assignments = assign_blocks_to_shards(
        quotas_df, shards=7, seed=1, tree_sources=5
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (source, block) for source, quota in quotas for block in range(quota)
    ]
    for tree_rows in group_by(assignments, lambda row: row.source_number // 5).values():
        shard_sizes = [
            sum(row.shard == shard for row in tree_rows) for shard in range(7)
        ]
        assert max(shard_sizes) - min(shard_sizes) <= 1
    assert list(Counter(row.shard for row in assignments).values()) == pytest.approx(
        [900 / 7] * 7, abs=15
    )


def test_meets_targets_for_thousands_of_sources(spark, uncoalesced, nothing_is_small):
    rng = random.Random(3)
    rows = [
        (doc_id, "word " * int(rng.paretovariate(1.2)), f"site {doc_id}")
        for doc_id in range(3000)
    ]
    usage = plan_mix(documents(spark, rows), (5, 2, 1), 1.5, shards=4).usage().collect()
    targets = compute_expected_targets(
        {source: len(split_words(text)) for _, text, source in rows}
    )
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert all(abs(row.taken - row.target) <= row.size / 2 for row in usage)


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, draws = (lit(value).cast("bigint") for value in (30, 12, 21))
    outcome_counts = dict(
        spark.range(20_000)
        .groupBy(sample_hypergeometric(population, successes, draws, col("id")))
        .count()
        .collect()
    )
    for outcome in range(22):
        probability = comb(12, outcome) * comb(18, 21 - outcome) / comb(30, 21)
        assert outcome_counts.get(outcome, 0) / 20_000 == pytest.approx(
            probability, abs=0.012 if probability else 0
        )
