"""Compare the generic operators with brute-force results on inputs that exercise their internal boundary cases."""

import random
from datetime import date, timedelta
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dimkit.model import Dimension
from dimkit.operators.dedupe import drop_stale, get_latest_per_key
from dimkit.operators.graphs import connected_components, pagerank
from dimkit.operators.keys import (
    assign_dense_keys,
    max_surrogate_key,
    assign_sparse_keys,
)
from dimkit.operators.neighbours import with_following, with_previous
from dimkit.operators.quantiles import exact_quantiles
from dimkit.operators.similarity import find_near_duplicates
from dimkit.operators.timelines import join_as_of
from tests import brute_force
from tests.odd_data import EMOJI, WIDE_A
from tests.support import assert_same_rows, rows_of, create_dataframe


def test_get_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = create_dataframe(
        spark,
        "id string, day int, seq int, value string",
        [("a", 2, 1, None), ("a", 1, 9, "old")] * 2,
    )
    assert get_latest_per_key(df, ["id"], ["day", "seq"]).collect() == [
        ("a", 2, 1, None)
    ]


def test_drop_stale_removes_only_outdated_and_identical_rows(spark):
    schema = "id string, day int, value string"
    existing_df = create_dataframe(
        spark,
        schema,
        [("older", 1, "a"), ("tie", 2, "a"), ("same", 2, None), ("newer", 3, "a")],
    )
    batch_df = create_dataframe(
        spark,
        schema,
        [(key, 2, None) for key in ("older", "tie", "same", "newer", "new")],
    )
    assert {
        row.id for row in drop_stale(batch_df, existing_df, "id", ["day"]).collect()
    } == {"older", "tie", "new"}


def test_sparse_keys_are_unique_and_above_existing_max(spark):
    keyed_df = assign_sparse_keys(
        spark.range(1000, numPartitions=7),
        "key",
        max_surrogate_key(spark.range(41), "id"),
    )
    keys = [row.key for row in keyed_df.collect()]
    assert len(set(keys)) == 1000 and min(keys) == 41
    assert (
        assign_sparse_keys(
            spark.range(1, numPartitions=1),
            "key",
            max_surrogate_key(spark.range(0), "id"),
        )
        .first()
        .key
        == 1
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_dense_keys_follow_sort_order_regardless_of_partitioning(
    spark, uncoalesced, partitions
):
    ids = [*(f"P{n}" for n in range(500)), "", " P1", EMOJI, WIDE_A]
    keyed_df = assign_dense_keys(
        create_dataframe(spark, "id string", zip(ids)).repartition(partitions),
        "key",
        ["id"],
        100,
    )
    assert sorted(keyed_df.collect()) == [
        (member, key) for key, member in enumerate(sorted(ids), 101)
    ]


@pytest.mark.parametrize("block_rows", [1, 3, 50, 10**9])
def test_lag_and_lead_are_correct_across_block_boundaries(
    spark, nothing_is_small, block_rows
):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "", f"k{n % 40}"]), rng.randrange(4), f"r{n}")
        for n in range(900)
    ]
    df = create_dataframe(spark, "id string, day int, name string", rows)
    adjacent_pairs = [(a[2], b[2]) for a, b in pairwise(sorted(rows)) if a[0] == b[0]]
    expected_lead = dict(adjacent_pairs)
    expected_lag = {b: a for a, b in adjacent_pairs}

    previous_df = with_previous(df, "id", ["day", "name"], ["name"], block_rows).select(
        "name", "previous.name"
    )
    assert_same_rows(
        previous_df.collect(), [(name, expected_lag.get(name)) for *_, name in rows]
    )
    following_df = with_following(
        df, "id", ["day", "name"], ["name"], block_rows
    ).select("name", "following.name")
    assert_same_rows(
        following_df.collect(), [(name, expected_lead.get(name)) for *_, name in rows]
    )


@pytest.mark.parametrize(
    "days",
    [
        [date(2024, 1, 1) + timedelta(n) for n in range(25)],
        [date(1969, 12, 20) + timedelta(n) for n in range(25)],
        [
            date.min,
            date.max,
            *(date(1, 1, 2) + timedelta(151_111 * n) for n in range(23)),
        ],
    ],
    ids=["one month", "around day zero", "whole calendar"],
)
def test_as_of_join_selects_highest_key_among_overlapping_versions(spark, days):
    rng = random.Random(2)
    versions = [
        (key, rng.choice("aaaabcdefgh"), rng.choice(days), rng.choice(days))
        for key in range(70)
    ]
    probe_rows = list(product([*"abcdefghz", None], [*days, None]))
    joined_df = join_as_of(
        create_dataframe(spark, "id string, day date", probe_rows),
        create_dataframe(
            spark, "key bigint, id string, start_date date, end_date date", versions
        ),
        Dimension("thing", "id", "key", ()),
        "day",
        ["key"],
    )
    expected = [
        (
            member,
            day,
            max(
                (
                    v[0]
                    for v in versions
                    if v[1] == member and day and v[2] <= day < v[3]
                ),
                default=None,
            ),
        )
        for member, day in probe_rows
    ]
    assert_same_rows(joined_df.collect(), expected)


@pytest.mark.parametrize("interpolate, method", [(True, "linear"), (False, "lower")])
def test_exact_quantiles_matches_numpy(spark, interpolate, method):
    rng = random.Random(3)
    groups = {
        None: [rng.randrange(10**12) for _ in range(102)],
        "one": [5],
        "apart": [0, 10**12 - 1],
        "equal": [7] * 30,
        "on the edge": [2**20 + rng.randrange(-3, 3) for _ in range(41)],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"least": 0, "lower": 0.25, "median": 0.5, "most": 1}
    actual_df = exact_quantiles(
        create_dataframe(spark, "city string, price bigint", rows),
        ["city"],
        "price",
        quantiles,
        interpolate,
    )
    expected = [
        (
            group,
            len(values),
            *np.quantile(values, list(quantiles.values()), method=method).tolist(),
        )
        for group, values in groups.items()
    ]
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("crowding", [0.02, 4])
def test_find_near_duplicates_returns_all_matching_pairs(spark, crowding):
    rng = random.Random(4)
    alphabet = f"ab{EMOJI}{WIDE_A}"

    def apply_random_edit(text):
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + text[position + rng.randrange(2) :]
        )

    texts = {
        ("short", "".join(text))
        for length in range(5)
        for text in product("ab", repeat=length)
    }
    for length in (3, 7, 8, 9, 15, 16, 23, 60):
        base = "".join(rng.choices(alphabet, k=length))
        texts |= {
            (str(length), text)
            for _ in range(25)
            for text in (
                base,
                apply_random_edit(base),
                apply_random_edit(apply_random_edit(base)),
            )
        }
    expected = [
        (group, a, b, distance)
        for (group, a), (other_group, b) in combinations(sorted(texts), 2)
        if group == other_group and (distance := brute_force.edit_distance(a, b)) <= 2
    ]
    names_df = create_dataframe(spark, "firm string, name string", texts)
    assert_same_rows(
        find_near_duplicates(names_df, "firm", "name", crowding).collect(), expected
    )


def test_find_near_duplicates_does_not_truncate_long_strings(spark):
    base = "0123456789" * 300
    rows = [("f", base), ("f", "x" + base[:-1] + "y"), ("f", base[:-3] + "abc")]
    pairs_df = find_near_duplicates(
        create_dataframe(spark, "firm string, name string", rows), "firm", "name"
    )
    assert pairs_df.collect() == [("f", base, rows[1][1], 2)]


def test_connected_components_handles_long_chains(spark):
    nodes = [f"n{n:03d}" for n in range(300)]
    random.Random(5).shuffle(nodes)
    edges = [
        *pairwise(nodes[:150]),
        *((nodes[150], node) for node in nodes[150:250]),
        *pairwise(sorted(nodes[250:])),
    ]
    roots_df = connected_components(
        create_dataframe(spark, "a string, b string", edges)
    )
    components = brute_force.components(nodes, edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(roots_df.collect(), expected)


@pytest.mark.parametrize(
    "edges",
    [
        [("a", "b")],
        [("a", "b"), ("b", "a"), ("c", "a"), ("c", "a"), ("c", "d")],
        [
            *pairwise(f"n{n % 23}" for n in range(24)),
            *((f"spoke{n}", "n0") for n in range(200)),
        ],
    ],
    ids=["one edge", "oscillating", "hub on a ring"],
)
def test_pagerank_converges_to_the_exact_scores(spark, edges):
    weighted_edges_df = create_dataframe(
        spark, "source string, target string", edges
    ).withColumn("weight", lit(1))
    assert_same_rows(
        rows_of(pagerank(weighted_edges_df)),
        brute_force.pagerank(edges).items(),
        rel=1e-7,
    )
