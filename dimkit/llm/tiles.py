"""Compare the sets in each block in size-banded tiles, filtering by bitmap signature before exact intersection.

Similar sets have similar sizes, so they fall in the same or adjacent size bands. Each band of a block is partitioned
into strips of bounded size, and a tile is a pair of strips. Each tile is processed by one task, which bounds memory
and spreads skewed blocks across the cluster. Tiles never emit pairs, only one row per set that has matches.

A signature has one bit set per shingle. Each bit that differs between two signatures implies a shingle present in only
one of the sets, so a popcount gives an upper bound on their overlap (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    map_from_entries,
    pmod,
    sequence,
    shiftleft,
    struct,
    try_element_at,
    xxhash64,
)

from dimkit.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
)
from dimkit.operators.joins import join_on_id

# A set occupies one slot in its strip per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 2048
_SIGNATURE_BITS_PER_SHINGLE = 2
_MIN_BAND_RATIO = 1.05
_MIN_SLOTS = 32


def link_in_tiles(
    shingle_sets: DataFrame, blocks: DataFrame, min_percent: int, max_strip_slots: int
) -> DataFrame:
    """Return each matched ``node`` per tile, with its match count (``partners``) and smallest connected node (``root``).

    ``shingle_sets`` holds each ``node`` with its sorted ``shingles`` and the number of ``copies`` it represents.
    ``blocks`` holds each node's ``size`` and ``blocks``. A pair that shares several blocks is counted only in the one
    with the lowest key.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        roots = nodes.copy()
        match_counts = np.zeros_like(nodes)
        for set_idx, matches in _iter_similar_sets(tile, min_percent):
            match_counts[set_idx] += copies[matches].sum()
            match_counts[matches] += copies[set_idx]
            if (roots[matches] != roots[set_idx]).any():
                roots_to_merge = np.append(roots[matches], roots[set_idx])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        if tile.nbytes > SLICE_BYTES:
            release_memory()
        return pa.table(
            {"node": nodes, "root": roots, "partners": match_counts}
        ).filter(match_counts > 0)

    # Larger strips reduce replication, but a strip should not exceed one partition's share of the sets.
    sets_per_partition = blocks.count() // int(
        shingle_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    strip_slots = min(max_strip_slots, max(sets_per_partition, _MIN_SLOTS))
    assignments = _assign_tiles(blocks, min_percent, strip_slots).join(
        shingle_sets.select("node", "copies", "shingles"), "node"
    )
    return assignments.groupBy("block", "rows", "columns").applyInArrow(
        link_tile, "node bigint, root bigint, partners bigint"
    )


def _assign_tiles(blocks: DataFrame, min_percent: int, strip_slots: int) -> DataFrame:
    """Return one row per set and tile. A tile is keyed by ``block`` and two strips, ``rows`` and ``columns``."""
    band_width = log(max(100 / min_percent, _MIN_BAND_RATIO)) * (1 + 1e-9)
    members = blocks.withColumn("block", explode("blocks")).withColumn(
        "band", floor(F.log("size") / band_width)
    )
    n_strips = ceil(F.sum(ceil(col("size") / _SHINGLES_PER_SLOT)) / strip_slots)
    bands = members.groupBy("block", "band").agg(
        n_strips.alias("strips"), count("*").alias("sets")
    )
    layouts = bands.groupBy("block").agg(
        map_from_entries(collect_list(struct("band", "strips"))).alias("strips"),
        F.sum("sets").alias("sets"),
    )

    def get_strip_ids(band: Column) -> Column:
        first_id = shiftleft(band, 40)
        return coalesce(
            sequence(first_id, first_id + try_element_at("strips", band) - 1), array()
        )

    band = col("band")
    assignments = join_on_id(
        members, layouts.filter("sets > 1"), "block", "inner"
    ).select(
        "node",
        "block",
        F.filter("blocks", lambda block: block < col("block")).alias("lesser_blocks"),
        (shiftleft(band, 40) + pmod(xxhash64("node"), col("strips")[band])).alias(
            "strip"
        ),
        explode(
            concat(
                get_strip_ids(band - 1), get_strip_ids(band), get_strip_ids(band + 1)
            )
        ).alias("facing"),
    )
    return assignments.withColumns(
        {"rows": least("strip", "facing"), "columns": greatest("strip", "facing")}
    )


def _iter_similar_sets(
    tile: pa.Table, min_percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield set indices from the tile's row strip, each with the indices of similar sets in the column strip."""
    shingle_lists = tile["shingles"].combine_chunks()
    shingles = shingle_lists.flatten().to_numpy()
    sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    signatures = _compute_signatures(shingles, sizes)
    diffs = None

    def filter_by_jaccard(
        set_idx: int, candidates: np.ndarray, diff_sizes: np.ndarray
    ) -> np.ndarray:
        total_sizes = sizes[set_idx] + sizes[candidates]
        return candidates[
            100 * (total_sizes - diff_sizes) >= min_percent * (total_sizes + diff_sizes)
        ]

    for set_idx, candidates in _iter_candidate_pairs(tile):
        hamming_distances = np.bitwise_count(
            signatures[candidates] ^ signatures[set_idx]
        ).sum(axis=1, dtype=np.int64)
        candidates = filter_by_jaccard(set_idx, candidates, hamming_distances)
        if len(candidates):
            diffs = diffs or _diff_from_majority(shingles, sizes)
            yield set_idx, filter_by_jaccard(
                set_idx,
                candidates,
                _symmetric_difference_sizes(*diffs, set_idx, candidates),
            )


def _iter_candidate_pairs(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(set index, candidate indices)``, covering each pair assigned to this tile exactly once."""
    strip = tile["strip"].to_numpy()
    paired_strip = tile["facing"].to_numpy()
    lesser_blocks, members_by_block = tile["lesser_blocks"].to_pylist(), {}
    for set_idx, blocks in enumerate(lesser_blocks):
        for block in blocks:
            members_by_block.setdefault(block, []).append(set_idx)
    members_by_block = {
        block: np.array(indices) for block, indices in members_by_block.items()
    }
    is_pending = strip >= paired_strip
    for set_idx in np.flatnonzero(strip <= paired_strip):
        is_pending[set_idx] = False
        is_candidate = is_pending.copy()
        for block in lesser_blocks[set_idx]:
            is_candidate[members_by_block[block]] = False
        if is_candidate.any():
            yield set_idx, np.flatnonzero(is_candidate)


def _compute_signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    n_bits = 64 * (_SIGNATURE_BITS_PER_SHINGLE * sizes.max() // 64 + 1)
    bits = np.zeros((len(sizes), n_bits), bool)
    bits[np.repeat(np.arange(len(sizes)), sizes), shingles % n_bits] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _diff_from_majority(
    shingles: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's sorted symmetric difference from the tile's majority shingles, as values and offsets.

    Two sets have the same symmetric difference as their diffs, which are much shorter for near-duplicates.
    """
    distinct, counts = np.unique(shingles, return_counts=True)
    majority = distinct[2 * counts > len(sizes)]
    diffs = [
        np.setxor1d(shingle_set, majority, assume_unique=True)
        for shingle_set in np.split(shingles, np.cumsum(sizes[:-1]))
    ]
    return np.concatenate(diffs), lengths_to_offsets([len(diff) for diff in diffs])


def _symmetric_difference_sizes(
    values: np.ndarray, offsets: np.ndarray, set_idx: int, candidates: np.ndarray
) -> np.ndarray:
    """Compute the symmetric difference size between one sorted array and each candidate from their intersection."""
    query_values = values[offsets[set_idx] : offsets[set_idx + 1]]
    lengths = offsets[candidates + 1] - offsets[candidates]
    if not len(query_values):
        return lengths
    candidate_values = values[concat_ranges(offsets[candidates], lengths)]
    cumulative_matches = lengths_to_offsets(
        query_values.take(np.searchsorted(query_values, candidate_values), mode="clip")
        == candidate_values
    )
    return (
        len(query_values)
        + lengths
        - 2 * np.diff(cumulative_matches[lengths_to_offsets(lengths)])
    )
