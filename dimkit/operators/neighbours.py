"""Skew-tolerant ``lag`` and ``lead`` for keys with too many rows for one task.

A window partitioned by key sorts all rows of a key in one task. Here, boundary rows sampled by hash split each
large key into blocks, and the window runs per block. Each boundary row is duplicated into both adjacent
blocks, so every row still sees its true neighbour and the result is exact. An input that is small
enough to broadcast also fits in one task, and is not split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    lag,
    lead,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from dimkit.operators.sizes import fits_broadcast

# Target rows per block. Once the boundary limit below is reached, blocks grow evenly beyond this size.
BLOCK_ROWS = 20_000
_SEARCH_STEPS = 15
_MAX_CUTS = 2**_SEARCH_STEPS - 1


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's preceding row, or null for its first row.

    The ``order_by`` columns must be non-null and, together, unique within a key.
    """
    previous = lag(struct(*columns)).over(
        Window.partitionBy(key, "_block").orderBy(*order_by)
    )
    blocks = _assign_blocks(df, key, order_by, block_rows).withColumn(
        "previous", previous
    )
    return blocks.filter("NOT _opens_block").select(*df.columns, "previous")


def with_following(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``following`` from the key's next row. This is the ``lead`` counterpart of ``with_previous``."""
    following = lead(struct(*columns)).over(
        Window.partitionBy(key, "_block").orderBy(*order_by)
    )
    blocks = _assign_blocks(df, key, order_by, block_rows).withColumn(
        "following", following
    )
    return blocks.filter("_opens_block OR NOT _is_cut").select(*df.columns, "following")


def _assign_blocks(
    df: DataFrame, key: str, order_by: Sequence[str], block_rows: int
) -> DataFrame:
    """Assign each row a ``_block`` index.

    A boundary row (``_is_cut``) ends one block, and its duplicate (``_opens_block``) starts the next.
    """
    if fits_broadcast(df):
        return df.withColumns(
            {"_block": lit(0), "_is_cut": lit(False), "_opens_block": lit(False)}
        )
    with_sort_key = df.withColumn("_place", struct(*order_by))
    sample_hash = xxhash64(key, "_place")
    boundaries = (
        with_sort_key.select(key, "_place")
        .filter(pmod(sample_hash, block_rows) == 0)
        .orderBy(sample_hash)
        .limit(_MAX_CUTS)
        .groupBy(key)
        .agg(sort_array(collect_list("_place")).alias("_cuts"))
    )
    # Count the boundaries before each row with a binary search, unrolled into one projection per step.
    indexed = with_sort_key.join(broadcast(boundaries), key, "left").withColumn(
        "_block", lit(0)
    )
    for power in reversed(range(_SEARCH_STEPS)):
        probe = f"_block + {2**power}"
        indexed = indexed.withColumn(
            "_block", expr(f"if(get(_cuts, {probe} - 1) < _place, {probe}, _block)")
        )
    return (
        indexed.withColumn("_is_cut", expr("get(_cuts, _block) <=> _place"))
        .drop("_cuts", "_place")
        .withColumn(
            "_opens_block",
            expr("explode(if(_is_cut, array(false, true), array(false)))"),
        )
        .withColumn("_block", expr("_block + int(_opens_block)"))
    )
