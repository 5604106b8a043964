"""A fixed-size, single-hash Bloom filter that prunes a large table before the shuffle of a selective join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum size of the broadcast filter in 64-bit words, regardless of the number of keys.
_FILTER_WORDS = 1 << 19


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` on ``columns`` and rows that definitely do not.

    Matching is null-safe, and both sides must have the same column types. Each key sets one bit in a bitmap. The
    false positive rate grows with the number of keys, so an exact join must follow.
    """
    bit_index = pmod(xxhash64(*columns), 64 * _FILTER_WORDS)
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bitmap = keys_df.groupBy(shiftright(bit_index, 6).alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    is_set = (shiftright(bit_index, 6) == bitmap["_word"]) & (
        bitmap["_bits"].bitwiseAND(mask) != 0
    )
    return df.join(broadcast(bitmap), is_set, "left_semi"), df.join(
        broadcast(bitmap), is_set, "left_anti"
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows that match ``keys_df`` on ``columns``, possibly with false positives; see ``split_by_keys``."""
    return split_by_keys(df, keys_df, columns)[0]
