"""Surrogate key allocation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from dimkit.sources.storage import materialize, create_small_dataframe


def max_surrogate_key(df: DataFrame, key_column: str) -> Column:
    """Return the maximum existing key, or 0 if there is none, as a scalar subquery."""
    return df.agg(coalesce(F.max(key_column), lit(0))).scalar()


def assign_sparse_keys(
    df: DataFrame, key_column: str, after: Column | int = 0
) -> DataFrame:
    """Assign unique positive keys greater than ``after`` without a shuffle. The keys may have gaps.

    The assignment is non-deterministic across evaluations, so write the result before using it.
    """
    return df.withColumn(
        key_column, greatest(lit(after), lit(0)) + monotonically_increasing_id() + 1
    )


def assign_dense_keys(
    df: DataFrame, key_column: str, order: Sequence[str], after: Column | int = 0
) -> DataFrame:
    """Deterministically assign consecutive keys ``after + 1``, ``after + 2``, ... in the given order.

    Rows are range-partitioned, then sorted and numbered within each partition. Only one summary row per partition
    is collected and broadcast to convert those numbers into global keys.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_number": monotonically_increasing_id()}
        ),
        "numbered",
    )
    partition_stats = sorted(
        numbered_df.groupBy("_range").agg(count("*"), F.min("_number")).collect()
    )
    cumulative_counts = accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=0
    )
    offsets = [
        (partition_id, rows_before - min_id + 1)
        for (partition_id, _, min_id), rows_before in zip(
            partition_stats, cumulative_counts
        )
    ]
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, {"_range": "int", "_shift": "bigint"}
    )
    key = col("_number") + col("_shift") + after
    return numbered_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, key.alias(key_column)
    )
