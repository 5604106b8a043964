"""Exact quantiles of integer amounts, for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. Here a coarse histogram first
finds the buckets that contain the target ranks, and only those are sorted. Amounts have at most 12 digits
(40 bits), so neither a group's histogram nor a bucket ever exceeds 2**20 rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    isnotnull,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from dimkit.functions.text import any_of

_BUCKET_BITS = 20


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Return ``row_count`` and one column per named quantile of each group's non-null values.

    Quantile q of n sorted values lies at zero-based position ``q * (n - 1)``. Between two values it is interpolated
    linearly, or is the lower value if ``interpolate`` is false. Null grouping keys form their own groups.
    """
    # A nullable bucket would make the join below add a filter to one use of ``counts``, computing it twice.
    bucket = shiftright(zeroifnull(value_col), _BUCKET_BITS)
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("size"))
        .select(
            struct(*group_cols).alias("group"),
            bucket.alias("bucket"),
            value_col,
            "size",
        )
    )
    positions = {name: (col("row_count") - 1) * q for name, q in quantiles.items()}
    ranks = {
        name: (floor(position), ceil(position)) for name, position in positions.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (col("before") <= rank) & (rank < col("before") + col("size"))

    def count_preceding(window: Window) -> Column:
        return F.sum("size").over(window) - col("size")

    by_group = Window.partitionBy("group")
    target_buckets = (
        counts.groupBy("group", "bucket")
        .agg(F.sum("size").alias("size"))
        .withColumns(
            {
                "before": count_preceding(by_group.orderBy("bucket")),
                "row_count": F.sum("size").over(by_group),
            }
        )
        .filter(any_of(contains_rank(rank) for pair in ranks.values() for rank in pair))
        .drop("size")
    )
    ranked = counts.join(target_buckets, ["group", "bucket"]).withColumn(
        "before",
        col("before")
        + count_preceding(Window.partitionBy("group", "bucket").orderBy(value_col)),
    )

    def compute_quantile(name: str) -> Column:
        lower, upper = (
            F.max(when(contains_rank(rank), col(value_col))) for rank in ranks[name]
        )
        return (
            lower + (upper - lower) * (positions[name] - ranks[name][0])
            if interpolate
            else lower
        ).alias(name)

    result = ranked.groupBy("group", "row_count").agg(*map(compute_quantile, quantiles))
    return result.select("group.*", "row_count", *quantiles)
