"""Deduplicate rows within a batch and against stored data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct

from dimkit.model import quoted
from dimkit.operators.sizes import get_input_bytes

# Approximate ratio of a row's size in a hash table to its compressed size on disk.
_MEMORY_EXPANSION_FACTOR = 32


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Compute ``df.distinct()`` with bounded memory per task, for input with few duplicates.

    By default, Spark holds a whole file split in a hash table before the shuffle, and a fixed fraction of all rows
    after it. Repartitioning first keeps each task at about ``spark.sql.files.maxPartitionBytes``.
    """
    spark = df.sparkSession
    num_partitions = (
        _MEMORY_EXPANSION_FACTOR
        * get_input_bytes(df)
        // spark._jconf.filesMaxPartitionBytes()
        + 1
    )
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism),
        *map(quoted, df.columns),
    ).distinct()


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order``.

    Spark plans the rank = 1 filter as a window group limit on both sides of the shuffle. Each map task emits one
    row per key, so even a heavily skewed key sends only a few rows to its reducer.
    """
    return get_earliest_per_key(df, keys, [desc(name) for name in order])


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order``; see ``get_latest_per_key``."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def drop_stale(
    batch: DataFrame,
    stored: DataFrame,
    key: str,
    order: Sequence[str],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Return the ``batch`` rows to upsert, dropping those identical to the stored row or older than it by ``order``.

    Only stored rows at least as recent as the oldest batch row are joined; Parquet statistics prune the rest of the
    table. Pass the batch's source rows as ``origin`` to compute that lower bound from them if they are cheaper to scan.
    """
    lower_bound = (batch if origin is None else origin).agg(F.min(order[0])).scalar()
    sort_key = struct(*order)
    values = struct(*batch.drop(key).columns)
    recent = (
        stored.filter(col(order[0]) >= lower_bound)
        .select(key, sort_key, values)
        .toDF("_key", "_position", "_values")
    )
    is_stale = (col(key) == col("_key")) & (
        (sort_key < col("_position")) | (values == col("_values"))
    )
    return batch.join(recent, is_stale, "left_anti")
