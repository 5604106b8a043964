"""Equi-joins that handle heavy skew, such as one join key holding a third of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dimkit.operators.key_filter import prefilter_by_keys
from dimkit.operators.sizes import fits_broadcast

_SAMPLE_FRACTION = 0.01
# Several salts per shuffle partition even out the hash distribution; the cap limits lookup row replication.
_SALTS_PER_PARTITION = 4
_MAX_SALTS = 2000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "left",
    where: Column | None = None,
    *,
    spread_by: str,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed on one key or on null, to ``lookup_df``, which has few rows per key.

    The lookup table is broadcast if it passes ``fits_broadcast``. Otherwise both sides are shuffled and hot keys are
    salted: their rows are distributed by the ``spread_by`` column, and their lookup rows are replicated for every
    salt. Hot keys are detected by sampling, which affects only performance. Pass ``origin`` to sample a DataFrame
    that has roughly the same keys and is cheaper to scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(lookup_df):
        return join_on_id(df, broadcast(lookup_df), on, how, where)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = min(_SALTS_PER_PARTITION * num_partitions, _MAX_SALTS)
    is_hot_key = xxhash64(on).isin(
        _find_hot_key_hashes(df if origin is None else origin, on, num_salts)
    )
    salted_df = df.withColumn(
        "_salt", when(is_hot_key, pmod(F.hash(spread_by), num_salts)).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0)))
    )
    return join_on_id(salted_df, replicated_df, [on, "_salt"], how, where).drop("_salt")


def join_on_id(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join on shared columns and an optional ``where`` condition. The first column must be a string or integer ID.

    Relies on the AQE skew join to split oversized shuffle partitions, so it suits input that is too expensive to
    sample up front. Spark does not split partitions when the join shares its partitioning with an adjacent
    aggregate or window. Comparing re-encoded IDs gives the join its own partitioning.
    """
    id_column, *extra_keys = join_keys = [on] if isinstance(on, str) else on
    right_aliases = {name: f"_other_{name}" for name in join_keys}
    is_string_id = dict(left_df.dtypes)[id_column] == "string"

    def encode_id(name: str) -> Column:
        return col(name).cast("binary") if is_string_id else bitwise_not(name)

    conditions = [encode_id(id_column) == encode_id(right_aliases[id_column])]
    conditions += [col(name) == col(right_aliases[name]) for name in extra_keys]
    if where is not None:
        conditions.append(where)
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def prefilter_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the ``stored`` rows whose key is in ``batch``, possibly with false positives.

    Rows are filtered during the scan, using either the broadcast keys or a fixed-size bitmap, so that a later join
    with the batch does not shuffle a large table.
    """
    if fits_broadcast(batch):
        return stored.join(broadcast(batch.select(key)), key, "left_semi")
    return prefilter_by_keys(stored, batch, [key])


def _find_hot_key_hashes(df: DataFrame, key_column: str, num_buckets: int) -> list[int]:
    """Return the hashes of keys with more than ``1 / num_buckets`` of the sampled rows.

    There are always fewer than ``num_buckets`` such keys.
    """
    sample = df.select(xxhash64(key_column).alias("digest")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    # The rollup's grand total row has a null digest and sorts first.
    top_counts = (
        sample.rollup("digest")
        .agg(count("*").alias("size"))
        .orderBy(desc("size"), "digest")
        .take(num_buckets)
    )
    return [
        row.digest
        for row in top_counts
        if row.digest is not None and row.size * num_buckets > top_counts[0].size
    ]
