"""Input size estimates for broadcast and repartitioning decisions. None of these functions triggers a Spark job."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``, judging by the sizes of their files.

    This is Spark's own estimate, except that Spark multiplies the sizes of joined inputs. Here they are added, so
    ``rows`` must come from lookups, which add columns but no rows.
    """
    query = df._jdf.queryExecution()
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    # If the full inputs fit, there is no need to run the optimizer for column pruning.
    return (
        get_input_bytes(df) <= threshold
        or _estimate_additive_bytes(query.optimizedPlan()) <= threshold
    )


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``df``."""
    return sum(
        map(
            _estimate_plan_bytes,
            _seq_to_list(df._jdf.queryExecution().analyzed().collectLeaves()),
        )
    )


def repartition_for_write(df: DataFrame, key: str) -> DataFrame:
    """Rebalance rows filtered from a large table, to avoid writing one small file per scan task."""
    return df if fits_broadcast(df) else df.hint("rebalance", key)


def _seq_to_list(scala_seq: JavaObject) -> list[JavaObject]:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def _estimate_plan_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _estimate_additive_bytes(plan: JavaObject) -> int:
    inputs = _seq_to_list(plan.children())
    return (
        min(_estimate_plan_bytes(plan), sum(map(_estimate_additive_bytes, inputs)))
        if inputs
        else _estimate_plan_bytes(plan)
    )
