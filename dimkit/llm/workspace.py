"""Temporary storage for the intermediate tables of multi-pass operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from dimkit.session import settings
from dimkit.sources.storage import create_parquet, scratch_space

Materialiser = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a limit is already configured.

    A default batch of 10,000 documents would be held in several copies: in the JVM, in Python and off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materialiser]:
    """Yield a function that writes a DataFrame to shared storage and reads it back. The tables are deleted on exit.

    Losing an executor only requires recomputing the current pass. A pass's shuffle files are not needed once its
    table is written and are removed immediately, so disks only need to hold the largest pass.
    """
    limit_arrow_batch_size(spark)
    table_ids = count()
    with scratch_space(spark, label) as scratch_dir, settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        yield lambda df: create_parquet(df, f"{scratch_dir}/{next(table_ids)}")
