"""Jobs for importing tables, inspecting commit history and running table maintenance."""

from __future__ import annotations

import json
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from dimkit.functions.text import first_matching_name
from dimkit.model import STAR_TABLES, quoted
from dimkit.sources.storage import create_small_dataframe
from dimkit.sources.versioned_table import Commit, VersionedTable


def adopt_table(
    spark: SparkSession, parquet_path: str, table_path: str, key: str
) -> Commit:
    """Validate a Parquet table's primary key, then register it as a versioned table without copying data."""
    _validate_primary_key(spark.read.parquet(parquet_path), key, parquet_path)
    return VersionedTable(spark, table_path, key).adopt(parquet_path)


def import_table(
    spark: SparkSession,
    table: Literal["dim_broker", "dim_property", "fact_sales"],
    source_path: str,
    table_path: str,
    source_format: str = "parquet",
) -> Commit:
    """Copy a star schema table written by another tool as the starting point for incremental loads.

    ``source_format`` can be any format the session can read, such as ``hudi`` or ``delta`` if their packages are
    installed. Metadata columns are dropped, and string dates are cast to the target schema's date types.
    """
    key, schema = STAR_TABLES[table]
    target = VersionedTable(spark, table_path, key)
    if target.exists:
        raise FileExistsError(table_path)
    source_df = spark.read.format(source_format).load(source_path)
    typed_df = source_df.select(
        *(col(name).cast(data_type) for name, data_type in schema.items())
    )
    _validate_primary_key(typed_df, key, source_path)
    return target.replace(typed_df)


def table_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Return a table's history, one row per commit."""
    commits = VersionedTable(spark, table_path).history()
    rows = [
        (commit.number, commit.action, len(commit.layers), json.dumps(commit.progress))
        for commit in commits
    ]
    return create_small_dataframe(
        spark,
        rows,
        {"number": "int", "action": "string", "layers": "int", "progress": "string"},
    )


def table_changes(spark: SparkSession, table_path: str, since: int) -> DataFrame:
    """Return a keyed table's net row changes after commit ``since``, as a change data feed for downstream replicas.

    ``change`` is ``insert``, ``delete``, or ``update_before`` and ``update_after`` for an update's pre- and post-image.
    """
    table = VersionedTable(spark, table_path)
    if not table.key:
        raise ValueError(f"there is no keyed table at {table_path}")
    net_changes_df = (
        table.changes_since(since)
        .repartition(table.key)
        .groupBy(*map(quoted, table.head.layout))
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )
    is_added = col("sign") > 0
    is_update = count("*").over(Window.partitionBy(table.key)) > 1
    change_type = first_matching_name(
        {
            "update_after": is_update & is_added,
            "update_before": is_update,
            "insert": is_added,
        },
        "delete",
    )
    return net_changes_df.withColumn("change", change_type).drop("sign")


def restore_table(spark: SparkSession, table_path: str, number: int) -> Commit:
    """Roll back a bad load by recommitting an earlier snapshot. Deliveries loaded since then become pending again."""
    return VersionedTable(spark, table_path).restore(number)


def compact_table(spark: SparkSession, table_path: str) -> Commit:
    """Compact a table's upserts into a single layer, for example before read-heavy reporting."""
    return VersionedTable(spark, table_path).compact()


def unused_folders(spark: SparkSession, table_path: str) -> DataFrame:
    """List folders not referenced by a table's latest snapshot. Earlier snapshots and their branches may need them."""
    folders = VersionedTable(spark, table_path).unused_folders()
    return create_small_dataframe(
        spark, [(folder,) for folder in folders], {"folder": "string"}
    )


def _validate_primary_key(df: DataFrame, key: str, path: str) -> None:
    if (
        violation := df.groupBy(key)
        .count()
        .filter(isnull(key) | (col("count") > 1))
        .first()
    ):
        raise ValueError(
            f"{key} is no key of {path}: {violation[key]!r} occurs {violation['count']} times"
        )
