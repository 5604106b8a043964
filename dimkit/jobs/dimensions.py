"""Load and maintain the SCD Type 2 dimensions.

Each change is a single commit. Jobs return that commit, or ``None`` if there was nothing to change.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from dimkit.functions.dates import to_naive_utc
from dimkit.jobs.progress import iter_pending_batches, build_progress
from dimkit.model import DIM_PROPERTY, TRANSACTIONS, Dimension, Feed
from dimkit.operators.curation import (
    filter_keyed_records,
    get_latest_per_delivery,
    get_latest_records,
)
from dimkit.operators.history import compact_versions, get_version_repairs
from dimkit.operators.joins import join_on_id
from dimkit.operators.keys import max_surrogate_key
from dimkit.operators.scd2 import (
    build_history_from_deliveries,
    compute_merge_changes,
    open_versions,
    compute_type1_updates,
    expire_missing_members,
)
from dimkit.operators.sizes import repartition_for_write
from dimkit.operators.versions import current_rows
from dimkit.sources.feeds import read_feed
from dimkit.sources.storage import create_parquet, scratch_space
from dimkit.sources.versioned_table import Commit, Progress, VersionedTable, read_table


def open_dimension_table(
    spark: SparkSession, dimension: Dimension, path: str, *, read_whole: bool = True
) -> VersionedTable:
    """Open a dimension table, which may not exist yet. Unreadable data at ``path`` raises ``UnreadableTableError``."""
    return VersionedTable(spark, path, dimension.surrogate, read_whole=read_whole)


def load_dimension(
    spark: SparkSession,
    dimension: Dimension,
    curated_path: str,
    dimension_path: str,
    run_date: date | None = None,
    *,
    null_safe: bool = False,
    dense: bool = False,
    delivery: date | None = None,
    fold: bool = True,
) -> Commit | None:
    """Merge a curated table into a dimension, creating the dimension if it does not exist.

    With ``null_safe``, a transition to or from null counts as a change. ``dense`` assigns consecutive surrogate
    keys to new versions. Passing ``delivery`` records it as loaded, and raises ``LateDelivery`` if a later
    delivery is already loaded. With ``fold=False``, a large table is not compacted; call its ``fold`` method
    after the last load in a series.
    """
    table = open_dimension_table(spark, dimension, dimension_path, read_whole=fold)
    batch = spark.read.parquet(curated_path)
    progress = build_progress(table, delivery)
    run_date = run_date or delivery or to_naive_utc().date()
    return merge_batch(
        table, dimension, batch, run_date, progress, null_safe=null_safe, dense=dense
    )


def merge_batch(
    table: VersionedTable,
    dimension: Dimension,
    batch: DataFrame,
    run_date: date,
    progress: Progress | None = None,
    *,
    null_safe: bool | Collection[str] = False,
    dense: bool = False,
) -> Commit | None:
    """Run an SCD Type 2 merge, upserting expired and new versions. ``batch`` must have one row per member."""
    versions = max_key = None
    with scratch_space(table.spark, "merge") as scratch_dir:
        if table.exists:
            versions = get_current_rows(table, dimension, batch, scratch_dir)
            max_key = max_surrogate_key(table.stored_rows(), dimension.surrogate)
        changes = compute_merge_changes(
            versions,
            batch,
            dimension,
            run_date,
            null_safe=null_safe,
            dense=dense,
            after=max_key,
            scratch=scratch_dir,
        )
        return table.upsert(changes, progress, distinct=True)


def get_current_rows(
    table: VersionedTable,
    dimension: Dimension,
    batch: DataFrame,
    scratch_dir: str,
    columns: Collection[str] = ("*",),
) -> DataFrame:
    """Return the current rows for the members in ``batch``, possibly along with those of other members.

    If the lookup requires a shuffle, the result is materialised in ``scratch_dir``.
    """
    current = current_rows(table.rows_sharing(dimension.key, batch)).select(*columns)
    return (
        create_parquet(current, f"{scratch_dir}/current")
        if table.needs_folding
        else current
    )


def merge_deliveries(
    table: VersionedTable,
    dimension: Dimension,
    feed: Feed,
    records: DataFrame,
    *,
    null_safe: bool = False,
) -> None:
    """Merge each delivery in ``records`` as of its delivery date, skipping those already loaded and unchanged.

    A table opened with ``read_whole=False`` is compacted only once, at the end.
    """
    for delivery, batch, progress in iter_pending_batches(
        table, feed, records, lambda df: get_latest_per_delivery(df, feed)
    ):
        merge_batch(table, dimension, batch, delivery, progress, null_safe=null_safe)
    table.fold()


def replay_dimension(
    spark: SparkSession,
    dimension: Dimension,
    feed: Feed,
    input_path: str,
    dimension_path: str,
    *,
    null_safe: bool = False,
) -> Commit | None:
    """Bring a dimension up to date with one merge and one commit per pending delivery."""
    table = open_dimension_table(spark, dimension, dimension_path, read_whole=False)
    previous_head = table.head
    merge_deliveries(
        table, dimension, feed, read_feed(spark, feed, input_path), null_safe=null_safe
    )
    return None if table.head is previous_head else table.head


def rebuild_dimension(
    spark: SparkSession,
    dimension: Dimension,
    feed: Feed,
    input_path: str,
    dimension_path: str,
) -> Commit:
    """Rebuild a dimension's full history from all of a feed's deliveries. Surrogate keys are reassigned."""
    table = open_dimension_table(spark, dimension, dimension_path)
    records = get_latest_per_delivery(read_feed(spark, feed, input_path), feed)
    return table.replace(build_history_from_deliveries(records, dimension))


def retire_missing(
    spark: SparkSession,
    dimension: Dimension,
    feed: Feed,
    roster_path: str,
    dimension_path: str,
    run_date: date,
) -> Commit | None:
    """Treat a feed as a full snapshot and expire the current versions of members missing from it."""
    table = open_dimension_table(spark, dimension, dimension_path)
    snapshot = filter_keyed_records(read_feed(spark, feed, roster_path), feed)
    return _update_versions(
        table, expire_missing_members(table.read(), snapshot, dimension, run_date)
    )


def overwrite_attributes(
    spark: SparkSession,
    dimension: Dimension,
    curated_path: str,
    dimension_path: str,
    attributes: Collection[str],
) -> Commit | None:
    """Overwrite ``attributes`` across each curated member's history without creating new versions (SCD Type 1).

    Use this for corrections, such as a misspelt name, rather than real changes. Nulls never overwrite existing
    values. When run before the merge, only changes to the other attributes create new versions.
    """
    table = open_dimension_table(spark, dimension, dimension_path)
    return _update_versions(
        table,
        compute_type1_updates(
            table.read(), spark.read.parquet(curated_path), dimension, attributes
        ),
    )


def infer_properties(
    spark: SparkSession, transactions_path: str, dimension_path: str
) -> Commit | None:
    """Insert a placeholder (inferred member) with null attributes for each sold property missing from the dimension.

    The commit notes record each placeholder's ``waiting_sales`` count. Use ``fill_placeholders`` to populate the
    attributes once they arrive.
    """
    table = open_dimension_table(spark, DIM_PROPERTY, dimension_path)
    existing = table.stored_rows()
    missing_properties = (
        get_latest_records(
            read_feed(spark, TRANSACTIONS, transactions_path), TRANSACTIONS
        )
        .dropna(subset="property_id")
        .groupBy("property_id")
        .agg(F.min("load_date").alias("first_sold"), count("*").alias("waiting_sales"))
        .join(existing.select("property_id").distinct(), "property_id", "left_anti")
    )
    max_key = max_surrogate_key(existing, DIM_PROPERTY.surrogate)
    placeholders = open_versions(
        missing_properties, DIM_PROPERTY, col("first_sold"), max_key
    ).drop("first_sold")
    versions = existing.limit(0).unionByName(placeholders, allowMissingColumns=True)
    return table.upsert(versions, notes=["waiting_sales"], distinct=True)


def fill_placeholders(
    spark: SparkSession, dimension: Dimension, curated_path: str, dimension_path: str
) -> Commit | None:
    """Backfill placeholders (current versions whose attributes are all null) from the curated table.

    Each version keeps its key and dates, so sales that already reference it pick up the attributes too. Run this
    before the merge: the default merge ignores changes from null, and the null-safe merge creates a new version.
    """
    table = open_dimension_table(spark, dimension, dimension_path)
    attributes = [*dimension.tracked, *dimension.carried]
    placeholders = (
        current_rows(table.read())
        .filter(coalesce(*attributes).isNull())
        .drop(*attributes)
    )
    curated = (
        spark.read.parquet(curated_path)
        .select(*dimension.member_columns)
        .dropna("all", subset=attributes)
    )
    return _update_versions(
        table, join_on_id(placeholders, curated, dimension.key, "inner")
    )


def repair_dimension(
    spark: SparkSession, dimension: Dimension, dimension_path: str
) -> Commit | None:
    """Repair each member's history so it is contiguous and has one current version. All keys are preserved."""
    table = open_dimension_table(spark, dimension, dimension_path)
    return _update_versions(table, get_version_repairs(table.read(), dimension))


def compact_dimension(
    spark: SparkSession, dimension: Dimension, dimension_path: str, output_path: str
) -> Commit:
    """Write a copy of a dimension with empty versions dropped and consecutive identical versions merged.

    The output is a separate table because merging versions removes surrogate keys that facts may still reference.
    """
    versions = read_table(spark, dimension_path)
    return open_dimension_table(spark, dimension, output_path).replace(
        compact_versions(versions, dimension)
    )


def _update_versions(table: VersionedTable, versions: DataFrame) -> Commit | None:
    """Commit updates to existing versions."""
    return table.upsert(repartition_for_write(versions, table.key), distinct=True)
