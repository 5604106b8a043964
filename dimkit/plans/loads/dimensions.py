"""Dimension loads, SCD Type 2 merges and repairs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dimkit.jobs.curation import curate_feed
from dimkit.jobs.dimensions import (
    compact_dimension,
    open_dimension_table,
    fill_placeholders,
    infer_properties,
    load_dimension,
    overwrite_attributes,
    rebuild_dimension,
    repair_dimension,
    replay_dimension,
    retire_missing,
)
from dimkit.model import (
    BROKERS,
    DIM_BROKER,
    DIM_PROPERTY,
    LISTINGS,
    TRANSACTIONS,
    Dimension,
    Feed,
)
from dimkit.operators.keys import assign_dense_keys, max_surrogate_key
from dimkit.plans.loads import RUN_DATE, RUN_TIME
from dimkit.session import run_concurrently
from dimkit.sources.dataset import Dataset
from dimkit.sources.storage import scratch_folder
from dimkit.sources.versioned_table import read_table


def dim_broker_initial_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a new broker dimension with one current version per curated broker.

    This matches the dimension job's behaviour when the table does not exist. All versions start on the run date,
    and their surrogate keys are unique but not consecutive.
    """
    return _curate_and_load(
        Dataset(spark, data_dir), BROKERS, DIM_BROKER, run_time, onto_stored=False
    )


def dim_property_initial_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a new property dimension with one current version per curated listing.

    This matches the dimension job's behaviour when the table does not exist. All versions start on the run date,
    regardless of their listing date.
    """
    return _curate_and_load(
        Dataset(spark, data_dir), LISTINGS, DIM_PROPERTY, run_time, onto_stored=False
    )


def dim_broker_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the stored broker dimension after an SCD Type 2 merge of the curated brokers.

    A change of name or company expires the broker's current versions on the run date and inserts a new one, so past
    sales can still be attributed to the broker's company at the time. Changes to or from null are ignored.
    """
    return _curate_and_load(Dataset(spark, data_dir), BROKERS, DIM_BROKER, run_time)


def dim_property_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the stored property dimension after an SCD Type 2 merge of the curated listings.

    A change of broker, type, bedroom count, city or price expires the property's current versions on the run date
    and inserts a new one. Changes to or from null, or to the listing date alone, are ignored.
    """
    return _curate_and_load(Dataset(spark, data_dir), LISTINGS, DIM_PROPERTY, run_time)


def dim_property_merge_null_safe(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Like ``dim_property_merge``, but a change to or from null also creates a version.

    Prefer this when sources omit values and supply them later, which the standard merge does not detect.
    """
    return _curate_and_load(
        Dataset(spark, data_dir), LISTINGS, DIM_PROPERTY, run_time, null_safe=True
    )


def dim_broker_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the broker dimension from scratch with one merge and one commit per delivery.

    Versions start on their delivery date. Each record is compared with the broker's current version rather than
    the previous record, so the result matches running the job on schedule.
    """
    path = scratch_folder(spark, DIM_BROKER.table)
    replay_dimension(
        spark, DIM_BROKER, BROKERS, Dataset(spark, data_dir).feed_path(BROKERS), path
    )
    return open_dimension_table(spark, DIM_BROKER, path).read_or_empty(
        DIM_BROKER.layout
    )


def dim_property_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the property history from all archived deliveries in a single pass.

    Use this to replace a lost or corrupt dimension at far less cost than a replay. Changes to and from null create
    versions, and the result has no gaps or overlaps.
    """
    path = scratch_folder(spark, DIM_PROPERTY.table)
    rebuild_dimension(
        spark,
        DIM_PROPERTY,
        LISTINGS,
        Dataset(spark, data_dir).feed_path(LISTINGS),
        path,
    )
    return read_table(spark, path)


def dim_broker_retire_missing(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the broker dimension with brokers absent from all deliveries expired and flagged ``retired``.

    The merge never expires a missing broker, since a delivery may be partial. Run this when the feed is known to be
    a full snapshot.
    """
    dataset = Dataset(spark, data_dir)
    path = dataset.branch_dimension(DIM_BROKER, scratch_folder(spark, "retire"))
    commit = retire_missing(
        spark, DIM_BROKER, BROKERS, dataset.feed_path(BROKERS), path, run_date
    )
    return open_dimension_table(spark, DIM_BROKER, path).read_marking(commit, "retired")


def dim_broker_name_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each broker's latest name to all versions (SCD Type 1), flagging changed rows as ``corrected``.

    Historical reports then show one spelling per broker, while company history is preserved.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = scratch_folder(spark, "overwrite")
    path = dataset.branch_dimension(DIM_BROKER, work_dir)
    curate_feed(spark, BROKERS, dataset.feed_path(BROKERS), f"{work_dir}/curated")
    commit = overwrite_attributes(
        spark, DIM_BROKER, f"{work_dir}/curated", path, ["broker_name"]
    )
    return open_dimension_table(spark, DIM_BROKER, path).read_marking(
        commit, "corrected"
    )


def dense_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to delivered properties in id order, after the highest stored key.

    Dense keys require a sort, but unlike the default keys they stay small and are deterministic.
    """
    dataset = Dataset(spark, data_dir)
    ids = dataset.records(LISTINGS).select("property_id").dropna().distinct()
    return assign_dense_keys(
        ids,
        "property_key",
        ["property_id"],
        max_surrogate_key(dataset.versions(DIM_PROPERTY), "property_key"),
    )


def inferred_property_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred members added to the property dimension for sales that arrived before their listing.

    Without these placeholders, the fact load would set those sales' property ids to null. Each member starts on the
    earliest delivery date of its ``waiting_sales``.
    """
    dataset = Dataset(spark, data_dir)
    path = dataset.branch_dimension(DIM_PROPERTY, scratch_folder(spark, "infer"))
    commit = infer_properties(spark, dataset.feed_path(TRANSACTIONS), path)
    table = open_dimension_table(spark, DIM_PROPERTY, path)
    inferred = (
        table.written_by(commit)
        if commit
        else table.read().limit(0).withColumn("waiting_sales", expr("0L"))
    )
    return inferred.select(
        "property_key",
        "property_id",
        "start_date",
        "end_date",
        "is_current",
        "waiting_sales",
    )


def inferred_members_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate ``inferred_property_members`` from the listing feed and return the updated members.

    They keep their surrogate key and start date, so early-arriving sales gain a city and a type in every report.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = scratch_folder(spark, "fill")
    path = dataset.branch_dimension(DIM_PROPERTY, work_dir)
    run_concurrently(
        spark,
        lambda: infer_properties(spark, dataset.feed_path(TRANSACTIONS), path),
        lambda: curate_feed(
            spark, LISTINGS, dataset.feed_path(LISTINGS), f"{work_dir}/curated"
        ),
    )
    commit = fill_placeholders(spark, DIM_PROPERTY, f"{work_dir}/curated", path)
    table = open_dimension_table(spark, DIM_PROPERTY, path)
    filled = table.written_by(commit) if commit else table.read().limit(0)
    return filled.select(*DIM_PROPERTY.member_columns, "start_date")


def dim_property_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix gaps, overlaps and incorrect current flags in the property dimension, marking changed rows ``repaired``.

    Interrupted runs and manual edits cause these inconsistencies. Start dates are treated as correct: each version
    is set to end where the next starts, and only the latest stays current.
    """
    path = Dataset(spark, data_dir).branch_dimension(
        DIM_PROPERTY, scratch_folder(spark, "repair")
    )
    commit = repair_dimension(spark, DIM_PROPERTY, path)
    return open_dimension_table(spark, DIM_PROPERTY, path).read_marking(
        commit, "repaired"
    )


def dim_property_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the property history by dropping zero-length versions and merging identical adjacent ones.

    The result covers the same dates with fewer rows, which speeds up point-in-time joins. ``version_count`` is the
    number of versions merged into each row.
    """
    output_path = scratch_folder(spark, "compacted")
    compact_dimension(
        spark,
        DIM_PROPERTY,
        Dataset(spark, data_dir).table_path(DIM_PROPERTY.table),
        output_path,
    )
    return read_table(spark, output_path)


def _curate_and_load(
    dataset: Dataset,
    feed: Feed,
    dimension: Dimension,
    run_time: datetime,
    *,
    onto_stored: bool = True,
    null_safe: bool = False,
) -> DataFrame:
    work_dir = scratch_folder(dataset.spark, dimension.table)
    path = (
        dataset.branch_dimension(dimension, work_dir)
        if onto_stored
        else f"{work_dir}/{dimension.table}"
    )
    curate_feed(
        dataset.spark, feed, dataset.feed_path(feed), f"{work_dir}/curated", run_time
    )
    load_dimension(
        dataset.spark,
        dimension,
        f"{work_dir}/curated",
        path,
        run_time.date(),
        null_safe=null_safe,
    )
    return read_table(dataset.spark, path)
