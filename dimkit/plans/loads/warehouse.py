"""End-to-end warehouse loads, from raw feeds to the star schema."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dimkit.jobs.facts import open_fact_table
from dimkit.jobs.raw_zone import land_files
from dimkit.jobs.warehouse import (
    Zones,
    catch_up,
    load_landed_files,
    build_load_report,
    load_warehouse,
)
from dimkit.model import DIMENSIONS, FACT_SCHEMA, FACT_TABLE, FEEDS
from dimkit.plans.loads import RUN_TIME
from dimkit.session import run_concurrently
from dimkit.sources.dataset import Dataset
from dimkit.sources.feeds import archive_path, write_feed
from dimkit.sources.storage import scratch_folder


def warehouse_first_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all six jobs to load a new warehouse from CSV and JSON files, and return the fact table.

    The jobs curate the three feeds, build both dimensions from them, and join the sales to those dimensions.
    """
    dataset = Dataset(spark, data_dir)
    zones = _create_scratch_zones(spark)
    _write_raw_feeds(dataset, zones)
    load_warehouse(spark, zones, run_time, multi_line=True)
    return open_fact_table(spark, zones.table_path(FACT_TABLE)).read()


def warehouse_incremental_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all six jobs against a branch of the stored warehouse and report the changes to each table.

    Curated tables are overwritten, dimension versions are inserted and expired, and the existing fact table is
    unchanged. The feeds are read as CSV and JSON files, so an empty CSV field is treated as null. Use this as a dry
    run to check the row counts before the real load.
    """
    dataset = Dataset(spark, data_dir)
    zones = _create_scratch_zones(spark)
    _write_raw_feeds(dataset, zones)
    _branch_star_schema(dataset, zones)
    return build_load_report(
        spark, zones, load_warehouse(spark, zones, run_time, multi_line=True)
    ).drop("updated_rows")


def warehouse_landed_load(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 10, 1)
) -> DataFrame:
    """Load and archive the files in the unprocessed raw zone, and report the changes to each table.

    Records are ordered by file arrival time. Duplicate files, corrupt documents and ragged CSV rows are excluded,
    and the facts are upserted.
    """
    dataset = Dataset(spark, data_dir)
    zones = _create_scratch_zones(spark)
    _branch_star_schema(dataset, zones)
    land_files(dataset.landed_files(), zones.raw)
    return build_load_report(
        spark,
        zones,
        load_landed_files(spark, zones, dataset.landed_files_path, run_date),
    )


def warehouse_delivery_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries in order into a new warehouse and return the fact table.

    Each sale is joined to the dimensions as of its own delivery, so catching up after an outage produces the same
    facts as loading on schedule.
    """
    dataset = Dataset(spark, data_dir)
    zones = _create_scratch_zones(spark)
    # Partition the archives by delivery up front to avoid a full scan for each delivery.
    write_tasks = (
        partial(write_feed, dataset.records(feed), feed, archive_path(zones.raw, feed))
        for feed in FEEDS
    )
    run_concurrently(spark, *write_tasks)
    catch_up(spark, zones)
    return open_fact_table(spark, zones.table_path(FACT_TABLE)).read_or_empty(
        FACT_SCHEMA
    )


def _write_raw_feeds(dataset: Dataset, zones: Zones) -> None:
    """Write the archived records to the raw zone in each feed's source format."""
    write_tasks = (
        partial(write_feed, dataset.records(feed), feed, f"{zones.raw}/{feed.name}")
        for feed in FEEDS
    )
    run_concurrently(dataset.spark, *write_tasks)


def _branch_star_schema(dataset: Dataset, zones: Zones) -> None:
    for dimension in DIMENSIONS:
        dataset.branch_dimension(dimension, zones.analytics)
    dataset.branch_facts(zones.analytics)


def _create_scratch_zones(spark: SparkSession) -> Zones:
    work_dir = scratch_folder(spark, "warehouse")
    return Zones(f"{work_dir}/raw", f"{work_dir}/curated", f"{work_dir}/analytics")
