"""Fact table loads, repairs, publishing and summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dimkit.functions.dates import start_of_day
from dimkit.jobs.curation import curate_feed
from dimkit.jobs.facts import (
    backfill_brokers,
    open_fact_table,
    load_facts,
    publish_by_month,
    rekey_facts,
)
from dimkit.jobs.maintenance import table_changes
from dimkit.jobs.summaries import refresh_monthly_summary
from dimkit.model import DIM_BROKER, DIM_PROPERTY, FACT_KEY, FACT_TABLE, TRANSACTIONS
from dimkit.operators.curation import get_latest_records
from dimkit.operators.dedupe import drop_stale
from dimkit.plans.loads import RUN_TIME
from dimkit.sources.dataset import Dataset
from dimkit.sources.storage import scratch_folder
from dimkit.sources.versioned_table import read_table


def fact_property_sales_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a new fact table by joining each curated transaction to its current property and that property's broker.

    Both ids come from the dimensions, so a sale with no matching property keeps its amounts but has null property
    and broker ids. ``fact_lookup_status`` reports why a lookup failed.
    """
    return _load_new_fact_table(Dataset(spark, data_dir), run_time, mend_ids=False)


def fact_load_mended_ids(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Like ``fact_property_sales_load``, but normalise padded or lowercase property ids for the lookup.

    Otherwise these sales permanently lose their property and broker, as the fact table stores only matched ids.
    """
    return _load_new_fact_table(Dataset(spark, data_dir), run_time, mend_ids=True)


def fact_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fact table after upserting new and corrected transactions, keeping the latest record.

    Incoming records are timestamped with their delivery date and take precedence on ties. A stored row that was
    manually corrected after that date is therefore not overwritten by a redelivery.
    """
    return read_table(spark, _upsert_into_branch(Dataset(spark, data_dir)))


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change data feed of ``fact_incremental_upsert``: inserts, and pre- and post-images of updates.

    Downstream replicas can apply these changes instead of reloading the full table.
    """
    path = _upsert_into_branch(Dataset(spark, data_dir))
    return table_changes(
        spark, path, since=open_fact_table(spark, path).history()[0].number
    )


def fact_as_of_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored sale with the property and broker surrogate keys as of its sale date.

    Joining on these keys gives the point-in-time price, broker and company rather than the current values. The keys
    are null if the date cannot be parsed or no version was valid on it.
    """
    dataset = Dataset(spark, data_dir)
    return rekey_facts(
        spark,
        *_dimension_paths(dataset),
        dataset.table_path(FACT_TABLE),
        scratch_folder(spark, "rekeyed"),
    )


def fact_broker_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the stored fact table with missing brokers filled in where possible and flagged ``backfilled``.

    A sale has no broker if it was loaded before that broker reached the dimensions. Existing broker ids are never
    overwritten.
    """
    dataset = Dataset(spark, data_dir)
    path = dataset.branch_facts(scratch_folder(spark, "backfill"))
    commit = backfill_brokers(spark, *_dimension_paths(dataset), path, run_time)
    return open_fact_table(spark, path).read_marking(commit, "backfilled")


def fact_publish_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table for external SQL engines, with typed columns and partitioned by sale month.

    Readers do not need the commit log, and queries by month benefit from partition pruning. Sales without a
    parseable date go to the ``unknown`` partition.
    """
    return publish_by_month(
        spark,
        Dataset(spark, data_dir).table_path(FACT_TABLE),
        scratch_folder(spark, "published"),
    )


def monthly_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly summary before and after an incremental refresh with new, late and corrected sales.

    The refresh adds the batch's rows and subtracts the rows they replaced, so a corrected date moves a sale from
    one month to another.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = scratch_folder(spark, "summary")
    fact_table = open_fact_table(spark, dataset.branch_facts(work_dir))
    summary_path = f"{work_dir}/summary"
    before = refresh_monthly_summary(spark, fact_table.path, summary_path).toDF(
        "sale_month", "sales_before", "revenue_before"
    )

    # The summary does not use the broker, so upsert into this scratch copy of the facts without dimension lookups.
    records = dataset.records(TRANSACTIONS).withColumn(
        "updated_date", start_of_day("load_date")
    )
    batch = get_latest_records(records, TRANSACTIONS).selectExpr(
        *TRANSACTIONS.curated_layout, "string(NULL) AS broker_id"
    )
    fact_table.upsert(
        drop_stale(
            batch, fact_table.read(), FACT_KEY, ["updated_date"], origin=records
        ),
        distinct=True,
    )
    after = refresh_monthly_summary(spark, fact_table.path, summary_path).toDF(
        "sale_month", "sales_after", "revenue_after"
    )
    comparison = before.join(after, "sale_month", "full").fillna(0)
    return comparison.select(
        "sale_month", "sales_before", "sales_after", "revenue_before", "revenue_after"
    )


def _load_new_fact_table(
    dataset: Dataset, run_time: datetime, mend_ids: bool
) -> DataFrame:
    work_dir = scratch_folder(dataset.spark, FACT_TABLE)
    curate_feed(
        dataset.spark,
        TRANSACTIONS,
        dataset.feed_path(TRANSACTIONS),
        f"{work_dir}/curated",
        run_time,
    )
    path = f"{work_dir}/{FACT_TABLE}"
    load_facts(
        dataset.spark,
        f"{work_dir}/curated",
        *_dimension_paths(dataset),
        path,
        mend_ids=mend_ids,
        distinct=True,
    )
    return read_table(dataset.spark, path)


def _upsert_into_branch(dataset: Dataset) -> str:
    work_dir = scratch_folder(dataset.spark, FACT_TABLE)
    path = dataset.branch_facts(work_dir)
    curate_feed(
        dataset.spark,
        TRANSACTIONS,
        dataset.feed_path(TRANSACTIONS),
        f"{work_dir}/curated",
        stamp_delivery=True,
    )
    load_facts(
        dataset.spark,
        f"{work_dir}/curated",
        *_dimension_paths(dataset),
        path,
        if_exists="upsert",
        distinct=True,
    )
    return path


def _dimension_paths(dataset: Dataset) -> tuple[str, str]:
    return dataset.table_path(DIM_PROPERTY.table), dataset.table_path(DIM_BROKER.table)
