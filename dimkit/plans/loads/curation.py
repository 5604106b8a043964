"""Plans that run the curation jobs on the archived feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dimkit.jobs.curation import curate_feed, curate_typed, quarantine_transactions
from dimkit.jobs.latest_state import build_commit_report, upsert_deliveries
from dimkit.model import BROKERS, LISTINGS, TRANSACTIONS, Feed
from dimkit.plans.loads import RUN_TIME
from dimkit.sources.dataset import Dataset
from dimkit.sources.feeds import archive_path, list_deliveries, write_feed
from dimkit.sources.storage import scratch_folder


def curate_brokers(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Curate the broker CSV files and return each broker's latest record, with spaces trimmed.

    This is the source batch for the broker dimension. Trimming precedes deduplication, so ids that differ only in
    surrounding spaces are one broker. CSV cannot distinguish an empty field from a missing one; both are null.
    """
    return _curate_from_files(spark, data_dir, BROKERS, run_time)


def curate_properties(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Curate the listing JSON files and return each property's latest record, with values unchanged.

    This is the source batch for the property dimension. Fields are renamed to their warehouse column names, but no
    value is trimmed or parsed, so a padded id is treated as a separate property.
    """
    return _curate_from_files(spark, data_dir, LISTINGS, run_time)


def curate_transactions(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Curate the transaction CSV files and return each sale's latest record, with values unchanged.

    This is the source batch for the fact table. Re-sends and corrections are deduplicated to the latest record per
    id; prices and dates remain strings.
    """
    return _curate_from_files(spark, data_dir, TRANSACTIONS, run_time)


def curated_latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each listing delivery in turn and return the latest, as each run overwrites the previous output.

    The same job thus handles the initial full extract and every incremental one. Rows are stamped with their
    delivery date.
    """
    work_dir = scratch_folder(spark, LISTINGS.curated_table)
    source_path = archive_path(work_dir, LISTINGS)
    curated_path = f"{work_dir}/curated"
    # Partition the archive by delivery once, so that each run scans only its own delivery.
    write_feed(Dataset(spark, data_dir).records(LISTINGS), LISTINGS, source_path)
    for delivery in list_deliveries(spark, LISTINGS, source_path) or [None]:
        curated = curate_feed(
            spark,
            LISTINGS,
            source_path,
            curated_path,
            delivery=delivery,
            stamp_delivery=True,
        )
    return curated


def keyed_upsert_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each listing delivery into a latest-state table and return its inserted, updated and unchanged counts.

    The table holds each property's current state, without the cost of keeping history. The counts show how much of
    each delivery was new or changed. A change to or from null is an update.
    """
    source_path = Dataset(spark, data_dir).feed_path(LISTINGS)
    return build_commit_report(
        upsert_deliveries(
            spark, LISTINGS, source_path, scratch_folder(spark, "latest_listings")
        )
    )


def typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's latest record with typed amounts and date, and a count of malformed values.

    Unlike the curated strings, these can be summed and compared. A malformed value becomes null and its row is kept.
    """
    source_path = Dataset(spark, data_dir).feed_path(TRANSACTIONS)
    return curate_typed(
        spark, TRANSACTIONS, source_path, scratch_folder(spark, "typed_transactions")
    )


def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's latest record with typed price, bedrooms and date, and a count of malformed values.

    A bedroom count must contain only digits, so ``3.0`` and ``5+`` become null. Rows with malformed values are kept.
    """
    source_path = Dataset(spark, data_dir).feed_path(LISTINGS)
    return curate_typed(
        spark, LISTINGS, source_path, scratch_folder(spark, "typed_listings")
    )


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined transaction records, with every validation rule that they fail.

    This is the list to send back to the data providers. Superseded records are validated too, and the tax must be 5%
    of the price, rounded down.
    """
    source_path = Dataset(spark, data_dir).feed_path(TRANSACTIONS)
    work_dir = scratch_folder(spark, "validation")
    rejected = quarantine_transactions(
        spark, source_path, f"{work_dir}/clean", f"{work_dir}/quarantine"
    )
    return rejected.select("row_id", "load_date", "transaction_id", "reasons")


def _curate_from_files(
    spark: SparkSession, data_dir: str, feed: Feed, run_time: datetime
) -> DataFrame:
    work_dir = scratch_folder(spark, feed.curated_table)
    write_feed(Dataset(spark, data_dir).records(feed), feed, f"{work_dir}/raw")
    return curate_feed(
        spark, feed, f"{work_dir}/raw", f"{work_dir}/curated", run_time, multi_line=True
    )
