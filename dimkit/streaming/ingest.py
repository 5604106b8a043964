"""Streaming ingestion into a curated log of all deliveries or a deduplicated log of records."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from dimkit.model import Feed
from dimkit.operators.curation import filter_keyed_records, get_latest_per_delivery
from dimkit.operators.joins import prefilter_by_batch_keys
from dimkit.streaming.arrivals import arrivals
from dimkit.streaming.bookmarks import MicroBatch, process_available


def ingest_deliveries(
    spark: SparkSession,
    feed: Feed,
    landing_path: str,
    processed_path: str,
    bookmark_path: str,
    log_path: str,
    *,
    multi_line: bool = False,
) -> None:
    """Curate each landed delivery separately, append it to a log, and move its files to ``processed_path``.

    A resent delivery is appended and archived again, even if it reuses the same file names.
    """

    def append_batch(batch: MicroBatch) -> None:
        records = batch.records(feed, multi_line=multi_line)
        batch.append_once(
            log_path,
            get_latest_per_delivery(records, feed).select("load_date", *feed.columns),
        )

    with arrivals(spark, landing_path, processed_path) as staging_path:
        process_available(spark, {feed: staging_path}, bookmark_path, append_batch)


def drop_resends(
    spark: SparkSession,
    feed: Feed,
    landing_path: str,
    bookmark_path: str,
    output_path: str,
) -> None:
    """Append only the first occurrence of each record, no matter how late its duplicates arrive.

    Deduplication state must never expire, so the output table serves as the state; a state store would hold a
    second copy of it. Duplicates within a batch are also removed before the shuffle, which a streaming
    ``dropDuplicates`` does not do.
    """

    def append_batch(batch: MicroBatch) -> None:
        records = batch.records(feed)
        new_records = (
            filter_keyed_records(records, feed).select(*feed.columns).distinct()
        )
        output_table = batch.table(output_path)
        if output_table.exists:
            join_condition = [
                col(f"fresh.{name}").eqNullSafe(col(f"seen.{name}"))
                for name in feed.columns
            ]
            existing_records = prefilter_by_batch_keys(
                output_table.read(), records, feed.key
            )
            new_records = new_records.alias("fresh").join(
                existing_records.alias("seen"), join_condition, "left_anti"
            )
        batch.append_once(output_path, new_records)

    process_available(spark, {feed: landing_path}, bookmark_path, append_batch)
