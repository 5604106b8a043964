"""Load the curated zone from the raw zone. Curated tables are plain Parquet and hold only the latest batch."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dimkit.functions.dates import to_naive_utc, start_of_day, timestamp_literal
from dimkit.functions.parsing import listing_values, sale_values
from dimkit.model import ARRIVAL_ORDER, LISTINGS, TRANSACTIONS, Feed
from dimkit.operators.curation import curate, get_latest_records, with_parsed_columns
from dimkit.operators.dedupe import deduplicate_rows
from dimkit.operators.validation import with_failure_reasons
from dimkit.session import run_concurrently
from dimkit.sources.feeds import read_delivery, read_feed
from dimkit.sources.storage import create_parquet, replace_parquet, scratch_space

_PARSERS_BY_FEED = {LISTINGS: listing_values, TRANSACTIONS: sale_values}


def curate_feed(
    spark: SparkSession,
    feed: Feed,
    input_path: str,
    output_path: str,
    run_time: datetime | None = None,
    *,
    delivery: date | None = None,
    stamp_delivery: bool = False,
    blank_as_null: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Overwrite a curated table with the latest record per key, and return the written table.

    Reads everything under ``input_path``, or only ``delivery`` if given. The audit timestamp is ``run_time``
    (default: now). With ``stamp_delivery``, it is midnight on each row's delivery date instead, so that a
    downstream upsert can tell newer records from older ones.
    """
    if delivery:
        records = read_delivery(
            spark, feed, input_path, delivery, multi_line=multi_line
        )
    else:
        records = read_feed(spark, feed, input_path, multi_line=multi_line)
    audit_timestamp = (
        start_of_day("load_date")
        if stamp_delivery
        else timestamp_literal(to_naive_utc(run_time))
    )
    return replace_parquet(
        curate(records, feed, audit_timestamp, blank_as_null), output_path
    )


def curate_typed(
    spark: SparkSession, feed: Feed, input_path: str, output_path: str
) -> DataFrame:
    """Curate listings or transactions like ``curate_feed``, parsing amounts and dates into typed columns."""
    if feed not in _PARSERS_BY_FEED:
        raise ValueError(f"the {feed.name} feed has nothing but text")
    latest = get_latest_records(read_feed(spark, feed, input_path), feed).drop(
        *ARRIVAL_ORDER
    )
    return replace_parquet(
        with_parsed_columns(latest, _PARSERS_BY_FEED[feed]()), output_path
    )


def quarantine_transactions(
    spark: SparkSession, input_path: str, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Split transaction records, unmodified, into a clean table and a quarantine table with failure ``reasons``.

    The input is read and validated once, so a file that arrives mid-run appears in neither table.
    Returns the quarantine table.
    """
    records = with_failure_reasons(
        deduplicate_rows(read_feed(spark, TRANSACTIONS, input_path))
    )
    with scratch_space(spark, "checked") as scratch_dir:
        validated = create_parquet(records, f"{scratch_dir}/records")
        _, quarantine = run_concurrently(
            spark,
            lambda: replace_parquet(
                validated.filter("reasons = ''").drop("reasons"), clean_path
            ),
            lambda: replace_parquet(validated.filter("reasons <> ''"), quarantine_path),
        )
    return quarantine
