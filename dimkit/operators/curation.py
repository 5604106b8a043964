"""Clean and deduplicate source records to one record per key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, isnull, trim

from dimkit.functions.text import is_blank
from dimkit.model import ARRIVAL_ORDER, Feed
from dimkit.operators.dedupe import get_latest_per_key


def trimmed(records: DataFrame, feed: Feed) -> DataFrame:
    """Trim leading and trailing spaces from the columns in ``feed.trimmed``."""
    return (
        records.withColumns({name: trim(name) for name in feed.trimmed})
        if feed.trimmed
        else records
    )


def filter_keyed_records(
    records: DataFrame, feed: Feed, blank_as_null: bool = False
) -> DataFrame:
    """Trim records and drop those with a null key. Blank keys are also dropped if ``blank_as_null`` is set."""
    is_key_missing = is_blank(feed.key) if blank_as_null else isnull(feed.key)
    return trimmed(records, feed).filter(~is_key_missing)


def get_latest_records(
    records: DataFrame, feed: Feed, blank_as_null: bool = False
) -> DataFrame:
    """Return the latest record for each key. Nulls are not filled from earlier records."""
    return get_latest_per_key(
        filter_keyed_records(records, feed, blank_as_null), [feed.key], ARRIVAL_ORDER
    )


def get_latest_per_delivery(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest record for each key and ``load_date``."""
    return get_latest_per_key(
        filter_keyed_records(records, feed), ["load_date", feed.key], ["row_id"]
    )


def curate(
    records: DataFrame, feed: Feed, audit_timestamp: Column, blank_as_null: bool = False
) -> DataFrame:
    """Build a batch's curated table: the latest record per key, with ``audit_timestamp`` in the feed's audit column."""
    return (
        get_latest_records(records, feed, blank_as_null)
        .withColumn(feed.audit_column, audit_timestamp)
        .drop(*ARRIVAL_ORDER)
    )


def with_parsed_columns(
    df: DataFrame, parsed_values: Mapping[str, Column]
) -> DataFrame:
    """Replace string columns with ``parsed_values`` and add ``malformed_count``, the number that became null."""
    malformed_count = sum(
        (isnotnull(name) & value.isNull()).cast("int")
        for name, value in parsed_values.items()
    )
    passthrough_columns = [name for name in df.columns if name not in parsed_values]
    parsed_columns = [value.alias(name) for name, value in parsed_values.items()]
    return df.select(
        *passthrough_columns, *parsed_columns, malformed_count.alias("malformed_count")
    )
