"""Incrementally update dimensions, sales and daily totals from streams of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from dimkit.functions.dates import start_of_day
from dimkit.jobs.dimensions import merge_deliveries
from dimkit.jobs.summaries import REPLACED, refresh_daily_totals
from dimkit.model import (
    ARRIVAL_ORDER,
    FACT_KEY,
    TRANSACTIONS,
    Dimension,
    Feed,
    TableSchema,
)
from dimkit.operators.curation import get_latest_records
from dimkit.operators.dedupe import drop_stale
from dimkit.operators.lookups import look_up_current, build_property_lookup
from dimkit.sources.versioned_table import VersionedTable, read_table
from dimkit.streaming.bookmarks import MicroBatch, process_available

ENRICHED_LAYOUT: TableSchema = {
    **dict.fromkeys(
        [FACT_KEY, "property_id", "city", "broker_id", "company_name"], "string"
    ),
    **dict.fromkeys(["sale_date", "sale_price", "tax_amount"], "string"),
    "updated_date": "timestamp_ntz",
}
DAILY_LAYOUT: TableSchema = {
    "sale_date": "date",
    "sale_count": "bigint",
    "revenue": "bigint",
    "tax_total": "bigint",
}


def merge_dimension_stream(
    spark: SparkSession,
    dimension: Dimension,
    feed: Feed,
    landing_path: str,
    bookmark_path: str,
    dimension_path: str,
    *,
    null_safe: bool = False,
) -> None:
    """Merge deliveries into a dimension, one commit per delivery. Deliveries must land in date order.

    The dimension tracks what has been merged, so replaying a delivery adds no versions and changes no keys.
    Additional files for the latest date are merged incrementally.
    """

    def merge_batch(batch: MicroBatch) -> None:
        table = batch.table(dimension_path, dimension.surrogate, read_whole=False)
        merge_deliveries(
            table, dimension, feed, batch.records(feed), null_safe=null_safe
        )

    process_available(spark, {feed: landing_path}, bookmark_path, merge_batch)


def upsert_enriched_sales(
    spark: SparkSession,
    landing_path: str,
    property_path: str,
    broker_path: str,
    bookmark_path: str,
    sales_path: str,
) -> None:
    """Upsert the latest record for each transaction, enriched with the property's city and the broker's company.

    Deliveries may land in any order: the table stores ``load_date`` and ``row_id`` so stale records can be dropped.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        table = batch.table(sales_path, FACT_KEY)
        if batch.is_in(table):
            return
        properties = read_table(table.spark, property_path)
        brokers = read_table(table.spark, broker_path)
        property_lookup = build_property_lookup(
            properties, brokers, ["city"], ["company_name"]
        )
        records = batch.records(TRANSACTIONS)
        sales = look_up_current(
            get_latest_records(records, TRANSACTIONS), property_lookup, origin=records
        )
        sales = sales.withColumn("updated_date", start_of_day("load_date")).select(
            *ENRICHED_LAYOUT, *ARRIVAL_ORDER
        )
        if table.exists:
            sales = drop_stale(
                sales, table.read(), FACT_KEY, ARRIVAL_ORDER, origin=records
            )
        table.upsert(sales, batch.progress, distinct=True)

    process_available(spark, {TRANSACTIONS: landing_path}, bookmark_path, upsert_batch)


def total_daily_sales(
    spark: SparkSession,
    landing_path: str,
    bookmark_path: str,
    sales_path: str,
    totals_path: str,
) -> None:
    """Maintain totals per sale date, counting only the latest record for each transaction.

    A streaming aggregation cannot retract a corrected sale, so the latest records are stored in a keyed table at
    ``sales_path``. Each commit also stores the records it replaced, so totals can be refreshed from the commit alone.
    """

    def process_batch(batch: MicroBatch) -> None:
        sales_table = batch.table(sales_path, FACT_KEY, read_whole=False)
        if not batch.is_in(sales_table):
            updates = _with_replaced_record(
                batch.records(TRANSACTIONS).drop("property_id"), sales_table
            )
            sales_table.upsert(updates, batch.progress, notes=[REPLACED], distinct=True)
        refresh_daily_totals(sales_table, batch.table(totals_path))

    process_available(spark, {TRANSACTIONS: landing_path}, bookmark_path, process_batch)


def _with_replaced_record(records: DataFrame, table: VersionedTable) -> DataFrame:
    """Return each transaction's latest record with the stored record it replaces, dropping stale updates."""
    existing = table.rows_for(records) if table.exists else records.limit(0)
    previous = existing.select(FACT_KEY, struct(*records.columns).alias(REPLACED))
    is_stale = struct(*ARRIVAL_ORDER) < struct(
        *(f"{REPLACED}.{name}" for name in ARRIVAL_ORDER)
    )
    return (
        get_latest_records(records, TRANSACTIONS)
        .join(previous, FACT_KEY, "left")
        .filter(~is_stale)
    )
