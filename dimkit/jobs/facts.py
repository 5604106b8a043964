"""Load, backfill and publish the sales fact table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from dimkit.functions.dates import to_naive_utc, month_label, timestamp_literal
from dimkit.functions.parsing import parse_sale_date, sale_values
from dimkit.jobs.dimensions import get_current_rows
from dimkit.jobs.progress import build_progress
from dimkit.model import DIM_PROPERTY, FACT_KEY, FACT_SCHEMA, TRANSACTIONS
from dimkit.operators.dedupe import drop_stale, get_latest_per_key
from dimkit.operators.joins import lookup_join
from dimkit.operators.lookups import (
    look_up_current,
    look_up_on_sale_date,
    repair_property_ids,
    build_property_lookup,
)
from dimkit.operators.sizes import repartition_for_write
from dimkit.sources import storage
from dimkit.sources.storage import replace_parquet
from dimkit.sources.versioned_table import (
    Commit,
    Progress,
    VersionedTable,
    is_versioned,
    read_table,
)


def open_fact_table(
    spark: SparkSession, path: str, *, read_whole: bool = True
) -> VersionedTable:
    """Open the fact table, which may not exist yet. Unreadable data at ``path`` raises ``UnreadableTableError``."""
    return VersionedTable(spark, path, FACT_KEY, read_whole=read_whole)


def load_facts(
    spark: SparkSession,
    curated_path: str,
    property_path: str,
    broker_path: str,
    fact_path: str,
    *,
    if_exists: Literal["skip", "upsert"] = "skip",
    keep_source_key: bool = False,
    mend_ids: bool = False,
    distinct: bool = False,
    delivery: date | None = None,
) -> Commit | None:
    """Load curated transactions, enriched with the current property version and its current broker.

    An existing table is skipped by default. With ``if_exists="upsert"``, each transaction is upserted unless the
    existing row has a later ``updated_date``. An unmatched lookup leaves the ID null; ``keep_source_key`` retains the
    source ``property_id`` regardless, and ``mend_ids`` first normalises its padding and case where the match is
    unambiguous. Transactions are deduplicated to the latest row; set ``distinct`` to skip that shuffle if they are
    already unique, as in ``curate_feed`` output. Passing ``delivery`` records it as loaded.
    """
    if if_exists not in ("skip", "upsert"):
        raise ValueError(f"if_exists must be 'skip' or 'upsert', not {if_exists!r}")
    table = open_fact_table(spark, fact_path)
    if table.exists and if_exists == "skip":
        table.check_files()
        return None
    sales = spark.read.parquet(curated_path)
    if not distinct:
        sales = get_latest_per_key(
            sales, [FACT_KEY], ["updated_date", *TRANSACTIONS.attributes]
        )
    options = {"keep_source_key": keep_source_key, "mend_ids": mend_ids}
    return upsert_sales(
        table,
        sales,
        property_path,
        broker_path,
        build_progress(table, delivery),
        **options,
    )


def upsert_sales(
    table: VersionedTable,
    sales: DataFrame,
    property_path: str,
    broker_path: str,
    progress: Progress | None = None,
    *,
    keep_source_key: bool = False,
    mend_ids: bool = False,
) -> Commit | None:
    """Join curated ``sales`` to the dimensions and upsert rows that are new or at least as recent as the existing row.

    ``sales`` must have one row per transaction.
    """
    spark = table.spark
    with storage.scratch_space(spark, "lookup") as scratch_dir:
        if mend_ids or not is_versioned(spark, property_path):
            properties = read_table(spark, property_path)
        else:
            columns = [
                DIM_PROPERTY.surrogate,
                DIM_PROPERTY.key,
                "broker_id",
                "is_current",
            ]
            property_ids = sales.select(col(DIM_PROPERTY.key).cast("string"))
            properties = get_current_rows(
                VersionedTable(spark, property_path),
                DIM_PROPERTY,
                property_ids,
                scratch_dir,
                columns,
            )
        lookup = build_property_lookup(properties, read_table(spark, broker_path))
        facts = look_up_current(
            repair_property_ids(sales, properties) if mend_ids else sales,
            lookup,
            origin=sales,
        )
        if keep_source_key:
            facts = facts.withColumn("property_id", col("source_property_id"))
        facts = facts.select(*FACT_SCHEMA)
        if table.exists and _may_have_stale_sales(table, sales):
            facts = drop_stale(
                facts, table.read(), FACT_KEY, ["updated_date"], origin=sales
            )
        return table.upsert(facts, progress, distinct=True)


def _may_have_stale_sales(table: VersionedTable, sales: DataFrame) -> bool:
    """Check whether any existing fact is at least as recent as the oldest row in ``sales``. If not, none are stale."""
    min_updated_date = sales.agg(F.min("updated_date")).scalar()
    return (
        table.stored_rows().filter(col("updated_date") >= min_updated_date).count() > 0
    )


def backfill_brokers(
    spark: SparkSession,
    property_path: str,
    broker_path: str,
    fact_path: str,
    run_time: datetime | None = None,
) -> Commit | None:
    """Retry the broker lookup for facts with a null ``broker_id``, and upsert those that now match."""
    table = open_fact_table(spark, fact_path)
    lookup = build_property_lookup(
        read_table(spark, property_path), read_table(spark, broker_path)
    )
    unmatched_facts = table.read().filter("broker_id IS NULL").drop("broker_id")
    broker_lookup = lookup.select("property_id", "broker_id").dropna()
    backfilled = lookup_join(
        unmatched_facts, broker_lookup, "property_id", "inner", spread_by=FACT_KEY
    )
    updates = repartition_for_write(backfilled, FACT_KEY).withColumn(
        "updated_date", timestamp_literal(to_naive_utc(run_time))
    )
    return table.upsert(updates, distinct=True)


def preview_facts(spark: SparkSession, fact_path: str, rows: int = 20) -> DataFrame:
    """Return up to ``rows`` of the most recently updated facts, numbered by ``preview_rank``."""
    sort_order = [desc("updated_date"), FACT_KEY]
    latest = read_table(spark, fact_path).orderBy(*sort_order).limit(rows)
    return latest.select(
        row_number().over(Window.orderBy(*sort_order)).alias("preview_rank"),
        *FACT_SCHEMA,
    )


def rekey_facts(
    spark: SparkSession,
    property_path: str,
    broker_path: str,
    fact_path: str,
    output_path: str,
) -> DataFrame:
    """Write each sale with the surrogate keys from a point-in-time lookup on its sale date."""
    sale_date = parse_sale_date("sale_date").alias("sale_date")
    sales = read_table(spark, fact_path).select(
        FACT_KEY, "property_id", "broker_id", sale_date
    )
    rekeyed = look_up_on_sale_date(
        sales, read_table(spark, property_path), read_table(spark, broker_path)
    )
    return replace_parquet(rekeyed.drop("broker_id"), output_path)


def publish_by_month(
    spark: SparkSession,
    fact_path: str,
    output_path: str,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Publish the facts with typed columns as plain Parquet, partitioned by month (``sale_month=yyyy-MM``).

    If ``months`` is given, only those partitions are overwritten. Returns the full published table.
    """
    storage.check_replaceable(spark, output_path, "sale_month")
    typed_columns = sale_values()
    sales = read_table(spark, fact_path).select(
        *(
            typed_columns[name].alias(name) if name in typed_columns else name
            for name in FACT_SCHEMA
            if name != "updated_date"
        )
    )
    sales = sales.withColumn("sale_month", month_label("sale_date"))
    selected_sales = (
        sales if months is None else sales.filter(col("sale_month").isin(list(months)))
    )
    # Rebalance so that a small partition is written as one file and a large one is split across tasks.
    writer = (
        selected_sales.hint("rebalance", "sale_month")
        .write.partitionBy("sale_month")
        .mode("overwrite")
    )
    writer.option(
        "partitionOverwriteMode", "static" if months is None else "dynamic"
    ).parquet(output_path)
    if months is not None:
        # Dynamic overwrite only replaces partitions that receive rows, but corrections may have emptied a month.
        written_months = {
            row.sale_month
            for row in selected_sales.select("sale_month").distinct().collect()
        }
        existing_partitions = set(storage.list_names(spark, output_path))
        for partition in existing_partitions & {
            f"sale_month={month}" for month in set(months) - written_months
        }:
            replace_parquet(
                sales.drop("sale_month").limit(0), f"{output_path}/{partition}"
            )
    return spark.read.schema(sales.schema).parquet(output_path)
