"""Health checks for warehouse tables and previews of the changes a load would make."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from dimkit.functions.parsing import parse_amount
from dimkit.functions.text import any_of, first_matching_name, concat_matching_names
from dimkit.jobs.facts import preview_facts
from dimkit.model import (
    CURRENT,
    DIM_BROKER,
    DIM_PROPERTY,
    DIMENSIONS,
    FACT_KEY,
    FACT_SCHEMA,
    FACT_TABLE,
    LISTINGS,
    TRANSACTIONS,
    Dimension,
)
from dimkit.operators.curation import get_latest_records
from dimkit.operators.history import violations
from dimkit.operators.lookups import look_up_current, build_property_lookup
from dimkit.session import run_concurrently
from dimkit.sources.dataset import Dataset
from dimkit.sources.versioned_table import read_validated_table


def warehouse_table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's row count, distinct ids, current rows, maximum surrogate key and last change date.

    Run this before a load. It raises if a table is missing, unreadable or does not match its declared schema.
    A dimension with more current rows than distinct ids needs repair.
    """
    dataset = Dataset(spark, data_dir)

    def get_dimension_status(dimension: Dimension) -> DataFrame:
        return read_validated_table(
            spark, dataset.table_path(dimension.table), dimension.layout
        ).agg(
            lit(f"stored_{dimension.table}"),
            count("*"),
            count_distinct(dimension.key),
            count_if(col("is_current") == CURRENT),
            coalesce(F.max(dimension.surrogate), lit(0)),
            F.max("start_date"),
        )

    def get_fact_status() -> DataFrame:
        return read_validated_table(
            spark, dataset.table_path(FACT_TABLE), FACT_SCHEMA
        ).agg(
            lit(f"stored_{FACT_TABLE}"),
            count("*"),
            count_distinct(FACT_KEY),
            lit(None),
            lit(None),
            F.max("updated_date").cast("date"),
        )

    status_dfs = run_concurrently(
        spark,
        *(partial(get_dimension_status, dimension) for dimension in DIMENSIONS),
        get_fact_status,
    )
    status = reduce(DataFrame.union, status_dfs)
    return status.toDF(
        "table_name",
        "row_count",
        "distinct_ids",
        "current_rows",
        "max_key",
        "last_change",
    )


def fact_table_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 20
) -> DataFrame:
    """Return the most recently written fact rows to spot-check a load.

    Ties on write time are broken by transaction id, so the preview is deterministic.
    """
    return preview_facts(
        spark, Dataset(spark, data_dir).table_path(FACT_TABLE), num_rows
    )


def dim_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the SCD Type 2 history of both dimensions, returning one row per natural key and violation.

    A plain join on an affected key drops or duplicates sales. Violations are zero or multiple current rows, a
    current flag that is invalid or contradicts the end date, reversed dates, overlaps and gaps.
    """
    dataset = Dataset(spark, data_dir)
    violation_dfs = [
        violations(dataset.versions(dimension), dimension).select(
            lit(dimension.name), "*"
        )
        for dimension in DIMENSIONS
    ]
    return reduce(DataFrame.union, violation_dfs).toDF(
        "dimension", "natural_id", "violation", "version_count"
    )


def property_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered property with its current version without writing any changes.

    The standard merge applies ``new`` and ``changed`` rows. Only the null-safe merge applies ``null_only`` rows.
    """
    dataset = Dataset(spark, data_dir)
    tracked_columns = sorted(DIM_PROPERTY.tracked)
    current_versions = dataset.current(
        DIM_PROPERTY,
        "property_key",
        struct(*tracked_columns, "listing_date").alias("old"),
    )
    null_safe_diffs = {
        name: expr(f"{name} IS DISTINCT FROM old.{name}") for name in tracked_columns
    }
    change_types = {
        "new": isnull("old"),
        "changed": any_of(expr(f"{name} <> old.{name}") for name in tracked_columns),
        "null_only": any_of(null_safe_diffs.values()),
        "listing_date_only": expr("listing_date IS DISTINCT FROM old.listing_date"),
    }
    return (
        get_latest_records(dataset.records(LISTINGS), LISTINGS)
        .join(current_versions, "property_id", "left")
        .select(
            "property_id",
            "property_key",
            first_matching_name(change_types, "unchanged").alias("change_type"),
            when(isnull("old"), "")
            .otherwise(concat_matching_names(null_safe_diffs))
            .alias("changed_columns"),
            col("old.price").alias("old_price"),
            col("price").alias("new_price"),
        )
    )


def fact_lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's source and dimension ids and the first lookup step that fails, if any.

    A failed lookup is just a null in the fact table. This report distinguishes ids missing from the source from ids
    missing from the dimension, so the issue can be routed to the right owner.
    """
    dataset = Dataset(spark, data_dir)
    failure_reasons = {
        "source_property_id": "no_property_id",
        "property_id": "unknown_property",
        "source_broker_id": "no_broker_id",
        "broker_id": "unknown_broker",
    }
    status = first_matching_name(
        {reason: isnull(column) for column, reason in failure_reasons.items()},
        "matched",
    )
    property_lookup = build_property_lookup(
        dataset.versions(DIM_PROPERTY), dataset.versions(DIM_BROKER)
    )
    records = dataset.records(TRANSACTIONS)
    sales = look_up_current(
        get_latest_records(records, TRANSACTIONS), property_lookup, origin=records
    )
    return sales.select(FACT_KEY, *failure_reasons, status.alias("lookup_status"))


def fact_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sale's date, price and tax between the fact table and the feed.

    ``only_feed`` marks sales that are not loaded yet, and ``differs`` marks corrections on either side. Values are
    compared as exact strings. ``price_delta`` is the feed price minus the fact price.
    """
    dataset = Dataset(spark, data_dir)

    def select_comparison_struct(sales: DataFrame, alias: str) -> DataFrame:
        return sales.select(
            FACT_KEY, struct("sale_date", "sale_price", "tax_amount").alias(alias)
        )

    feed_sales = select_comparison_struct(
        get_latest_records(dataset.records(TRANSACTIONS), TRANSACTIONS), "feed"
    )
    status_conditions = {
        "only_feed": isnull("fact"),
        "only_fact": isnull("feed"),
        "same": expr("fact = feed"),
    }
    return (
        select_comparison_struct(dataset.facts(), "fact")
        .join(feed_sales, FACT_KEY, "full")
        .select(
            FACT_KEY,
            first_matching_name(status_conditions, "differs").alias("match_status"),
            parse_amount("fact.sale_price").alias("fact_price"),
            parse_amount("feed.sale_price").alias("feed_price"),
        )
        .withColumn("price_delta", expr("feed_price - fact_price"))
    )
