"""Materialized sales aggregates, refreshed incrementally from the sales table's changes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from dimkit.functions.dates import month_label
from dimkit.functions.parsing import parse_amount, parse_sale_date
from dimkit.operators.projection import with_computed_columns
from dimkit.sources.versioned_table import VersionedTable

# Optional metadata column in which an upsert stores the pre-image of each row it updates.
REPLACED = "replaced"


def refresh_monthly_summary(
    spark: SparkSession, fact_path: str, summary_path: str
) -> DataFrame:
    """Refresh sale count and revenue per ``sale_month``. Undated sales are grouped under ``unknown``."""
    sales_table = VersionedTable(spark, fact_path)
    summary_table = VersionedTable(spark, summary_path)
    sale_month = month_label(parse_sale_date("sale_date"))
    refresh_totals(
        sales_table,
        summary_table,
        "sale_month",
        sale_month,
        {"revenue": parse_amount("sale_price")},
    )
    return summary_table.read()


def refresh_daily_totals(
    sales_table: VersionedTable, totals_table: VersionedTable
) -> None:
    """Refresh sale count, revenue and tax per ``sale_date``. Undated sales are excluded."""
    measures = {
        "revenue": parse_amount("sale_price"),
        "tax_total": parse_amount("tax_amount"),
    }
    refresh_totals(
        sales_table, totals_table, "sale_date", parse_sale_date("sale_date"), measures
    )


def refresh_totals(
    sales_table: VersionedTable,
    totals_table: VersionedTable,
    period_col: str,
    period_expr: Column,
    measures: Mapping[str, Column],
) -> None:
    """Add the sales written since the last refresh to the totals and subtract the rows they replaced.

    The totals record the last processed commit of ``sales_table``, so a repeated or interrupted refresh never
    double-counts. ``period_expr`` derives the period from ``sale_date``. Periods left with no sales after
    corrections are dropped.
    """
    last_processed_commit = totals_table.progress.get("sales_commit", 0)
    if not sales_table.exists or last_processed_commit == sales_table.head.number:
        return
    # Pre-aggregate by the raw date string so that each date is parsed once rather than once per sale.
    signed_sums = (
        F.sum(zeroifnull(measure) * col("sign")).alias(name)
        for name, measure in measures.items()
    )
    by_date_df = (
        _get_changes(sales_table, last_processed_commit)
        .groupBy("sale_date")
        .agg(F.sum("sign").alias("sale_count"), *signed_sums)
    )
    changes_df = with_computed_columns(by_date_df, {period_col: period_expr}).select(
        period_col, "sale_count", *measures
    )
    if totals_table.exists:
        changes_df = changes_df.unionByName(totals_table.read())
    totals_df = changes_df.groupBy(period_col).agg(
        *(F.sum(name).alias(name) for name in ["sale_count", *measures])
    )
    totals_table.replace(
        totals_df.filter("sale_count > 0").dropna(subset=period_col),
        {"sales_commit": sales_table.head.number},
    )


def _get_changes(sales_table: VersionedTable, since: int) -> DataFrame:
    """Return changes like ``changes_since``, without reading the earlier snapshot if the commits store pre-images."""
    commits = [
        commit for commit in sales_table.history(since) if commit.action != "compact"
    ]
    if not commits or any(REPLACED not in commit.notes for commit in commits):
        return sales_table.changes_since(since)
    written_df = reduce(DataFrame.unionByName, map(sales_table.written_by, commits))
    retractions_df = written_df.dropna(subset=REPLACED).select(
        f"{REPLACED}.*", lit(-1).alias("sign")
    )
    return (
        written_df.drop(REPLACED).withColumn("sign", lit(1)).unionByName(retractions_df)
    )
