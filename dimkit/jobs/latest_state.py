"""Maintain a table of the latest record per key, with one upsert per delivery."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct

from dimkit.functions.dates import date_literal
from dimkit.functions.text import first_matching_name
from dimkit.jobs.progress import get_loaded_deliveries, iter_pending_batches
from dimkit.model import Feed
from dimkit.operators.curation import trimmed
from dimkit.operators.dedupe import get_latest_per_key
from dimkit.sources.feeds import read_feed
from dimkit.sources.storage import create_small_dataframe
from dimkit.sources.versioned_table import VersionedTable

_CHANGE_TYPES = ("inserted", "updated", "unchanged")


def upsert_deliveries(
    spark: SparkSession, feed: Feed, input_path: str, table_path: str
) -> VersionedTable:
    """Upsert each new or changed delivery in date order, with one commit per delivery."""
    table = VersionedTable(spark, table_path, feed.key)

    def deduplicate(records: DataFrame) -> DataFrame:
        return get_latest_per_key(
            trimmed(records, feed), ["load_date", feed.key], ["row_id"]
        )

    for _, latest, progress in iter_pending_batches(
        table, feed, read_feed(spark, feed, input_path), deduplicate
    ):
        # Drop null keys after splitting by delivery, so that a delivery with no valid rows is still committed.
        batch = latest.select(*feed.columns).dropna(subset=feed.key)
        updated_progress = {**progress, "loads": table.progress.get("loads", 0) + 1}
        table.upsert(
            _with_change_type(batch, table, feed),
            updated_progress,
            notes=["effect"],
            distinct=True,
        )
    return table


def build_commit_report(table: VersionedTable) -> DataFrame:
    """Return the inserted, updated and unchanged row counts per delivery, and the table's resulting row count."""
    loaded_dates = get_loaded_deliveries(table)
    # If a load was rolled back and rerun, use its latest commit.
    commits = {
        commit.progress["loads"]: commit
        for commit in table.history()
        if "effect" in commit.notes
    }
    loads = [commits[index + 1] for index in range(table.progress.get("loads", 0))]
    changes = [
        table.written_by(load).select(
            date_literal(get_loaded_deliveries(load)[-1]), "effect"
        )
        for load in loads
    ]
    deliveries = create_small_dataframe(
        table.spark,
        [(day, "") for day in loaded_dates],
        {"load_date": "date", "effect": "string"},
    )
    return (
        reduce(DataFrame.union, changes, deliveries)
        .groupBy("load_date")
        .agg(
            *(
                count_if(col("effect") == change_type).alias(change_type)
                for change_type in _CHANGE_TYPES
            )
        )
        .withColumn("table_rows", F.sum("inserted").over(Window.orderBy("load_date")))
    )


def _with_change_type(batch: DataFrame, table: VersionedTable, feed: Feed) -> DataFrame:
    if not table.exists:
        return batch.withColumn("effect", lit("inserted"))
    values = struct(*feed.attributes)
    existing = table.rows_for(batch).select(feed.key, values.alias("stored"))
    change_type = first_matching_name(
        {"inserted": isnull("stored"), "updated": values != col("stored")}, "unchanged"
    )
    return batch.join(existing, feed.key, "left").select(
        *batch.columns, change_type.alias("effect")
    )
