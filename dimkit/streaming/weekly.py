"""Weekly totals that are finalized after a grace period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, greatest, weekday

from dimkit.functions.parsing import parse_amount, parse_sale_date
from dimkit.model import TRANSACTIONS
from dimkit.operators.projection import with_computed_columns
from dimkit.streaming.bookmarks import MicroBatch, process_available

METRIC_COLUMNS = ("on_time_records", "late_records", "on_time_amount")


def total_weeks(
    spark: SparkSession,
    landing_path: str,
    bookmark_path: str,
    totals_path: str,
    late_path: str,
    grace_days: int = 35,
) -> None:
    """Aggregate transaction records by sale week, routing those that arrive after the grace period to ``late_path``.

    Lateness is measured against a high-water mark, the latest ``load_date`` seen, stored with the totals as
    ``last_delivery``. It never decreases, so an out-of-order delivery cannot reopen a finalized week. Spark's watermark
    would drop late records instead of writing them separately. Undated and future-dated records are ignored.
    """

    def process_batch(batch: MicroBatch) -> None:
        totals = batch.table(totals_path)
        if batch.is_in(totals):
            return
        high_water_mark = col("load_date")
        if totals.exists:
            high_water_mark = greatest(
                high_water_mark, totals.read().agg(F.max("last_delivery")).scalar()
            )
        records = _assign_weeks(
            batch.records(TRANSACTIONS), high_water_mark, grace_days
        )
        batch.append_once(late_path, records.filter("late").drop("late").distinct())
        metrics = (
            _compute_record_metrics(records).unionByName(totals.read())
            if totals.exists
            else _compute_record_metrics(records)
        )
        sum_exprs = [F.sum(name).alias(name) for name in METRIC_COLUMNS]
        weekly_totals = metrics.groupBy("week_start").agg(
            *sum_exprs, F.max("last_delivery").alias("last_delivery")
        )
        totals.replace(weekly_totals, batch.progress)

    process_available(spark, {TRANSACTIONS: landing_path}, bookmark_path, process_batch)


def _assign_weeks(
    records: DataFrame, high_water_mark: Column, grace_days: int
) -> DataFrame:
    return (
        with_computed_columns(records, {"sold_on": parse_sale_date("sale_date")})
        .filter("sold_on <= load_date")
        .withColumn("week_start", date_sub("sold_on", weekday("sold_on")))
        .withColumn("late", datediff(high_water_mark, "week_start") > 7 + grace_days)
        .drop("sold_on")
    )


def _compute_record_metrics(records: DataFrame) -> DataFrame:
    """Return each distinct record's contribution to the weekly metrics."""
    amounts = records.select(
        "row_id",
        "load_date",
        "week_start",
        "late",
        parse_amount("sale_price").alias("amount"),
    )
    return amounts.distinct().selectExpr(
        "week_start",
        "if(late, 0, 1) AS on_time_records",
        "if(late, 1, 0) AS late_records",
        "if(late, 0, coalesce(amount, 0)) AS on_time_amount",
        "load_date AS last_delivery",
    )
