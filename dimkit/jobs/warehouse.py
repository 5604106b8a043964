"""End-to-end warehouse load: three curated tables, two dimensions and the fact table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from dimkit.functions.dates import to_naive_utc
from dimkit.jobs.curation import curate_feed
from dimkit.jobs.dimensions import load_dimension
from dimkit.jobs.facts import open_fact_table, upsert_sales
from dimkit.jobs.progress import (
    DeliveryMarkers,
    get_pending_deliveries,
    build_progress,
    roll_back_before_delivery,
)
from dimkit.jobs.raw_zone import archive_files, read_unprocessed_records
from dimkit.model import (
    CLOSED,
    DIM_BROKER,
    DIM_PROPERTY,
    DIMENSION_BY_FEED,
    FACT_TABLE,
    FEEDS,
    STAR_TABLES,
    TRANSACTIONS,
    Feed,
    to_ddl,
)
from dimkit.operators.curation import curate
from dimkit.session import run_concurrently
from dimkit.sources.feeds import compute_delivery_fingerprints, feed_path
from dimkit.sources.storage import create_parquet, replace_parquet, scratch_space
from dimkit.sources.versioned_table import Commit, VersionedTable, read_table

_REPORTED_COUNTS = ("row_count", "added_rows", "closed_rows", "updated_rows")

# The commit a run made to each star schema table, or None if the table was unchanged.
Commits = dict[str, Commit | None]


@dataclass(frozen=True)
class Zones:
    """Root paths of the warehouse zones. The raw zone has a subfolder or an archive table for each feed."""

    raw: str
    curated: str
    analytics: str

    def curated_path(self, feed: Feed) -> str:
        return f"{self.curated}/{feed.curated_table}"

    def table_path(self, table_name: str) -> str:
        return f"{self.analytics}/{table_name}"


def load_warehouse(
    spark: SparkSession,
    zones: Zones,
    run_time: datetime | None = None,
    *,
    delivery: date | None = None,
    null_safe: bool = False,
    upsert_facts: bool = False,
    multi_line: bool = False,
) -> Commits:
    """Curate the three feeds, load or merge both dimensions, and then load the facts.

    The batch is the whole raw zone or a single ``delivery``. Feeds are curated concurrently, and the star schema is
    left unchanged if any feed cannot be read. An existing fact table is only updated with ``upsert_facts``; sales are
    then stamped with their delivery date, so stale records never overwrite a newer correction. An interrupted load
    is safe to rerun.
    """
    markers = (
        _list_available_deliveries(spark, zones, multi_line).get(delivery, {})
        if delivery
        else {}
    )
    if delivery and not get_pending_deliveries(
        open_fact_table(spark, zones.table_path(FACT_TABLE)), {delivery: markers}
    ):
        return dict.fromkeys(STAR_TABLES)
    run_time = to_naive_utc(run_time)
    curate_fn = partial(
        _curate_raw,
        spark,
        zones,
        run_time,
        delivery,
        dated_sales=upsert_facts,
        multi_line=multi_line,
    )
    return _run_jobs(
        spark,
        zones,
        curate_fn,
        run_time.date(),
        delivery,
        markers,
        null_safe=null_safe,
        upsert_facts=upsert_facts,
    )


def load_landed_files(
    spark: SparkSession,
    zones: Zones,
    register_path: str,
    run_date: date | None = None,
    *,
    null_safe: bool = False,
    rejoin_prices: bool = False,
) -> Commits:
    """Load pending files from the unprocessed raw zone into the warehouse, and then archive them.

    Duplicate and rejected files are skipped. Ragged lines and corrupt documents are quarantined in
    ``<curated table>_set_aside``; ``rejoin_prices`` recovers lines that are ragged only because of an unquoted price.
    Facts are upserted and stamped with their file's landing time. If no files are pending, no table is modified and
    no commits are returned.
    """
    run_date = run_date or to_naive_utc().date()
    commits: Commits = {}

    def load_files(files_df: DataFrame) -> None:
        with scratch_space(spark, "landed") as scratch_dir:
            accepted_df = create_parquet(files_df, f"{scratch_dir}/accepted")

            def curate_landed_feed(feed: Feed) -> None:
                rejoin_col = (
                    "sale_price" if rejoin_prices and feed is TRANSACTIONS else None
                )
                # Parse the many small files once and materialize them as a few large ones.
                records_df = read_unprocessed_records(
                    spark, feed, zones.raw, accepted_df, rejoin_col
                ).hint("rebalance", feed.key)
                _curate_valid_records(
                    create_parquet(records_df, f"{scratch_dir}/{feed.name}"),
                    feed,
                    zones.curated_path(feed),
                )

            commits.update(
                _run_jobs(
                    spark,
                    zones,
                    curate_landed_feed,
                    run_date,
                    null_safe=null_safe,
                    upsert_facts=True,
                )
            )

    archive_files(spark, zones.raw, read_table(spark, register_path), load_files)
    return commits


def catch_up(
    spark: SparkSession,
    zones: Zones,
    *,
    reload_after_late: bool = False,
    multi_line: bool = False,
) -> list[date]:
    """Load every delivery that is new or has changed, in date order, and return their dates.

    Facts are joined to the dimensions as of their delivery. The fact table commits last and records each feed's
    marker, so a feed or file that lands afterwards triggers a reload of its delivery. Data dated before the latest
    loaded delivery raises ``LateDelivery``. With ``reload_after_late``, the tables are instead rolled back to
    before that date and all deliveries from then on are reloaded, which assigns new surrogate keys to their dimension
    versions and discards any repairs made since. Large property and fact tables are compacted once, after the last
    delivery.
    """
    available = _list_available_deliveries(spark, zones, multi_line)

    def get_pending_dates() -> list[date]:
        return get_pending_deliveries(
            open_fact_table(spark, zones.table_path(FACT_TABLE)), available
        )

    if reload_after_late and get_pending_dates():
        for table_name in STAR_TABLES:
            roll_back_before_delivery(
                VersionedTable(spark, zones.table_path(table_name)),
                get_pending_dates()[0],
                available,
            )
    pending_dates = get_pending_dates()
    for day in pending_dates:
        run_time = datetime.combine(day, time.min)
        curate_fn = partial(
            _curate_raw,
            spark,
            zones,
            run_time,
            day,
            dated_sales=True,
            multi_line=multi_line,
        )
        _run_jobs(
            spark,
            zones,
            curate_fn,
            day,
            day,
            available[day],
            null_safe=True,
            upsert_facts=True,
            fold=False,
        )
    run_concurrently(
        spark,
        *(
            VersionedTable(spark, zones.table_path(table_name)).fold
            for table_name in STAR_TABLES
        ),
    )
    return pending_dates


def build_load_report(spark: SparkSession, zones: Zones, commits: Commits) -> DataFrame:
    """Return the total, added, closed and updated row counts per table for a ``load_warehouse`` run."""

    def count_rows(
        table_name: str, df: DataFrame, **conditions: Column | bool
    ) -> DataFrame:
        counts = (
            count_if(lit(conditions.get(metric, False))).alias(metric)
            for metric in _REPORTED_COUNTS
        )
        return df.agg(lit(table_name).alias("table_name"), *counts)

    count_dfs = []
    for feed in FEEDS:
        curated_df = spark.read.schema(to_ddl(feed.curated_layout)).parquet(
            zones.curated_path(feed)
        )
        count_dfs.append(
            count_rows(feed.curated_table, curated_df, row_count=True, added_rows=True)
        )
    for table_name, commit in commits.items():
        table = VersionedTable(spark, zones.table_path(table_name))
        count_dfs.append(count_rows(table_name, table.read(), row_count=True))
        if commit and table_name == FACT_TABLE:
            sign = col("sign")
            changes_df = table.changes_since(commit.number - 1)
            count_dfs.append(
                changes_df.agg(
                    lit(table_name), lit(0), F.sum(sign), lit(0), count_if(sign < 0)
                )
            )
        elif commit:
            is_closed = col("is_current") == CLOSED
            count_dfs.append(
                count_rows(
                    table_name,
                    table.written_by(commit),
                    added_rows=~is_closed,
                    closed_rows=is_closed,
                )
            )
    sums = (F.sum(metric).alias(metric) for metric in _REPORTED_COUNTS)
    return reduce(DataFrame.union, count_dfs).groupBy("table_name").agg(*sums)


def _list_available_deliveries(
    spark: SparkSession, zones: Zones, multi_line: bool
) -> dict[date, DeliveryMarkers]:
    available = defaultdict(dict)
    for feed in FEEDS:
        for day, marker in compute_delivery_fingerprints(
            spark, feed, feed_path(spark, zones.raw, feed), multi_line=multi_line
        ).items():
            available[day][feed.name] = marker
    return dict(available)


def _curate_raw(
    spark: SparkSession,
    zones: Zones,
    run_time: datetime,
    delivery: date | None,
    feed: Feed,
    *,
    dated_sales: bool,
    multi_line: bool,
) -> None:
    paths = (feed_path(spark, zones.raw, feed), zones.curated_path(feed))
    stamp_delivery = dated_sales and feed is TRANSACTIONS
    curate_feed(
        spark,
        feed,
        *paths,
        run_time,
        delivery=delivery,
        stamp_delivery=stamp_delivery,
        multi_line=multi_line,
    )


def _curate_valid_records(records_df: DataFrame, feed: Feed, curated_path: str) -> None:
    replace_parquet(
        records_df.filter("unsound").select("row_id.*", *feed.columns),
        f"{curated_path}_set_aside",
    )
    replace_parquet(
        curate(
            records_df.filter("NOT unsound").drop("unsound"),
            feed,
            col("row_id.landed_at"),
        ),
        curated_path,
    )


def _run_jobs(
    spark: SparkSession,
    zones: Zones,
    curate_fn: Callable[[Feed], None],
    run_date: date,
    delivery: date | None = None,
    markers: DeliveryMarkers | None = None,
    *,
    null_safe: bool,
    upsert_facts: bool,
    fold: bool = True,
) -> Commits:
    """Curate the feeds concurrently, load the dimensions concurrently, and then load the facts.

    If ``fold`` is false, only the broker dimension is compacted, because every fact load scans it in full.
    """
    fact_table = open_fact_table(spark, zones.table_path(FACT_TABLE), read_whole=fold)
    progress = build_progress(fact_table, delivery, markers)

    def load_feed_dimension(feed: Feed) -> tuple[str, Commit | None]:
        dimension = DIMENSION_BY_FEED[feed]
        paths = zones.curated_path(feed), zones.table_path(dimension.table)
        should_compact = fold or dimension is DIM_BROKER
        commit = load_dimension(
            spark,
            dimension,
            *paths,
            run_date,
            null_safe=null_safe,
            delivery=delivery,
            fold=should_compact,
        )
        return dimension.table, commit

    run_concurrently(spark, *(partial(curate_fn, feed) for feed in FEEDS))
    commits = dict(
        run_concurrently(
            spark, *(partial(load_feed_dimension, feed) for feed in DIMENSION_BY_FEED)
        )
    )
    if fact_table.exists and not upsert_facts:
        fact_table.check_files()
        return commits | {FACT_TABLE: None}
    sales_df = spark.read.parquet(zones.curated_path(TRANSACTIONS))
    dimension_paths = zones.table_path(DIM_PROPERTY.table), zones.table_path(
        DIM_BROKER.table
    )
    return commits | {
        FACT_TABLE: upsert_sales(fact_table, sales_df, *dimension_paths, progress)
    }
