"""Replay archived deliveries through the streaming jobs.

Each job runs twice with the same checkpoint to simulate an initial deployment: once to process the
backlog, and again when the latest delivery lands.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from dimkit.model import (
    BROKERS,
    DIM_BROKER,
    DIM_PROPERTY,
    LISTINGS,
    TRANSACTIONS,
    Feed,
    TableSchema,
)
from dimkit.session import run_concurrently
from dimkit.sources import storage
from dimkit.sources.dataset import Dataset
from dimkit.sources.feeds import (
    archive_path,
    delivery_folder,
    list_landed_deliveries,
    write_feed,
)
from dimkit.sources.file_tasks import write_files
from dimkit.sources.versioned_table import VersionedTable
from dimkit.streaming.file_loads import load_broker_files, add_landing_prefix
from dimkit.streaming.ingest import drop_resends, ingest_deliveries
from dimkit.streaming.listings import (
    ALERT_LAYOUT,
    MATCH_LAYOUT,
    alert_price_changes,
    match_sales_to_listings,
)
from dimkit.streaming.tables import (
    DAILY_LAYOUT,
    ENRICHED_LAYOUT,
    merge_dimension_stream,
    total_daily_sales,
    upsert_enriched_sales,
)
from dimkit.streaming.weekly import METRIC_COLUMNS, total_weeks

_RECORD = dict.fromkeys(TRANSACTIONS.columns, "string")

Delivery = tuple[Feed, date]


class Replay:
    """Temporary workspace for replaying the archived deliveries of ``feeds`` through one streaming job.

    Deliveries are written as Parquet, or in the feed's source format if ``as_delivered`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *feeds: Feed,
        as_delivered: bool = False,
    ):
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.feeds = feeds
        self.as_delivered = as_delivered
        self.folder = storage.scratch_folder(spark, "stream")
        self.bookmark = self.path("bookmark")
        self.output = self.path("output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def landing(self, feed: Feed) -> str:
        return self._feed_path("landing", feed)

    def run(self, job: Callable[..., None], *args: object, **kwargs: object) -> None:
        """Land the backlog and run the job, then land the latest delivery and run it again."""
        staged = self.stage()
        backlog = [delivery for deliveries in staged for delivery in deliveries[:-1]]
        latest = [deliveries[-1] for deliveries in staged if deliveries]
        for deliveries in (backlog, latest):
            self.land(deliveries)
            job(self.spark, *args, **kwargs)

    def stage(self) -> list[list[Delivery]]:
        """Write each feed's deliveries to its staging folder and return them per feed, in date order."""
        return run_concurrently(
            self.spark, *(partial(self._stage, feed) for feed in self.feeds)
        )

    def land(self, deliveries: Iterable[Delivery]) -> None:
        """Move each delivery's entire folder from staging to the landing zone."""
        for feed, load_date in deliveries:
            source, target = (
                delivery_folder(self._feed_path(zone, feed), load_date)
                for zone in ("staged", "landing")
            )
            storage.move(self.spark, source, target)

    def result(self, schema: TableSchema) -> DataFrame:
        """Read the ``schema`` columns from the ``output`` table. The result is empty if nothing was delivered."""
        return (
            VersionedTable(self.spark, self.output)
            .read_or_empty(schema)
            .select(*schema)
        )

    def _feed_path(self, zone: str, feed: Feed) -> str:
        return (
            self.path(f"{zone}/{feed.name}")
            if self.as_delivered
            else archive_path(self.path(zone), feed)
        )

    def _stage(self, feed: Feed) -> list[Delivery]:
        staging_path = self._feed_path("staged", feed)
        storage.make_folder(self.spark, self.landing(feed))
        write_feed(self.data.records(feed), feed, staging_path)
        return [
            (feed, load_date)
            for load_date in list_landed_deliveries(self.spark, staging_path)
        ]


def stream_bookmarked_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and curate each CSV transaction delivery separately, exactly once, and return the resulting log.

    Unlike the curated table, which holds one batch, the log keeps the latest record per sale for every delivery.
    """
    replay = Replay(spark, data_dir, TRANSACTIONS, as_delivered=True)
    landing_path = replay.landing(TRANSACTIONS)
    processed_path = replay.path("processed")
    replay.run(
        ingest_deliveries,
        TRANSACTIONS,
        landing_path,
        processed_path,
        replay.bookmark,
        replay.output,
        multi_line=True,
    )
    return replay.result({"load_date": "date", **_RECORD})


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transaction records, dropping exact duplicates and keeping corrections.

    Downstream systems can then treat every row as new. Records are compared on the raw string values of all fields.
    """
    replay = Replay(spark, data_dir, TRANSACTIONS)
    replay.run(
        drop_resends,
        TRANSACTIONS,
        replay.landing(TRANSACTIONS),
        replay.bookmark,
        replay.output,
    )
    return replay.result(_RECORD)


def stream_dim_property_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property dimension after merging each listing delivery as of its load date.

    A single batch merge would keep only each property's final state; this also records intermediate versions.
    """
    replay = Replay(spark, data_dir, LISTINGS)
    table_path = replay.data.branch_dimension(DIM_PROPERTY, replay.folder)
    replay.run(
        merge_dimension_stream,
        DIM_PROPERTY,
        LISTINGS,
        replay.landing(LISTINGS),
        replay.bookmark,
        table_path,
    )
    return VersionedTable(spark, table_path).read()


def stream_broker_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broker dimension after merging each landed broker file as a separate load.

    Files arrive several times a day, so a version can end on its start date. ``file_id`` identifies its source file.
    """
    replay = Replay(spark, data_dir, BROKERS, as_delivered=True)
    table_path = replay.data.branch_dimension(DIM_BROKER, replay.folder)
    landing_path = replay.landing(BROKERS)
    files = replay.data.landed_files().filter(col("feed") == BROKERS.name)
    files = files.withColumn(
        "path", add_landing_prefix(col("landed_at"), col("file_id"), col("file_name"))
    )
    is_latest = to_date("landed_at") == files.agg(to_date(F.max("landed_at"))).scalar()
    for batch_filter in (~is_latest, is_latest):
        write_files(files.filter(batch_filter), landing_path)
        load_broker_files(
            spark, landing_path, replay.path("processed"), replay.bookmark, table_path
        )
    empty_df = storage.create_small_dataframe(
        spark, [], DIM_BROKER.layout | {"file_id": "bigint"}
    )
    return empty_df.unionByName(
        VersionedTable(spark, table_path).read(), allowMissingColumns=True
    )


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each transaction's latest record, enriched with its current property, city, broker and company.

    Dashboards can read this table as deliveries land, without joining the dimensions themselves.
    """
    replay = Replay(spark, data_dir, TRANSACTIONS)
    property_path = replay.data.table_path(DIM_PROPERTY.table)
    broker_path = replay.data.table_path(DIM_BROKER.table)
    replay.run(
        upsert_enriched_sales,
        replay.landing(TRANSACTIONS),
        property_path,
        broker_path,
        replay.bookmark,
        replay.output,
    )
    return replay.result(ENRICHED_LAYOUT)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by sale date, accounting for duplicate, corrected and late-arriving records.

    Sales without a parseable date are excluded. Unparseable amounts do not contribute to the sums.
    """
    replay = Replay(spark, data_dir, TRANSACTIONS)
    replay.run(
        total_daily_sales,
        replay.landing(TRANSACTIONS),
        replay.bookmark,
        replay.path("sales"),
        replay.output,
    )
    return replay.result(DAILY_LAYOUT)


def stream_weekly_cutoff(
    spark: SparkSession, data_dir: str, grace_days: int = 35
) -> DataFrame:
    """Return the count and amount of on-time records and the count of late records for each sale week.

    Weeks start on Monday. Once ``grace_days`` have passed, a week's on-time metrics are final and can be published.
    """
    replay = Replay(spark, data_dir, TRANSACTIONS)
    late_path = replay.path("late")
    replay.run(
        total_weeks,
        replay.landing(TRANSACTIONS),
        replay.bookmark,
        replay.output,
        late_path,
        grace_days,
    )
    return replay.result(
        {"week_start": "date", **dict.fromkeys(METRIC_COLUMNS, "bigint")}
    )


def stream_price_change_alerts(
    spark: SparkSession, data_dir: str, percent: float = 5
) -> DataFrame:
    """Return listing records whose asking price changed by at least ``percent`` from the previous price.

    Such a change is either relevant to buyers or a data entry error. Records without a positive price are skipped.
    """
    replay = Replay(spark, data_dir, LISTINGS)
    prices_path = replay.path("prices")
    replay.run(
        alert_price_changes,
        replay.landing(LISTINGS),
        replay.bookmark,
        prices_path,
        replay.output,
        percent,
    )
    return replay.result(ALERT_LAYOUT)


def stream_listing_sale_match(
    spark: SparkSession, data_dir: str, max_days: int = 31
) -> DataFrame:
    """Join each transaction record to its property's listing records delivered within ``max_days``.

    The result shows asking prices shortly before a sale, and listings that were still updated after it.
    """
    replay = Replay(spark, data_dir, TRANSACTIONS, LISTINGS)
    source_paths = replay.landing(TRANSACTIONS), replay.landing(LISTINGS)
    replay.run(
        match_sales_to_listings,
        *source_paths,
        replay.bookmark,
        replay.path("records"),
        replay.output,
        max_days,
    )
    return replay.result(MATCH_LAYOUT)
