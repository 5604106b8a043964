"""Streaming jobs that alert on listing price changes and match sales to listing updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    lit,
    sequence,
    unix_date,
)

from dimkit.functions.parsing import parse_amount
from dimkit.model import ARRIVAL_ORDER, LISTINGS, TRANSACTIONS, TableSchema
from dimkit.operators.dedupe import get_latest_per_key
from dimkit.operators.joins import lookup_join
from dimkit.operators.neighbours import with_previous
from dimkit.streaming.bookmarks import MicroBatch, process_available

ALERT_LAYOUT: TableSchema = {
    "row_id": "bigint",
    "property_id": "string",
    "load_date": "date",
    "old_price": "bigint",
    "new_price": "bigint",
}
MATCH_LAYOUT: TableSchema = {
    "transaction_row_id": "bigint",
    "listing_row_id": "bigint",
    "property_id": "string",
    "sale_price": "string",
    "asking_price": "string",
    "days_apart": "int",
}


def alert_price_changes(
    spark: SparkSession,
    landing_path: str,
    bookmark_path: str,
    prices_path: str,
    alerts_path: str,
    percent: float = 5,
) -> None:
    """Append an alert whenever a property's asking price differs from its previous one by at least ``percent``.

    Deliveries must land in date order. Each property's last price is stored in a keyed table at
    ``prices_path``; unlike per-key streaming state, this allows one property's records to be split across tasks.
    """

    def process_batch(batch: MicroBatch) -> None:
        prices_table = batch.table(prices_path, "property_id", read_whole=False)
        if batch.is_in(prices_table):
            return
        prices = (
            batch.records(LISTINGS)
            .select("property_id", *ARRIVAL_ORDER, parse_amount("price").alias("price"))
            .filter("property_id IS NOT NULL AND price > 0")
        )
        price_history = prices.distinct()
        if prices_table.exists:
            price_history = price_history.unionByName(prices_table.rows_for(prices))
        batch.append_once(alerts_path, _detect_price_changes(price_history, percent))
        prices_table.upsert(
            get_latest_per_key(prices, ["property_id"], ARRIVAL_ORDER),
            batch.progress,
            distinct=True,
        )

    process_available(spark, {LISTINGS: landing_path}, bookmark_path, process_batch)


def _detect_price_changes(prices: DataFrame, percent: float) -> DataFrame:
    threshold = lit(str(percent)).cast("decimal(18, 9)")
    return (
        with_previous(prices, "property_id", ARRIVAL_ORDER, ["price"])
        .selectExpr(
            "row_id",
            "property_id",
            "load_date",
            "previous.price AS old_price",
            "price AS new_price",
        )
        .filter("new_price <> old_price")
        .filter(
            expr("abs(new_price - old_price) * 100") >= threshold * col("old_price")
        )
    )


def match_sales_to_listings(
    spark: SparkSession,
    transactions_path: str,
    listings_path: str,
    bookmark_path: str,
    records_path: str,
    matches_path: str,
    max_days: int = 31,
) -> None:
    """Append each transaction-listing pair for the same property whose load dates are at most ``max_days`` apart.

    Either stream may lag the other by any amount. Both are logged at ``records_path``, and a pair is emitted by the
    batch that contains its second record. Spark's stream-stream join would keep all records for a skewed key (a large
    development) in one state partition; these joins split such keys and read only the log's lookback window.
    """

    def process_batch(batch: MicroBatch) -> None:
        common_columns = [*ARRIVAL_ORDER, "property_id"]
        sales = batch.records(TRANSACTIONS).selectExpr(
            "true AS is_sale", *common_columns, "sale_price AS price"
        )
        listings = batch.records(LISTINGS).selectExpr("false", *common_columns, "price")
        log_table = batch.append_once(
            records_path, sales.union(listings).dropna(subset="property_id").distinct()
        )
        new_records = log_table.written_by(log_table.head)
        pairs = _join_sales_to_listings(
            new_records,
            _filter_to_lookback_window(log_table.read(), new_records, max_days),
            max_days,
        )
        if log_table.head.number > 1:
            history = log_table.read(log_table.commit(log_table.head.number - 1))
            pairs = pairs.union(
                _join_sales_to_listings(
                    _filter_to_lookback_window(history, new_records, max_days),
                    new_records,
                    max_days,
                )
            )
        batch.append_once(matches_path, pairs)

    process_available(
        spark,
        {TRANSACTIONS: transactions_path, LISTINGS: listings_path},
        bookmark_path,
        process_batch,
    )


def _filter_to_lookback_window(
    records: DataFrame, new_records: DataFrame, max_days: int
) -> DataFrame:
    return records.filter(
        col("load_date")
        >= new_records.agg(date_sub(F.min("load_date"), max_days)).scalar()
    )


def _join_sales_to_listings(
    sales_source: DataFrame, listings_source: DataFrame, max_days: int
) -> DataFrame:
    sales = sales_source.filter("is_sale").selectExpr(
        "property_id",
        "row_id AS transaction_row_id",
        "price AS sale_price",
        "load_date AS sale_delivered",
    )
    listings = listings_source.filter("NOT is_sale").selectExpr(
        "property_id",
        "row_id AS listing_row_id",
        "price AS asking_price",
        "load_date AS listing_delivered",
    )
    # Bin the range join by date: a listing's window overlaps at most two bins, so the rest of the history is skipped.
    bin_days = 2 * max_days + 1
    first_bin, last_bin = (
        floor((unix_date("listing_delivered") + days) / bin_days)
        for days in (-max_days, max_days)
    )
    listings = listings.withColumn("span", explode(sequence(first_bin, last_bin)))
    days_apart = datediff("sale_delivered", "listing_delivered")
    in_range = (floor(unix_date("sale_delivered") / bin_days) == col("span")) & (
        F.abs(days_apart) <= max_days
    )
    pairs = lookup_join(
        sales,
        listings,
        "property_id",
        "inner",
        in_range,
        spread_by="transaction_row_id",
    )
    return pairs.withColumn("days_apart", days_apart).select(*MATCH_LAYOUT)
