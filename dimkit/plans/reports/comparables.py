"""Compare asking prices with recent sales of similar properties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_size,
    bool_or,
    col,
    collect_list,
    flatten,
    get,
    isnull,
    lit,
    nullif,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from dimkit.functions.parsing import parse_amount, parse_listing_date
from dimkit.model import DIM_PROPERTY, FACT_KEY
from dimkit.operators.joins import join_on_id, lookup_join
from dimkit.sources.dataset import Dataset
from dimkit.sources.storage import materialize

_SEGMENT_COLUMNS = ["city", "property_type", "bedrooms"]


def listing_comparable_sales(
    spark: SparkSession, data_dir: str, max_days: int = 180, max_comparables: int = 5
) -> DataFrame:
    """Compare each listing's asking price with the median price of recent comparable sales.

    A sale is comparable if it has a positive price, occurred 1 to ``max_days`` days before the listing date, and is
    for another current property with the same city, type and bedroom count. The latest ``max_comparables`` sales are
    used, with ties broken by the lower transaction id. A ratio far from 1 suggests an overpriced, underpriced or
    mistyped listing.
    """
    dataset = Dataset(spark, data_dir)
    listing_day = unix_date(parse_listing_date("listing_date")).alias("day")
    asking_price = nullif(parse_amount("price"), lit(0)).alias("asking_price")
    listings = materialize(
        dataset.current(DIM_PROPERTY, *_SEGMENT_COLUMNS, listing_day, asking_price),
        "listings",
    )
    segmented_listings = listings.dropna(subset=_SEGMENT_COLUMNS)
    priced_sales = dataset.sales("sale_date", "sale_price").filter(
        "sale_price > 0 AND sale_date IS NOT NULL"
    )
    segments = segmented_listings.select("property_id", *_SEGMENT_COLUMNS)
    sales = lookup_join(
        priced_sales,
        segments,
        "property_id",
        "inner",
        spread_by=FACT_KEY,
        origin=dataset.facts(),
    )
    candidates = _select_candidate_sales(
        sales,
        segmented_listings.select(*_SEGMENT_COLUMNS, "day").dropna(),
        max_days,
        max_comparables,
    )

    other_property_sales = F.filter(
        "shortlist", lambda sale: sale["property_id"] != col("property_id")
    )
    comparables = join_on_id(
        listings, candidates, [*_SEGMENT_COLUMNS, "day"]
    ).withColumn("taken", F.slice(other_property_sales, 1, max_comparables))
    count = zeroifnull(array_size("taken"))
    prices = sort_array("taken.sale_price")
    median = (
        get(prices, shiftright(count - 1, 1)) + get(prices, shiftright(count, 1))
    ) / 2
    return comparables.select(
        "property_id",
        count.alias("comparable_count"),
        get("taken", 0)[FACT_KEY].alias("latest_transaction_id"),
        median.alias("median_price"),
        "asking_price",
        (col("asking_price") / median).alias("asking_ratio"),
    )


def _select_candidate_sales(
    sales: DataFrame, listing_days: DataFrame, max_days: int, max_comparables: int
) -> DataFrame:
    """Collect the latest prior sales as candidate comparables for each segment and day in ``listing_days``.

    A listing only excludes sales of its own property, so ``2 * max_comparables`` candidates are enough if no property
    contributes more than half of them. This avoids joining each listing to every sale in its segment, and each
    segment's window partition has only one row per day.
    """
    daily_sales = sales.withColumn("day", unix_date("sale_date"))
    for partition_columns, max_rank in (
        (["property_id"], max_comparables),
        (_SEGMENT_COLUMNS, 2 * max_comparables),
    ):
        rank = row_number().over(
            Window.partitionBy(*partition_columns, "day").orderBy(FACT_KEY)
        )
        daily_sales = daily_sales.withColumn("rank", rank).filter(
            col("rank") <= max_rank
        )
    sale = struct(
        (-col("day")).alias("age"), FACT_KEY, "property_id", "sale_price"
    ).alias("sale")
    daily_groups = (
        daily_sales.select(*_SEGMENT_COLUMNS, "day", sale)
        .unionByName(listing_days, allowMissingColumns=True)
        .groupBy(*_SEGMENT_COLUMNS, "day")
    )
    lookback_window = (
        Window.partitionBy(*_SEGMENT_COLUMNS).orderBy("day").rangeBetween(-max_days, -1)
    )
    recent_sales = flatten(collect_list(collect_list("sale")).over(lookback_window))

    def append_if_within_limits(acc: Column, sale: Column) -> Column:
        same_property_count = size(
            F.filter(acc, lambda other: other["property_id"] == sale["property_id"])
        )
        within_limits = (size(acc) < 2 * max_comparables) & (
            same_property_count < max_comparables
        )
        return when(within_limits, array_append(acc, sale)).otherwise(acc)

    sales_by_listing_day = daily_groups.agg(
        recent_sales.alias("recent"), bool_or(isnull("sale")).alias("asked")
    ).filter("asked")
    candidates = aggregate(
        sort_array("recent"), F.slice("recent", 1, 0), append_if_within_limits
    )
    return sales_by_listing_day.select(
        *_SEGMENT_COLUMNS, "day", candidates.alias("shortlist")
    )
