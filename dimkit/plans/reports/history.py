"""Reports on the SCD Type 2 history of the dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    zeroifnull,
)

from dimkit.functions.dates import date_literal, months_since
from dimkit.functions.parsing import parse_amount
from dimkit.model import DIM_BROKER, DIM_PROPERTY
from dimkit.operators.graphs import pagerank
from dimkit.operators.history import (
    get_attribute_changes,
    get_value_transitions,
    version_order,
)
from dimkit.operators.joins import join_on_id, lookup_join
from dimkit.operators.neighbours import with_previous
from dimkit.operators.timelines import build_timeline
from dimkit.operators.versions import (
    filter_nonempty_versions,
    filter_by_truthy_flag,
    get_versions_as_of,
)
from dimkit.sources.dataset import Dataset
from dimkit.sources.storage import materialize, replace_parquet, scratch_folder


def dim_current_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property versions matching the SQL filter ``is_current = true``, including flags like ``y`` or ``1``.

    The jobs accept only ``Y``, so this shows what tools that cast the flag to a boolean see instead. Unlike
    that cast, it does not fail on an invalid flag such as ``X``.
    """
    return filter_by_truthy_flag(Dataset(spark, data_dir).versions(DIM_PROPERTY))


def listings_as_of_date(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2024, 6, 30)
) -> DataFrame:
    """Return each property with its broker and company as recorded on ``as_of_date``.

    Use it to reproduce a past report or check who held a listing. Versions are selected by validity dates only,
    ignoring the current flag.
    """
    dataset = Dataset(spark, data_dir)
    properties = dataset.versions(DIM_PROPERTY)
    brokers = dataset.versions(DIM_BROKER)
    return lookup_join(
        get_versions_as_of(properties, DIM_PROPERTY, as_of_date).select(
            "property_id", "property_key", *DIM_PROPERTY.tracked
        ),
        get_versions_as_of(brokers, DIM_BROKER, as_of_date).select(
            "broker_id", "broker_key", *DIM_BROKER.tracked
        ),
        "broker_id",
        spread_by="property_id",
        origin=properties,
    )


def property_broker_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect the validity period of each property version with those of its broker's versions.

    Shows which company marketed a property over time, which can change with either dimension. A property version
    with no overlapping broker version keeps its own dates.
    """
    dataset = Dataset(spark, data_dir)
    properties = filter_nonempty_versions(dataset.versions(DIM_PROPERTY))
    brokers = filter_nonempty_versions(dataset.versions(DIM_BROKER)).selectExpr(
        "broker_id",
        "broker_key",
        "company_name",
        "start_date AS broker_start",
        "end_date AS broker_end",
    )
    overlap = expr("start_date < broker_end AND broker_start < end_date")
    # A large broker has many properties but few distinct periods, so deduplicate them before the range join.
    periods = properties.select("broker_id", "start_date", "end_date").distinct()
    matched_periods = lookup_join(
        periods,
        brokers,
        "broker_id",
        "inner",
        overlap,
        spread_by="start_date",
        origin=properties,
    )
    matched_periods = matched_periods.withColumnsRenamed(
        {"start_date": "met_start", "end_date": "met_end"}
    )
    same_period = expr("start_date = met_start AND end_date = met_end")
    return join_on_id(
        properties, matched_periods, "broker_id", where=same_period
    ).select(
        "property_key",
        "broker_key",
        "property_id",
        "broker_id",
        "company_name",
        greatest("start_date", "broker_start").alias("valid_from"),
        least("end_date", "broker_end").alias("valid_to"),
    )


def property_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property history as an audit trail, with one row per changed attribute.

    Each row has the old and new string values and the change date. Changes to or from null are included.
    """
    return get_attribute_changes(
        Dataset(spark, data_dir).versions(DIM_PROPERTY), DIM_PROPERTY
    )


def listing_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an accumulating snapshot of each property's first appearance, asking price changes and sale dates.

    Versions without a parseable price are skipped when comparing prices.
    """
    dataset = Dataset(spark, data_dir)
    order_by = version_order(DIM_PROPERTY)
    versions = dataset.versions(DIM_PROPERTY).select(
        "property_id", *order_by, parse_amount("price").alias("price")
    )
    version_stats = versions.groupBy("property_id").agg(
        F.min("start_date").alias("first_seen"), count("*").alias("version_count")
    )
    priced_versions = with_previous(
        versions.dropna(subset="price"), "property_id", order_by, ["price"]
    )
    price_stats = priced_versions.groupBy("property_id").agg(
        min_by("price", struct(*order_by)).alias("first_price"),
        max_by("price", struct(*order_by)).alias("latest_price"),
        expr("count_if(price < previous.price)").alias("price_cuts"),
        expr("count_if(price > previous.price)").alias("price_rises"),
    )
    sale_stats = (
        dataset.sales("sale_date")
        .groupBy("property_id")
        .agg(
            count("*").alias("sale_count"),
            F.min("sale_date").alias("first_sold"),
            F.max("sale_date").alias("last_sold"),
        )
    )
    lifecycles = version_stats.join(price_stats, "property_id", "left").join(
        sale_stats, "property_id", "left"
    )
    return lifecycles.fillna(0, ["price_cuts", "price_rises", "sale_count"])


def broker_company_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broker moves between each pair of companies, with the average tenure before the move.

    Shows which companies recruit from which. A new version caused by a name change does not end a tenure, and
    versions without a company are skipped.
    """
    versions = Dataset(spark, data_dir).versions(DIM_BROKER)
    tenures = materialize(
        get_value_transitions(versions, DIM_BROKER, "company_name"), "stays"
    )
    return (
        with_previous(tenures, "broker_id", version_order(DIM_BROKER), ["start_date"])
        .filter("previous IS NOT NULL")
        .groupBy(
            col("earlier_value").alias("from_company"),
            col("company_name").alias("to_company"),
        )
        .agg(
            count("*").alias("move_count"),
            count_distinct("broker_id").alias("broker_count"),
            avg(datediff("start_date", "previous.start_date")).alias("avg_stay_days"),
        )
    )


def broker_handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score brokers by PageRank on the graph of listing handovers.

    Unlike a count of listings won, the score gives more weight to listings won from brokers who also attract
    listings. Scores sum to 1.
    """
    transitions = get_value_transitions(
        Dataset(spark, data_dir).versions(DIM_PROPERTY), DIM_PROPERTY, "broker_id"
    )
    handovers = materialize(
        transitions.dropna(subset="earlier_value")
        .groupBy(col("earlier_value").alias("source"), col("broker_id").alias("target"))
        .agg(count("*").alias("weight")),
        "handovers",
    )
    broker_totals = (
        handovers.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (broker_id, won, lost)"
        )
        .groupBy("broker_id")
        .agg(F.sum("won").alias("listings_won"), F.sum("lost").alias("listings_lost"))
    )
    return broker_totals.join(
        pagerank(handovers).withColumnRenamed("node", "broker_id"), "broker_id"
    )


def month_end_inventory(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2023, 1, 1),
    last_month: date = date(2024, 12, 1),
    output_path: str | None = None,
) -> DataFrame:
    """Compute the listing count and total asking price per city at each month end in the given period.

    This periodic snapshot lets inventory reports avoid a point-in-time join. It is written to ``output_path``, which
    defaults to a scratch directory. Versions are pre-aggregated by month range, then exploded to one row per month.
    """
    periods = build_timeline(
        Dataset(spark, data_dir).versions(DIM_PROPERTY), DIM_PROPERTY, ["city", "price"]
    )
    first_offset = greatest(months_since(first_month, "start_date"), lit(0))
    last_offset = least(
        months_since(first_month, "end_date") - 1,
        months_since(first_month, date_literal(last_month)),
    )
    range_totals = (
        periods.select(
            "city",
            first_offset.alias("first"),
            last_offset.alias("last"),
            parse_amount("price").alias("price"),
        )
        .filter("first <= last")
        .groupBy("city", "first", "last")
        .agg(
            count("*").alias("listing_count"),
            count("price").alias("priced_count"),
            zeroifnull(F.sum("price")).alias("asking_total"),
        )
    )
    snapshot = (
        range_totals.withColumn("month", explode(sequence("first", "last")))
        .groupBy(
            last_day(add_months(date_literal(first_month), "month")).alias("month_end"),
            "city",
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("listing_count", "priced_count", "asking_total")
            )
        )
    )
    return replace_parquet(snapshot, output_path or scratch_folder(spark, "inventory"))
