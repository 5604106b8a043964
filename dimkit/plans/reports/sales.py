"""Sales volume and revenue by city, broker and company."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    months_between,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from dimkit.functions.dates import date_literal, month_label
from dimkit.functions.parsing import parse_amount, parse_listing_date, parse_sale_date
from dimkit.functions.tax import tax_due
from dimkit.jobs.star_sql import run_sql
from dimkit.model import DIM_BROKER, DIM_PROPERTY, FACT_KEY, TRANSACTIONS
from dimkit.operators.curation import get_latest_per_delivery
from dimkit.operators.joins import lookup_join
from dimkit.operators.timelines import join_periods, build_timeline
from dimkit.sources.dataset import Dataset

CITY_MONTH_SQL = """
SELECT s.sale_month, p.city, p.property_type,
       count(*) AS sale_count,
       coalesce(sum(s.sale_price), 0) AS revenue,
       coalesce(sum(s.tax_amount), 0) AS tax_total,
       avg(s.sale_price) AS avg_price,
       count(DISTINCT b.company_name) AS company_count
FROM typed_sales s
LEFT JOIN current_property p ON p.property_id = s.property_id
LEFT JOIN current_broker b ON b.broker_id = s.broker_id
GROUP BY s.sale_month, p.city, p.property_type
"""

# 2**14 registers give a HyperLogLog sketch a standard error of about 0.8%.
_SKETCH_BITS = 14


def star_sql_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales, revenue and tax by city and property type using SQL. Includes all sales.

    The query also serves as an example for ``run_sql``. Sales without a current property have a null city and type,
    and undated sales are grouped under the month ``unknown``.
    """
    return run_sql(spark, data_dir, CITY_MONTH_SQL)


def company_broker_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, distinct properties and revenue by broker, by current company and overall. Includes all sales.

    Sales and revenue sum to the same totals at each ``grain``. That column also distinguishes subtotal rows from
    groups with a null broker or company.
    """
    dataset = Dataset(spark, data_dir)
    property_totals = (
        dataset.sales("sale_price")
        .groupBy("broker_id", "property_id")
        .agg(count("*").alias("sales"), F.sum("sale_price").alias("amount"))
    )
    companies = dataset.current(DIM_BROKER, "company_name")
    sales = lookup_join(
        property_totals,
        companies,
        "broker_id",
        spread_by="property_id",
        origin=dataset.facts(),
    )
    metrics = [
        zeroifnull(F.sum("sales")).alias("sale_count"),
        count_distinct("property_id").alias("property_count"),
        zeroifnull(F.sum("amount")).alias("revenue"),
    ]
    grouped = sales.groupingSets(
        [["company_name", "broker_id"], ["company_name"]], "company_name", "broker_id"
    )
    subtotals = grouped.agg(
        when(grouping("broker_id") == 1, "company").otherwise("broker").alias("grain"),
        *metrics,
    )
    # Compute the grand total separately because a rollup returns no total row for an empty table.
    grand_total = property_totals.agg(lit("total").alias("grain"), *metrics)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", "company_name", "broker_id", "sale_count", "property_count", "revenue"
    )


def top_brokers_per_city(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` brokers by revenue for each city and year.

    Each sale is attributed to its stored broker and its property's current city. Ties go to the smaller broker id.
    """
    rank = row_number().over(
        Window.partitionBy("city", "sale_year").orderBy(desc("revenue"), "broker_id")
    )
    return (
        Dataset(spark, data_dir)
        .listed_sales(["sale_date", "sale_price"], ["city"])
        .dropna(subset=["city", "broker_id", "sale_date", "sale_price"])
        .groupBy("city", year("sale_date").alias("sale_year"), "broker_id")
        .agg(F.sum("sale_price").alias("revenue"), count("*").alias("sale_count"))
        .select(
            "city",
            "sale_year",
            rank.alias("broker_rank"),
            "broker_id",
            "revenue",
            "sale_count",
        )
        .filter(col("broker_rank") <= top_n)
    )


def company_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's share of monthly revenue, using the broker's company as of the sale date.

    Past revenue therefore stays with the old company when a broker moves. ``previous_share`` is null unless the
    company had sales in the previous calendar month.
    """
    company_revenue = (
        Dataset(spark, data_dir)
        .sales_as_of(DIM_BROKER, "company_name")
        .filter("sale_price > 0 AND company_name IS NOT NULL")
        .groupBy(trunc("sale_date", "month").alias("month"), "company_name")
        .agg(F.sum("sale_price").alias("revenue"))
    )
    # Small enough to broadcast: one row per calendar month.
    market_totals = broadcast(
        company_revenue.groupBy("month").agg(F.sum("revenue").alias("market"))
    )
    previous = lag(struct("month", "market_share")).over(
        Window.partitionBy("company_name").orderBy("month")
    )
    return (
        company_revenue.join(market_totals, "month")
        .withColumn("market_share", col("revenue") / col("market"))
        .withColumn("before", previous)
        .select(
            month_label("month").alias("sale_month"),
            "company_name",
            "revenue",
            "market_share",
            expr(
                "if(before.month = add_months(month, -1), before.market_share, NULL)"
            ).alias("previous_share"),
        )
    )


def broker_attribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue attributed to each property's current broker versus its broker as of the sale date.

    The fact load looks up the current broker, so the difference shows whose commission figures that lookup distorts.
    Sales missing either broker are excluded.
    """
    dataset = Dataset(spark, data_dir)
    history = build_timeline(
        dataset.versions(DIM_PROPERTY), DIM_PROPERTY, ["broker_id"]
    ).withColumnRenamed("broker_id", "past")
    brokers = history.join(
        dataset.current(DIM_PROPERTY, col("broker_id").alias("present")), "property_id"
    ).dropna()
    sales = dataset.sales("sale_date", "sale_price")
    broker_pair_totals = (
        join_periods(
            sales,
            brokers,
            "property_id",
            "sale_date",
            "inner",
            spread_by=FACT_KEY,
            origin=dataset.facts(),
        )
        .dropna(subset="sale_price")
        .groupBy("present", "past")
        .agg(
            F.sum("sale_price").alias("revenue"),
            expr("count_if(present <> past)").alias("moved"),
        )
    )
    metrics = ["revenue_present", "revenue_past", "sales_gained", "sales_lost"]
    unpivoted = broker_pair_totals.selectExpr(
        "stack(2, present, revenue, 0L, moved, 0L, past, 0L, revenue, 0L, moved)"
    )
    return (
        unpivoted.toDF("broker_id", *metrics)
        .groupBy("broker_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def broker_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active brokers, revenue and retention for cohorts defined by month of first sale.

    Comparing cohorts at equal ``months_later`` shows whether newer brokers stay active as long as earlier ones.
    """
    # Each window partition has at most one row per calendar month, regardless of sales volume.
    broker_window = Window.partitionBy("broker_id")
    cohort_window = Window.partitionBy("cohort_month")
    return (
        Dataset(spark, data_dir)
        .sales("sale_date", "sale_price")
        .dropna(subset=["broker_id", "sale_date"])
        .groupBy("broker_id", trunc("sale_date", "month").alias("month"))
        .agg(F.sum("sale_price").alias("revenue"))
        .withColumn("debut", F.min("month").over(broker_window))
        .groupBy(
            month_label("debut").alias("cohort_month"),
            months_between("month", "debut").cast("int").alias("months_later"),
        )
        .agg(
            count("*").alias("active_brokers"),
            zeroifnull(F.sum("revenue")).alias("revenue"),
        )
        .withColumn(
            "retention",
            col("active_brokers") / F.max("active_brokers").over(cohort_window),
        )
    )


def tax_shortfall_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tax due on stored sales and the shortfall or excess in recorded tax, by city and month.

    Only sales with a parseable price are included. Missing or unparseable tax amounts are treated as zero.
    """
    expected_tax = tax_due(col("sale_price"))
    return (
        Dataset(spark, data_dir)
        .listed_sales(["sale_date", "sale_price", "tax_amount"], ["city"])
        .dropna(subset="sale_price")
        .withColumns(
            {"due": expected_tax, "missing": expected_tax - zeroifnull("tax_amount")}
        )
        .groupBy("city", month_label("sale_date").alias("sale_month"))
        .agg(
            count("*").alias("sale_count"),
            expr("count_if(missing <> 0)").alias("mistaxed_sales"),
            F.sum("due").alias("tax_due"),
            expr("sum(greatest(missing, 0))").alias("shortfall"),
            expr("sum(greatest(-missing, 0))").alias("excess"),
        )
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale month's totals after every delivery that affected them, with a breakdown of the changes.

    This shows how long a month's totals take to stabilize, and why a report no longer matches last month's.
    ``new_revenue`` comes from sales delivered for the first time. ``corrected_revenue`` is the net effect of
    price changes and of sales moved between months. Undated sales are grouped under ``unknown``.
    """
    revenue_entry = struct(
        month_label(parse_sale_date("sale_date")).alias("month"),
        zeroifnull(parse_amount("sale_price")).alias("price"),
    )
    # In both windows, each partition has at most one row per delivery.
    sale_window, month_window = (
        Window.partitionBy(key).orderBy("load_date") for key in (FACT_KEY, "sale_month")
    )
    return (
        get_latest_per_delivery(
            Dataset(spark, data_dir).records(TRANSACTIONS), TRANSACTIONS
        )
        .select(FACT_KEY, "load_date", revenue_entry.alias("booked"))
        .withColumn("replaced", lag("booked").over(sale_window))
        .filter("booked IS DISTINCT FROM replaced")
        .selectExpr(
            "load_date",
            "replaced IS NULL AS is_new",
            "stack(2, booked, 1, replaced, -1) AS (entry, sign)",
        )
        .filter("entry IS NOT NULL")
        .groupBy(col("entry.month").alias("sale_month"), "load_date")
        .agg(
            F.sum("sign").alias("net_sales"),
            expr("sum(if(is_new, entry.price, 0))").alias("new_revenue"),
            expr("sum(if(is_new, 0, sign * entry.price))").alias("corrected_revenue"),
        )
        .withColumns(
            {
                "sale_count": F.sum("net_sales").over(month_window),
                "revenue": expr("sum(new_revenue + corrected_revenue)").over(
                    month_window
                ),
            }
        )
    )


def listing_time_to_sale(
    spark: SparkSession, data_dir: str, report_date: date = date(2024, 12, 31)
) -> DataFrame:
    """Compute each current listing's days on market until its first sale, or until ``report_date`` if unsold.

    Unsold listings are kept because averaging only the sold ones would understate the time to sale.
    Sales before the listing date belong to an earlier listing and are ignored.
    """
    dataset = Dataset(spark, data_dir)
    cutoff_date = date_literal(report_date)
    listings = dataset.current(
        DIM_PROPERTY, "city", parse_listing_date("listing_date").alias("listing_date")
    )
    # Deduplicate so that each property has at most one row per date, regardless of sales volume.
    sale_dates = (
        dataset.sales("sale_date")
        .selectExpr("property_id AS sold_id", "sale_date")
        .distinct()
    )
    join_condition = expr("property_id = sold_id") & col("sale_date").between(
        col("listing_date"), cutoff_date
    )
    return (
        listings.filter(col("listing_date") <= cutoff_date)
        .join(sale_dates, join_condition, "left")
        .groupBy("property_id", "city", "listing_date")
        .agg(F.min("sale_date").alias("first_sale_date"))
        .withColumn("sold", isnotnull("first_sale_date"))
        .withColumn(
            "days_on_market",
            datediff(coalesce("first_sale_date", cutoff_date), "listing_date"),
        )
    )


def rolling_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales by city with rolling 30-day and year-to-date totals. Includes sales without a price.

    The rolling totals smooth out day-of-week effects. The window spans calendar days, including days with no sales.
    """
    rolling_window = (
        Window.partitionBy("city").orderBy(unix_date("sale_date")).rangeBetween(-29, 0)
    )
    ytd_window = Window.partitionBy("city", year("sale_date")).orderBy("sale_date")
    return (
        Dataset(spark, data_dir)
        .listed_sales(["sale_date", "sale_price"], ["city"])
        .dropna(subset=["city", "sale_date"])
        .groupBy("city", "sale_date")
        .agg(
            count("*").alias("sale_count"),
            zeroifnull(F.sum("sale_price")).alias("revenue"),
        )
        .withColumns(
            {
                "sale_count_30d": F.sum("sale_count").over(rolling_window),
                "revenue_30d": F.sum("revenue").over(rolling_window),
                "revenue_ytd": F.sum("revenue").over(ytd_window),
            }
        )
    )


def approx_properties_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct properties sold.

    Each month is aggregated into a fixed-size HyperLogLog sketch, so the cumulative union only merges sketches.
    """
    # Hash first so that empty-string ids are counted; the sketch would otherwise skip them.
    sketch = hll_sketch_agg(xxhash64("property_id"), _SKETCH_BITS)
    monthly_sketches = (
        Dataset(spark, data_dir)
        .sales("sale_date")
        .dropna(subset=["property_id", "sale_date"])
        .groupBy(month_label("sale_date").alias("sale_month"))
        .agg(count("*").alias("sale_count"), sketch.alias("sketch"))
    )
    return monthly_sketches.select(
        "sale_month",
        "sale_count",
        hll_sketch_estimate("sketch").alias("properties_in_month"),
        hll_sketch_estimate(
            hll_union_agg("sketch").over(Window.orderBy("sale_month"))
        ).alias("properties_to_date"),
    )
