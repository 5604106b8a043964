"""Reports on price levels, outliers and trends."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lag, ln, when

from dimkit.functions.dates import date_literal, month_label
from dimkit.functions.parsing import parse_amount
from dimkit.model import DIM_PROPERTY
from dimkit.operators.joins import join_on_id
from dimkit.operators.neighbours import with_previous
from dimkit.operators.quantiles import exact_quantiles
from dimkit.sources.dataset import Dataset
from dimkit.sources.storage import materialize, create_small_dataframe


def sale_price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 4, min_sales: int = 10
) -> DataFrame:
    """Find sales priced more than ``factor`` times above or below the median for their city and property type.

    Most outliers are caused by an extra or missing digit. The median is exact and uses the lower middle value for
    even counts. Segments with fewer than ``min_sales`` sales are skipped.
    """
    segment_columns = ["city", "property_type"]
    sales = (
        Dataset(spark, data_dir)
        .listed_sales(["sale_price"], segment_columns)
        .dropna(subset=segment_columns)
    )
    sales = materialize(
        sales.select("transaction_id", *segment_columns, "sale_price"), "sales"
    )
    medians = exact_quantiles(
        sales, segment_columns, "sale_price", {"median_price": 0.5}, interpolate=False
    )
    # Materialize the medians so Spark knows they are small and can join them without reshuffling the sales.
    medians = materialize(medians.filter(col("row_count") >= min_sales), "medians")
    price = col("sale_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        join_on_id(sales, medians, segment_columns, "inner")
        .select(
            "transaction_id",
            *segment_columns,
            "sale_price",
            "median_price",
            direction.alias("direction"),
        )
        .dropna(subset="direction")
    )


def sale_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact sale price quartiles per city, property type and bedroom count.

    Quartiles give the typical price range of comparable homes and, unlike the mean, are robust to data entry errors.
    Only positive prices are included, grouped by the property's current attributes.
    """
    segment_columns = ["city", "property_type", "bedrooms"]
    sales = (
        Dataset(spark, data_dir)
        .listed_sales(["sale_price"], segment_columns)
        .filter("sale_price > 0")
    )
    quartiles = {"price_p25": 0.25, "price_median": 0.5, "price_p75": 0.75}
    return exact_quantiles(
        sales, segment_columns, "sale_price", quartiles
    ).withColumnRenamed("row_count", "sale_count")


def sale_to_asking_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sale prices with the asking price as of the sale date, per city and month.

    A rising ratio, or many sales above asking, indicates a seller's market. Both prices must be positive.
    """
    return (
        Dataset(spark, data_dir)
        .sales_as_of(DIM_PROPERTY, "city", "price")
        .withColumn("asking", parse_amount("price"))
        .filter("sale_price > 0 AND asking > 0")
        .groupBy("city", month_label("sale_date").alias("sale_month"))
        .agg(
            count("*").alias("sale_count"),
            expr("avg(sale_price / asking)").alias("avg_ratio"),
            expr("count_if(sale_price > asking)").alias("above_asking"),
        )
    )


def repeat_sale_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale with the previous sale of the same property.

    Shows holding periods, gains and quick resales. Same-day sales are ordered by transaction id. Units in a
    development share a property id, so their sales appear as resales.
    """
    order_by = ["sale_date", "transaction_id"]
    sales = _read_priced_sales(Dataset(spark, data_dir)).select(
        "transaction_id", "property_id", "sale_date", "sale_price"
    )
    return (
        with_previous(sales, "property_id", order_by, [*order_by, "sale_price"])
        .filter("previous IS NOT NULL")
        .selectExpr(
            *sales.columns,
            "previous.transaction_id AS previous_id",
            "datediff(sale_date, previous.sale_date) AS days_between",
            "sale_price - previous.sale_price AS price_change",
            "sale_price / previous.sale_price AS price_ratio",
        )
    )


def repeat_sales_price_index(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2023, 1, 1),
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Compute a monthly repeat-sales price index (Bailey, Muth and Nourse, 1963).

    Spark aggregates the sales to a count and a sum per pair of months, which is sufficient for the least-squares fit.
    The amount of data collected and processed on the driver therefore depends only on the length of the period.
    """
    in_period = col("sale_date").between(
        date_literal(start_date), date_literal(end_date)
    )
    window = Window.partitionBy("property_id").orderBy("later")
    month_pairs = (
        _read_priced_sales(Dataset(spark, data_dir))
        .filter(in_period)
        .groupBy("property_id", month_label("sale_date").alias("later"))
        .agg(avg(ln("sale_price")).alias("level"))
        .withColumns(
            {
                "earlier": lag("later").over(window),
                "rise": col("level") - lag("level").over(window),
            }
        )
        .dropna(subset="earlier")
        .groupBy("earlier", "later")
        .agg(count("*").alias("pairs"), F.sum("rise").alias("rise"))
    )
    schema = {"sale_month": "string", "price_index": "double", "pair_count": "bigint"}
    return create_small_dataframe(spark, _fit_index(month_pairs.collect()), schema)


def _read_priced_sales(dataset: Dataset) -> DataFrame:
    sales = dataset.sales("sale_date", "sale_price")
    return sales.filter(
        "property_id IS NOT NULL AND sale_date IS NOT NULL AND sale_price > 0"
    )


def _fit_index(month_pairs: Sequence[Row]) -> list[tuple[str, float | None, int]]:
    """Solve the normal equations for the months connected to the first (base) month through repeat-sale pairs."""
    months = sorted(
        {month for row in month_pairs for month in (row.earlier, row.later)}
    )
    month_positions = {month: i for i, month in enumerate(months)}
    normal_matrix = np.zeros((len(months), len(months)))
    rhs = np.zeros(len(months))
    for row in month_pairs:
        positions = [month_positions[row.earlier], month_positions[row.later]]
        normal_matrix[np.ix_(positions, positions)] += row.pairs * np.array(
            [[1, -1], [-1, 1]]
        )
        rhs[positions] += [-row.rise, row.rise]

    is_base = np.arange(len(months)) == 0
    is_connected = is_base
    for _ in months:
        is_connected = (normal_matrix[is_connected] != 0).any(axis=0)
    solve_mask = is_connected & ~is_base
    log_index = np.zeros(len(months))
    log_index[solve_mask] = np.linalg.solve(
        normal_matrix[np.ix_(solve_mask, solve_mask)], rhs[solve_mask]
    )
    price_index = (100 * np.exp(log_index)).tolist()
    return [
        (month, price_index[i] if is_connected[i] else None, int(normal_matrix[i, i]))
        for month, i in month_positions.items()
    ]
