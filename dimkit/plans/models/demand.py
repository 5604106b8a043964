"""Forecasting the number of sales per city."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
)

from dimkit.functions.dates import date_literal, month_label, months_since
from dimkit.sources.dataset import Dataset
from dimkit.sources.storage import materialize

# City and market growth rates are weighted equally when a city has this many sales in the earlier window.
_MARKET_WEIGHT = 500


def city_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2023, 1, 1),
    first_month: date = date(2024, 10, 1),
    horizon_months: int = 3,
    window_months: int = 6,
    max_growth: float = 1.25,
) -> DataFrame:
    """Return forecast and actual sale counts per city for ``horizon_months`` starting at ``first_month``.

    Sales in the last ``window_months`` are extrapolated using their growth rate over the preceding window. Rates for
    small cities are noisy, so each city's rate is shrunk towards the market-wide rate. The ``max_growth`` factor caps
    the monthly increase or decrease for markets that have only just become active or inactive.
    """
    month = col("month")
    city_counts = materialize(
        Dataset(spark, data_dir)
        .listed_sales(["sale_date"], ["city"])
        .filter(isnotnull("city") & (col("sale_date") >= date_literal(train_from)))
        .withColumn("month", months_since(first_month, "sale_date"))
        .groupBy("city")
        .agg(
            count_if(month < 0).alias("known"),
            count_if(month.between(-2 * window_months, -window_months - 1)).alias(
                "earlier"
            ),
            count_if(month.between(-window_months, -1)).alias("recent"),
            array(
                *(count_if(month == offset) for offset in range(horizon_months))
            ).alias("actuals"),
        )
        .filter("known > 0"),
        "cities",
    )
    market_growth = city_counts.agg(
        (F.sum("recent") + 1) / (F.sum("earlier") + 1)
    ).scalar()
    window_growth = (col("recent") + market_growth * _MARKET_WEIGHT) / (
        col("earlier") + _MARKET_WEIGHT
    )
    lower_bound = lit(1 / max_growth)
    upper_bound = lit(max_growth)
    growth = col("growth")
    first_month_forecast = col("recent") / sum(
        growth**-lag for lag in range(1, window_months + 1)
    )
    return (
        city_counts.withColumn(
            "growth",
            least(
                greatest(window_growth ** (1 / window_months), lower_bound), upper_bound
            ),
        )
        .select("*", posexplode("actuals").alias("ahead", "actual_sales"))
        .select(
            "city",
            month_label(add_months(date_literal(first_month), "ahead")).alias(
                "sale_month"
            ),
            "actual_sales",
            (first_month_forecast * growth ** col("ahead")).alias("forecast_sales"),
        )
    )
