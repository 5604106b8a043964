"""SQL access to the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from dimkit.functions.dates import month_label
from dimkit.functions.parsing import sale_values
from dimkit.model import DIMENSIONS, FACT_TABLE
from dimkit.operators.versions import get_current_versions
from dimkit.sources.dataset import Dataset


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the star schema as temporary views.

    ``fact_sales``, ``dim_broker`` and ``dim_property`` are the tables as stored. ``typed_sales`` has parsed
    dates and amounts and a ``sale_month``. ``current_broker`` and ``current_property`` have exactly one row
    per current dimension member, so joins to them never fan out sales rows.
    """
    dataset = Dataset(spark, data_dir)
    dataset.facts().createOrReplaceTempView(FACT_TABLE)
    typed_sales_df = (
        dataset.facts()
        .withColumns(sale_values())
        .withColumn("sale_month", month_label("sale_date"))
    )
    typed_sales_df.createOrReplaceTempView("typed_sales")
    for dimension in DIMENSIONS:
        versions_df = dataset.versions(dimension)
        versions_df.createOrReplaceTempView(dimension.table)
        # A derived join key stops joins from reusing the view's partitioning, so Spark can split skewed partitions.
        current_df = get_current_versions(versions_df, dimension).withColumn(
            dimension.key, concat(dimension.key, lit(""))
        )
        current_df.createOrReplaceTempView(f"current_{dimension.name}")


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement against the views created by ``register_views``."""
    register_views(spark, data_dir)
    return spark.sql(statement)
