"""Dimension lookups from sales to properties and from properties to brokers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from dimkit.functions.text import fold_id
from dimkit.model import DIM_BROKER, DIM_PROPERTY, FACT_KEY
from dimkit.operators.joins import lookup_join
from dimkit.operators.timelines import join_as_of
from dimkit.operators.versions import current_rows, get_current_versions

# Characters that source systems use to pad IDs.
_PADDING_CHARS = " \t\N{NO-BREAK SPACE}"


def build_property_lookup(
    properties: DataFrame,
    brokers: DataFrame,
    property_columns: Sequence[str] = (),
    broker_columns: Sequence[str] = (),
) -> DataFrame:
    """Build a lookup table with one row per current property, joined to its current broker.

    ``source_broker_id`` is the broker the property references; ``broker_id`` is the same ID if that broker is
    current, otherwise null. Joining the dimensions first means the much larger sales table is joined only once.
    """
    current_properties = get_current_versions(properties, DIM_PROPERTY).select(
        "property_id", "broker_id", *property_columns
    )
    current_brokers = get_current_versions(brokers, DIM_BROKER).select(
        "broker_id", *broker_columns
    )
    return _resolve_key(
        current_properties,
        current_brokers,
        "broker_id",
        "property_id",
        current_rows(properties),
    )


def look_up_current(
    sales: DataFrame, property_lookup: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Enrich sales with the columns of ``property_lookup`` without dropping or duplicating rows.

    The original ID is kept as ``source_property_id``; ``property_id`` is null if there is no match. See
    ``lookup_join`` for ``origin``.
    """
    return _resolve_key(sales, property_lookup, "property_id", FACT_KEY, origin)


def repair_property_ids(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """Replace each sale's ``property_id`` with the matching current property's ID, ignoring padding and case.

    IDs that match more than one current property are left unchanged.
    """
    normalised_id = fold_id("property_id", _PADDING_CHARS)
    candidate_ids = (
        current_rows(properties)
        .groupBy(normalised_id.alias("_folded"))
        .agg(F.min("property_id").alias("_first"), F.max("property_id").alias("_last"))
    )
    unambiguous_ids = candidate_ids.filter("_first = _last").drop("_last")
    joined = lookup_join(
        sales.withColumn("_folded", normalised_id),
        unambiguous_ids,
        "_folded",
        spread_by=FACT_KEY,
    )
    return joined.withColumn("property_id", coalesce("_first", "property_id")).drop(
        "_folded", "_first"
    )


def look_up_on_sale_date(
    sales: DataFrame, properties: DataFrame, brokers: DataFrame
) -> DataFrame:
    """Add the property and broker surrogate keys and the broker's company as of ``sale_date``.

    The broker comes from the property version. The sale's own ``broker_id`` is used only to detect hot keys.
    """
    property_columns = ["property_key", "broker_id"]
    broker_columns = ["broker_key", "company_name"]
    sales_with_property = join_as_of(
        sales.drop("broker_id"),
        properties,
        DIM_PROPERTY,
        "sale_date",
        property_columns,
        spread_by=FACT_KEY,
    )
    return join_as_of(
        sales_with_property,
        brokers,
        DIM_BROKER,
        "sale_date",
        broker_columns,
        spread_by=FACT_KEY,
        origin=sales,
    )


def _resolve_key(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    origin: DataFrame | None,
) -> DataFrame:
    """Left join on ``key``, keeping the original ID as ``source_<key>`` and setting ``key`` to null if unmatched."""
    joined = lookup_join(
        df,
        lookup_df.withColumn("_found", lit(True)),
        key,
        spread_by=spread_by,
        origin=origin,
    )
    return joined.withColumns(
        {f"source_{key}": col(key), key: when(col("_found"), col(key))}
    ).drop("_found")
