"""Validation rules for transaction records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from dimkit.functions.parsing import sale_values
from dimkit.functions.tax import tax_due
from dimkit.functions.text import is_blank, concat_matching_names
from dimkit.model import quoted
from dimkit.operators.projection import with_computed_columns


def with_failure_reasons(records: DataFrame) -> DataFrame:
    """Add ``reasons``: a comma-separated list of the rules each record fails, empty for a valid record."""
    return _with_parsed_values(records).select(
        *map(quoted, records.columns),
        concat_matching_names(_failure_conditions()).alias("reasons"),
    )


def count_validation_failures(records: DataFrame, by: str) -> DataFrame:
    """Count total ``records`` and ``faulty_records`` per value of ``by`` and validation rule (``fault``)."""
    conditions = _failure_conditions()
    failure_counts = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    summary = (
        _with_parsed_values(records)
        .groupBy(by)
        .agg(count("*").alias("records"), *failure_counts)
    )
    return summary.unpivot([by, "records"], list(conditions), "fault", "faulty_records")


def _with_parsed_values(records: DataFrame) -> DataFrame:
    return with_computed_columns(
        records, {f"_{name}": value for name, value in sale_values().items()}
    )


def _failure_conditions() -> dict[str, Column]:
    """Return the failure condition of each validation rule, in reporting order."""
    price = col("_sale_price")
    sale_date = col("_sale_date")
    tax = col("_tax_amount")
    return {
        "missing_id": is_blank("transaction_id"),
        "missing_property": is_blank("property_id"),
        "bad_price": price.isNull() | (price == 0),
        "bad_date": sale_date.isNull(),
        "future_date": sale_date > col("load_date"),
        "bad_tax": tax.isNull(),
        "tax_mismatch": tax != tax_due(price),
    }
