"""Tax calculation for sales."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor

TAX_PERCENT = 5


def tax_due(price: Column) -> Column:
    """Calculate the tax on a parsed price, rounded down to an integer."""
    return floor(price * TAX_PERCENT / 100)
