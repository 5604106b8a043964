"""Strict parsers for the feeds' string columns.

Values are not trimmed and formats are not inferred: anything that does not exactly match the expected format
becomes null. Parsers never raise, regardless of the session's ANSI mode or time parser policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, replace, rlike, substring, when


def _parse_digits(text: Column, max_digits: int, data_type: str) -> Column:
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast(data_type))


def parse_amount(column: Column | str) -> Column:
    """Parse an integer amount such as ``7,500,000``. It must be 1 to 12 ASCII digits after removing commas."""
    return _parse_digits(replace(column, lit(",")), 12, "bigint")


def parse_bedrooms(column: str) -> Column:
    """Parse a bedroom count of one or two ASCII digits."""
    return _parse_digits(col(column), 2, "int")


def _parse_day_first_date(column: Column | str, separator: str) -> Column:
    pattern = rf"\A[0-9]{{2}}{separator}[0-9]{{2}}{separator}(?!0000)[0-9]{{4}}\z"
    iso_date = concat_ws(
        "-", substring(column, 7, 4), substring(column, 4, 2), substring(column, 1, 2)
    )
    return when(rlike(column, lit(pattern)), iso_date.try_cast("date"))


def parse_sale_date(column: Column | str) -> Column:
    """Parse a valid calendar date in ``dd/MM/yyyy`` format."""
    return _parse_day_first_date(column, "/")


def parse_listing_date(column: Column | str) -> Column:
    """Parse a valid calendar date in ``dd-MM-yyyy`` format."""
    return _parse_day_first_date(column, "-")


def sale_values(*names: str) -> dict[str, Column]:
    """Return parsing expressions for the named sale columns (default: all), for ``DataFrame.withColumns``."""
    parsers = {
        "sale_price": parse_amount,
        "sale_date": parse_sale_date,
        "tax_amount": parse_amount,
    }
    return {name: parsers[name](name) for name in names or parsers}


def listing_values() -> dict[str, Column]:
    """Return parsing expressions for the numeric and date listing columns, for ``DataFrame.withColumns``."""
    return {
        "price": parse_amount("price"),
        "bedrooms": parse_bedrooms("bedrooms"),
        "listing_date": parse_listing_date("listing_date"),
    }
