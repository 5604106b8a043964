"""Reading a type 2 dimension: the current version, or the one valid on a date.

Stored histories can be damaged. Wherever several versions of a member qualify, the one with the highest
surrogate key, which was written last, counts; no lookup multiplies rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from dimkit.functions.dates import date_literal
from dimkit.model import CURRENT, Dimension
from dimkit.operators.dedupe import get_latest_per_key

# The texts that SQL reads as true.
_TRUE_FLAG_PATTERN = r"(?i)\A\s*(t|true|y|yes|1)\s*\z"


def current_rows(versions: DataFrame) -> DataFrame:
    """All versions flagged exactly as current."""
    return versions.filter(col("is_current") == CURRENT)


def filter_by_truthy_flag(versions: DataFrame) -> DataFrame:
    """All versions whose flag reads as true. Unlike a cast, this does not fail on other texts."""
    return versions.filter(col("is_current").rlike(_TRUE_FLAG_PATTERN))


def get_current_versions(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """One current version per member that has any."""
    return get_latest_per_key(
        current_rows(versions), [dimension.key], [dimension.surrogate]
    )


def filter_nonempty_versions(versions: DataFrame) -> DataFrame:
    """The versions that are valid on at least one date."""
    return versions.filter("start_date < end_date")


def is_valid_on(day: Column) -> Column:
    return (col("start_date") <= day) & (day < col("end_date"))


def get_versions_as_of(
    versions: DataFrame, dimension: Dimension, day: date
) -> DataFrame:
    """One version per member that has any valid on ``day``."""
    return get_latest_per_key(
        versions.filter(is_valid_on(date_literal(day))),
        [dimension.key],
        [dimension.surrogate],
    )
