"""String normalisation and comparison. Case conversion is ASCII-only, and whitespace means U+0020 only."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)


def is_blank(column: Column | str) -> Column:
    """Return true if the value is null, empty or contains only spaces."""
    return coalesce(trim(column), lit("")) == ""


def fold_id(column: Column | str, padding: str = " ") -> Column:
    """Normalise an ID for matching by trimming ``padding`` characters and converting to uppercase."""
    return translate(btrim(column, lit(padding)), ascii_lowercase, ascii_uppercase)


def fold_name(column: Column | str) -> Column:
    """Normalise a name by lowercasing, trimming and collapsing repeated spaces."""
    return trim(
        regexp_replace(
            translate(column, ascii_uppercase, ascii_lowercase), " {2,}", " "
        )
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions, comma-separated in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def first_matching_name(conditions: Mapping[str, Column], default: str) -> Column:
    """Return the name of the first true condition, or ``default`` if there is none."""
    return coalesce(
        *(when(condition, name) for name, condition in conditions.items()), lit(default)
    )
