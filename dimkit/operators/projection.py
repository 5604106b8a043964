"""Add expensive columns without evaluating them repeatedly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from dimkit.model import quoted


def with_computed_columns(
    df: DataFrame, expressions: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression once per row and place the new columns last.

    Catalyst inlines a column's expression into every filter on it, so a parser would run several times. It
    does not inline generator output. Filters on the other columns are still pushed down to the scan.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name not in expressions]
    computed = struct(*(expr.alias(name) for name, expr in expressions.items()))
    return df.select(*passthrough_cols, inline(array(computed)))
