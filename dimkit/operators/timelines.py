"""Point-in-time lookups on an SCD Type 2 dimension whose versions may overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
)

from dimkit.model import Dimension
from dimkit.operators.dedupe import get_latest_per_key
from dimkit.operators.joins import lookup_join
from dimkit.operators.projection import with_computed_columns
from dimkit.operators.versions import filter_nonempty_versions

# A block of 2**22 days exceeds the full date range from year 1 to year 9999.
_MAX_TREE_LEVEL = 22


def build_timeline(
    versions: DataFrame, dimension: Dimension, columns: Sequence[str]
) -> DataFrame:
    """Return each member's history as non-overlapping periods.

    Each period takes ``columns`` from the valid version with the highest surrogate key. Versions are first
    deduplicated by start and end date, so a member's window is bounded by the date range and not by its row
    count. Most versions overlap no other, and are passed through unchanged.
    """
    key = dimension.key
    surrogate = dimension.surrogate
    period_cols = [key, "start_date", "end_date"]
    longest_first = Window.partitionBy(key).orderBy("start_date", desc("end_date"))
    preceding_window = longest_first.rowsBetween(Window.unboundedPreceding, -1)
    overlaps_prev = col("start_date") < F.max("end_date").over(preceding_window)
    overlaps_next = col("end_date") > lead("start_date").over(longest_first)
    # A version is fully shadowed by a longer one with the same start date and a higher surrogate key.
    start_and_key = struct("start_date", surrogate)
    shadowed = start_and_key < F.max(start_and_key).over(preceding_window)
    intervals = (
        get_latest_per_key(
            filter_nonempty_versions(versions).filter(isnotnull(key)),
            period_cols,
            [surrogate],
        )
        .withColumns(
            {
                "_overlaps": (overlaps_prev | overlaps_next).eqNullSafe(True),
                "_hidden": shadowed.eqNullSafe(True),
            }
        )
        .filter("NOT _hidden")
    )
    version = struct(*dict.fromkeys([surrogate, *columns])).alias("version")
    resolved = _resolve_overlaps(
        intervals.filter("_overlaps").select(*period_cols, version), key
    )
    non_overlapping = intervals.filter("NOT _overlaps").select(*period_cols, *columns)
    return non_overlapping.union(
        resolved.select(*period_cols, *(f"version.{name}" for name in columns))
    )


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    dimension: Dimension,
    date_col: str,
    columns: Sequence[str],
    how: str = "left",
    *,
    spread_by: str | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add ``columns`` from the version that was valid for each row's member on the date in ``date_col``.

    See ``lookup_join`` for ``spread_by``, which defaults to ``date_col``, and for ``origin``.
    """
    periods = build_timeline(versions, dimension, columns)
    return join_periods(
        df,
        periods,
        dimension.key,
        date_col,
        how,
        spread_by=spread_by or date_col,
        origin=origin,
    )


def join_periods(
    df: DataFrame,
    periods: DataFrame,
    key: str,
    date_col: str,
    how: str,
    *,
    spread_by: str,
    origin: DataFrame | None,
) -> DataFrame:
    """Left or inner join each row to its member's period that contains ``date_col``. Periods must not overlap.

    A member's periods, whose count is bounded by the date range, are joined as one sorted array and matched by
    binary search. The cost per row is therefore the same whether its member has one period or thousands.
    """
    value_cols = periods.drop(key, "start_date", "end_date").columns
    sorted_periods = sort_array(
        collect_list(struct("start_date", "end_date", *value_cols))
    )
    histories = periods.groupBy(key).agg(sorted_periods.alias("_all"))
    joined = lookup_join(df, histories, key, how, spread_by=spread_by, origin=origin)
    steps = [f"0 AS _at{_MAX_TREE_LEVEL}"]
    for level in reversed(range(_MAX_TREE_LEVEL)):
        index = f"_at{level + 1}"
        probe = f"_at{level + 1} + {2**level}"
        steps.append(
            f"if(get(_all, {probe}).start_date <= {date_col}, {probe}, {index}) AS _at{level}"
        )
    period = expr(
        f"if(_all[_at0].start_date <= {date_col} AND {date_col} < _all[_at0].end_date, _all[_at0], NULL)"
    )
    enriched = with_computed_columns(
        joined.selectExpr("*", *steps).select(*joined.columns, "_at0"),
        {"_period": period},
    )
    result = enriched.dropna(subset="_period") if how == "inner" else enriched
    return result.select(*df.columns, *(f"_period.{name}" for name in value_cols))


def _resolve_overlaps(intervals: DataFrame, key: str) -> DataFrame:
    """Split overlapping intervals into disjoint periods, each with its highest ``version``, without a self-join.

    As in a segment tree, dates form blocks of 1, 2, 4, ... days. Each interval is decomposed into blocks, at most
    two per level. Each start or end date lies in one block per level and takes the highest version among them.
    """
    # On each level, the blocks in the range [low, high) lie entirely inside the interval.
    block_ranges = intervals.withColumn(
        "level", explode(sequence(lit(0), lit(_MAX_TREE_LEVEL)))
    ).selectExpr(
        "*",
        "shiftright(unix_date(start_date) - 1, level) + 1 AS low",
        "shiftright(unix_date(end_date), level) AS high",
    )
    # The two outermost blocks get the version if their sibling lies outside the interval; the next level covers all
    # others. The last two rows query the highest version on the interval's start and end dates.
    updates_and_queries = """stack(4,
        if(low < high AND low % 2 <> 0, low, NULL), version, NULL,
        if(low < high AND high % 2 <> 0, high - 1, NULL), version, NULL,
        shiftright(unix_date(start_date), level), NULL, start_date,
        high, NULL, end_date
    ) AS (block, version, day)"""
    date_window = Window.partitionBy(key).orderBy("day")
    return (
        block_ranges.selectExpr(key, "level", updates_and_queries)
        .dropna(subset="block")
        .withColumn(
            "version", F.max("version").over(Window.partitionBy(key, "level", "block"))
        )
        .filter("day IS NOT NULL AND (version IS NOT NULL OR level = 0)")
        .groupBy(key, "day")
        .agg(F.max("version").alias("version"))
        .withColumn(
            "continues", lag("version").over(date_window).eqNullSafe(col("version"))
        )
        .filter("NOT continues")
        .select(
            key,
            col("day").alias("start_date"),
            lead("day").over(date_window).alias("end_date"),
            "version",
        )
        .dropna(subset="version")
    )
