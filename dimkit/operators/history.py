"""Validate, repair and summarise the version history of an SCD type 2 dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from dimkit.functions.dates import date_literal
from dimkit.model import CLOSED, CURRENT, OPEN_END_DATE, Dimension
from dimkit.operators.joins import join_on_id
from dimkit.operators.neighbours import with_following, with_previous
from dimkit.operators.scd2 import validity_columns
from dimkit.operators.versions import filter_nonempty_versions


def version_order(dimension: Dimension) -> list[str]:
    """Return the columns that order a member's versions."""
    return ["start_date", dimension.surrogate]


def violations(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per member and SCD2 integrity ``violation``, with the member's ``version_count``.

    Gaps and overlaps are detected from the number of versions valid on each date, computed as a running sum over
    start and end dates. This avoids a self-join and limits each member's window to one row per date.
    """
    key = dimension.key
    current_flag = col("is_current")
    is_open = col("end_date") == date_literal(OPEN_END_DATE)
    row_checks = {
        "bad_flag": ~current_flag.isin(CURRENT, CLOSED),
        "flag_mismatch": ((current_flag == CURRENT) & ~is_open)
        | ((current_flag == CLOSED) & is_open),
        "reversed": col("end_date") < col("start_date"),
    }
    is_start = col("step") == 1
    date_stats = (
        versions.selectExpr("*", "stack(2, start_date, 1, end_date, -1) AS (day, step)")
        .groupBy(key, "day")
        .agg(
            expr("sum(if(start_date < end_date, step, 0))").alias("net"),
            count_if(is_start).alias("started"),
            count_if(is_start & (current_flag == CURRENT)).alias("current"),
            *(bool_or(condition).alias(name) for name, condition in row_checks.items()),
        )
        .withColumn("valid", F.sum("net").over(Window.partitionBy(key).orderBy("day")))
    )
    member_checks = {
        "no_current": F.sum("current") == 0,
        "many_current": F.sum("current") > 1,
        **{name: bool_or(name) for name in row_checks},
        "overlap": F.max("valid") > 1,
        # The valid version count drops to zero once at the end of every history. Any other drop to zero starts a gap.
        "gap": expr("count_if(valid = 0 AND net < 0) > 1"),
    }
    members = date_stats.groupBy(key).agg(
        array(
            *(when(condition, name) for name, condition in member_checks.items())
        ).alias("violations"),
        F.sum("started").alias("version_count"),
    )
    return members.select(
        key, explode("violations").alias("violation"), "version_count"
    ).dropna(subset="violation")


def get_version_repairs(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return corrected rows for the versions that need repair.

    Each version must end where the next one starts, and only the last may be current.
    """
    expected = validity_columns(col("following.start_date"))
    versions_with_next = with_following(
        versions, dimension.key, version_order(dimension), ["start_date"]
    )
    needs_repair = (col("end_date") != expected["end_date"]) | (
        col("is_current") != expected["is_current"]
    )
    return (
        versions_with_next.filter(needs_repair).withColumns(expected).drop("following")
    )


def compact_versions(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Drop empty versions and merge contiguous runs of versions with identical tracked attributes.

    A merged run keeps the values of its first version and the end date of its last. ``version_count`` is the
    number of versions merged.
    """
    key = dimension.key
    surrogate_key = col(dimension.surrogate)
    nonempty_versions = filter_nonempty_versions(versions)
    # Among versions with the same start date, only the first and last can be part of a longer run. The others
    # each get their own window partition, leaving at most two rows per date in a member's window.
    same_day_groups = (
        nonempty_versions.groupBy(key, "start_date")
        .agg(
            F.min(surrogate_key).alias("_first"),
            F.max(surrogate_key).alias("_last"),
            count("*").alias("_size"),
        )
        .filter("_size > 2")
    )
    partitioned_versions = join_on_id(
        nonempty_versions, same_day_groups, [key, "start_date"]
    ).withColumn(
        "_lane",
        when(
            (surrogate_key > col("_first")) & (surrogate_key < col("_last")),
            surrogate_key,
        ),
    )
    version_window = Window.partitionBy(key, "_lane").orderBy(*version_order(dimension))
    previous_version = lag(
        struct(col("end_date").alias("day"), *dimension.tracked)
    ).over(version_window)
    continues_run = previous_version.eqNullSafe(
        struct(col("start_date").alias("day"), *dimension.tracked)
    )
    run_window = Window.partitionBy(key, "_lane", "_run")
    return (
        partitioned_versions.withColumn("_begins", ~continues_run)
        .withColumn("_run", count_if("_begins").over(version_window))
        .withColumns(
            {
                "end_date": F.max("end_date").over(run_window),
                "is_current": max_by("is_current", "start_date").over(run_window),
                "version_count": count("*").over(run_window),
            }
        )
        .filter("_begins")
        .select(*versions.columns, "version_count")
    )


def get_attribute_changes(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version and tracked attribute that differs from the member's previous version."""
    change_structs = [
        struct(
            lit(name).alias("attribute_name"),
            col(f"previous.{name}").alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in dimension.tracked
    ]
    return (
        with_previous(
            versions, dimension.key, version_order(dimension), dimension.tracked
        )
        .filter("previous IS NOT NULL")
        .select(
            dimension.surrogate,
            dimension.key,
            col("start_date").alias("changed_on"),
            inline(array(*change_structs)),
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            dimension.surrogate,
            "attribute_name",
            dimension.key,
            "changed_on",
            "old_value",
            "new_value",
        )
    )


def get_value_transitions(
    versions: DataFrame, dimension: Dimension, attribute: str
) -> DataFrame:
    """Return the versions where a member's ``attribute`` takes a new value, with the ``earlier_value``, if any.

    Versions where the attribute is null are skipped and do not count as a change.
    """
    order = version_order(dimension)
    non_null_versions = versions.select(dimension.key, *order, attribute).filter(
        isnotnull(attribute)
    )
    return (
        with_previous(non_null_versions, dimension.key, order, [attribute])
        .select(
            *non_null_versions.columns,
            col(f"previous.{attribute}").alias("earlier_value"),
        )
        .filter(~col("earlier_value").eqNullSafe(col(attribute)))
    )
