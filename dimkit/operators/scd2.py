"""SCD Type 2 merge logic: compute the versions that a batch opens and closes.

Each function returns only the rows to upsert by surrogate key, never the whole dimension.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    element_at,
    exists,
    inline_outer,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from dimkit.functions.dates import date_literal
from dimkit.functions.text import any_of
from dimkit.model import CLOSED, CURRENT, OPEN_END_DATE, Dimension
from dimkit.operators.joins import join_on_id, prefilter_by_batch_keys
from dimkit.operators.key_filter import prefilter_by_keys
from dimkit.operators.keys import (
    assign_dense_keys,
    max_surrogate_key,
    assign_sparse_keys,
)
from dimkit.operators.sizes import fits_broadcast, repartition_for_write
from dimkit.operators.versions import current_rows
from dimkit.sources.storage import create_parquet, scratch_folder


def validity_columns(next_start: Column) -> dict[str, Column]:
    """Return ``end_date`` and ``is_current`` for a version that ends at ``next_start``, or is open if that is null."""
    return {
        "end_date": coalesce(next_start, date_literal(OPEN_END_DATE)),
        "is_current": when(next_start.isNull(), CURRENT).otherwise(CLOSED),
    }


def open_versions(
    members: DataFrame,
    dimension: Dimension,
    start_date: Column,
    after: Column | int = 0,
    dense: bool = False,
) -> DataFrame:
    """Create one current version per row of ``members``, with surrogate keys greater than ``after``.

    If ``dense`` is true, the keys are consecutive and follow business key order.
    """
    if dense:
        keyed = assign_dense_keys(members, dimension.surrogate, [dimension.key], after)
    else:
        keyed = assign_sparse_keys(members, dimension.surrogate, after)
    return keyed.select(
        dimension.surrogate,
        *members.columns,
        start_date.alias("start_date"),
        date_literal(OPEN_END_DATE).alias("end_date"),
        lit(CURRENT).alias("is_current"),
    )


def close_versions(versions: DataFrame, run_date: date) -> DataFrame:
    return versions.withColumns(
        {"end_date": date_literal(run_date), "is_current": lit(CLOSED)}
    )


def compare_members(
    batch: DataFrame,
    current: DataFrame,
    dimension: Dimension,
    null_safe: bool | Collection[str] = False,
) -> DataFrame:
    """Return a ``changed`` flag per member of ``batch`` with current rows, true if it differs from any of them.

    A change to or from null only counts for the attributes in ``null_safe``; ``True`` means all of them.
    """
    incoming = batch.select(dimension.key, struct(*dimension.tracked).alias("_other"))
    changed = count_if(_tracked_columns_differ(dimension, null_safe)) > 0
    return (
        join_on_id(current, incoming, dimension.key, "inner")
        .groupBy(dimension.key)
        .agg(changed.alias("changed"))
    )


def find_affected_members(
    batch: DataFrame,
    current: DataFrame,
    dimension: Dimension,
    null_safe: bool | Collection[str] = False,
) -> DataFrame:
    """Return the members of ``batch`` that are new, have changed, or have multiple current rows (``_several``).

    ``_other`` holds the latest current row. Each side is shuffled once, and each task emits at most two current
    rows per member.
    """
    newest_first = Window.partitionBy(dimension.key).orderBy(desc(dimension.surrogate))
    latest_current = (
        current.withColumn("_rank", row_number().over(newest_first))
        .filter("_rank <= 2")
        .withColumn("_several", lead("_rank").over(newest_first).isNotNull())
        .filter("_rank = 1")
        .select(dimension.key, "_several", struct(*current.columns).alias("_other"))
    )
    joined = batch.join(latest_current, dimension.key, "left").fillna(
        {"_several": False}
    )
    return joined.filter(
        isnull("_other")
        | col("_several")
        | _tracked_columns_differ(dimension, null_safe)
    )


def compute_merge_changes(
    versions: DataFrame | None,
    batch: DataFrame,
    dimension: Dimension,
    run_date: date,
    *,
    null_safe: bool | Collection[str] = False,
    dense: bool = False,
    after: Column | None = None,
    scratch: str | None = None,
) -> DataFrame:
    """Return the versions to close and open on ``run_date`` for a batch with one row per member.

    Members missing from the batch are unchanged, and attributes that are not stored yet are treated as null.
    ``versions`` is ``None`` on the initial load. ``after`` is the highest surrogate key in use, for callers that can
    get it more cheaply. Closed versions are not compared, and for a small batch the dimension is not shuffled at all.
    A large batch is compared eagerly, and the result is materialized in the new folder ``scratch``.
    """
    batch, start_date = batch.select(*dimension.member_columns), date_literal(run_date)
    if versions is None:
        return open_versions(batch, dimension, start_date, dense=dense)
    current = current_rows(versions)
    if new_cols := [
        name for name in dimension.member_columns if name not in versions.columns
    ]:
        current = current.withColumns(
            {name: lit(None).cast(batch.schema[name].dataType) for name in new_cols}
        )
    if fits_broadcast(batch):
        superseded, new_or_changed = _diff_against_all_current_rows(
            batch, current, dimension, null_safe
        )
    else:
        scratch = scratch or scratch_folder(batch.sparkSession, "merge")
        superseded, new_or_changed = _diff_against_latest_row(
            batch, current, dimension, null_safe, scratch
        )
    closed = close_versions(superseded, run_date)
    after = max_surrogate_key(versions, dimension.surrogate) if after is None else after
    opened = open_versions(new_or_changed, dimension, start_date, after, dense)
    return closed.unionByName(opened, allowMissingColumns=True)


def compute_sequential_changes(
    versions: DataFrame, records: DataFrame, dimension: Dimension
) -> DataFrame:
    """Compute in one pass the versions that ``compute_merge_changes`` would close and open for successive batches.

    ``records`` has one row per member and ``load``, which orders the batches, with the ``start_date`` of its version.
    Extra columns are passed through. One task holds all of a member's rows, so the number of loads must be bounded.
    """
    key = dimension.key
    current = prefilter_by_batch_keys(current_rows(versions), records, key)
    # A value differs from at least one current row if it differs from their minimum or maximum.
    bounds = (
        struct(*(agg_fn(name).alias(name) for name in dimension.tracked))
        for agg_fn in (F.min, F.max)
    )
    stored = current.groupBy(key).agg(array(*bounds).alias("_stored"))
    sorted_records = sort_array(
        collect_list(struct("load", *records.drop(key, "load").columns))
    )

    def append_if_changed(acc: Column, record: Column) -> Column:
        def differs(other: Column) -> Column:
            return any_of(record[name] != other[name] for name in dimension.tracked)

        differs_from_stored = isnull("_stored") | exists("_stored", differs)
        changed = when(size(acc) > 0, differs(element_at(acc, -1))).otherwise(
            differs_from_stored
        )
        return when(changed, array_append(acc, record)).otherwise(acc)

    members = (
        records.groupBy(key)
        .agg(sorted_records.alias("_records"))
        .join(stored, key, "left")
    )
    changes = members.select(
        key,
        inline_outer(
            aggregate("_records", F.slice("_records", 1, 0), append_if_changed)
        ),
    )
    changes = changes.dropna(subset="load")
    end_dates = changes.groupBy(key).agg(min_by("start_date", "load").alias("_end"))
    closed = (
        join_on_id(current, end_dates, key, "inner")
        .withColumns(validity_columns(col("_end")))
        .drop("_end")
    )
    dated = changes.withColumns(
        validity_columns(
            lead("start_date").over(Window.partitionBy(key).orderBy("load"))
        )
    )
    max_key = max_surrogate_key(versions, dimension.surrogate)
    opened = assign_sparse_keys(
        dated.sortWithinPartitions(key, "load"), dimension.surrogate, max_key
    )
    return closed.unionByName(opened.drop("load"), allowMissingColumns=True)


def expire_missing_members(
    versions: DataFrame, snapshot: DataFrame, dimension: Dimension, run_date: date
) -> DataFrame:
    """Close and return the current versions of members missing from ``snapshot``.

    An empty snapshot expires nothing, as it more likely means a failed extract than the deletion of every member.
    """
    ids = snapshot.select(dimension.key).dropna()
    missing = join_on_id(
        current_rows(versions), ids.distinct(), dimension.key, "left_anti"
    )
    return close_versions(missing.filter(lit(not ids.isEmpty())), run_date)


def compute_type1_updates(
    versions: DataFrame,
    batch: DataFrame,
    dimension: Dimension,
    attributes: Collection[str],
) -> DataFrame:
    """Overwrite ``attributes`` with the batch's non-null values and return the changed versions, current or closed."""
    incoming = batch.select(dimension.key, struct(*attributes).alias("_new"))
    updates = {name: coalesce(f"_new.{name}", name) for name in attributes}
    differs = any_of(~value.eqNullSafe(col(name)) for name, value in updates.items())
    return (
        join_on_id(versions, incoming, dimension.key, "inner", differs)
        .withColumns(updates)
        .drop("_new")
    )


def build_history_from_deliveries(
    records: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build the full dimension in one pass, from one record per member and ``load_date``.

    This is equivalent to merging the deliveries sequentially with null-safe comparison. A member's window
    holds at most one row per delivery.
    """
    member_window = Window.partitionBy(dimension.key).orderBy("start_date")
    tracked_values = struct(*dimension.tracked)
    versions = (
        records.select(*dimension.member_columns, col("load_date").alias("start_date"))
        .withColumn(
            "_repeats",
            lag(tracked_values).over(member_window).eqNullSafe(tracked_values),
        )
        .filter("NOT _repeats")
        .withColumns(validity_columns(lead("start_date").over(member_window)))
        .sortWithinPartitions(dimension.key, "start_date")
    )
    return assign_sparse_keys(versions, dimension.surrogate).select(*dimension.layout)


def _tracked_columns_differ(
    dimension: Dimension, null_safe: bool | Collection[str]
) -> Column:
    null_safe_cols = dimension.tracked if null_safe is True else null_safe or ()

    def differs(name: str) -> Column:
        left, right = col(name), col(f"_other.{name}")
        return ~left.eqNullSafe(right) if name in null_safe_cols else left != right

    return any_of(map(differs, dimension.tracked))


def _diff_against_all_current_rows(
    batch: DataFrame,
    current: DataFrame,
    dimension: Dimension,
    null_safe: bool | Collection[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the current rows that ``batch`` supersedes, and its new or changed members. Reads both sides twice."""
    compared = compare_members(batch, current, dimension, null_safe)
    if fits_broadcast(batch):
        compared = broadcast(compared)
    superseded = join_on_id(
        current, compared.filter("changed"), dimension.key, "left_semi"
    )
    new_or_changed = batch.join(
        compared.filter("NOT changed"), dimension.key, "left_anti"
    )
    return repartition_for_write(superseded, dimension.surrogate), new_or_changed


def _diff_against_latest_row(
    batch: DataFrame,
    current: DataFrame,
    dimension: Dimension,
    null_safe: bool | Collection[str],
    scratch: str,
) -> tuple[DataFrame, DataFrame]:
    """Like ``_diff_against_all_current_rows``, but fall back to it only for members with multiple current rows."""
    affected = create_parquet(
        find_affected_members(batch, current, dimension, null_safe),
        f"{scratch}/touched",
    )
    resolved = affected.filter("NOT _several")
    ambiguous = affected.filter("_several").select(*batch.columns)
    superseded = resolved.dropna(subset="_other").select("_other.*")
    new_or_changed = resolved.select(*batch.columns)
    if ambiguous.isEmpty():
        return superseded, new_or_changed
    candidates = repartition_for_write(
        prefilter_by_keys(current, ambiguous, [dimension.key]), dimension.surrogate
    )
    fallback = _diff_against_all_current_rows(
        ambiguous,
        create_parquet(candidates, f"{scratch}/several"),
        dimension,
        null_safe,
    )
    return superseded.unionByName(fallback[0]), new_or_changed.unionByName(fallback[1])
