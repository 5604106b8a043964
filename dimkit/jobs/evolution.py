"""Schema evolution for dimensions whose source systems add or rename fields.

* Field names are matched ignoring case and punctuation, and through a mapping of known renames.
* Any other field is added as a string column to the curated table and the dimension. Older versions read as
  null in that column; no data is rewritten.
* A new or changed value in an added column creates a new version. A missing value keeps the existing one, since
  not every source sends every field.
* Corrupt files are listed in ``<curated table>_set_aside``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    get,
    length,
    lit,
    lower,
    map_entries,
    map_from_arrays,
    max_by,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
)

from dimkit.functions.dates import date_literal, start_of_day
from dimkit.jobs.dimensions import open_dimension_table, merge_batch
from dimkit.jobs.progress import build_progress
from dimkit.model import ARRIVAL_ORDER, DIM_PROPERTY, LISTINGS, Dimension, Feed
from dimkit.operators.curation import curate
from dimkit.operators.joins import prefilter_by_batch_keys
from dimkit.operators.versions import get_current_versions
from dimkit.sources.landed_files import parse_json_objects, read_whole_files
from dimkit.sources.storage import create_parquet, replace_parquet, scratch_space
from dimkit.sources.versioned_table import Commit

# Alternative names that source systems have used for declared listing fields.
LISTING_RENAMES = {"listedOn": "listing_date"}


def load_listing_files(
    spark: SparkSession,
    input_path: str,
    curated_path: str,
    dimension_path: str,
    run_date: date,
) -> Commit | None:
    """Curate a directory of JSON listing files and merge it into the property dimension, including extra fields.

    Records are ordered by file name.
    """
    objects = parse_json_objects(read_whole_files(spark, input_path)).withColumns(
        {"load_date": date_literal(run_date), "row_id": struct("file_name", "position")}
    )
    return load_evolving_dimension(
        spark,
        DIM_PROPERTY,
        LISTINGS,
        objects,
        curated_path,
        dimension_path,
        run_date,
        renames=LISTING_RENAMES,
    )


def load_evolving_dimension(
    spark: SparkSession,
    dimension: Dimension,
    feed: Feed,
    objects: DataFrame,
    curated_path: str,
    dimension_path: str,
    run_date: date,
    *,
    renames: Mapping[str, str] | None = None,
) -> Commit | None:
    """Curate and merge a batch that may contain undeclared fields. Multiple batches may share a ``run_date``.

    ``objects`` holds each record's fields in the ``members`` string map, plus ``load_date`` and ``row_id`` for
    ordering. ``renames`` maps source field names to declared or added columns.
    """
    table = open_dimension_table(spark, dimension, dimension_path)
    progress = build_progress(table, run_date)
    existing_extras = (
        [name for name in table.head.layout if name not in dimension.layout]
        if table.exists
        else []
    )
    aliases = {
        **{name: name for name in [*feed.columns, *existing_extras]},
        **{field.delivered: field.name for field in feed.fields},
        **(renames or {}),
    }
    reserved = [*dimension.layout, *ARRIVAL_ORDER, feed.audit_column]
    with scratch_space(spark, "objects") as scratch_dir:
        objects = create_parquet(
            objects.select(*ARRIVAL_ORDER, "members"), f"{scratch_dir}/parsed"
        )
        new_columns = _find_new_columns(
            objects.select(_normalise_entries(aliases, reserved)),
            [*feed.columns, *existing_extras],
        )
        extra_columns = [*existing_extras, *new_columns]
        entries = objects.select(
            *ARRIVAL_ORDER,
            _normalise_entries(
                {name: name for name in new_columns} | aliases, reserved
            ),
        )
        records = _pivot_entries(entries, [*feed.columns, *extra_columns])
        curated = replace_parquet(
            curate(records, feed, start_of_day("load_date")), curated_path
        )
        replace_parquet(
            objects.filter("members IS NULL").drop("members"),
            f"{curated_path}_set_aside",
        )
    batch = (
        _fill_from_stored_values(curated, table.read(), dimension, existing_extras)
        if existing_extras
        else curated
    )
    evolved_dimension = replace(dimension, tracked=(*dimension.tracked, *extra_columns))
    return merge_batch(
        table, evolved_dimension, batch, run_date, progress, null_safe=extra_columns
    )


def _to_snake_case(field_name: Column) -> Column:
    """Convert a field name to snake case, keeping only letters, digits and inner underscores."""
    words = regexp_replace(
        field_name, r"(?<=[\p{Ll}\p{N}])(?=\p{Lu})|[^\p{L}\p{N}]+", "_"
    )
    return lower(btrim(words, lit("_")))


def _strip_underscores(name: Column) -> Column:
    return F.replace(name, lit("_"))


def _normalise_entries(aliases: Mapping[str, str], reserved: Sequence[str]) -> Column:
    """Return a record's fields as (name, value) structs, with each name resolved to its target column."""
    normalised_aliases = {
        "".join(filter(str.isalnum, alias)).lower(): name
        for alias, name in aliases.items()
    }
    alias_map = map_from_arrays(
        lit(list(normalised_aliases)), lit(list(normalised_aliases.values()))
    )

    def normalise_entry(entry: Column) -> Column:
        name = _to_snake_case(entry["key"])
        safe_name = when(
            name.isin("", *reserved), concat(lit("sent_"), name)
        ).otherwise(name)
        column = coalesce(
            *(
                try_element_at(alias_map, _strip_underscores(key))
                for key in (name, safe_name)
            ),
            safe_name,
        )
        return struct(column.alias("name"), entry["value"].alias("value"))

    return transform(map_entries("members"), normalise_entry).alias("entries")


def _find_new_columns(entries: DataFrame, known_columns: Sequence[str]) -> list[str]:
    """Return one column name per new field, most frequent first, using the spelling with the most words."""
    names = entries.select(explode_outer("entries.name").alias("name")).filter(
        ~col("name").isin(*known_columns)
    )
    canonical_name = max_by("name", struct(length("name"), "name"))
    fields = names.groupBy(_strip_underscores(col("name"))).agg(
        -count("*"), canonical_name
    )
    return [name for _, name in sorted(row[1:] for row in fields.collect())]


def _pivot_entries(entries: DataFrame, columns: Sequence[str]) -> DataFrame:
    def get_first_non_null(name: Column) -> Column:
        matches = F.filter(
            "entries",
            lambda entry: (entry["name"] == name) & entry["value"].isNotNull(),
        )
        return get(matches, 0)["value"]

    return entries.select(
        *ARRIVAL_ORDER, *(get_first_non_null(lit(name)).alias(name) for name in columns)
    )


def _fill_from_stored_values(
    batch: DataFrame, versions: DataFrame, dimension: Dimension, columns: list[str]
) -> DataFrame:
    current = get_current_versions(
        prefilter_by_batch_keys(versions, batch, dimension.key), dimension
    )
    existing = current.select(dimension.key, struct(*columns).alias("_stored"))
    coalesced_columns = {name: coalesce(name, f"_stored.{name}") for name in columns}
    return (
        batch.join(existing, dimension.key, "left")
        .withColumns(coalesced_columns)
        .drop("_stored")
    )
