"""Record-level lineage that tracks the curation outcome of every record in the source files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    col,
    get,
    isnull,
    lower,
    map_filter,
    map_values,
    sha2,
    size,
    struct,
)

from dimkit.functions.text import first_matching_name
from dimkit.jobs.raw_zone import extract_file_id, unprocessed_folder
from dimkit.model import FEEDS, Feed
from dimkit.operators.curation import trimmed
from dimkit.operators.joins import join_on_id
from dimkit.sources import storage
from dimkit.sources.landed_files import (
    parse_json_objects,
    read_csv_files,
    read_whole_files,
)
from dimkit.sources.versioned_table import read_table


def trace_records(
    spark: SparkSession, raw_zone: str, register_path: str, lineage_path: str
) -> DataFrame:
    """Write and return a lineage table with the curation ``outcome`` of each record in the unprocessed raw zone.

    The outcome is the first match among ``resent_file`` (the feed already sent a byte-identical file),
    ``no_key_column`` (the file lacks the key field), ``null_key``, ``superseded`` (a later record has the same id,
    ignoring re-sent files) and ``kept``. Records are ordered by landing time, file id and ``record_no``.
    ``kept_file_id`` and ``kept_record_no`` identify the record that survives deduplication for each id.
    Ragged CSV lines count as records; corrupt JSON documents produce none.
    """
    folders = [unprocessed_folder(raw_zone, feed) for feed in FEEDS]
    for folder in folders:
        storage.make_folder(spark, folder)
    with storage.scratch_space(spark, "lineage") as scratch_dir:
        parsed_df = reduce(
            DataFrame.union,
            (_records(spark, feed, folder) for feed, folder in zip(FEEDS, folders)),
        )
        records_df = storage.create_parquet(
            parsed_df.hint("rebalance", "file_id"), f"{scratch_dir}/records"
        )
        key_flags_df = records_df.groupBy("file_id").agg(
            bool_or("keyed").alias("keyed")
        )
        files_df = _with_resent_flag(
            read_whole_files(spark, folders), read_table(spark, register_path)
        ).join(key_flags_df, "file_id")
        files_df = storage.create_parquet(files_df, f"{scratch_dir}/files")
        enriched_df = join_on_id(records_df.drop("keyed"), files_df, "file_id", "inner")
        return storage.replace_parquet(_with_outcomes(enriched_df), lineage_path)


def _records(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Return each record's location, ``natural_id`` and ``keyed`` flag (whether the key field is present)."""
    if feed.file_format == "json":
        key_values = map_values(
            map_filter(
                "members", lambda name, _: lower(name) == feed.delivered_key.lower()
            )
        )
        objects_df = parse_json_objects(read_whole_files(spark, folder)).dropna(
            subset="members"
        )
        records_df = objects_df.withColumns(
            {feed.key: get(array_compact(key_values), 0), "keyed": size(key_values) > 0}
        )
    else:
        records_df = trimmed(read_csv_files(spark, feed, folder), feed)
    record_no = (col("position").cast("bigint") + 1).alias("record_no")
    return records_df.select(
        extract_file_id("file_name"),
        record_no,
        col(feed.key).alias("natural_id"),
        "keyed",
    )


def _with_resent_flag(contents_df: DataFrame, register_df: DataFrame) -> DataFrame:
    digests_df = contents_df.select(
        extract_file_id("file_name"), sha2("body", 256).alias("digest")
    )
    files_df = digests_df.join(
        register_df.select("file_id", "feed", "landed_at"), "file_id"
    )
    first_files_df = files_df.groupBy("digest", "feed").agg(
        F.min(struct("landed_at", "file_id"))["file_id"].alias("first_id")
    )
    is_resent = (col("file_id") != col("first_id")).alias("resent")
    return join_on_id(files_df, first_files_df, ["digest", "feed"], "inner").select(
        "file_id", "feed", "landed_at", is_resent
    )


def _with_outcomes(records_df: DataFrame) -> DataFrame:
    sort_key = struct("landed_at", "file_id", "record_no")
    latest_df = (
        records_df.filter("NOT resent")
        .groupBy("natural_id", "feed")
        .agg(F.max(sort_key).alias("kept"))
    )
    outcome_conditions = {
        "resent_file": col("resent"),
        "no_key_column": ~col("keyed"),
        "null_key": isnull("natural_id"),
        "superseded": sort_key < col("kept"),
    }
    return join_on_id(records_df, latest_df, ["natural_id", "feed"]).select(
        "file_id",
        "record_no",
        "feed",
        "natural_id",
        first_matching_name(outcome_conditions, "kept").alias("outcome"),
        col("kept.file_id").alias("kept_file_id"),
        col("kept.record_no").alias("kept_record_no"),
    )
