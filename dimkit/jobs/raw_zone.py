"""Land, read and archive files in the unprocessed raw zone.

Files land at ``<raw zone>/unprocessed/feed=<feed>/<file_id>.txt``. A register with one row per file stores
the original file name and landing time, so files with the same name never collide. Each file is moved, unchanged,
to the same relative path under ``processed``, ``duplicate`` or ``rejected``, and the ``manifest`` table records
its destination.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    min_by,
    sha2,
    struct,
    substring_index,
    to_date,
    url_encode,
    when,
)

from dimkit.functions.documents import parse_json_items
from dimkit.functions.text import first_matching_name
from dimkit.model import FEEDS, Feed
from dimkit.operators.joins import join_on_id
from dimkit.sources import storage
from dimkit.sources.file_tasks import move_files, with_file_sizes, write_files
from dimkit.sources.landed_files import read_csv_files, read_json_files
from dimkit.sources.versioned_table import VersionedTable

UNPROCESSED = "unprocessed"
REGISTER_COLUMNS = ("file_id", "feed", "file_name", "landed_at")


def unprocessed_folder(raw_zone: str, feed: Feed) -> str:
    return f"{raw_zone}/{UNPROCESSED}/feed={feed.name}"


def extract_file_id(file_name_col: str) -> Column:
    """Extract ``file_id`` from a column of raw zone file names."""
    return substring_index(file_name_col, ".", 1).try_cast("bigint").alias("file_id")


def land_files(files: DataFrame, raw_zone: str) -> None:
    """Write rows of ``file_id``, ``feed`` and ``body`` as files in the unprocessed zone."""
    for feed in FEEDS:
        storage.make_folder(files.sparkSession, unprocessed_folder(raw_zone, feed))
    write_files(files.withColumn("path", _zone_file_path(lit(UNPROCESSED))), raw_zone)


def archive_files(
    spark: SparkSession,
    raw_zone: str,
    register: DataFrame,
    process: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Archive the files in ``register`` that are not yet in the manifest, and return the full manifest.

    Empty files and invalid JSON are rejected. A file is a duplicate if its feed already sent identical bytes,
    in this run or a previous one. The register rows of the remaining files are passed to ``process`` before any
    of them move, and are passed again on retry if the run fails before the manifest commit. Files move only after
    that commit, and each run first completes the previous run's moves, so an interruption never loses or
    duplicates a file. Registered files that have not arrived are left for a later run.
    """
    manifest = VersionedTable(spark, f"{raw_zone}/manifest")
    pending_df = register.select(*REGISTER_COLUMNS)
    processed_df = None
    if manifest.exists:
        _move_to_zones(manifest, raw_zone)
        pending_df = pending_df.join(manifest.read(), "file_id", "left_anti")
        processed_df = manifest.read().filter("zone = 'processed'")
    with storage.scratch_space(spark, "archive") as scratch_dir:
        arrived_df = storage.create_parquet(
            _inspect_files(spark, raw_zone, pending_df), f"{scratch_dir}/arrived"
        )
        if not manifest.exists or not arrived_df.isEmpty():
            assignments_df = _assign_zones(arrived_df, processed_df)
            if process:
                process(
                    assignments_df.filter("zone = 'processed'").select(
                        *REGISTER_COLUMNS
                    )
                )
            manifest.append(assignments_df)
            _move_to_zones(manifest, raw_zone)
    return manifest.read()


def read_unprocessed_records(
    spark: SparkSession,
    feed: Feed,
    raw_zone: str,
    files: DataFrame,
    rejoin: str | None = None,
) -> DataFrame:
    """Read a feed's records from the given unprocessed files.

    ``row_id`` orders records by landing time and position in the file. ``unsound`` flags ragged lines and
    corrupt files, whose values are unreliable. See ``read_csv_files`` for ``rejoin``.
    """
    folder = unprocessed_folder(raw_zone, feed)
    storage.make_folder(spark, folder)
    if feed.file_format == "json":
        records_df = read_json_files(spark, feed, folder).withColumnRenamed(
            "corrupt", "unsound"
        )
    else:
        records_df = read_csv_files(
            spark, feed, folder, rejoin=rejoin
        ).withColumnRenamed("ragged", "unsound")
    file_metadata_df = files.select(
        _stored_name().alias("file_name"), "file_id", "landed_at"
    )
    return join_on_id(records_df, file_metadata_df, "file_name", "inner").select(
        *feed.columns,
        to_date("landed_at").alias("load_date"),
        struct("landed_at", "file_id", "position").alias("row_id"),
        "unsound",
    )


def _stored_name() -> Column:
    return concat("file_id", lit(".txt"))


def _zone_file_path(zone: Column) -> Column:
    return format_string("%s/feed=%s/%s", zone, url_encode("feed"), _stored_name())


def _inspect_files(spark: SparkSession, raw_zone: str, waiting: DataFrame) -> DataFrame:
    """Return the size, digest and validity of each landed file. File contents are read once and never shuffled."""
    binary_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{raw_zone}/{UNPROCESSED}")
    )
    json_feed_pattern = "|".join(
        feed.name for feed in FEEDS if feed.file_format == "json"
    )
    is_json_feed = col("path").rlike(rf"/feed=({json_feed_pattern})/[^/]+\z")
    digests_df = binary_df.select(
        extract_file_id("_metadata.file_name"),
        sha2("content", 256).alias("digest"),
        (
            ~is_json_feed
            | parse_json_items(col("content").cast("string"), "string").isNotNull()
        ).alias("sound"),
    )
    # Spark's scan skips empty files, so the file size is needed to distinguish them from missing files.
    sizes_df = with_file_sizes(
        waiting.withColumn("path", _zone_file_path(lit(UNPROCESSED))), raw_zone
    ).drop("path")
    inspected_df = sizes_df.join(digests_df, "file_id", "left").fillna({"sound": False})
    return inspected_df.filter("size_bytes = 0 OR digest IS NOT NULL")


def _assign_zones(files: DataFrame, processed_df: DataFrame | None) -> DataFrame:
    """Assign each file a zone. Deduplication prefers a previously processed file, then the earliest to land."""
    candidates_df = files.filter("sound").select(
        "digest", "feed", "landed_at", "file_id", lit(True).alias("is_new")
    )
    if processed_df is not None:
        candidates_df = candidates_df.union(
            processed_df.select("digest", "feed", "landed_at", "file_id", lit(False))
        )
    first_files_df = candidates_df.groupBy("digest", "feed").agg(
        min_by("file_id", struct("is_new", "landed_at", "file_id")).alias("first_id")
    )
    is_duplicate = col("first_id") != col("file_id")
    return join_on_id(files, first_files_df, ["digest", "feed"]).select(
        *REGISTER_COLUMNS,
        first_matching_name(
            {"rejected": ~col("sound"), "duplicate": is_duplicate}, "processed"
        ).alias("zone"),
        when(is_duplicate, col("first_id")).alias("duplicate_of"),
        "size_bytes",
        "digest",
    )


def _move_to_zones(manifest: VersionedTable, raw_zone: str) -> None:
    assignments_df = manifest.written_by(manifest.head)
    moves_df = assignments_df.withColumns(
        {
            "source": _zone_file_path(lit(UNPROCESSED)),
            "path": _zone_file_path(col("zone")),
        }
    )
    move_files(moves_df, raw_zone)
