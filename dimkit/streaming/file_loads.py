"""Merge raw broker files into the dimension as they land, treating each file as a separate load."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    expr,
    format_string,
    lit,
    regexp_replace,
    right,
    timestamp_diff,
)

from dimkit.functions.dates import epoch_micros_to_date
from dimkit.model import BROKERS, DIM_BROKER
from dimkit.operators.curation import filter_keyed_records
from dimkit.operators.dedupe import get_latest_per_key
from dimkit.operators.scd2 import compute_sequential_changes
from dimkit.session import settings
from dimkit.sources.landed_files import read_csv_files
from dimkit.sources.sent_files import SourceFile
from dimkit.sources.storage import create_parquet, scratch_space, create_small_dataframe
from dimkit.streaming.arrivals import arrivals, get_original_name
from dimkit.streaming.bookmarks import MicroBatch, process_available

_LANDING_PREFIX_PATTERN = re.compile(r"at(-?\d+)_id(-?\d+)_")
# Spark's default open cost is 4 MB per file, which would limit each task to 32 files no matter how small they are.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "128k"}


def add_landing_prefix(landed_at: Column, file_id: Column, file_name: Column) -> Column:
    """Return the sanitized file name, prefixed with the file's landing time and id."""
    epoch_micros = timestamp_diff(
        "microsecond", expr("timestamp_ntz'1970-01-01'"), landed_at
    )
    sanitized_name = regexp_replace(right(file_name, lit(100)), r"[^\w.]", "-")
    return format_string("at%d_id%d_%s", epoch_micros, file_id, sanitized_name)


def load_broker_files(
    spark: SparkSession,
    landing_path: str,
    processed_path: str,
    bookmark_path: str,
    dimension_path: str,
    files_per_commit: int = 10_000,
) -> None:
    """Merge each landed broker file into the dimension as a separate load, and move it to ``processed_path``.

    Files are applied in landing order, even if their date, name or content was seen before. Each version starts on its
    file's landing date and stores its ``file_id``. Both are parsed from names like ``at<microseconds>_id<id>_...``;
    other files use their modification time and have no id. The resulting versions do not depend on the number of files
    per run or on ``files_per_commit``, which limits how many records of a single broker a task has to hold.
    """

    def merge_batch(batch: MicroBatch) -> None:
        table = batch.table(dimension_path, DIM_BROKER.surrogate)
        files = sorted(batch.files[BROKERS], key=_landing_sort_key)
        for start in range(
            table.progress.get("files", 0) if batch.is_in(table) else 0,
            len(files),
            files_per_commit,
        ):
            end = start + files_per_commit
            with scratch_space(batch.spark, "loads") as scratch_dir:
                records = create_parquet(
                    _read_latest_records_per_file(batch.spark, files[start:end]),
                    f"{scratch_dir}/lines",
                )
                changes = compute_sequential_changes(
                    table.read_or_empty(DIM_BROKER.layout), records, DIM_BROKER
                )
                table.upsert(changes, {**batch.progress, "files": end}, distinct=True)

    with arrivals(spark, landing_path, processed_path) as staging_path, settings(
        spark, _SMALL_FILES_CONF
    ):
        process_available(spark, {BROKERS: staging_path}, bookmark_path, merge_batch)


def _landing_sort_key(file: SourceFile) -> tuple[int, ...]:
    """Return the file's landing time in epoch microseconds, followed by its id if it has one."""
    prefix_match = _LANDING_PREFIX_PATTERN.match(get_original_name(file.name))
    return (
        tuple(map(int, prefix_match.groups())) if prefix_match else (file.written_at,)
    )


def _read_latest_records_per_file(
    spark: SparkSession, files: Sequence[SourceFile]
) -> DataFrame:
    """Read the last record per broker and file, adding the file's index (``load``), ``start_date`` and ``file_id``."""
    file_metadata = []
    for load_index, file in enumerate(files):
        landed_at, file_id, *_ = *_landing_sort_key(file), None
        file_metadata.append(
            (
                file.uri.rpartition("/")[2],
                load_index,
                epoch_micros_to_date(landed_at),
                file_id,
            )
        )
    schema = {
        "file_name": "string",
        "load": "bigint",
        "start_date": "date",
        "file_id": "bigint",
    }
    records = filter_keyed_records(
        read_csv_files(spark, BROKERS, [file.pattern for file in files]), BROKERS
    )
    latest = get_latest_per_key(
        records, ["file_name", BROKERS.key], ["position"]
    ).select("file_name", *BROKERS.columns)
    return latest.join(
        broadcast(create_small_dataframe(spark, file_metadata, schema)), "file_name"
    ).drop("file_name")
