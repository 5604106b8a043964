"""Read a given set of feed files, using each file's own CSV header or JSON field names.

Names are matched case-insensitively. Missing fields are null and extra fields are passed through. A file that has
records but no key field is rejected, because curation would otherwise silently drop all of its records.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import date
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    flatten,
    forall,
    lit,
    map_keys,
    monotonically_increasing_id,
    posexplode_outer,
    transform,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from dimkit.functions.dates import epoch_micros_to_date
from dimkit.functions.documents import is_blank_json, parse_json_records, strip_bom
from dimkit.model import Feed, to_ddl
from dimkit.sources import storage

# Embedded quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    # Unless this is set, the parser drops NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Number of bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33
# Limits the size of the file lookup table broadcast for each scan.
_FILES_PER_SCAN = 20_000
_MAX_CONCURRENT_HEADER_READS = 16


class InvalidFileError(ValueError):
    """Raised when a file in a regular delivery cannot be parsed or is missing the feed's key."""


class SourceFile(NamedTuple):
    """Input file metadata. Sort order defines record precedence. ``written_at`` is in epoch microseconds."""

    written_at: int
    path: str
    uri: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def load_date(self) -> date:
        """The date of the file's ``load_date`` partition folder, falling back to its modification date."""
        partition_dates = re.findall(r"load_date=(\d{4}-\d\d-\d\d)/", self.path)
        return (
            date.fromisoformat(partition_dates[-1])
            if partition_dates
            else epoch_micros_to_date(self.written_at)
        )

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark readers treat paths as globs."""
        return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.path)

    @property
    def id_span(self) -> int:
        """The number of row IDs reserved for the file."""
        return self.size + (1 << _ROW_BITS)


def file_listing(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Return the ``SourceFile`` fields for each non-empty file at or under ``path``, without opening any files."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = (
        reader.format("binaryFile")
        .schema(schema)
        .option("recursiveFileLookup", True)
        .load(path)
    )
    return files_df.select(
        unix_micros("modificationTime"), "path", "_metadata.file_path", "length"
    )


def list_files(spark: SparkSession, path: str) -> list[SourceFile]:
    return sorted(map(SourceFile._make, file_listing(spark.read, path).collect()))


def read_files(
    spark: SparkSession,
    feed: Feed,
    files: Sequence[SourceFile],
    *,
    first_id: int = 0,
    multi_line: bool = False,
) -> DataFrame:
    """Read ``files`` into the feed's ``record_layout`` columns, followed by any extra fields.

    A missing ``load_date`` defaults to the file's load date. A missing ``row_id`` is generated from ``first_id``
    onward, increasing across and within files regardless of their size. Raises ``InvalidFileError`` if a file
    cannot be parsed or is missing the key field.
    """
    start_ids = accumulate((file.id_span for file in files), initial=first_id)
    scan_groups = defaultdict(list)
    for index, (file, start_id, names) in enumerate(
        zip(files, start_ids, _read_field_names(spark, feed, files))
    ):
        if names is None:
            continue
        if feed.delivered_key.lower() not in map(str.lower, names):
            raise InvalidFileError(
                f"{file.path} has no field {feed.delivered_key}, only {', '.join(names)}"
            )
        scan_groups[names, _is_parquet(file), index // _FILES_PER_SCAN].append(
            (file, start_id)
        )
    dfs = [
        _scan(spark, feed, group, names, multi_line)
        for (names, *_), group in scan_groups.items()
    ]
    if not dfs:
        return storage.create_small_dataframe(spark, [], feed.record_layout)
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _is_parquet(file: SourceFile) -> bool:
    return file.path.endswith(".parquet")


def _read_field_names(
    spark: SparkSession, feed: Feed, files: Sequence[SourceFile]
) -> list[tuple[str, ...] | None]:
    """Return each file's original field names, or ``None`` for a file with no records."""
    text_files = [file for file in files if not _is_parquet(file)]
    if feed.file_format == "json":
        names_by_uri = _read_json_field_names(spark, text_files) if text_files else {}
    else:
        with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
            names_by_uri = dict(
                zip(
                    (file.uri for file in text_files),
                    pool.map(partial(_read_csv_header, spark), text_files),
                )
            )
    return [
        tuple(feed.delivery_layout) if _is_parquet(file) else names_by_uri.get(file.uri)
        for file in files
    ]


def _read_csv_header(spark: SparkSession, file: SourceFile) -> tuple[str, ...] | None:
    with closing(storage.read_lines(spark, file.path)) as lines:
        non_blank_lines = (line for line in lines if line.strip())
        header = next(csv.reader(non_blank_lines), None)
        return tuple(header) if any(non_blank_lines) else None


def _read_json_documents(spark: SparkSession, files: Iterable[SourceFile]) -> DataFrame:
    """Return each file's ``_uri`` and parsed ``objects`` (null for invalid JSON), skipping blank files."""
    files_df = spark.read.format("binaryFile").load([file.pattern for file in files])
    body = strip_bom(col("content").cast("string"))
    return files_df.filter(~is_blank_json(body)).select(
        _uri(), parse_json_records(body).alias("objects")
    )


def _read_json_field_names(
    spark: SparkSession, files: Sequence[SourceFile]
) -> dict[str, tuple[str, ...]]:
    is_valid = forall("objects", lambda members: members.isNotNull())
    names = array_sort(array_distinct(flatten(transform("objects", map_keys))))
    summaries = (
        _read_json_documents(spark, files)
        .select("_uri", F.size("objects"), when(is_valid, names))
        .collect()
    )
    if invalid_uris := [uri for uri, _, names in summaries if names is None]:
        raise InvalidFileError(
            f"{invalid_uris[0]} is neither a JSON object nor an array of objects"
        )
    return {uri: tuple(names) for uri, object_count, names in summaries if object_count}


def _uri() -> Column:
    return col("_metadata.file_path").alias("_uri")


def _scan(
    spark: SparkSession,
    feed: Feed,
    files: Sequence[tuple[SourceFile, int]],
    names: Sequence[str],
    multi_line: bool,
) -> DataFrame:
    """Read files that share the same field ``names``. Each file is paired with its first row ID."""
    patterns = [file.pattern for file, _ in files]
    # Offsets cannot collide: a block has more bytes than records, and only a file's last block shares a task.
    offset = (
        col("_metadata.file_block_start")
        + monotonically_increasing_id() % (1 << _ROW_BITS)
    ).alias("_place")
    if _is_parquet(files[0][0]):
        df = (
            spark.read.schema(to_ddl(feed.archive_layout))
            .parquet(*patterns)
            .select(_uri(), offset, "*")
        )
        values = map(col, feed.archive_layout)
    elif feed.file_format == "json":
        documents_df = _read_json_documents(spark, (file for file, _ in files))
        df = documents_df.select(
            "_uri", posexplode_outer("objects").alias("_place", "members")
        )
        values = (try_element_at("members", lit(name)) for name in names)
    else:
        positional_schema = {f"field{index}": "string" for index in range(len(names))}
        reader = spark.read.schema(to_ddl(positional_schema)).options(
            **CSV_DIALECT, multiLine=multi_line
        )
        df = reader.csv(patterns).select(_uri(), offset, "*")
        values = map(col, positional_schema)
    file_metadata = [(file.uri, first_id, file.load_date) for file, first_id in files]
    lookup_df = storage.create_small_dataframe(
        spark,
        file_metadata,
        {"_uri": "string", "_first_id": "bigint", "_delivered": "date"},
    )
    return df.join(broadcast(lookup_df), "_uri", "left").select(
        *_curated_columns(feed, zip(names, values))
    )


def _curated_columns(feed: Feed, fields: Iterable[tuple[str, Column]]) -> list[Column]:
    """Return the declared columns, then any extras. Extras with names reserved by curation become ``sent_<name>``."""
    column_mapping = dict(zip(map(str.lower, feed.delivery_layout), feed.record_layout))
    sources = {name: [] for name in feed.record_layout}
    for name, value in fields:
        is_reserved = name.lower() in ("", *feed.curated_layout)
        column = column_mapping.setdefault(
            name.lower(), f"sent_{name}" if is_reserved else name
        )
        sources.setdefault(column, []).append(
            value.try_cast(feed.record_layout.get(column, "string"))
        )
    defaults = {
        "row_id": col("_first_id") + col("_place"),
        "load_date": col("_delivered"),
    }
    null_string = lit(None).cast("string")
    return [
        coalesce(*values, defaults.get(name, null_string)).alias(name)
        for name, values in sources.items()
    ]
