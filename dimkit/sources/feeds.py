"""Read and write a feed's regular deliveries.

A feed is read from source CSV or JSON files, or from its Parquet archive (a path ending in ``.parquet``).
A folder may be partitioned by delivery, with subfolders named ``load_date=YYYY-MM-DD``. Every reader returns the
business fields as strings under their curated names, plus the ordering columns ``load_date`` and ``row_id``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
)

from dimkit.functions.dates import date_literal
from dimkit.model import Feed, to_ddl, quoted
from dimkit.sources import storage
from dimkit.sources.sent_files import CSV_DIALECT, list_files, read_files

_DELIVERY_PREFIX = "load_date="
_RECORDS_PER_CSV_FILE = 1_000_000
_RECORDS_PER_JSON_FILE = 20_000


def is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def archive_path(raw_zone: str, feed: Feed) -> str:
    return f"{raw_zone}/{feed.archive_table}.parquet"


def feed_path(spark: SparkSession, raw_zone: str, feed: Feed) -> str:
    """Return the feed's folder in the raw zone if it exists, otherwise the path of its archive table."""
    folder = f"{raw_zone}/{feed.name}"
    return folder if storage.exists(spark, folder) else archive_path(raw_zone, feed)


def delivery_folder(path: str, load_date: date) -> str:
    return f"{path}/{_DELIVERY_PREFIX}{load_date.isoformat()}"


def list_landed_deliveries(spark: SparkSession, path: str) -> list[date]:
    """Return the dates of the ``load_date`` partitions in ``path``, in order."""
    partitions = [
        name
        for name in storage.list_names(spark, path)
        if name.startswith(_DELIVERY_PREFIX)
    ]
    return [
        date.fromisoformat(name.removeprefix(_DELIVERY_PREFIX)) for name in partitions
    ]


def list_deliveries(
    spark: SparkSession, feed: Feed, path: str, *, multi_line: bool = False
) -> list[date]:
    """Return a feed's delivery dates in order. Records are scanned only if the feed is unpartitioned."""
    if partition_dates := list_landed_deliveries(spark, path):
        return partition_dates
    dates = (
        read_feed(spark, feed, path, multi_line=multi_line)
        .select("load_date")
        .distinct()
    )
    return sorted(row.load_date for row in dates.collect())


def compute_delivery_fingerprints(
    spark: SparkSession, feed: Feed, path: str, *, multi_line: bool = False
) -> dict[date, str]:
    """Compute a short fingerprint of each delivery for change detection.

    Partitioned feeds use file names, sizes and modification times. Records are scanned only for unpartitioned feeds.
    """
    if not (partition_dates := list_landed_deliveries(spark, path)):
        return compute_delivery_checksums(
            read_feed(spark, feed, path, multi_line=multi_line)
        )
    file_stats = defaultdict(list)
    for file in list_files(spark, path):
        file_stats[file.load_date].append(
            (file.path.rpartition(_DELIVERY_PREFIX)[2], file.size, file.written_at)
        )
    return {
        day: sha256(repr(file_stats[day]).encode()).hexdigest()[:16]
        for day in partition_dates
        if file_stats[day]
    }


def compute_delivery_checksums(records: DataFrame) -> dict[date, str]:
    """Compute an order-independent checksum of each delivery's records."""
    row_struct = struct(*map(quoted, records.drop("row_id").columns))
    checksums = records.groupBy("load_date").agg(
        F.sum(xxhash64(to_json(row_struct)).cast("decimal(20,0)"))
    )
    return {
        day: f"{int(checksum) % 2**64:016x}" for day, checksum in checksums.collect()
    }


def split_deliveries(records: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each delivery's date and records, in date order.

    ``records`` is materialized once so each delivery reads only its partition. Files are deleted when iteration ends.
    """
    spark = records.sparkSession
    with storage.scratch_space(spark, "deliveries") as temp_dir:
        records.write.partitionBy("load_date").mode("append").parquet(temp_dir)
        reader = spark.read.schema(records.drop("load_date").schema)
        for day in list_landed_deliveries(spark, temp_dir):
            yield day, reader.parquet(delivery_folder(temp_dir, day))


def read_feed(
    spark: SparkSession, feed: Feed, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Read a feed's records from a file or folder. See ``sent_files`` for how fields are resolved.

    A missing ``load_date`` defaults to the file's modification date. Records without ``row_id`` are
    ordered by file modification time, then path, then position in the file. Set ``multi_line`` if quoted
    CSV values may contain line breaks; this prevents a file from being split across tasks.
    """
    if is_archive(path):
        return _read_archive(spark, feed, path)
    return read_files(spark, feed, list_files(spark, path), multi_line=multi_line)


def read_delivery(
    spark: SparkSession,
    feed: Feed,
    path: str,
    load_date: date,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read one delivery's records. For partitioned feeds, files in other partitions are not listed."""
    partition_dates = list_landed_deliveries(spark, path)
    date_lit = date_literal(load_date)
    folder = delivery_folder(path, load_date)
    if not partition_dates:
        return read_feed(spark, feed, path, multi_line=multi_line).filter(
            col("load_date") == date_lit
        )
    if load_date not in partition_dates:
        return storage.create_small_dataframe(spark, [], feed.record_layout)
    if is_archive(path):
        return _read_archive(spark, feed, folder).withColumn("load_date", date_lit)
    return read_feed(spark, feed, folder, multi_line=multi_line).withColumn(
        "load_date", date_lit
    )


def write_feed(records: DataFrame, feed: Feed, path: str) -> None:
    """Write records to a new folder, partitioned by ``load_date``, in the format ``read_feed`` expects.

    Used to replay archived deliveries through the file-based jobs. The number of records per file is
    capped so that reads are parallel even for non-splittable formats.
    """
    records = records.select(*feed.record_layout)
    if is_archive(path):
        records.toDF(*feed.archive_layout).write.partitionBy("load_date").parquet(path)
    elif feed.file_format == "json":
        documents = _to_json_arrays(records.toDF(*feed.delivery_layout))
        documents.write.partitionBy("load_date").option("maxRecordsPerFile", 1).text(
            path
        )
    else:
        writer = records.toDF(*feed.delivery_layout).write.partitionBy("load_date")
        writer.options(
            **CSV_DIALECT, quoteAll=True, maxRecordsPerFile=_RECORDS_PER_CSV_FILE
        ).csv(path)


def _read_archive(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    return (
        spark.read.schema(to_ddl(feed.archive_layout))
        .parquet(path)
        .toDF(*feed.record_layout)
    )


def _to_json_arrays(records: DataFrame) -> DataFrame:
    """Serialize records to one JSON array per file, with up to ``_RECORDS_PER_JSON_FILE`` objects, one per line."""
    fields = [name for name in records.columns if name != "load_date"]
    json_objects = records.select(
        "load_date",
        expr(f"monotonically_increasing_id() div {_RECORDS_PER_JSON_FILE}").alias(
            "file_number"
        ),
        to_json(struct(*fields), {"ignoreNullFields": "false"}).alias("object"),
    )
    json_array = concat(
        lit("[\n  "), array_join(collect_list("object"), ",\n  "), lit("\n]")
    )
    return (
        json_objects.groupBy("load_date", "file_number")
        .agg(json_array.alias("value"))
        .drop("file_number")
    )
