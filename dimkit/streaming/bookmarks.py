"""Exactly-once processing of a stream of files into versioned tables.

Spark's checkpoint (at ``bookmark_path``) records which files belong to each batch and replays the last batch after
a restart. Each table stores its last processed batch in the same commit as that batch's rows, so a replayed batch
is only written to the tables that have not committed it. Files are parsed with the feed's declared schema, as in
the batch jobs, so parsing does not depend on which files land in the same batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dimkit.model import Feed
from dimkit.session import settings
from dimkit.sources import storage
from dimkit.sources.sent_files import SourceFile, file_listing, read_files
from dimkit.sources.versioned_table import Progress, VersionedTable

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of files. Its ``number`` is scoped to ``stream_id``, which is unique to each checkpoint."""

    spark: SparkSession
    stream_id: str
    number: int
    files: Mapping[Feed, list[SourceFile]]
    first_id: int

    @property
    def progress(self) -> Progress:
        return {"stream": self.stream_id, "batch": self.number}

    def records(self, feed: Feed, *, multi_line: bool = False) -> DataFrame:
        """Read a feed's records with its declared fields. Generated row ids exceed those of all earlier batches."""
        records = read_files(
            self.spark,
            feed,
            self.files[feed],
            first_id=self.first_id,
            multi_line=multi_line,
        )
        return records.select(*feed.record_layout)

    def table(
        self, path: str, key: str | None = None, *, read_whole: bool = True
    ) -> VersionedTable:
        return VersionedTable(self.spark, path, key, read_whole=read_whole)

    def is_in(self, table: VersionedTable) -> bool:
        return (
            table.progress.get("stream") == self.stream_id
            and table.progress["batch"] >= self.number
        )

    def append_once(self, path: str, df: DataFrame) -> VersionedTable:
        """Append ``df`` to the table at ``path``, unless this batch is already committed to it."""
        table = self.table(path)
        if not self.is_in(table):
            table.append(df, self.progress)
        return table


def process_available(
    spark: SparkSession,
    landing_paths: Mapping[Feed, str],
    bookmark_path: str,
    handler: Callable[[MicroBatch], object],
) -> None:
    """Pass all files in ``landing_paths`` that are not yet checkpointed to ``handler``, then return.

    A batch includes all available files, so a delivery that is moved in as one directory is never split. Files are
    identified by path; see ``arrivals`` for sources that reuse file names.
    """

    def read_listing_stream(feed: Feed) -> DataFrame:
        # By default Spark skips files that are a week older than the newest one it has seen.
        reader = spark.readStream.option("maxFileAge", "36500d")
        return file_listing(reader, landing_paths[feed]).withColumn(
            "feed", lit(feed.name)
        )

    def process_batch(listing_df: DataFrame, batch_id: int) -> None:
        session = listing_df.sparkSession
        file_rows = sorted(listing_df.collect())
        files = {
            feed: [
                SourceFile(*fields) for *fields, name in file_rows if name == feed.name
            ]
            for feed in landing_paths
        }
        id_count = sum(
            file.id_span for feed_files in files.values() for file in feed_files
        )
        first_id = _reserve_ids(session, f"{bookmark_path}/row_ids", batch_id, id_count)
        handler(
            MicroBatch(
                session,
                session.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_id,
                files,
                first_id,
            )
        )

    writer = reduce(
        DataFrame.union, map(read_listing_stream, landing_paths)
    ).writeStream.foreachBatch(process_batch)
    # Cap listing parallelism: when files are read by path, Spark would launch one task per file just to get its size.
    with settings(
        spark,
        {_LISTING_PARALLELISM_KEY: str(2 * spark.sparkContext.defaultParallelism)},
    ):
        writer.option("checkpointLocation", bookmark_path).trigger(
            availableNow=True
        ).start().awaitTermination()


def _reserve_ids(
    spark: SparkSession, state_dir: str, batch_id: int, id_count: int
) -> int:
    """Reserve ``id_count`` row ids for a batch and return the first. Persist the next batch's starting id."""
    current_path = f"{state_dir}/{batch_id}"
    next_path = f"{state_dir}/{batch_id + 1}"
    first_id = (
        int(storage.read_text(spark, current_path))
        if storage.exists(spark, current_path)
        else 0
    )
    if not storage.exists(spark, next_path):
        storage.publish_text(spark, next_path, str(first_id + id_count))
    return first_id
