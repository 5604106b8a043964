"""Utilities for folders, small metadata files and plain Parquet tables on any Hadoop-compatible file system."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dimkit.model import TableSchema, to_ddl

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isDirectory()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so it resolves identically on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Fetch the listing as a single string to avoid several JVM calls per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the lines of an optionally compressed UTF-8 file.

    Each line costs a JVM call, so use this only for the first few lines.
    """
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(filesystem.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = filesystem.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        reader = getattr(spark._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        for line in iter(
            getattr(spark._jvm, "java.io.BufferedReader")(reader).readLine, None
        ):
            yield line.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises ``FileExistsError`` if ``target`` already exists."""
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh path in the shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave that unset, and is then given a temporary folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = _local_temp_folder()
    return f"{root.rstrip('/')}/dimkit/{label}-{uuid.uuid4().hex}"


@cache
def _local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='dimkit-')}"


@contextmanager
def scratch_space(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a ``scratch_folder`` and delete it on exit. DataFrames that outlive the block must not depend on it."""
    folder = scratch_folder(spark, label)
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)


def create_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new plain Parquet table and return a DataFrame backed by the written files."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def check_replaceable(
    spark: SparkSession, path: str, partition_column: str | None = None
) -> None:
    """Raise if ``path`` contains anything but Spark Parquet output, so a mistyped path cannot cause data loss."""
    allowed_pattern = r"[._].*|part-.*\.parquet" + (
        f"|{partition_column}=.*" if partition_column else ""
    )
    for name in list_names(spark, path):
        if not re.fullmatch(allowed_pattern, name):
            raise FileExistsError(
                f"{path} holds {name}, so it is not a table that may be replaced"
            )


def replace_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a plain Parquet table with ``rows`` and return a DataFrame backed by the written files."""
    check_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    log.info("%s: replaced", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into a ``scratch_folder``, which is retained so the result stays readable.

    This truncates the lineage in a way that survives executor loss, and gives the planner an accurate size.
    """
    return create_parquet(rows, scratch_folder(rows.sparkSession, label))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], layout: TableSchema
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow to avoid starting Python workers."""
    if not rows:
        return spark.range(0).select(
            *(lit(None).cast(dtype).alias(name) for name, dtype in layout.items())
        )
    return spark.createDataFrame(
        pa.table(dict(zip(layout, zip(*rows)))), to_ddl(layout)
    )
