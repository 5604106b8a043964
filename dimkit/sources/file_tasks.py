"""Write, stat and move individual files from Spark tasks, which Spark's built-in data sources do not support.

All operations are idempotent, so task retries and job restarts are safe. The task functions are
closures over plain values and need only pyarrow on the executors. Each row's ``path`` is relative to ``root``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from os.path import commonprefix
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from dimkit.sources import storage

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_COMPARE_CHUNK_BYTES = 1 << 20


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's ``body`` verbatim to its ``path`` as UTF-8."""

    def write_file(filesystem: FileSystem, row: dict) -> None:
        with filesystem.open_output_stream(row["path"], compression=None) as stream:
            stream.write(row["body"])

    storage.make_folder(files.sparkSession, root)
    _create_files(files.selectExpr("path", "binary(body) AS body"), root, write_file)


def move_files(moves: DataFrame, root: str) -> None:
    """Move each row's ``source``, if it exists, to its ``path``. Fails if the target has different content."""

    def move_file(filesystem: FileSystem, row: dict) -> None:
        source, target = filesystem.get_file_info([row["source"], row["path"]])
        if not source.is_file:
            return
        if target.is_file:
            # Object stores move by copy and delete, so an interrupted move can leave the file in both locations.
            with filesystem.open_input_file(
                source.path
            ) as src, filesystem.open_input_file(target.path) as dst:
                offsets = range(0, max(source.size, target.size), _COMPARE_CHUNK_BYTES)
                if any(
                    src.read(_COMPARE_CHUNK_BYTES) != dst.read(_COMPARE_CHUNK_BYTES)
                    for _ in offsets
                ):
                    raise FileExistsError(target.path)
        filesystem.move(source.path, target.path)

    _create_files(moves.select("source", "path"), root, move_file)


def list_movable_files(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of the files directly in ``folder``, or an empty set if Arrow cannot access it."""
    try:
        filesystem, base_path = FileSystem.from_uri(
            _to_arrow_uri(storage.qualify_path(spark, folder))
        )
        return {
            entry.base_name
            for entry in filesystem.get_file_info(FileSelector(base_path))
            if entry.is_file
        }
    except (pa.ArrowException, OSError):
        return set()


def move_between_folders(
    spark: SparkSession, source: str, target: str, new_names: Mapping[str, str]
) -> None:
    """Move files from ``source`` to ``target``, renamed per ``new_names``. Both must be on the same file system."""
    folders = [
        storage.qualify_path(spark, folder).rstrip("/") + "/"
        for folder in (source, target)
    ]
    if len({urlsplit(_to_arrow_uri(folder))[:2] for folder in folders}) > 1:
        raise ValueError(f"{source} and {target} are on different file systems")
    root = commonprefix(folders).rpartition("/")[0] + "/"
    source_prefix, target_prefix = (folder.removeprefix(root) for folder in folders)
    moves = [
        (source_prefix + old_name, target_prefix + new_name)
        for old_name, new_name in new_names.items()
    ]
    move_files(
        storage.create_small_dataframe(
            spark, moves, {"source": "string", "path": "string"}
        ),
        root,
    )


def with_file_sizes(files: DataFrame, root: str) -> DataFrame:
    """Add a ``size_bytes`` column for the file at each row's ``path``, null if the file does not exist."""

    def add_sizes(filesystem: FileSystem, batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = [
            entry.size for entry in filesystem.get_file_info(batch["path"].to_pylist())
        ]
        return batch.append_column("size_bytes", pa.array(sizes, pa.int64()))

    return _map_batches(
        files,
        root,
        add_sizes,
        StructType([*files.schema, StructField("size_bytes", LongType())]),
    )


def _create_files(
    df: DataFrame, root: str, create_file: Callable[[FileSystem, dict], None]
) -> None:
    def create_batch_files(
        filesystem: FileSystem, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        rows = batch.to_pylist()
        for parent in {row["path"].rpartition("/")[0] for row in rows} - {""}:
            filesystem.create_dir(parent)
        for row in rows:
            create_file(filesystem, row)
        return batch.select(["path"])

    _map_batches(df, root, create_batch_files, "path string").write.format("noop").mode(
        "append"
    ).save()


def _map_batches(
    df: DataFrame, root: str, batch_fn: Callable, schema: StructType | str
) -> DataFrame:
    spark = df.sparkSession
    uri = _to_arrow_uri(storage.qualify_path(spark, root))

    def process_partition(batches):
        filesystem, base_path = FileSystem.from_uri(uri)
        return (
            batch_fn(SubTreeFileSystem(base_path, filesystem), batch)
            for batch in batches
        )

    # Cost scales with file count rather than data size, so repartition across all cores even for small inputs.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, "path").mapInArrow(process_partition, schema)


def _to_arrow_uri(qualified_path: str) -> str:
    scheme, rest = qualified_path.split(":", 1)
    authority, _, path = rest.removeprefix("//").partition("/")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/{quote(path)}"
