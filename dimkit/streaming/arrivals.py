"""Stage landed files and folders under unique paths, so a redelivered name is ingested and archived again."""

from __future__ import annotations

import time
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from dimkit.sources import storage
from dimkit.sources.file_tasks import list_movable_files, move_between_folders

_CLAIMED_DIR = "taken"
_SEPARATOR = "~"
# Up to this many files, moving them sequentially is faster than running a Spark job.
_PARALLEL_MOVE_THRESHOLD = 100


@contextmanager
def arrivals(
    spark: SparkSession, landing_path: str, processed_path: str
) -> Iterator[str]:
    """Claim the landed files and folders, and yield the folder to stream them from.

    If the block succeeds, they are archived to ``processed_path`` along with any left by an interrupted run. Existing
    names are never overwritten: on a collision, a file keeps its arrival timestamp prefix and a folder is nested
    inside the existing one. Hidden entries and in-progress copies are skipped. Spark's built-in ``cleanSource`` is
    not used because it would leave the last batch unarchived.
    """
    claimed_path = f"{landing_path}/{_CLAIMED_DIR}"
    now = time.time_ns()
    storage.make_folder(spark, claimed_path)
    renames = {
        name: f"{now}{_SEPARATOR}{name}"
        for name in storage.list_names(spark, landing_path)
        if _is_ready_to_ingest(name)
    }
    files = (
        list_movable_files(spark, landing_path)
        if len(renames) > _PARALLEL_MOVE_THRESHOLD
        else set()
    )
    _move_on_executors(
        spark,
        landing_path,
        claimed_path,
        {name: renames[name] for name in renames if name in files},
        files,
    )
    for name in sorted(renames.keys() - files):
        storage.move(spark, f"{landing_path}/{name}", f"{claimed_path}/{renames[name]}")
    yield claimed_path
    _archive_in_parallel(spark, claimed_path, processed_path)
    for timestamped_name in storage.list_names(spark, claimed_path):
        target = f"{processed_path}/{get_original_name(timestamped_name)}"
        if storage.is_folder(spark, target):
            target = f"{target}/{timestamped_name.partition(_SEPARATOR)[0]}"
        elif storage.exists(spark, target):
            target = f"{processed_path}/{timestamped_name}"
        storage.move(spark, f"{claimed_path}/{timestamped_name}", target)


def get_original_name(timestamped_name: str) -> str:
    return timestamped_name.split(_SEPARATOR, 1)[-1]


def _is_ready_to_ingest(name: str) -> bool:
    return (
        name != _CLAIMED_DIR
        and not name.startswith(("_", "."))
        and not name.endswith("._COPYING_")
    )


def _archive_in_parallel(
    spark: SparkSession, claimed_path: str, processed_path: str
) -> None:
    """Archive files in parallel if there are many. Skips folders and files whose name collides with a folder."""
    pending_names = storage.list_names(spark, claimed_path)
    if len(pending_names) <= _PARALLEL_MOVE_THRESHOLD or not (
        files := list_movable_files(spark, claimed_path)
    ):
        return
    used_names = set(storage.list_names(spark, processed_path))
    folders = used_names - list_movable_files(spark, processed_path)
    renames = {}
    for timestamped_name in pending_names:
        name = get_original_name(timestamped_name)
        if timestamped_name not in files:
            folders.add(name)
        elif name not in folders:
            renames[timestamped_name] = timestamped_name if name in used_names else name
            used_names.add(name)
    _move_on_executors(spark, claimed_path, processed_path, renames, files)


def _move_on_executors(
    spark: SparkSession,
    source: str,
    target: str,
    renames: Mapping[str, str],
    files: Collection[str],
) -> None:
    """Move the files in ``renames`` to ``target``, along with the checksum files Hadoop writes on local disks."""
    checksum_renames = {
        f".{old}.crc": f".{new}.crc"
        for old, new in renames.items()
        if f".{old}.crc" in files
    }
    if renames:
        move_between_folders(spark, source, target, {**renames, **checksum_renames})
