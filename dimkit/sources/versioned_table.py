"""Versioned Parquet tables with atomic commits.

A commit writes its rows to a new folder (a layer) and then publishes a small JSON manifest that lists the
table's layers::

    <table>/data/00000002-1f3a9c0b/part-*.parquet
    <table>/_commits/00000002.json

Readers start from the latest manifest, so interrupted writes are invisible and no file is ever overwritten.
Upserts are merge-on-read: they write only changed rows, which supersede older rows with the same key at read time.
Once the upserted keys are too large to broadcast, the layers are compacted into one to keep reads shuffle-free. A job
that runs many consecutive upserts compacts once at the end. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit

from dimkit.model import TableSchema, to_ddl, quoted
from dimkit.operators.dedupe import get_latest_per_key
from dimkit.operators.joins import prefilter_by_batch_keys
from dimkit.operators.key_filter import prefilter_by_keys, split_by_keys
from dimkit.operators.sizes import fits_broadcast
from dimkit.sources import storage

log = logging.getLogger(__name__)

_COMMITS_DIR = "_commits"
_DATA_DIR = "data"
# Stores the number of the commit that wrote each row. Null for adopted rows.
_COMMIT_COLUMN = "_commit"

# Tracks the work a job has completed, such as a delivery. Committed atomically with the rows.
Progress = Mapping[str, str | int | list | dict]


class UnreadableTableError(RuntimeError):
    """Raised when the table path holds data that cannot be read as a table. That data must not be overwritten."""


@dataclass(frozen=True)
class Commit:
    """A table snapshot. ``notes`` are extra columns stored only in this commit's own (last) layer."""

    number: int
    action: str
    key: str | None
    layout: TableSchema
    notes: TableSchema
    layers: list[str]
    progress: Progress


class VersionedTable:
    """A handle to the table at ``path``. Tables with a ``key`` support upserts; those without support appends.

    The handle sees the latest commit as of when it was opened, plus its own commits. Committing after another
    writer has committed raises ``FileExistsError``. ``read_whole=False`` skips the automatic compaction that keeps
    full reads shuffle-free. Use it for tables read only through ``rows_for``, or to defer that compaction during a
    series of upserts until ``fold`` is called.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | None = None,
        max_layers: int = 16,
        *,
        read_whole: bool = True,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.max_layers = max_layers
        self.read_whole = read_whole
        self.head = self._newest_commit()
        if self.head and key not in (None, self.head.key):
            raise ValueError(f"{self.path} is keyed by {self.head.key}, not by {key}")
        self.key = self.head.key if self.head else key

    @property
    def exists(self) -> bool:
        return self.head is not None

    @property
    def progress(self) -> Progress:
        return self.head.progress if self.head else {}

    @property
    def needs_folding(self) -> bool:
        """Whether the upserted keys are too large to broadcast, so reading the table requires a shuffle."""
        return len(self._layers) > 1 and not fits_broadcast(
            self._upserted(self._layers, self.head.layout)
        )

    def history(self, after: int = 0) -> list[Commit]:
        """Return the commits numbered above ``after``, oldest first."""
        return [
            self.commit(version)
            for version in self._commit_numbers()
            if version > after
        ]

    def commit(self, version: int) -> Commit:
        try:
            return Commit(
                **json.loads(storage.read_text(self.spark, self._commit_path(version)))
            )
        except Exception as error:
            raise UnreadableTableError(
                f"commit {version} of {self.path} cannot be read"
            ) from error

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of ``commit``, defaulting to the latest."""
        commit = commit or self._required_head()
        return self._visible(commit.layers, commit.layout).drop(_COMMIT_COLUMN)

    def read_or_empty(self, schema: TableSchema) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if nothing has been committed."""
        return (
            self.read()
            if self.exists
            else storage.create_small_dataframe(self.spark, [], schema)
        )

    def read_marking(self, commit: Commit | None, flag_column: str) -> DataFrame:
        """Read the table with a boolean ``flag_column`` marking the rows written by ``commit``."""
        head = self._required_head()
        is_from_commit = (
            col(_COMMIT_COLUMN).eqNullSafe(commit.number) if commit else lit(False)
        )
        return (
            self._visible(head.layers, head.layout)
            .withColumn(flag_column, is_from_commit)
            .drop(_COMMIT_COLUMN)
        )

    def rows_for(self, batch_df: DataFrame, commit: Commit | None = None) -> DataFrame:
        """Return a superset of the rows in ``read(commit)`` whose key is in ``batch_df``.

        The remaining rows are scanned but not shuffled.
        """
        commit = commit or self._required_head()
        candidates_df = prefilter_by_batch_keys(
            self._scan(commit.layers, commit.layout | {_COMMIT_COLUMN: "int"}),
            batch_df,
            self.key,
        )
        return (
            get_latest_per_key(candidates_df, [self.key], [_COMMIT_COLUMN])
            if commit.layers[1:]
            else candidates_df
        ).drop(_COMMIT_COLUMN)

    def rows_sharing(self, column: str, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the rows in ``read()`` whose ``column`` value appears in ``batch_df``.

        Upserts must never change ``column``. For large tables, other rows are filtered out during the scan, before
        any shuffle.
        """
        head = self._required_head()
        if fits_broadcast(self.stored_rows()):
            return self.read()
        if self.needs_folding:
            scans = (
                self._scan(layers, head.layout | {_COMMIT_COLUMN: "int"})
                for layers in (head.layers, head.layers[1:])
            )
            stored_df, upserted_df = (
                prefilter_by_batch_keys(scan, batch_df, column) for scan in scans
            )
            candidates_df = self._unhidden(
                stored_df, upserted_df.select(self.key, _COMMIT_COLUMN)
            )
        else:
            candidates_df = prefilter_by_batch_keys(self.read(), batch_df, column)
        return candidates_df.select(*map(quoted, head.layout))

    def stored_rows(self) -> DataFrame:
        """Scan all layers without deduplication. Use only where superseded rows are harmless."""
        head = self._required_head()
        return self._scan(head.layers, head.layout)

    def check_files(self) -> None:
        """Raise ``UnreadableTableError`` if a layer is missing, so a corrupt table is never treated as loaded."""
        for layer_path in map(self._layer_path, self._layers):
            if not storage.exists(self.spark, layer_path):
                raise UnreadableTableError(f"{self.path} has lost {layer_path}")

    def written_by(self, commit: Commit) -> DataFrame:
        """Return the rows written by ``commit``, including its ``notes`` columns."""
        return self._scan(commit.layers[-1:], commit.layout | commit.notes)

    def changes_since(self, version: int) -> DataFrame:
        """Return the row-level changes since commit ``version``, where 0 means before the table existed.

        ``sign`` is 1 for added rows and -1 for removed rows.
        """
        if version == 0:
            return self.read().withColumn("sign", lit(1))
        commits = [
            commit for commit in self.history(version) if commit.action != "compact"
        ]
        if all(commit.action == "upsert" for commit in commits):
            upsert_layers = [commit.layers[-1] for commit in commits]
            added_df = self._visible(upsert_layers, self.head.layout).drop(
                _COMMIT_COLUMN
            )
            keys_df = self._keys(upsert_layers)
            removed_df = self.rows_for(keys_df, self.commit(version)).join(
                keys_df, self.key, "left_semi"
            )
        else:
            added_df = self.read()
            removed_df = self.read(self.commit(version))
        return added_df.withColumn("sign", lit(1)).unionByName(
            removed_df.withColumn("sign", lit(-1)), True
        )

    def adopt(self, parquet_path: str, schema: TableSchema | None = None) -> Commit:
        """Create the table on top of existing Parquet data, without copying or ever modifying it."""
        if self.exists:
            raise FileExistsError(self.path)
        schema = schema or dict(self.spark.read.parquet(parquet_path).dtypes)
        return self._publish(
            "adopt", schema, [storage.qualify_path(self.spark, parquet_path)]
        )

    def branch_from(self, source: VersionedTable) -> Commit:
        """Create the table as a shallow clone of the current state of ``source``, sharing its data files."""
        if self.exists:
            raise FileExistsError(self.path)
        head = source._required_head()
        self.key = head.key
        layers = [
            storage.qualify_path(self.spark, source._layer_path(layer))
            for layer in head.layers
        ]
        # Shared rows keep the source table's commit numbers, so the branch continues that sequence.
        return self._advance(
            Commit(head.number + 1, "adopt", head.key, head.layout, {}, layers, {})
        )

    def replace(self, df: DataFrame, progress: Progress | None = None) -> Commit:
        """Replace the table's contents with ``df``, creating the table if needed."""
        return self._publish("replace", dict(df.dtypes), [self._write(df)], progress)

    def append(self, df: DataFrame, progress: Progress | None = None) -> Commit:
        """Append ``df`` to a table without a key, creating the table if needed."""
        if self.key:
            raise ValueError(f"{self.path} has a key; use upsert")
        schema = self._fitting_layout(dict(df.dtypes))
        return self._publish(
            "append", schema, [*self._layers, self._write(df)], progress
        )

    def upsert(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        notes: Sequence[str] = (),
        *,
        distinct: bool = False,
    ) -> Commit | None:
        """Upsert ``df``, replacing stored rows with the same key.

        The input is deduplicated by key, keeping the greatest row when ordered by all columns. Pass ``distinct=True``
        to skip that shuffle if the keys are already unique. New columns are added to the schema and read as null in
        older rows, except for ``notes`` columns, which only ``written_by`` returns. No upsert is committed if the
        input is empty and the schema and progress are unchanged.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key; use append")
        if not distinct:
            df = get_latest_per_key(df, [self.key], list(map(quoted, df.columns)))
        input_schema = dict(df.dtypes)
        notes_schema = {name: input_schema.pop(name) for name in notes}
        schema = self._fitting_layout(input_schema)
        layer = self._write(df)
        metadata_unchanged = (
            self.exists
            and schema == self.head.layout
            and {**self.progress, **(progress or {})} == self.progress
        )
        commit = None
        if not metadata_unchanged or not self._keys([layer]).isEmpty():
            commit = self._publish(
                "upsert", schema, [*self._layers, layer], progress, notes_schema
            )
        self._compact_if_due()
        return commit

    def compact(self, keep_first: bool = False) -> Commit:
        """Rewrite the table as a single layer, so reads become a plain scan again.

        With ``keep_first``, only the upsert layers are merged, which avoids rewriting a large base layer.
        """
        head = self._required_head()
        layer = self._new_layer()
        retained_layers = head.layers[:1] if keep_first else []
        self._visible(head.layers[len(retained_layers) :], head.layout).write.parquet(
            self._layer_path(layer)
        )
        return self._publish("compact", head.layout, [*retained_layers, layer])

    def fold(self) -> Commit | None:
        """Compact the table if ``needs_folding`` is true."""
        return self.compact() if self.needs_folding else None

    def restore(self, version: int) -> Commit:
        """Restore the contents and progress of an earlier version as a new commit, without writing any rows."""
        return self._advance(
            replace(
                self.commit(version),
                number=self._next_number,
                action="restore",
                notes={},
            )
        )

    def unused_folders(self) -> list[str]:
        """List the layers left by interrupted writes and superseded snapshots, for a retention policy to clean up."""
        names = storage.list_names(self.spark, f"{self.path}/{_DATA_DIR}")
        return [
            f"{self.path}/{_DATA_DIR}/{name}"
            for name in names
            if f"{_DATA_DIR}/{name}" not in self._layers
        ]

    @property
    def _layers(self) -> list[str]:
        return self.head.layers if self.head else []

    @property
    def _next_number(self) -> int:
        return self.head.number + 1 if self.head else 1

    def _compact_if_due(self) -> None:
        layers = self._layers
        if self.read_whole and self.needs_folding:
            self.compact()
        elif len(layers) > self.max_layers:
            base_size, *upsert_sizes = (
                storage.size_in_bytes(self.spark, self._layer_path(layer))
                for layer in layers
            )
            self.compact(keep_first=sum(upsert_sizes) < base_size)

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/{_COMMITS_DIR}/{version:08d}.json"

    def _layer_path(self, layer: str) -> str:
        return f"{self.path}/{layer}" if layer.startswith(f"{_DATA_DIR}/") else layer

    def _new_layer(self) -> str:
        return f"{_DATA_DIR}/{self._next_number:08d}-{uuid.uuid4().hex[:8]}"

    def _commit_numbers(self) -> list[int]:
        names = storage.list_names(self.spark, f"{self.path}/{_COMMITS_DIR}")
        return [int(name[:8]) for name in names if re.fullmatch(r"\d{8}\.json", name)]

    def _newest_commit(self) -> Commit | None:
        if versions := self._commit_numbers():
            return self.commit(versions[-1])
        # With no commits, only leftovers from an interrupted first write may be treated as "no table".
        unexpected_names = set(storage.list_names(self.spark, self.path)) - {
            _COMMITS_DIR,
            _DATA_DIR,
        }
        layers = (
            []
            if unexpected_names
            else storage.list_names(self.spark, f"{self.path}/{_DATA_DIR}")
        )
        if unexpected_names or any(not name.startswith(f"{1:08d}-") for name in layers):
            raise UnreadableTableError(
                f"{self.path} holds files but no commit; adopt plain Parquet under a new path"
            )
        return None

    def _required_head(self) -> Commit:
        if self.head is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self.head

    def _fitting_layout(self, input_schema: TableSchema) -> TableSchema:
        table_schema = self.head.layout if self.head else {}
        mismatches = {
            name: dtype
            for name, dtype in table_schema.items()
            if input_schema.get(name) != dtype
        }
        if mismatches:
            raise ValueError(
                f"rows for {self.path} must have the columns {to_ddl(mismatches)}"
            )
        return table_schema | input_schema

    def _scan(self, layers: Sequence[str], schema: TableSchema) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(
            *map(self._layer_path, layers)
        )

    def _keys(self, layers: Sequence[str]) -> DataFrame:
        return self._scan(layers, {self.key: self.head.layout[self.key]})

    def _upserted(self, layers: Sequence[str], schema: TableSchema) -> DataFrame:
        return self._scan(
            layers[1:], {self.key: schema[self.key], _COMMIT_COLUMN: "int"}
        )

    def _visible(self, layers: Sequence[str], schema: TableSchema) -> DataFrame:
        """Return the rows not superseded by a later layer.

        Visibility depends only on keys, so readers' filters are pushed down to every scan.
        """
        stored_df = self._scan(layers, schema | {_COMMIT_COLUMN: "int"})
        if not self.key or len(layers) < 2:
            return stored_df
        upserted_df = self._upserted(layers, schema)
        if fits_broadcast(upserted_df):
            return self._unhidden(stored_df, broadcast(upserted_df))
        if layers[2:]:
            base_keys_df = prefilter_by_keys(
                self._scan(layers[:1], dict(upserted_df.dtypes)),
                upserted_df,
                [self.key],
            )
            upserted_df = self._rewritten(base_keys_df.union(upserted_df))
        # Skip the shuffle for the last layer and for rows whose keys were definitely not rewritten.
        earlier_df, last_df = (
            self._scan(subset, dict(stored_df.dtypes))
            for subset in (layers[:-1], layers[-1:])
        )
        candidates_df, unchanged_df = split_by_keys(earlier_df, upserted_df, [self.key])
        return (
            self._unhidden(candidates_df, upserted_df)
            .union(unchanged_df)
            .union(last_df)
        )

    def _unhidden(self, df: DataFrame, upserted_df: DataFrame) -> DataFrame:
        """Drop the rows of ``df`` whose key appears in ``upserted_df`` with a later commit number."""
        is_superseded = expr(
            f"{quoted(self.key)} = _key AND coalesce({_COMMIT_COLUMN}, 0) < _number"
        )
        return df.join(upserted_df.toDF("_key", "_number"), is_superseded, "left_anti")

    def _rewritten(self, keys_df: DataFrame) -> DataFrame:
        """Return the keys written by multiple commits, each with its latest commit number."""
        latest_version = F.max(_COMMIT_COLUMN).over(Window.partitionBy(self.key))
        versioned_df = keys_df.filter(isnotnull(self.key)).withColumn(
            "_last", latest_version
        )
        return versioned_df.filter(f"coalesce({_COMMIT_COLUMN}, 0) < _last").select(
            self.key, "_last"
        )

    def _write(self, df: DataFrame) -> str:
        layer = self._new_layer()
        df.withColumn(_COMMIT_COLUMN, lit(self._next_number)).write.parquet(
            self._layer_path(layer)
        )
        return layer

    def _publish(
        self,
        action: str,
        schema: TableSchema,
        layers: list[str],
        progress: Progress | None = None,
        notes: TableSchema | None = None,
    ) -> Commit:
        merged_progress = {**self.progress, **(progress or {})}
        return self._advance(
            Commit(
                self._next_number,
                action,
                self.key,
                schema,
                notes or {},
                layers,
                merged_progress,
            )
        )

    def _advance(self, commit: Commit) -> Commit:
        storage.publish_text(
            self.spark,
            self._commit_path(commit.number),
            json.dumps(asdict(commit), indent=1),
        )
        log.info("%s: commit %d (%s)", self.path, commit.number, commit.action)
        self.head = commit
        return commit


def is_versioned(spark: SparkSession, path: str) -> bool:
    # Check for a folder first, since some file systems raise an error for a path nested under a file.
    return storage.is_folder(spark, path) and any(
        storage.exists(spark, f"{path}/{subdir}")
        for subdir in (_COMMITS_DIR, _DATA_DIR)
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain Parquet table or the latest snapshot of a versioned table."""
    return (
        VersionedTable(spark, path).read()
        if is_versioned(spark, path)
        else spark.read.parquet(path)
    )


def read_validated_table(
    spark: SparkSession, path: str, schema: TableSchema
) -> DataFrame:
    """Read a table, raising ``UnreadableTableError`` if any column in ``schema`` is missing or has the wrong type."""
    df = read_table(spark, path)
    actual_schema = {name: dtype.removesuffix("_ntz") for name, dtype in df.dtypes}
    if mismatches := {
        name: dtype
        for name, dtype in schema.items()
        if actual_schema.get(name) != dtype.removesuffix("_ntz")
    }:
        raise UnreadableTableError(f"{path} must have the columns {to_ddl(mismatches)}")
    return df
