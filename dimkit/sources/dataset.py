"""Access to a folder of warehouse tables, used by the named plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from dimkit.functions.parsing import sale_values
from dimkit.model import (
    DIM_PROPERTY,
    FACT_KEY,
    FACT_TABLE,
    STAR_TABLES,
    Dimension,
    Feed,
    TableSchema,
    to_ddl,
)
from dimkit.operators.joins import lookup_join
from dimkit.operators.projection import with_computed_columns
from dimkit.operators.timelines import join_as_of
from dimkit.operators.versions import get_current_versions
from dimkit.sources import storage
from dimkit.sources.feeds import feed_path, read_feed
from dimkit.sources.versioned_table import VersionedTable

LANDED_FILES_LAYOUT: TableSchema = {
    "file_id": "bigint",
    "feed": "string",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "body": "string",
}


class Dataset:
    """Read-only access to the tables in ``folder``, using their declared schemas.

    The star schema is read either from the live tables maintained by the jobs (``dim_broker``, ``dim_property``,
    ``fact_sales``) or from Parquet extracts (e.g. ``stored_dim_broker.parquet``). Feeds follow the raw zone
    layout, and unprocessed files are stored in ``landed_files.parquet``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.landed_files_path = f"{self.folder}/landed_files.parquet"
        self._opened: dict[str, DataFrame] = {}

    def feed_path(self, feed: Feed) -> str:
        return feed_path(self.spark, self.folder, feed)

    def table_path(self, table: str) -> str:
        live_path = f"{self.folder}/{table}"
        return (
            live_path
            if storage.exists(self.spark, live_path)
            else f"{self.folder}/stored_{table}.parquet"
        )

    def records(self, feed: Feed) -> DataFrame:
        """Return all delivered records of a feed."""
        return read_feed(self.spark, feed, self.feed_path(feed))

    def landed_files(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(LANDED_FILES_LAYOUT)).parquet(
            self.landed_files_path
        )

    def versions(self, dimension: Dimension) -> DataFrame:
        """Return all row versions of a dimension."""
        return self._read(dimension.table)

    def current(self, dimension: Dimension, *columns: Column | str) -> DataFrame:
        """Return the business key and the given columns of each dimension member's current version."""
        return get_current_versions(self.versions(dimension), dimension).select(
            dimension.key, *columns
        )

    def facts(self) -> DataFrame:
        """Return the fact table as stored, with dates and amounts as strings."""
        return self._read(FACT_TABLE)

    def sales(self, *columns: str) -> DataFrame:
        """Return each sale's key, property id, broker id and parsed ``columns``. Malformed values become null."""
        return with_computed_columns(
            self.facts().select(FACT_KEY, "property_id", "broker_id", *columns),
            sale_values(*columns),
        )

    def listed_sales(
        self, columns: Sequence[str], attributes: Sequence[Column | str]
    ) -> DataFrame:
        """Inner join ``sales`` to the current property versions, adding the given ``attributes``."""
        properties = self.current(DIM_PROPERTY, *attributes)
        return lookup_join(
            self.sales(*columns),
            properties,
            "property_id",
            "inner",
            spread_by=FACT_KEY,
            origin=self.facts(),
        )

    def sales_as_of(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Inner join sales, with parsed date and price, to the dimension's ``attributes`` as of the sale date."""
        sales = self.sales("sale_date", "sale_price")
        versions = self.versions(dimension)
        return join_as_of(
            sales,
            versions,
            dimension,
            "sale_date",
            attributes,
            "inner",
            spread_by=FACT_KEY,
            origin=self.facts(),
        )

    def branch_dimension(self, dimension: Dimension, folder: str) -> str:
        """Create a writable shallow clone of a dimension in ``folder`` and return its path."""
        return self._branch(dimension.table, folder)

    def branch_facts(self, folder: str) -> str:
        """Create a writable shallow clone of the fact table in ``folder`` and return its path."""
        return self._branch(FACT_TABLE, folder)

    def _read(self, table: str) -> DataFrame:
        """Return the table snapshot pinned on first access, so plans see consistent data during concurrent loads."""
        if table not in self._opened:
            path, (_, schema) = self.table_path(table), STAR_TABLES[table]
            if path.endswith(".parquet"):
                self._opened[table] = self.spark.read.schema(to_ddl(schema)).parquet(
                    path
                )
            else:
                self._opened[table] = VersionedTable(self.spark, path).read()
        return self._opened[table]

    def _branch(self, table: str, folder: str) -> str:
        source_path, (key, schema) = self.table_path(table), STAR_TABLES[table]
        branch = VersionedTable(self.spark, f"{folder}/{table}", key)
        if source_path.endswith(".parquet"):
            branch.adopt(source_path, schema)
        else:
            branch.branch_from(VersionedTable(self.spark, source_path))
        return branch.path
