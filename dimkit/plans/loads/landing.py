"""Ingestion of landed files from the unprocessed raw zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_date

from dimkit.functions.dates import date_literal
from dimkit.functions.parsing import parse_amount
from dimkit.functions.tax import tax_due
from dimkit.jobs.dimensions import open_dimension_table
from dimkit.jobs.evolution import LISTING_RENAMES, load_evolving_dimension
from dimkit.jobs.lineage import trace_records
from dimkit.jobs.raw_zone import (
    archive_files,
    extract_file_id,
    land_files,
    unprocessed_folder,
)
from dimkit.model import BROKERS, DIM_PROPERTY, LISTINGS, TRANSACTIONS, Feed
from dimkit.plans.loads import RUN_DATE
from dimkit.sources.dataset import Dataset
from dimkit.sources.landed_files import (
    parse_json_objects,
    read_csv_files,
    read_json_files,
)
from dimkit.sources.storage import scratch_folder


def read_broker_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all data rows from the landed broker CSV files, handling varying headers and quoting.

    Sources reorder, add and omit columns, so fields are resolved by name from each file's header. ``ragged`` flags
    rows whose field count differs from that header's.
    """
    rows = read_csv_files(
        spark, BROKERS, _prepare_landing_folder(spark, data_dir, BROKERS)
    )
    return rows.select(extract_file_id("file_name"), *BROKERS.columns, "ragged")


def read_transaction_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all data rows from the landed transaction CSV files; ``ragged`` flags rows shifted by unquoted commas.

    An unquoted ``7,500,000`` parses as three fields and misaligns the date and tax columns, so these rows must not
    be loaded as is. See ``recover_shifted_prices``.
    """
    rows = read_csv_files(
        spark, TRANSACTIONS, _prepare_landing_folder(spark, data_dir, TRANSACTIONS)
    )
    return rows.select(extract_file_id("file_name"), *TRANSACTIONS.columns, "ragged")


def recover_shifted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and return the landed transaction rows whose columns were shifted by an unquoted price.

    ``tax_agrees`` indicates whether the row's tax amount matches the tax due on the recovered price.
    """
    rows = read_csv_files(
        spark,
        TRANSACTIONS,
        _prepare_landing_folder(spark, data_dir, TRANSACTIONS),
        rejoin="sale_price",
    )
    tax_matches = (
        parse_amount("tax_amount") == tax_due(parse_amount("sale_price"))
    ).eqNullSafe(True)
    repaired = rows.filter("rejoined")
    return repaired.select(
        extract_file_id("file_name"),
        *TRANSACTIONS.columns,
        tax_matches.alias("tax_agrees"),
    )


def read_listing_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed listing JSON files, returning one row per object and one per corrupt file.

    A truncated file yields no objects, so that it can be requested again in full. Numbers and nested values are
    kept as JSON text.
    """
    records = read_json_files(
        spark, LISTINGS, _prepare_landing_folder(spark, data_dir, LISTINGS)
    )
    return records.select(extract_file_id("file_name"), *LISTINGS.columns, "corrupt")


def raw_zone_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each landed file as processed, duplicate or rejected, and return the manifest.

    Empty files and invalid JSON are rejected. A duplicate is byte-identical to an earlier file in the same feed,
    regardless of file name, and ``duplicate_of`` references that file.
    """
    files = Dataset(spark, data_dir).landed_files()
    raw_zone = scratch_folder(spark, "raw")
    land_files(files, raw_zone)
    manifest = archive_files(spark, raw_zone, files)
    return manifest.select(
        "file_id", "feed", "file_name", "zone", "duplicate_of", "size_bytes"
    )


def landed_record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curation outcome of each landed record and the record retained in its place, if any.

    Use this to trace a record for a data provider. Possible outcomes: its file is a duplicate or lacks the key
    column, it has no id, it was superseded by a later record, or it was retained.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = scratch_folder(spark, "lineage")
    land_files(dataset.landed_files(), f"{work_dir}/raw")
    return trace_records(
        spark, f"{work_dir}/raw", dataset.landed_files_path, f"{work_dir}/lineage"
    )


def dim_schema_evolution(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the property dimension, adding a column for each new field in the landed listing files.

    Files load in two batches, each dated by its latest file: those landed by ``run_date`` and those landed after.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = scratch_folder(spark, "evolution")
    path = dataset.branch_dimension(DIM_PROPERTY, work_dir)
    files = (
        dataset.landed_files()
        .filter(col("feed") == LISTINGS.name)
        .withColumn("load_date", to_date("landed_at"))
    )
    is_after_run_date = col("load_date") > date_literal(run_date)
    for is_later_batch, batch_date in sorted(
        files.groupBy(is_after_run_date).agg(F.max("load_date")).collect()
    ):
        records = parse_json_objects(
            files.filter(is_after_run_date == is_later_batch)
        ).withColumn("row_id", struct("landed_at", "file_id", "position"))
        load_evolving_dimension(
            spark,
            DIM_PROPERTY,
            LISTINGS,
            records,
            f"{work_dir}/curated",
            path,
            batch_date,
            renames=LISTING_RENAMES,
        )
    return open_dimension_table(spark, DIM_PROPERTY, path).read()


def _prepare_landing_folder(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    raw_zone = scratch_folder(spark, "raw")
    land_files(
        Dataset(spark, data_dir).landed_files().filter(col("feed") == feed.name),
        raw_zone,
    )
    return unprocessed_folder(raw_zone, feed)
