"""Tests for the jobs that curate raw source files. All people and companies are fictional."""

import json
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

from dimkit.jobs import curation
from dimkit.jobs.curation import curate_feed, quarantine_transactions
from dimkit.jobs.latest_state import build_commit_report, upsert_deliveries
from dimkit.model import BROKERS, LISTINGS, TRANSACTIONS
from dimkit.operators.curation import get_latest_records
from dimkit.session import settings
from dimkit.sources.dataset import Dataset
from dimkit.sources.versioned_table import VersionedTable
from tests.support import (
    get_executed_plan,
    rows_of,
    run_with_stops,
    write_parquet,
    write_text,
)

RUN_TIME = datetime(2025, 9, 15, 6, 30)

BROKER_CSV = (
    "broker_id,broker_name,company_name\n"
    " B1 ,Old Name,Elm\n"
    "B1, New Name ,  \n"
    "  ,Blank Id,Elm\n"
    ",No Id,Elm\n"
    '"",Quoted Empty Id,Elm\n'
    "\tB2\t,Tab Padded\n"
    "B3,Long Row,Oak,surplus\n"
)


def test_brokers_are_trimmed_before_deduplication(spark, tmp_path):
    source_path = write_text(tmp_path / "brokers.csv", BROKER_CSV)
    output_path = str(tmp_path / "curated")
    assert sorted(
        curate_feed(spark, BROKERS, source_path, output_path, RUN_TIME).collect()
    ) == [
        ("", "Blank Id", "Elm", RUN_TIME),
        ("\tB2\t", "Tab Padded", None, RUN_TIME),
        ("B1", "New Name", "", RUN_TIME),
        ("B3", "Long Row", "Oak", RUN_TIME),
    ]
    curate_feed(spark, BROKERS, source_path, output_path, blank_as_null=True)
    assert sorted(
        row.broker_id for row in spark.read.parquet(output_path).collect()
    ) == ["\tB2\t", "B1", "B3"]


def test_listing_columns_are_renamed_without_changing_values(spark, tmp_path):
    listings = [
        {"propertyId": "P1", "price": "1,000", "city": "Ash"},
        {
            "propertyId": "P1",
            "type": "Flat",
            "bedrooms": 3,
            "brokerId": "",
            "listingDate": "05-11-2025",
        },
        {"propertyId": " P1", "price": "5,000,000"},
        {"city": "Nowhere"},
    ]
    source_path = write_text(tmp_path / "listings.json", json.dumps(listings, indent=4))
    curated_df = curate_feed(
        spark, LISTINGS, source_path, str(tmp_path / "curated"), RUN_TIME
    )
    assert dict(curated_df.dtypes) == LISTINGS.curated_layout
    assert sorted(curated_df.collect()) == [
        (" P1", None, None, None, None, "5,000,000", None, RUN_TIME),
        ("P1", "", "Flat", "3", None, None, "05-11-2025", RUN_TIME),
    ]


def test_curate_feed_filters_by_delivery_date(spark, tmp_path):
    header = "Transaction_ID,Property_ID,SalePrice,SaleDate,TaxAmount\n"
    write_text(
        tmp_path / "raw/load_date=2025-02-01/a.csv",
        header + 'T1,P1,"1,000",06/01/2025,50\nT2,P2,,,\n',
    )
    write_text(
        tmp_path / "raw/load_date=2025-03-01/a.csv",
        header + 'T1,P1,"2,000",06/01/2025,100\n',
    )

    def get_curated_prices(**options):
        curated_df = curate_feed(
            spark,
            TRANSACTIONS,
            str(tmp_path / "raw"),
            str(tmp_path / "curated"),
            **options,
        )
        return dict(curated_df.select("transaction_id", "sale_price").collect())

    assert get_curated_prices() == {"T1": "2,000", "T2": None}
    assert get_curated_prices(delivery=date(2025, 2, 1)) == {"T1": "1,000", "T2": None}
    assert get_curated_prices(delivery=date(2025, 3, 1)) == {"T1": "2,000"}


def test_every_record_is_either_clean_or_quarantined(spark, small_data, tmp_path):
    dataset = Dataset(spark, small_data)
    clean_path = str(tmp_path / "clean")
    rejected_df = quarantine_transactions(
        spark, dataset.feed_path(TRANSACTIONS), clean_path, str(tmp_path / "quarantine")
    )
    output_rows = rows_of(rejected_df.drop("reasons")) + rows_of(
        spark.read.parquet(clean_path)
    )
    assert output_rows == rows_of(dataset.records(TRANSACTIONS).distinct())


def test_validation_repartitions_by_data_size_before_deduplication(spark, tmp_path):
    sales = [
        (n, f"T{n}", "P1", "100", "01/01/2025", str(5 + n % 2), date(2025, 2, 1))
        for n in range(2000)
    ]
    source_path = write_parquet(
        tmp_path / "raw_transactions.parquet",
        TRANSACTIONS.archive_layout,
        sales + sales[:500],
    )
    single_split_conf = {
        "spark.sql.files.maxPartitionBytes": str(Path(source_path).stat().st_size)
    }
    with settings(spark, single_split_conf), patch.object(
        curation, "create_parquet", wraps=curation.create_parquet
    ) as write_spy:
        rejected_df = quarantine_transactions(
            spark, source_path, str(tmp_path / "clean"), str(tmp_path / "quarantine")
        )
    assert rows_of(rejected_df, "row_id", "reasons") == {
        (n, "tax_mismatch"): 1 for n in range(1, 2000, 2)
    }
    validated_df = write_spy.call_args.args[0]
    assert "Aggregate" not in get_executed_plan(validated_df).partition("- Exchange")[2]
    assert max(rows_of(validated_df.selectExpr("spark_partition_id()")).values()) < 100


def test_latest_state_upsert_is_restartable_and_idempotent(spark, odd_data, tmp_path):
    dataset = Dataset(spark, odd_data)
    table_path = str(tmp_path / "latest")
    assert (
        run_with_stops(
            lambda: upsert_deliveries(
                spark, LISTINGS, dataset.feed_path(LISTINGS), table_path
            )
        )
        == 3
    )
    table = upsert_deliveries(spark, LISTINGS, dataset.feed_path(LISTINGS), table_path)
    assert table.head.number == 3
    assert rows_of(table.read()) == rows_of(
        get_latest_records(dataset.records(LISTINGS), LISTINGS), *LISTINGS.columns
    )


def test_each_delivery_is_reported_once_even_if_invalid_or_reloaded(spark, tmp_path):
    first_date = date(2025, 2, 1)
    second_date = date(2025, 3, 1)
    records = [
        (1, None, "No Id", "Elm", first_date),
        (2, "B1", "Ana", "Elm", second_date),
    ]
    source_path = write_parquet(
        tmp_path / "raw_brokers.parquet", BROKERS.archive_layout, records
    )
    upsert_deliveries(spark, BROKERS, source_path, str(tmp_path / "latest"))
    report_df = build_commit_report(VersionedTable(spark, str(tmp_path / "latest")))
    assert sorted(report_df.collect()) == [
        (first_date, 0, 0, 0, 0),
        (second_date, 1, 0, 0, 1),
    ]

    VersionedTable(spark, str(tmp_path / "latest")).restore(1)
    reloaded_table = upsert_deliveries(
        spark, BROKERS, source_path, str(tmp_path / "latest")
    )
    assert rows_of(build_commit_report(reloaded_table)) == rows_of(report_df)
