"""Test loads from raw source files without row IDs. All people, companies and data errors are synthetic."""

import gzip
import json
import os
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from dimkit.jobs.curation import curate_feed
from dimkit.jobs.progress import LateDelivery
from dimkit.jobs.warehouse import Zones, catch_up, build_load_report, load_warehouse
from dimkit.model import BROKERS, DIM_PROPERTY, LISTINGS, OPEN_END_DATE, TRANSACTIONS
from dimkit.session import settings
from dimkit.sources import storage
from dimkit.sources.feeds import read_feed
from dimkit.sources.sent_files import InvalidFileError
from dimkit.sources.versioned_table import read_table
from dimkit.streaming.bookmarks import process_available
from dimkit.streaming.file_loads import load_broker_files
from dimkit.streaming.ingest import ingest_deliveries
from dimkit.streaming.listings import alert_price_changes
from dimkit.streaming.tables import merge_dimension_stream
from tests.support import BOM, rows_of, write_text

FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (2, 3, 4))


def write_source_file(path, body, minute=0):
    """Write a file and set its modification time to `minute` minutes past 09:00 UTC on 2025-03-01."""
    file_path = write_text(
        path, body if isinstance(body, str) else json.dumps(body, indent=4)
    )
    os.utime(file_path, (datetime(2025, 3, 1, 9, minute, tzinfo=UTC).timestamp(),) * 2)


@pytest.fixture
def zones(tmp_path):
    write_source_file(
        tmp_path / f"raw/broker/load_date={FEBRUARY}/a.csv",
        "broker_id,broker_name\nB1,Ana\n",
    )
    write_source_file(
        tmp_path / f"raw/listing/load_date={FEBRUARY}/a.json",
        [{"propertyId": "P1", "brokerId": "B1"}],
    )
    write_source_file(
        tmp_path / f"raw/transaction/load_date={FEBRUARY}/a.csv",
        "Transaction_ID,SalePrice\nT1,100\nT2,200\n",
    )
    return Zones(*(str(tmp_path / name) for name in ("raw", "curated", "analytics")))


def prices(spark, zones):
    return dict(
        read_table(spark, zones.table_path("fact_sales"))
        .select("transaction_id", "sale_price")
        .collect()
    )


@pytest.mark.parametrize("padded", ["raw_broker.csv", "a [newer] one.csv"])
def test_row_ids_follow_modification_time_regardless_of_file_size(
    spark, tmp_path, padded
):
    for minute, (name, company) in enumerate(
        [("raw_broker.csv", "Old"), ("a [newer] one.csv", "New")]
    ):
        padding = "".join(f"X{i},Elm\n" for i in range(3000 if name == padded else 0))
        write_source_file(
            tmp_path / "raw" / name,
            f"broker_id,company_name\nB1,First\n{padding}B1,{company}\n",
            minute,
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        sorted_rows = (
            read_feed(spark, BROKERS, str(tmp_path / "raw")).sort("row_id").collect()
        )
    assert [row.company_name for row in sorted_rows if row.broker_id == "B1"] == [
        "First",
        "Old",
        "First",
        "New",
    ]
    assert [row.broker_id for row in sorted_rows if row.broker_id != "B1"] == [
        f"X{i}" for i in range(3000)
    ]


def test_csv_headers_are_resolved_per_file(spark, tmp_path):
    write_source_file(
        tmp_path / "1.csv", "broker_id,broker_name,created_at\nB1,Ana,today\n"
    )
    write_source_file(tmp_path / "2.csv", "\ncompany_name,BROKER_ID\nElm,B2\n")
    write_source_file(tmp_path / "3.csv", "no records\n")
    (tmp_path / "4.csv.gz").write_bytes(
        gzip.compress(b"broker_name,broker_id\nBo,B3\n")
    )
    assert set(
        rows_of(
            read_feed(spark, BROKERS, str(tmp_path)),
            *BROKERS.columns,
            "sent_created_at",
        )
    ) == {
        ("B1", "Ana", None, "today"),
        ("B2", None, "Elm", None),
        ("B3", "Bo", None, None),
    }


def test_json_keys_are_case_insensitive_and_extra_fields_are_preserved(spark, tmp_path):
    write_source_file(
        tmp_path / "raw/1.json",
        [{"PropertyId": "P1", "floorArea": 80}, {"propertyid": "P2", "PRICE": "5"}],
    )
    write_source_file(
        tmp_path / "raw/2.json", BOM + '{"propertyId": "P3", "FLOORAREA": [1, 2]}'
    )
    write_source_file(tmp_path / "raw/3.json", [])
    curated_df = curate_feed(
        spark, LISTINGS, str(tmp_path / "raw"), str(tmp_path / "curated")
    )
    assert len(curated_df.columns) == len(LISTINGS.curated_layout) + 1
    actual = rows_of(curated_df, "property_id", "price", "floorArea")
    assert set(actual) == {("P1", None, "80"), ("P2", "5", None), ("P3", None, "[1,2]")}


@pytest.mark.parametrize(
    ("feed", "name", "body"),
    [
        ("transaction", "b.csv", "TransactionID,SalePrice\nT3,1\n"),
        ("listing", "b.json", [{"id": "P2"}]),
        ("listing", "b.json", '[{"propertyId": "P2"}, {"prop'),
    ],
)
def test_invalid_file_fails_load_before_star_schema_changes(
    spark, zones, feed, name, body
):
    write_source_file(f"{zones.raw}/{feed}/load_date={FEBRUARY}/{name}", body)
    with pytest.raises(InvalidFileError, match=name):
        load_warehouse(spark, zones)
    assert not Path(zones.analytics).exists()


def test_replayed_upsert_preserves_newer_corrections(spark, zones, tmp_path):
    load_warehouse(spark, zones, datetime(2025, 2, 2), upsert_facts=True)
    write_source_file(
        tmp_path / "march/transaction/a.csv",
        "Transaction_ID,SalePrice\nT1,999\nT3,300\nT4,400\n",
    )
    write_source_file(tmp_path / "march/broker/a.csv", "")
    write_source_file(tmp_path / "march/listing/a.json", [])
    march_zones = Zones(str(tmp_path / "march"), zones.curated, zones.analytics)
    report_df = build_load_report(
        spark,
        march_zones,
        load_warehouse(spark, march_zones, datetime(2025, 3, 2), upsert_facts=True),
    )
    fact_metrics = report_df.filter("table_name = 'fact_sales'").first()
    assert (
        fact_metrics.row_count,
        fact_metrics.added_rows,
        fact_metrics.updated_rows,
    ) == (4, 2, 1)
    assert not any(
        load_warehouse(spark, zones, datetime(2025, 4, 2), upsert_facts=True).values()
    )
    assert prices(spark, zones)["T1"] == "999"


def test_catch_up_does_not_skip_late_arriving_feeds_or_files(spark, zones):
    write_source_file(f"{zones.raw}/broker/load_date={MARCH}/a.csv", "broker_id\nB2\n")
    assert catch_up(spark, zones) == [FEBRUARY, MARCH]
    write_source_file(
        f"{zones.raw}/transaction/load_date={MARCH}/a.csv",
        "Transaction_ID,SalePrice\nT3,300\n",
    )
    write_source_file(
        f"{zones.raw}/transaction/load_date={APRIL}/a.csv",
        "Transaction_ID,SalePrice\nT1,111\n",
    )
    assert catch_up(spark, zones) == [MARCH, APRIL]
    write_source_file(
        f"{zones.raw}/transaction/load_date={MARCH}/b.csv",
        "Transaction_ID,SalePrice\nT1,1\nT3,333\n",
        minute=1,
    )
    with pytest.raises(LateDelivery):
        catch_up(spark, zones)
    assert catch_up(spark, zones, reload_after_late=True) == [MARCH, APRIL]
    assert prices(spark, zones) == {"T1": "111", "T2": "200", "T3": "333"}
    assert catch_up(spark, zones) == []


def test_dimension_stream_merges_multiple_files_per_day(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("landing", "bookmark", "dimension")]
    for minute, price in enumerate("121"):
        write_source_file(
            f"{paths[0]}/{minute}.json", [{"propertyId": "P1", "price": price}], minute
        )
        merge_dimension_stream(spark, DIM_PROPERTY, LISTINGS, *paths)
    assert rows_of(read_table(spark, paths[-1]), "price", "is_current") == Counter(
        [("1", "N"), ("2", "N"), ("1", "Y")]
    )


def test_ingests_and_archives_files_with_different_headers_and_reused_names(
    spark, tmp_path
):
    paths = [
        str(tmp_path / name) for name in ("landing", "processed", "bookmark", "log")
    ]
    write_source_file(
        f"{paths[0]}/load_date={FEBRUARY}/sales.csv",
        "Transaction_ID,SalePrice\nT1,100\n",
    )
    for price in (200, 201):
        write_source_file(
            f"{paths[0]}/load_date={MARCH}/sales.csv",
            f"SalePrice,Transaction_ID\n{price},T2\n",
        )
        ingest_deliveries(spark, TRANSACTIONS, *paths)
    log_rows = rows_of(
        read_table(spark, paths[-1]), "load_date", "transaction_id", "sale_price"
    )
    assert log_rows == Counter(
        [(FEBRUARY, "T1", "100"), (MARCH, "T2", "200"), (MARCH, "T2", "201")]
    )
    assert (
        rows_of(
            read_feed(spark, TRANSACTIONS, paths[1]),
            "load_date",
            "transaction_id",
            "sale_price",
        )
        == log_rows
    )
    assert not list(Path(paths[0]).rglob("*.csv"))


def test_alerts_require_price_change_and_have_unique_ids_across_batches(
    spark, tmp_path
):
    paths = [
        str(tmp_path / name) for name in ("landing", "bookmark", "prices", "alerts")
    ]
    for minute, price in enumerate(["100", "101", "101", "102"]):
        write_source_file(
            f"{paths[0]}/{minute}.json", [{"propertyId": "P1", "price": price}], minute
        )
        alert_price_changes(spark, *paths, percent=0)
    first, second = sorted(read_table(spark, paths[-1]).collect())
    assert first.row_id < second.row_id and (first.new_price, second.new_price) == (
        101,
        102,
    )


def test_broker_file_load_creates_dimension_and_allows_reused_file_names(
    spark, tmp_path
):
    paths = [
        str(tmp_path / name)
        for name in ("landing", "processed", "bookmark", "dimension")
    ]
    for minute, company in enumerate(["Elm", "Oak"]):
        write_source_file(
            f"{paths[0]}/new brokers (1).csv",
            f"broker_id,company_name\nB1,Yew\n B1 ,{company}\n",
            minute,
        )
        load_broker_files(spark, *paths)
    versions_df = (
        read_table(spark, paths[-1])
        .sort("broker_key")
        .select("company_name", "end_date")
    )
    assert versions_df.collect() == [("Elm", MARCH), ("Oak", OPEN_END_DATE)]
    assert len(list(Path(paths[1]).glob("*.csv"))) == 2


def test_broker_files_are_archived_in_bulk(spark, tmp_path):
    paths = [
        str(tmp_path / name)
        for name in ("landing 100%", "processed", "bookmark", "dimension")
    ]
    for i in range(120):
        write_source_file(f"{paths[0]}/{i}.csv", f"broker_id,company_name\nB{i},Elm\n")
    storage.publish_text(
        spark, f"{paths[0]}/with checksum.csv", "broker_id,company_name\nB120,Elm\n"
    )
    for path in (
        f"{paths[0]}/_hidden",
        f"{paths[1]}/0.csv",
        f"{paths[1]}/1.csv/in a folder",
    ):
        write_source_file(path, "earlier")
    with patch.object(storage, "move", wraps=storage.move) as move_spy:
        load_broker_files(spark, *paths)
    assert move_spy.call_count < 10
    assert rows_of(read_table(spark, paths[-1]), "broker_id") == {
        (f"B{i}",): 1 for i in range(121)
    }
    assert [path.name for path in Path(paths[0]).rglob("*") if path.is_file()] == [
        "_hidden"
    ]
    assert sum(path.is_file() for path in Path(paths[1]).rglob("[!.]*")) == 123
    assert (
        Path(paths[1], "0.csv").read_text() == "earlier"
        and Path(paths[1], "2.csv").is_file()
    )


def test_stream_does_not_launch_one_task_per_file(spark, tmp_path):
    file_count = 40 + 4 * spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    task_counts = []
    for i in range(file_count):
        write_source_file(tmp_path / f"landing/{i}.csv", f"broker_id\nB{i}\n")

    def count_tasks(batch):
        for job_id in tracker.getJobIdsForGroup(
            batch.spark.sparkContext.getLocalProperty("spark.jobGroup.id")
        ):
            task_counts.extend(
                tracker.getStageInfo(stage_id).numTasks
                for stage_id in tracker.getJobInfo(job_id).stageIds
            )

    process_available(
        spark,
        {BROKERS: str(tmp_path / "landing")},
        str(tmp_path / "bookmark"),
        count_tasks,
    )
    assert 0 < max(task_counts) < file_count / 2
