"""Test streaming jobs one delivery at a time, injecting a failure before each commit."""

import json
from datetime import date
from itertools import chain, zip_longest
from pathlib import Path
from unittest.mock import patch

import pytest

from dimkit.model import DIM_PROPERTY, LISTINGS, TRANSACTIONS
from dimkit.plans.streams import replays
from dimkit.plans.streams.replays import Replay
from dimkit.sources.versioned_table import VersionedTable, read_table
from dimkit.streaming.ingest import ingest_deliveries
from dimkit.streaming.tables import merge_dimension_stream
from dimkit.streaming.weekly import METRIC_COLUMNS, total_weeks
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_rows,
    rows_of,
    run_with_stops,
    write_text,
)

HEADER = "row_id,Transaction_ID,Property_ID,SalePrice,SaleDate,TaxAmount\n"


def in_order(feeds):
    return filter(None, chain(*zip_longest(*feeds)))


def newest_first(feeds):
    return reversed(list(in_order(feeds)))


def first_feed_ahead(feeds):
    return chain(*feeds)


def last_feed_ahead(feeds):
    return chain(*reversed(feeds))


def patch_replay_order(order_fn):
    """Patch replays to land one delivery at a time in `order_fn` order, restarting the job until it completes."""

    def run(replay, job, *args, **kwargs):
        for delivery in order_fn(replay.stage()):
            replay.land([delivery])
            assert run_with_stops(lambda: job(replay.spark, *args, **kwargs)) > 0
        assert run_with_stops(lambda: job(replay.spark, *args, **kwargs)) == 0

    return patch.object(Replay, "run", run)


def test_interrupted_dimension_stream_inserts_each_version_exactly_once(
    spark, odd_data
):
    with patch_replay_order(in_order):
        rows = replays.stream_dim_property_merge(spark, odd_data).collect()
    stored = read_rows(odd_data, "stored_dim_property")
    records = read_rows(odd_data, "raw_listings")
    expected = brute_force.merge_by_delivery(stored, records, LISTINGS, DIM_PROPERTY)
    assert len({row.property_key for row in rows}) == len(rows)
    assert_same_rows([row[1:] for row in rows], [row[1:] for row in expected])


def test_ingest_is_idempotent_after_failure_between_commit_and_bookmark(
    spark, tmp_path
):
    body = HEADER + '1,T1,P1,"1,000",06/01/2025,50\n'
    write_text(tmp_path / "landing/load_date=2025-02-01/sales.csv", body)
    paths = [
        str(tmp_path / name) for name in ("landing", "processed", "bookmark", "log")
    ]
    original_append = VersionedTable.append

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError("stopped on purpose")

    with patch.object(VersionedTable, "append", append_then_fail), pytest.raises(
        Exception, match="on purpose"
    ):
        ingest_deliveries(spark, TRANSACTIONS, *paths)
    assert not (tmp_path / "processed").exists()
    ingest_deliveries(spark, TRANSACTIONS, *paths)
    assert read_table(spark, paths[-1]).collect() == [
        (date(2025, 2, 1), "T1", "P1", "1,000", "06/01/2025", "50")
    ]
    assert (tmp_path / "processed/load_date=2025-02-01/sales.csv").read_text() == body
    assert not list(Path(paths[0]).rglob("*.csv"))


def test_out_of_order_delivery_does_not_update_finalized_week(spark, tmp_path):
    landing_path, bookmark_path, totals_path, late_path = (
        str(tmp_path / name) for name in ("landing", "bookmark", "totals", "late")
    )
    for row_id, load_date in enumerate(["2025-02-01", "2025-04-01", "2025-01-20"]):
        write_text(
            f"{landing_path}/load_date={load_date}/sales.csv",
            HEADER + f"{row_id},T{row_id},P1,100,06/01/2025,5\n",
        )
        total_weeks(spark, landing_path, bookmark_path, totals_path, late_path)
    assert rows_of(read_table(spark, totals_path), "week_start", *METRIC_COLUMNS) == {
        (date(2025, 1, 6), 1, 2, 100): 1
    }
    assert rows_of(read_table(spark, late_path), "transaction_id") == {
        ("T1",): 1,
        ("T2",): 1,
    }


def test_csv_files_without_row_ids_are_streamed_in_line_order(spark, tmp_path):
    paths = [
        str(tmp_path / name) for name in ("landing", "processed", "bookmark", "log")
    ]
    for load_date in ("2025-02-01", "2025-03-01"):
        write_text(
            f"{paths[0]}/load_date={load_date}/sales.csv",
            'SalePrice,TRANSACTION_ID\n"9,000",T1\n"1,000",T1\n',
        )
        ingest_deliveries(spark, TRANSACTIONS, *paths)
    assert rows_of(
        read_table(spark, paths[-1]),
        "load_date",
        "transaction_id",
        "sale_price",
        "sale_date",
    ) == {
        (date(2025, 2, 1), "T1", "1,000", None): 1,
        (date(2025, 3, 1), "T1", "1,000", None): 1,
    }


def test_dimension_stream_raises_on_late_delivery(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("landing", "bookmark", "dimension")]

    def land_and_merge(load_date, *prices):
        listings = [{"propertyId": "P1", "price": price} for price in prices]
        write_text(
            f"{paths[0]}/load_date={load_date}/listings.json",
            json.dumps(listings, indent=4),
        )
        merge_dimension_stream(spark, DIM_PROPERTY, LISTINGS, *paths)

    land_and_merge("2025-03-01", "9", "2")
    with pytest.raises(Exception, match="but not 2025-02-01"):
        land_and_merge("2025-02-01", "1")
    assert rows_of(read_table(spark, paths[-1]), "price") == {("2",): 1}
