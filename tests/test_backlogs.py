"""Test that processing a backlog does not rewrite the table for every delivery. All records are synthetic."""

from datetime import date
from unittest.mock import patch

from dimkit.jobs import facts
from dimkit.jobs.warehouse import Zones, catch_up
from dimkit.model import DIM_PROPERTY, LISTINGS
from dimkit.sources.versioned_table import VersionedTable, read_table
from dimkit.streaming.tables import merge_dimension_stream
from tests.support import rows_of, write_text

DAYS = [date(2025, month, 1) for month in (2, 3, 4)]
UPSERTS_THEN_COMPACT = ["upsert"] * len(DAYS) + ["compact"]


def get_commit_actions(spark, path):
    return [commit.action for commit in VersionedTable(spark, path).history()]


def test_streaming_backlog_rewrites_large_dimension_once(
    spark, tmp_path, nothing_is_small
):
    landing_path, checkpoint_path, dimension_path = (
        str(tmp_path / name) for name in ("landing", "bookmark", "dimension")
    )
    for day, price in zip(DAYS, "121"):
        write_text(
            f"{landing_path}/load_date={day}/a.json",
            f'{{"propertyId": "P1", "price": "{price}"}}',
        )
    merge_dimension_stream(
        spark, DIM_PROPERTY, LISTINGS, landing_path, checkpoint_path, dimension_path
    )
    assert get_commit_actions(spark, dimension_path) == UPSERTS_THEN_COMPACT
    versions = rows_of(
        read_table(spark, dimension_path), "start_date", "price", "is_current"
    )
    assert versions == dict.fromkeys(zip(DAYS, "121", "NNY"), 1)


def test_catch_up_rewrites_large_tables_once_without_joining_existing_facts(
    spark, tmp_path, nothing_is_small
):
    zones = Zones(*(str(tmp_path / name) for name in ("raw", "curated", "analytics")))
    for n, day in enumerate(DAYS):
        write_text(f"{zones.raw}/broker/load_date={day}/a.csv", f"broker_id\nB{n}\n")
        write_text(
            f"{zones.raw}/listing/load_date={day}/a.json",
            f'{{"propertyId": "P1", "brokerId": "B{n}"}}',
        )
        write_text(
            f"{zones.raw}/transaction/load_date={day}/a.csv",
            f"Transaction_ID,Property_ID\nT{n},P1\nT,P1\n",
        )
    with patch.object(facts, "drop_stale", wraps=facts.drop_stale) as drop_stale_spy:
        assert catch_up(spark, zones) == DAYS
    assert not drop_stale_spy.called
    assert [
        get_commit_actions(spark, zones.table_path(table))
        for table in ("dim_property", "fact_sales")
    ] == [UPSERTS_THEN_COMPACT] * 2
    sales = rows_of(
        read_table(spark, zones.table_path("fact_sales")), "transaction_id", "broker_id"
    )
    assert sales == dict.fromkeys(
        [("T0", "B0"), ("T1", "B1"), ("T2", "B2"), ("T", "B2")], 1
    )
