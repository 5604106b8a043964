from datetime import date, datetime
from pathlib import Path

import pytest

from dimkit.jobs.facts import backfill_brokers, load_facts, publish_by_month
from dimkit.jobs.summaries import refresh_monthly_summary
from dimkit.model import DIM_BROKER, DIM_PROPERTY, OPEN_END_DATE, TRANSACTIONS
from dimkit.sources.versioned_table import UnreadableTableError, read_table
from tests.support import rows_of, run_with_stops, write_parquet, write_text

START_DATE = date(2024, 1, 1)
MAY = datetime(2025, 5, 1)
JUNE = datetime(2025, 6, 1)


def sale(
    transaction_id, property_id="P1", price="100", sold_on="05/01/2025", written=MAY
):
    return transaction_id, property_id, price, sold_on, "5", written


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "facts")


@pytest.fixture
def dimension_paths(tmp_path):
    listings = [(1, "P1", "B1", "Y"), (2, "P2", "B2", "Y"), (3, "P3", "B1", "N")]
    properties = [
        (*ids, "Flat", "2", "Ash", "1", None, START_DATE, OPEN_END_DATE, current_flag)
        for *ids, current_flag in listings
    ]
    return (
        write_parquet(tmp_path / "properties.parquet", DIM_PROPERTY.layout, properties),
        write_parquet(
            tmp_path / "brokers.parquet",
            DIM_BROKER.layout,
            [(1, "B1", None, None, START_DATE, OPEN_END_DATE, "Y")],
        ),
    )


@pytest.fixture
def load(spark, tmp_path, dimension_paths, path):
    def run(sales, **options):
        curated_path = write_parquet(
            tmp_path / "curated.parquet", TRANSACTIONS.curated_layout, sales
        )
        return load_facts(spark, curated_path, *dimension_paths, path, **options)

    return run


@pytest.mark.parametrize(
    "keep_source_key, closed_property", [(False, None), (True, "P3")]
)
def test_unmatched_lookups_yield_nulls_without_dropping_sales(
    spark, path, load, keep_source_key, closed_property
):
    load(
        [sale("T1"), sale("T2", "P2"), sale("T3", "P3"), sale("T4", None)],
        keep_source_key=keep_source_key,
    )
    assert set(
        rows_of(read_table(spark, path), "transaction_id", "property_id", "broker_id")
    ) == {
        ("T1", "P1", "B1"),
        ("T2", "P2", None),
        ("T3", closed_property, None),
        ("T4", None, None),
    }


def test_load_is_skipped_only_after_initial_load_completes(spark, path, load):
    assert run_with_stops(lambda: load([sale("T1")])) == 1
    assert load([sale("T2")]) is None
    assert rows_of(read_table(spark, path), "transaction_id") == {("T1",): 1}


def test_unreadable_fact_table_raises(path, load):
    write_text(f"{path}/notes.txt", "made up: not a table")
    with pytest.raises(UnreadableTableError):
        load([sale("T1")])


def test_load_deduplicates_transactions_keeping_latest_row(spark, path, load):
    load(
        [
            sale("T1", price="1", written=JUNE),
            sale("T1", price="9"),
            sale("T2"),
            sale("T2"),
        ]
    )
    assert rows_of(read_table(spark, path), "transaction_id", "sale_price") == {
        ("T1", "1"): 1,
        ("T2", "100"): 1,
    }


def test_upsert_keeps_latest_record_and_is_idempotent(spark, path, load):
    load([sale("older"), sale("tie"), sale("newer", written=JUNE)])
    batch = [
        sale("older", price="1", written=JUNE),
        *(sale(key, price="1") for key in ("tie", "newer", "new")),
    ]
    assert load(batch, if_exists="upsert")
    assert load(batch, if_exists="upsert") is None
    prices = sorted(
        read_table(spark, path).select("transaction_id", "sale_price").collect()
    )
    assert prices == [("new", "1"), ("newer", "100"), ("older", "1"), ("tie", "1")]


def test_late_arriving_broker_is_backfilled_once(
    spark, tmp_path, dimension_paths, path, load
):
    load([sale("T1"), sale("T2", "P2")])
    late_brokers_path = write_parquet(
        tmp_path / "late.parquet",
        DIM_BROKER.layout,
        [(2, "B2", None, None, START_DATE, OPEN_END_DATE, "Y")],
    )
    assert backfill_brokers(spark, dimension_paths[0], late_brokers_path, path, JUNE)
    assert backfill_brokers(spark, dimension_paths[0], late_brokers_path, path) is None
    assert set(rows_of(read_table(spark, path), "broker_id", "updated_date")) == {
        ("B1", MAY),
        ("B2", JUNE),
    }


def test_republish_overwrites_only_selected_month_partitions(
    spark, tmp_path, path, load
):
    load([sale("T1"), sale("T2", sold_on="05/02/2025"), sale("T3", sold_on="soon")])
    output_path = str(tmp_path / "published")
    for _ in range(2):
        assert publish_by_month(spark, path, output_path).count() == 3
    files_before = set(Path(output_path, "sale_month=unknown").iterdir())

    load(
        [sale("T1", sold_on="06/02/2025"), sale("T3", price="7", sold_on="soon")],
        if_exists="upsert",
    )
    published_df = publish_by_month(spark, path, output_path, ["2025-01", "2025-02"])
    assert sorted(
        published_df.select("transaction_id", "sale_price", "sale_month").collect()
    ) == [
        ("T1", 100, "2025-02"),
        ("T2", 100, "2025-02"),
        ("T3", 100, "unknown"),
    ]
    assert set(Path(output_path, "sale_month=unknown").iterdir()) == files_before


def test_monthly_summary_applies_corrections_without_double_counting(
    spark, tmp_path, path, load
):
    def refresh_summary():
        return sorted(
            refresh_monthly_summary(spark, path, str(tmp_path / "summary")).collect()
        )

    load([sale("T1"), sale("T2", sold_on=None)])
    assert (
        refresh_summary()
        == refresh_summary()
        == [("2025-01", 1, 100), ("unknown", 1, 100)]
    )
    for _ in range(2):
        load(
            [
                sale("T1", price="30", sold_on="05/02/2025"),
                sale("T3", price="n/a", sold_on=""),
            ],
            if_exists="upsert",
        )
        assert refresh_summary() == [("2025-02", 1, 30), ("unknown", 2, 100)]
