"""Tests for end-to-end loads, restart recovery and the CLI. All people and companies are fictional."""

import json
from contextlib import nullcontext
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PythonException

from dimkit import cli
from dimkit.jobs import raw_zone
from dimkit.jobs.progress import LateDelivery
from dimkit.jobs.warehouse import Zones, catch_up, load_landed_files, load_warehouse
from dimkit.model import DIMENSIONS, FEEDS
from dimkit.plans import discover_plans
from dimkit.sources.dataset import Dataset
from dimkit.sources.file_tasks import move_files
from tests.odd_data import DELIVERY_DATES, generate_edge_case_tables
from tests.support import (
    read_rows,
    rows_of,
    run_with_stops,
    create_dataframe,
    write_dataset,
    write_text,
)

RUN_TIME = datetime(2025, 9, 15)


def make_zones(base_dir, raw_dir):
    return Zones(str(raw_dir), str(base_dir / "curated"), str(base_dir / "analytics"))


def read_star_schema(spark, zones):
    """Return the rows of the fact table and both dimensions, excluding the arbitrary dimension surrogate keys."""
    dataset = Dataset(spark, zones.analytics)
    return rows_of(dataset.facts()), *(
        rows_of(dataset.versions(dim).drop(dim.surrogate)) for dim in DIMENSIONS
    )


def test_restarted_load_matches_uninterrupted_run(spark, odd_data, tmp_path):
    baseline = make_zones(tmp_path / "smooth", odd_data)
    interrupted = make_zones(tmp_path / "stopped", odd_data)
    load_warehouse(spark, baseline, RUN_TIME)
    assert run_with_stops(lambda: load_warehouse(spark, interrupted, RUN_TIME)) == 3
    assert read_star_schema(spark, interrupted) == read_star_schema(spark, baseline)
    assert not any(load_warehouse(spark, interrupted, RUN_TIME).values())


def test_incremental_run_reads_empty_csv_fields_as_null(spark, tmp_path):
    delivery_date = DELIVERY_DATES[0]
    current_scd_fields = (date(2024, 1, 1), date(9999, 12, 31), "Y")
    data_dir = write_dataset(
        tmp_path,
        stored_dim_broker=[
            (1, "B1", "Ann", "Acme", *current_scd_fields),
            (2, "B2", "Bo", "Acme", *current_scd_fields),
        ],
        raw_brokers=[
            (1, "B1", "Ann", "", delivery_date),
            (2, "B2", "Bo", " ", delivery_date),
            (3, "", "Cy", "Acme", delivery_date),
        ],
        raw_listings=[(1, *[""] * 7, delivery_date)],
        raw_transactions=[
            (1, "", "P1", "100", "01/01/2025", "5", delivery_date),
            (2, "T1", "", "", "", "", delivery_date),
        ],
    )
    assert sorted(
        discover_plans()["warehouse_incremental_run"](spark, data_dir).collect()
    ) == [
        ("curated_brokers", 2, 2, 0),
        ("curated_properties", 1, 1, 0),
        ("curated_transactions", 1, 1, 0),
        ("dim_broker", 3, 1, 1),
        ("dim_property", 1, 1, 0),
        ("fact_sales", 0, 0, 0),
    ]


def test_restarted_catch_up_matches_uninterrupted_run(spark, odd_data, tmp_path):
    baseline = make_zones(tmp_path / "smooth", odd_data)
    interrupted = make_zones(tmp_path / "stopped", odd_data)
    assert catch_up(spark, baseline) == DELIVERY_DATES
    assert run_with_stops(lambda: catch_up(spark, interrupted)) >= 3 * len(
        DELIVERY_DATES
    )
    assert read_star_schema(spark, interrupted) == read_star_schema(spark, baseline)
    assert catch_up(spark, interrupted) == []


def test_late_delivery_is_rejected_or_backfilled_in_order(spark, odd_data, tmp_path):
    in_order_zones = make_zones(tmp_path / "in order", odd_data)
    late_zones = make_zones(tmp_path / "late", tmp_path / "raw")

    def write_deliveries(*dates):
        feeds = {
            feed.archive_table: generate_edge_case_tables(seed=7)[feed.archive_table]
            for feed in FEEDS
        }
        write_dataset(
            late_zones.raw,
            **{
                name: [row for row in rows if row[-1] in dates]
                for name, rows in feeds.items()
            },
        )

    first_date, second_date, third_date = DELIVERY_DATES
    write_deliveries(first_date, third_date)
    catch_up(spark, late_zones)
    write_deliveries(first_date, second_date)
    with pytest.raises(LateDelivery, match=f"but not {second_date}"):
        catch_up(spark, late_zones)
    with pytest.raises(LateDelivery, match=f"{third_date} is no longer there"):
        catch_up(spark, late_zones, reload_after_late=True)
    write_deliveries(*DELIVERY_DATES)
    assert run_with_stops(lambda: catch_up(spark, late_zones, reload_after_late=True))
    catch_up(spark, in_order_zones)
    assert read_star_schema(spark, late_zones) == read_star_schema(
        spark, in_order_zones
    )


@pytest.mark.parametrize("ending", ["same", "sane", "same and more"])
def test_interrupted_move_completes_only_if_files_are_identical(
    spark, tmp_path, ending
):
    source = write_text(tmp_path / "waiting.txt", "x" * 3_000_000 + "same")
    write_text(tmp_path / "filed.txt", "x" * 3_000_000 + ending)
    with (
        nullcontext()
        if ending == "same"
        else pytest.raises(PythonException, match="FileExistsError")
    ):
        move_files(
            create_dataframe(
                spark, "source string, path string", [("waiting.txt", "filed.txt")]
            ),
            str(tmp_path),
        )
    assert Path(source).exists() == (ending != "same") and (
        tmp_path / "filed.txt"
    ).read_text().endswith(ending)


def filed(raw_dir):
    """Map each file ID in the raw zone to its zone name and content bytes."""
    paths = list(Path(raw_dir).glob("*/feed=*/*.txt"))
    assert len({path.stem for path in paths}) == len(paths)
    return {
        int(path.stem): (path.parent.parent.name, path.read_bytes()) for path in paths
    }


def test_interrupted_archive_does_not_lose_or_duplicate_files(
    spark, odd_data, tmp_path
):
    files_df = Dataset(spark, odd_data).landed_files()
    raw_dir = str(tmp_path / "raw zone")
    raw_zone.land_files(files_df, raw_dir)
    original_move_files = raw_zone.move_files

    def fail_after_partial_move(moves_df, root):
        original_move_files(moves_df.limit(9), root)
        raise InterruptedError

    with patch.object(raw_zone, "move_files", fail_after_partial_move), pytest.raises(
        InterruptedError
    ):
        raw_zone.archive_files(spark, raw_dir, files_df)
    manifest = raw_zone.archive_files(spark, raw_dir, files_df).collect()

    contents_by_id = {
        file["file_id"]: file["body"].encode()
        for file in read_rows(odd_data, "landed_files")
    }
    assert sorted(row.file_id for row in manifest) == sorted(contents_by_id)
    assert filed(raw_dir) == {
        row.file_id: (row.zone, contents_by_id[row.file_id]) for row in manifest
    }


def test_removing_rejected_file_does_not_block_later_runs(spark, tmp_path):
    files_df = Dataset(
        spark,
        write_dataset(tmp_path, landed_files=[(1, "broker", "a.csv", RUN_TIME, "")]),
    ).landed_files()
    raw_dir = tmp_path / "raw"
    raw_zone.land_files(files_df, str(raw_dir))
    manifest = rows_of(raw_zone.archive_files(spark, str(raw_dir), files_df))
    (raw_dir / "rejected/feed=broker/1.txt").rename(tmp_path / "returned to sender.txt")
    assert rows_of(raw_zone.archive_files(spark, str(raw_dir), files_df)) == manifest


def test_duplicates_are_detected_across_runs(spark, odd_data, tmp_path):
    files_df = Dataset(spark, odd_data).landed_files()
    incremental_dir = str(tmp_path / "steps")
    single_run_dir = str(tmp_path / "once")
    for predicate in ("landed_at < '2025-09-10'", "landed_at >= '2025-09-10'"):
        raw_zone.land_files(files_df.filter(predicate), incremental_dir)
        manifest_df = raw_zone.archive_files(
            spark, incremental_dir, files_df.filter(predicate)
        )
    raw_zone.land_files(files_df, single_run_dir)
    assert rows_of(manifest_df) == rows_of(
        raw_zone.archive_files(spark, single_run_dir, files_df)
    )


def test_registered_file_is_not_archived_until_landed(spark, odd_data, tmp_path):
    files_df = Dataset(spark, odd_data).landed_files()
    raw_dir = str(tmp_path / "raw")
    raw_zone.land_files(files_df.filter("feed = 'broker'"), raw_dir)
    assert {
        row.feed for row in raw_zone.archive_files(spark, raw_dir, files_df).collect()
    } == {"broker"}
    raw_zone.land_files(files_df.filter("feed <> 'broker'"), raw_dir)
    assert rows_of(
        raw_zone.archive_files(spark, raw_dir, files_df), "file_id"
    ) == rows_of(files_df, "file_id")


@pytest.mark.parametrize(
    "rejoin_prices, loaded",
    [(False, {"T1": "900"}), (True, {"T1": "900", "T2": "1,200"})],
)
def test_malformed_csv_rows_are_repaired_or_quarantined(
    spark, tmp_path, rejoin_prices, loaded
):
    body = "Transaction_ID,SalePrice,TaxAmount\nT1,900,45\nT2,1,200,60\nT3,900,45,checked\n"
    files = [(1, "transaction", "sales.csv", RUN_TIME, body)]
    dataset = Dataset(spark, write_dataset(tmp_path, landed_files=files))
    zones = make_zones(tmp_path, tmp_path / "raw")
    raw_zone.land_files(dataset.landed_files(), zones.raw)
    load_landed_files(
        spark, zones, dataset.landed_files_path, rejoin_prices=rejoin_prices
    )
    assert (
        dict(
            Dataset(spark, zones.analytics)
            .facts()
            .select("transaction_id", "sale_price")
            .collect()
        )
        == loaded
    )
    assert spark.read.parquet(
        f"{zones.curated}/curated_transactions_set_aside"
    ).count() == 3 - len(loaded)


def test_landed_files_are_archived_only_after_loading(spark, odd_data, tmp_path):
    dataset, results = Dataset(spark, odd_data), []
    for scenario, run_job in [
        ("smooth", lambda job: job()),
        ("stopped", run_with_stops),
    ]:
        zones = make_zones(tmp_path / scenario, tmp_path / scenario / "raw")
        raw_zone.land_files(dataset.landed_files(), zones.raw)
        run_job(
            lambda: load_landed_files(
                spark, zones, dataset.landed_files_path, date(2025, 10, 1)
            )
        )
        results.append((read_star_schema(spark, zones), filed(zones.raw)))
    assert results[0] == results[1]
    assert all(results[0][0])
    assert load_landed_files(spark, zones, dataset.landed_files_path) == {}


def test_cli_runs_incremental_loads_and_queries(spark, tmp_path, capsys):
    raw_dir = tmp_path / "raw"
    zones = [str(tmp_path / name) for name in ("raw", "curated", "analytics")]
    for run_date, company, transaction_id in [
        ("2025-05-01", "Elm", "T1"),
        ("2025-06-01", "Oak", "T2"),
    ]:
        write_text(
            raw_dir / "broker/brokers.csv",
            f"broker_id,broker_name,company_name\nB1,Ana Orv,{company}\n",
        )
        write_text(
            raw_dir / "listing/listings.json",
            json.dumps([{"propertyId": "P1", "brokerId": "B1"}], indent=4),
        )
        sales_csv = f'Transaction_ID,Property_ID,SalePrice,SaleDate,TaxAmount\n{transaction_id},P1,"1,200",20/04/2025,60\n'
        write_text(raw_dir / "transaction/sales.csv", sales_csv)
        cli.main(["load_warehouse", *zones, "--run-time", run_date, "--upsert-facts"])

    query = "SELECT company_name, sum(sale_price) FROM typed_sales JOIN current_broker USING (broker_id) GROUP BY 1"
    cli.main(["run_sql", zones[2], query])
    assert "|Oak|2400|" in capsys.readouterr().out.replace(" ", "")
    cli.main(
        [
            "listings_as_of_date",
            zones[2],
            "--day",
            "2025-05-20",
            "--save-to",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).first().company_name == "Elm"


def test_cli_help_lists_every_job_and_plan(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert {*discover_plans(), *(job.__name__ for job in cli.JOBS)} <= set(help_tokens)


def test_documentation_lists_every_job_and_plan():
    repo_root = Path(__file__).parents[1]
    readme = (repo_root / "README.md").read_text()
    plan_docs = (repo_root / "docs/plans.md").read_text()
    assert [job.__name__ for job in cli.JOBS if f"`{job.__name__}`" not in readme] == []
    assert [name for name in discover_plans() if f"| `{name}` |" not in plan_docs] == []
