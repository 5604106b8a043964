"""Test reading source files. All people, companies and malformed lines are synthetic."""

from datetime import date
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest

from dimkit.model import BROKERS, FEEDS
from dimkit.session import settings
from dimkit.sources import storage
from dimkit.sources.dataset import Dataset
from dimkit.sources.feeds import (
    archive_path,
    list_deliveries,
    read_delivery,
    read_feed,
    write_feed,
)
from dimkit.sources.landed_files import read_csv_files
from tests import brute_force
from tests.odd_data import CSV_BODIES, DELIVERY_DATES
from tests.support import BOM, assert_same_rows, rows_of, write_text


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_feed_round_trip_preserves_records(spark, odd_data, tmp_path, feed):
    records_df = Dataset(spark, odd_data).records(feed)
    for path in (str(tmp_path / feed.name), archive_path(str(tmp_path), feed)):
        write_feed(records_df, feed, path)
        reads_empty_as_null = feed.file_format == "csv" and path.endswith(feed.name)
        expected_df = (
            records_df.replace("", None) if reads_empty_as_null else records_df
        )
        assert rows_of(read_feed(spark, feed, path, multi_line=True)) == rows_of(
            expected_df
        )
        assert list_deliveries(spark, feed, path) == DELIVERY_DATES
        second_delivery_df = read_delivery(
            spark, feed, path, DELIVERY_DATES[1], multi_line=True
        )
        assert rows_of(second_delivery_df) == rows_of(
            expected_df.filter(expected_df.load_date == DELIVERY_DATES[1])
        )
        assert read_delivery(
            spark, feed, path, date(2030, 1, 1), multi_line=True
        ).isEmpty()


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product('",\\\0\r\n a', repeat=length)
    ]
    rows = [
        (row_id, text, text, text, DELIVERY_DATES[0])
        for row_id, text in enumerate(texts)
    ]
    write_feed(
        storage.create_small_dataframe(spark, rows, BROKERS.record_layout),
        BROKERS,
        str(tmp_path / "csv"),
    )
    assert (
        sorted(
            read_feed(spark, BROKERS, str(tmp_path / "csv"), multi_line=True).collect()
        )
        == rows
    )


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_columns_are_resolved_by_name(spark, tmp_path, multi_line):
    path = write_text(
        tmp_path / "brokers.csv",
        f'{BOM}Desk No.,COMPANY_NAME,broker_id\r\n7,"Elm, Oak & ""Co""",B1\r\n',
    )
    records_df = read_feed(spark, BROKERS, path, multi_line=multi_line).drop(
        "row_id", "load_date"
    )
    assert records_df.first().asDict() == {
        "broker_id": "B1",
        "broker_name": None,
        "company_name": 'Elm, Oak & "Co"',
        "Desk No.": "7",
    }


def test_splitting_large_csv_files_across_tasks_preserves_results(spark, tmp_path):
    bodies = [body.format(*BROKERS.columns) for body in CSV_BODIES]
    bodies.append(
        "company_name,broker_id\n"
        + "".join(f"Elm,B{n}\ncompany_name,broker_id\n" for n in range(900))
    )
    for i, body in enumerate(bodies):
        write_text(tmp_path / f"office={i % 2}" / f"{i // 2}.csv", body)
    expected = [
        (position, *row)
        for body in bodies
        for position, row in enumerate(brute_force.csv_rows(body, BROKERS.columns))
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        for whole_file_bytes in (0, 100, 10**6):
            lines_df = read_csv_files(spark, BROKERS, str(tmp_path), whole_file_bytes)
            assert_same_rows(
                lines_df.select("position", *BROKERS.columns, "ragged").collect(),
                expected,
            )


@pytest.mark.parametrize(
    "name",
    [
        "brokers.csv",
        "data/00000001-0a0a0a0a/part-0.parquet",
        "load_date=2025-02-01/a.csv",
    ],
)
def test_replace_parquet_only_overwrites_plain_parquet_tables(spark, tmp_path, name):
    existing_file = write_text(tmp_path / name, "made up: someone else's data")
    with pytest.raises(FileExistsError):
        storage.replace_parquet(spark.range(1), str(tmp_path))
    assert Path(existing_file).exists()


def test_scratch_space_is_cleaned_up_on_failure(spark):
    unrelated_df = storage.materialize(spark.range(3), "x")
    with pytest.raises(InterruptedError), storage.scratch_space(
        spark, "x"
    ) as scratch_dir:
        storage.create_parquet(spark.range(3), f"{scratch_dir}/rows")
        raise InterruptedError
    assert not Path(scratch_dir).exists()
    assert unrelated_df.count() == 3


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (storage.scratch_folder(spark, "x") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(session, "x")
