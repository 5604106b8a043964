"""Compare plans that are hard to express in SQL against plain Python reference implementations."""

import re
from collections import Counter
from itertools import combinations, pairwise
from math import exp, log
from statistics import fmean
from unittest.mock import patch

import numpy as np
import pytest

from dimkit.model import (
    BROKERS,
    DIM_BROKER,
    DIM_PROPERTY,
    FEEDS,
    LISTINGS,
    OPEN_END_DATE,
    TRANSACTIONS,
)
from dimkit.plans.loads import dimensions, landing, warehouse
from dimkit.plans.quality import brokers, feeds
from dimkit.plans.reports import history, prices, sales
from dimkit.plans.streams import replays
from dimkit.streaming.file_loads import load_broker_files
from tests import brute_force
from tests.brute_force import amount, day, folded, group_by
from tests.support import BOM, assert_same_rows, read_rows, run_with_stops


def parse_landed_file(file, feed):
    parse = (
        brute_force.json_rows if feed.file_format == "json" else brute_force.csv_rows
    )
    return (
        parse(file["body"], [field.delivered for field in feed.fields])
        if file["feed"] == feed.name
        else []
    )


@pytest.mark.parametrize(
    "plan, feed",
    [
        (landing.read_broker_csv_files, BROKERS),
        (landing.read_transaction_csv_files, TRANSACTIONS),
        (landing.read_listing_json_files, LISTINGS),
    ],
)
def test_landed_file_parsing_matches_reference(spark, data_dir, plan, feed):
    expected = [
        (file["file_id"], *row)
        for file in read_rows(data_dir, "landed_files")
        for row in parse_landed_file(file, feed)
    ]
    assert_same_rows(plan(spark, data_dir).collect(), expected)


def test_recover_shifted_prices(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "landed_files"):
        header, lines = brute_force.parse_csv_lines(
            file["body"] if file["feed"] == "transaction" else ""
        )
        for fields in lines:
            if "saleprice" not in header or len(fields) <= len(header):
                continue
            price_slice = slice(
                header.index("saleprice"),
                header.index("saleprice") + len(fields) - len(header) + 1,
            )
            fields[price_slice] = [",".join(fields[price_slice])]
            record = dict(zip(header, fields))
            if re.fullmatch("[0-9]{1,3}(,[0-9]{3})+", record["saleprice"]):
                values = [
                    record.get(field.delivered.lower()) or None
                    for field in TRANSACTIONS.fields
                ]
                price = amount(record["saleprice"])
                expected.append(
                    (
                        file["file_id"],
                        *values,
                        price is not None and amount(values[-1]) == price // 20,
                    )
                )
    assert_same_rows(
        landing.recover_shifted_prices(spark, data_dir).collect(), expected
    )


def test_schema_drift(spark, data_dir):
    def get_field_names(file):
        if file["feed"] == "listing":
            items = brute_force.parse_json_items(file["body"]) or []
            return {
                name.lower()
                for item in items
                if isinstance(item, dict)
                for name in item
            }
        header = file["body"].removeprefix(BOM).split("\n")[0].removesuffix("\r")
        return (
            {name.strip('"').lower() for name in header.split(",")} if header else set()
        )

    expected = []
    landed_files = read_rows(data_dir, "landed_files")
    for feed in FEEDS:
        files = [
            file
            for file in landed_files
            if file["feed"] == feed.name and get_field_names(file)
        ]
        declared = {field.delivered.lower() for field in feed.fields}
        for name in declared.union(*map(get_field_names, files)):
            times = [
                file["landed_at"] for file in files if name in get_field_names(file)
            ]
            missing_count = len(files) - len(times)
            expected.append(
                (
                    feed.name,
                    name,
                    name in declared,
                    len(times),
                    missing_count,
                    min(times, default=None),
                )
            )
    assert_same_rows(feeds.feed_schema_drift(spark, data_dir).collect(), expected)


def test_schema_evolution_preserves_history_and_adds_latest_amenities(spark, data_dir):
    amenities = {}
    for file in sorted(
        read_rows(data_dir, "landed_files"),
        key=lambda file: (file["landed_at"], file["file_id"]),
    ):
        if file["feed"] == LISTINGS.name:
            records = brute_force.json_rows(file["body"], ["propertyId", "amenities"])
            amenities.update(
                {
                    property_id: value
                    for property_id, value, _ in records
                    if property_id is not None
                }
            )
    versions = landing.dim_schema_evolution(spark, data_dir).collect()

    by_key = {row.property_key: row for row in versions}
    preserved_columns = [*DIM_PROPERTY.member_columns, "start_date"]
    assert len(by_key) == len(versions)
    for stored in read_rows(data_dir, "stored_dim_property"):
        assert [by_key[stored["property_key"]][name] for name in preserved_columns] == [
            stored[name] for name in preserved_columns
        ]
    current = group_by(
        (row for row in versions if row.is_current == "Y"), lambda row: row.property_id
    )
    assert set(amenities) <= set(current)
    for property_id, value in amenities.items():
        assert value is None or [row.amenities for row in current[property_id]] == [
            value
        ]


def test_landed_load(spark, data_dir):
    unique_files = {}
    for file in sorted(
        read_rows(data_dir, "landed_files"),
        key=lambda file: (file["landed_at"], file["file_id"]),
    ):
        unique_files.setdefault((file["feed"], file["body"]), file)
    expected, latest = [], {}
    for feed in FEEDS:
        columns = [field.archived for field in feed.fields]
        latest[feed] = {
            values[0]: {
                **dict(zip(columns, values)),
                "load_date": "today",
                "row_id": 0,
                "landed_at": file["landed_at"],
            }
            for file in unique_files.values()
            for *values, is_malformed in parse_landed_file(file, feed)
            if not is_malformed and values[0] is not None
        }
        if feed.trimmed:
            ordered_rows = [
                row
                for file in unique_files.values()
                for row in parse_landed_file(file, feed)
                if row[0] and not row[-1]
            ]
            latest[feed] = {
                row[0].strip(" "): latest[feed][row[0]] for row in ordered_rows
            }
        expected.append(
            (feed.curated_table, len(latest[feed]), len(latest[feed]), 0, 0)
        )
    for feed, dimension in [(BROKERS, DIM_BROKER), (LISTINGS, DIM_PROPERTY)]:
        stored = read_rows(data_dir, f"stored_{dimension.table}")
        merged = brute_force.merge_by_delivery(
            stored, latest[feed].values(), feed, dimension
        )
        closed_count = sum(row[-2] == "today" for row in merged)
        expected.append(
            (dimension.table, len(merged), len(merged) - len(stored), closed_count, 0)
        )
    updated_at = {
        row["transaction_id"]: row["updated_date"]
        for row in read_rows(data_dir, "stored_fact_sales")
    }
    upsert_keys = [
        key
        for key, row in latest[TRANSACTIONS].items()
        if row["landed_at"] >= updated_at.get(key, row["landed_at"])
    ]
    insert_count = len(upsert_keys - updated_at.keys())
    update_count = len(upsert_keys & updated_at.keys())
    expected.append(
        ("fact_sales", len(updated_at) + insert_count, insert_count, 0, update_count)
    )
    assert_same_rows(
        warehouse.warehouse_landed_load(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize(
    "plan, feed, dimension, stored_table",
    [
        (dimensions.dim_broker_replay, BROKERS, DIM_BROKER, None),
        (
            replays.stream_dim_property_merge,
            LISTINGS,
            DIM_PROPERTY,
            "stored_dim_property",
        ),
    ],
)
def test_incremental_merge_per_delivery(
    spark, data_dir, plan, feed, dimension, stored_table
):
    stored = read_rows(data_dir, stored_table) if stored_table else []
    max_stored_key = max((row[dimension.surrogate] for row in stored), default=0)
    rows = sorted(plan(spark, data_dir).collect(), key=lambda row: row[0])
    assert len({row[0] for row in rows}) == len(rows)
    new_start_dates = [row.start_date for row in rows if row[0] > max_stored_key]
    assert new_start_dates == sorted(new_start_dates)
    assert_same_rows(
        [(None if key > max_stored_key else key, *rest) for key, *rest in rows],
        brute_force.merge_by_delivery(
            stored, read_rows(data_dir, feed.archive_table), feed, dimension
        ),
    )


def read_broker_identities(data_dir):
    rows = read_rows(data_dir, "raw_brokers") + read_rows(data_dir, "stored_dim_broker")
    return {
        (
            (row["broker_id"] or "").strip(" "),
            folded(row["broker_name"]),
            folded(row["company_name"]),
        )
        for row in rows
    }


def test_near_duplicates(spark, data_dir):
    identities = sorted(
        {
            (company, name)
            for _, name, company in read_broker_identities(data_dir)
            if name and company
        }
    )
    expected = [
        (company, a, b, distance)
        for (company, a), (other_company, b) in combinations(identities, 2)
        if company == other_company
        and (distance := brute_force.edit_distance(a, b)) <= 2
    ]
    assert_same_rows(
        brokers.broker_near_duplicates(spark, data_dir).collect(), expected
    )


def test_identity_clusters(spark, data_dir):
    rows = [row for row in read_broker_identities(data_dir) if row[0]]
    edges = [
        (a[0], b[0]) for a, b in combinations(rows, 2) if all(a) and a[1:] == b[1:]
    ]
    clusters = brute_force.components({row[0] for row in rows}, edges)
    expected = [
        (broker, min(cluster), len(cluster)) for broker, cluster in clusters.items()
    ]
    assert_same_rows(
        brokers.broker_identity_clusters(spark, data_dir).collect(), expected
    )


def test_handover_rank(spark, data_dir):
    versions = sorted(
        (row["property_id"], row["start_date"], row["property_key"], row["broker_id"])
        for row in read_rows(data_dir, "stored_dim_property")
        if row["broker_id"] is not None
    )
    handovers = [
        (a[3], b[3]) for a, b in pairwise(versions) if a[0] == b[0] and a[3] != b[3]
    ]
    out_degree = Counter(source for source, _ in handovers)
    in_degree = Counter(target for _, target in handovers)
    expected = [
        (broker, in_degree[broker], out_degree[broker], score)
        for broker, score in brute_force.pagerank(handovers).items()
    ]
    assert_same_rows(
        history.broker_handover_rank(spark, data_dir).collect(), expected, rel=1e-7
    )


def read_dated_sales(data_dir):
    """Return (property_id, month, price) for each sale with a property ID and a valid date."""
    return [
        (row["property_id"], sale_date.isoformat()[:7], amount(row["sale_price"]))
        for row in read_rows(data_dir, "stored_fact_sales")
        if row["property_id"] is not None and (sale_date := day(row["sale_date"]))
    ]


def test_price_index(spark, data_dir):
    valid_sales = [
        sale
        for sale in read_dated_sales(data_dir)
        if sale[2] and "2023-01" <= sale[1] <= "2024-12"
    ]
    by_property_month = group_by(valid_sales, lambda sale: sale[:2])
    mean_log_prices = sorted(
        (*key, fmean(log(sale[2]) for sale in group))
        for key, group in by_property_month.items()
    )
    pairs = [
        (a[1], b[1], b[2] - a[2]) for a, b in pairwise(mean_log_prices) if a[0] == b[0]
    ]
    months = sorted({month for pair in pairs for month in pair[:2]})
    design_matrix = [
        [(month == later) - (month == earlier) for month in months[1:]]
        for earlier, later, _ in pairs
    ]
    levels = (
        [
            0,
            *np.linalg.lstsq(design_matrix, [log_return for *_, log_return in pairs])[
                0
            ],
        ]
        if pairs
        else []
    )
    expected = [
        (month, 100 * exp(level), sum(month in pair for pair in pairs))
        for month, level in zip(months, levels)
    ]
    assert_same_rows(
        prices.repeat_sales_price_index(spark, data_dir).collect(), expected
    )


def test_approx_properties_sold(spark, data_dir):
    by_month = group_by(read_dated_sales(data_dir), lambda sale: sale[1])
    seen = set()
    rows = sorted(sales.approx_properties_sold(spark, data_dir).collect())
    assert [row.sale_month for row in rows] == sorted(by_month)
    for row in rows:
        sold_ids = {sale[0] for sale in by_month[row.sale_month]}
        seen |= sold_ids
        assert row.sale_count == len(by_month[row.sale_month])
        assert row.properties_in_month == pytest.approx(len(sold_ids), rel=0.03)
        assert row.properties_to_date == pytest.approx(len(seen), rel=0.03)


def test_approx_price_quantiles(spark, data_dir):
    priced_rows = [
        row
        for row in read_rows(data_dir, "raw_transactions")
        if amount(row["saleprice"]) is not None
    ]
    deliveries = group_by(priced_rows, lambda row: row["load_date"])
    rows = feeds.approx_price_quantiles(spark, data_dir).collect()
    assert sorted(row.load_date for row in rows) == sorted(deliveries)
    for load_date, count, *estimates in rows:
        values = [amount(row["saleprice"]) for row in deliveries[load_date]]
        assert count == len(values)
        for q, estimate in zip([0.05, 0.5, 0.95, 0.99], estimates, strict=True):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (q + 0.001) * count
            assert sum(value <= estimate for value in values) >= (q - 0.001) * count


@pytest.mark.parametrize("one_in", [1000, 20])
def test_hot_keys(spark, data_dir, one_in):
    expected = []
    table_by_column = {
        "transaction_id": "raw_transactions",
        "property_id": "raw_transactions",
        "brokerid": "raw_listings",
    }
    for column, table in table_by_column.items():
        counts = Counter(
            row[column] for row in read_rows(data_dir, table) if row[column] is not None
        )
        total = counts.total()
        expected += [
            (column, value, count, total)
            for value, count in counts.items()
            if count * one_in >= total
        ]
    assert_same_rows(
        feeds.approx_hot_keys(spark, data_dir, 1 / one_in).collect(), expected
    )


def read_files_in_landing_order(data_dir):
    return sorted(
        read_rows(data_dir, "landed_files"),
        key=lambda file: (file["landed_at"], file["file_id"]),
    )


def test_record_lineage(spark, data_dir):
    seen, records, latest_positions = set(), [], {}
    files = [
        (file, feed)
        for file in read_files_in_landing_order(data_dir)
        for feed in FEEDS
        if feed.name == file["feed"]
    ]
    for file, feed in files:
        body, key = file["body"], feed.delivered_key.lower()
        if feed.file_format == "csv":
            has_key_column = key in brute_force.parse_csv_lines(body)[0]
            ids = [row[0] for row in brute_force.csv_rows(body, [key])]
        else:
            items = brute_force.parse_json_items(body) or []
            key_names = [
                name
                for item in items
                if isinstance(item, dict)
                for name in item
                if name.lower() == key
            ]
            rows = [
                values
                for *values, is_corrupt in brute_force.json_rows(body, set(key_names))
                if not is_corrupt
            ]
            has_key_column = bool(key_names)
            ids = [
                next((value for value in row if value is not None), None)
                for row in rows
            ]
        reject_reason = (
            "resent_file"
            if (feed, body) in seen
            else None if has_key_column else "no_key_column"
        )
        seen.add((feed, body))
        for record_number, natural_id in enumerate(ids, 1):
            natural_id = (
                natural_id.strip(" ") if natural_id and feed is BROKERS else natural_id
            )
            records.append(
                (file["file_id"], record_number, feed.name, natural_id, reject_reason)
            )
            if not reject_reason and natural_id is not None:
                latest_positions[feed.name, natural_id] = (
                    file["file_id"],
                    record_number,
                )
    expected = []
    for *position, feed, natural_id, reject_reason in records:
        latest_position = latest_positions.get((feed, natural_id), (None, None))
        status = (
            "null_key"
            if natural_id is None
            else "kept" if latest_position == tuple(position) else "superseded"
        )
        expected.append(
            (*position, feed, natural_id, reject_reason or status, *latest_position)
        )
    assert_same_rows(landing.landed_record_lineage(spark, data_dir).collect(), expected)


def assert_one_load_per_broker_file(spark, data_dir):
    versions = [
        row | {"file_id": None} for row in read_rows(data_dir, "stored_dim_broker")
    ]
    max_stored_key = max((row["broker_key"] for row in versions), default=0)
    for file in read_files_in_landing_order(data_dir):
        records = [
            dict(zip(BROKERS.columns, (v and v.strip(" ") for v in row[:-1])))
            for row in parse_landed_file(file, BROKERS)
        ]
        for broker_id, record in {
            record["broker_id"]: record
            for record in records
            if record["broker_id"] is not None
        }.items():
            current = [
                row
                for row in versions
                if (row["broker_id"], row["is_current"]) == (broker_id, "Y")
            ]
            pairs = [
                (row[name], record[name])
                for row in current
                for name in DIM_BROKER.tracked
            ]
            if not current or any(
                None not in pair and pair[0] != pair[1] for pair in pairs
            ):
                for row in current:
                    row.update(end_date=file["landed_at"].date(), is_current="N")
                validity = {
                    "start_date": file["landed_at"].date(),
                    "end_date": OPEN_END_DATE,
                    "is_current": "Y",
                }
                ids = {
                    "broker_key": max_stored_key + len(versions) + 1,
                    "file_id": file["file_id"],
                }
                versions.append(ids | record | validity)

    def normalize_histories(rows):
        by_broker = group_by(sorted(rows, key=lambda row: row[0]), lambda row: row[1])
        return {
            broker_id: [(min(key, max_stored_key + 1), *rest) for key, *rest in rows]
            for broker_id, rows in by_broker.items()
        }

    result = replays.stream_broker_file_loads(spark, data_dir).collect()
    assert len({row.broker_key for row in result}) == len(result)
    assert normalize_histories(result) == normalize_histories(
        tuple(map(row.get, [*DIM_BROKER.layout, "file_id"])) for row in versions
    )


def test_broker_file_loads(spark, data_dir):
    assert_one_load_per_broker_file(spark, data_dir)


def test_broker_file_loads_recover_from_interruptions_across_commits(
    spark, medium_data
):
    def load_with_interruptions(*args):
        assert run_with_stops(lambda: load_broker_files(*args, files_per_commit=12))

    with patch.object(replays, "load_broker_files", load_with_interruptions):
        assert_one_load_per_broker_file(spark, medium_data)
