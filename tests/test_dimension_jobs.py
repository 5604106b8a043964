import json
from datetime import date

import pytest

from dimkit.jobs import dimensions
from dimkit.jobs.evolution import load_evolving_dimension, load_listing_files
from dimkit.model import (
    BROKERS,
    DIM_BROKER,
    DIM_PROPERTY,
    LISTINGS,
    OPEN_END_DATE,
    TRANSACTIONS,
    Dimension,
)
from dimkit.operators.history import violations
from dimkit.sources.dataset import Dataset
from dimkit.sources.landed_files import parse_json_objects
from dimkit.sources.versioned_table import UnreadableTableError, read_table
from tests.brute_force import group_by
from tests.support import (
    rows_of,
    run_with_stops,
    create_dataframe,
    write_parquet,
    write_text,
)

DIM_SHOP = Dimension(
    "shop",
    key="shop_id",
    surrogate="shop_key",
    tracked=("city", "owner"),
    carried=("seen",),
)
MAY = date(2025, 5, 1)
JUNE = date(2025, 6, 1)
JULY = date(2025, 7, 1)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "dimension")


@pytest.fixture
def load(spark, tmp_path, path):
    def run(members, run_date, **options):
        curated_path = write_parquet(
            tmp_path / "curated.parquet",
            dict.fromkeys(DIM_SHOP.member_columns, "string"),
            members,
        )
        return dimensions.load_dimension(
            spark, DIM_SHOP, curated_path, path, run_date, **options
        )

    return run


def read_histories(spark, path):
    """Return each member's versions ordered by surrogate key, omitting the surrogate and natural keys."""
    versions = group_by(sorted(read_table(spark, path).collect()), lambda row: row[1])
    return {member: [row[2:] for row in rows] for member, rows in versions.items()}


def test_creates_versions_only_for_new_and_changed_members(spark, path, load):
    load(
        [(member, "Ash", "Ana", "1") for member in ("moved", "seen again", "absent")],
        MAY,
    )
    load(
        [
            ("moved", "Birch", "Ana", "2"),
            ("seen again", "Ash", "Ana", "2"),
            ("new", None, None, None),
        ],
        JUNE,
    )
    assert read_histories(spark, path) == {
        "moved": [
            ("Ash", "Ana", "1", MAY, JUNE, "N"),
            ("Birch", "Ana", "2", JUNE, OPEN_END_DATE, "Y"),
        ],
        "seen again": [("Ash", "Ana", "1", MAY, OPEN_END_DATE, "Y")],
        "absent": [("Ash", "Ana", "1", MAY, OPEN_END_DATE, "Y")],
        "new": [(None, None, None, JUNE, OPEN_END_DATE, "Y")],
    }


@pytest.mark.parametrize(
    "null_safe, versioned", [(False, {"both"}), (True, {"both", "filled", "cleared"})]
)
def test_changes_to_and_from_null(spark, path, load, null_safe, versioned):
    load(
        [
            ("filled", None, "Ana", ""),
            ("cleared", "Ash", "Ana", ""),
            ("both", "Ash", "Ana", ""),
        ],
        MAY,
    )
    batch = [
        ("filled", "Ash", "Ana", ""),
        ("cleared", None, "Ana", ""),
        ("both", None, "Bo", ""),
    ]
    load(batch, JUNE, null_safe=null_safe)
    assert {
        member
        for member, versions in read_histories(spark, path).items()
        if len(versions) == 2
    } == versioned
    assert load(batch, JULY, null_safe=null_safe) is None


def test_same_day_changes_create_zero_length_version(spark, path, load):
    for city, run_date in [("Ash", MAY), ("Birch", JUNE), ("Cedar", JUNE)]:
        load([("shop", city, "Ana", "")], run_date)
    assert [version[3:5] for version in read_histories(spark, path)["shop"]] == [
        (MAY, JUNE),
        (JUNE, JUNE),
        (JUNE, OPEN_END_DATE),
    ]
    assert violations(read_table(spark, path), DIM_SHOP).isEmpty()


def test_dense_keys_start_at_one_and_continue_without_gaps(spark, path, load):
    load([], MAY, dense=True)
    load([("b", "Ash", "", ""), ("a", "Ash", "", "")], JUNE, dense=True)
    load([("c", "Ash", "", ""), ("a", "Birch", "", "")], JULY, dense=True)
    assert sorted(rows_of(read_table(spark, path), "shop_key", "shop_id")) == [
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (4, "c"),
    ]


def test_fill_placeholders_updates_in_place_and_is_idempotent(
    spark, tmp_path, path, load
):
    load(
        [
            ("waiting", None, None, None),
            ("unknown", None, None, None),
            ("known", "Ash", None, None),
        ],
        MAY,
    )
    keys_before = rows_of(read_table(spark, path), "shop_key", "shop_id")
    members = [
        ("waiting", "Birch", None, "2"),
        ("unknown", None, None, None),
        ("known", "Birch", "Bo", "2"),
    ]
    curated_path = write_parquet(
        tmp_path / "later.parquet",
        dict.fromkeys(DIM_SHOP.member_columns, "string"),
        members,
    )
    assert [
        bool(dimensions.fill_placeholders(spark, DIM_SHOP, curated_path, path))
        for _ in range(2)
    ] == [True, False]
    assert rows_of(read_table(spark, path), "shop_key", "shop_id") == keys_before
    assert read_histories(spark, path)["waiting"] == [
        ("Birch", None, "2", MAY, OPEN_END_DATE, "Y")
    ]
    assert read_histories(spark, path)["known"] == [
        ("Ash", None, None, MAY, OPEN_END_DATE, "Y")
    ]


def test_unreadable_dimension_is_not_overwritten(tmp_path, path, load):
    load([("shop", "Ash", "Ana", "")], MAY)
    # Simulate corruption with a truncated second commit.
    write_text(f"{path}/_commits/00000002.json", '{"number": 2,')
    files_before = set((tmp_path / "dimension").rglob("*"))
    with pytest.raises(UnreadableTableError):
        load([("shop", "Birch", "Ana", "")], JUNE)
    assert set((tmp_path / "dimension").rglob("*")) == files_before


def test_interrupted_replay_resumes_and_matches_single_pass_rebuild(
    spark, odd_data, tmp_path, path
):
    source_path = Dataset(spark, odd_data).feed_path(LISTINGS)
    rebuilt_path = str(tmp_path / "rebuilt")
    run_with_stops(
        lambda: dimensions.replay_dimension(
            spark, DIM_PROPERTY, LISTINGS, source_path, path, null_safe=True
        )
    )
    assert (
        dimensions.replay_dimension(
            spark, DIM_PROPERTY, LISTINGS, source_path, path, null_safe=True
        )
        is None
    )
    dimensions.rebuild_dimension(
        spark, DIM_PROPERTY, LISTINGS, source_path, rebuilt_path
    )
    assert read_histories(spark, path) == read_histories(spark, rebuilt_path)

    table = dimensions.open_dimension_table(spark, DIM_PROPERTY, path)
    key_columns = ["property_key", "property_id", "start_date"]
    first_keys, _, last_keys = (
        rows_of(table.read(commit), *key_columns) for commit in table.history()
    )
    assert first_keys <= last_keys


def test_repair_fixes_all_violations_and_is_idempotent(spark, odd_data, tmp_path):
    path = Dataset(spark, odd_data).branch_dimension(DIM_PROPERTY, str(tmp_path))
    assert dimensions.repair_dimension(spark, DIM_PROPERTY, path)
    assert violations(read_table(spark, path), DIM_PROPERTY).isEmpty()
    assert dimensions.repair_dimension(spark, DIM_PROPERTY, path) is None


def test_retire_missing_skips_empty_feed_and_is_idempotent(
    spark, odd_data, empty_data, tmp_path
):
    path = Dataset(spark, odd_data).branch_dimension(DIM_BROKER, str(tmp_path))
    feed_paths = [
        Dataset(spark, dataset_dir).feed_path(BROKERS)
        for dataset_dir in (empty_data, odd_data, odd_data)
    ]
    commits = [
        dimensions.retire_missing(spark, DIM_BROKER, BROKERS, feed_path, path, MAY)
        for feed_path in feed_paths
    ]
    assert [bool(commit) for commit in commits] == [False, True, False]


def test_placeholders_are_inserted_once_with_null_attributes(spark, odd_data, tmp_path):
    dataset = Dataset(spark, odd_data)
    path = dataset.branch_dimension(DIM_PROPERTY, str(tmp_path))
    assert dimensions.infer_properties(spark, dataset.feed_path(TRANSACTIONS), path)
    assert (
        dimensions.infer_properties(spark, dataset.feed_path(TRANSACTIONS), path)
        is None
    )
    placeholder_df = read_table(spark, path).filter("property_id = 'P99'")
    assert dict(placeholder_df.dtypes) == DIM_PROPERTY.layout
    assert rows_of(placeholder_df, *DIM_PROPERTY.tracked, "is_current") == {
        (None, None, None, None, None, "Y"): 1
    }


@pytest.fixture
def evolve(spark, tmp_path, path):
    def run(listings, run_date, **options):
        files_df = create_dataframe(
            spark, "load_date date, body string", [(run_date, json.dumps(listings))]
        )
        parsed_df = parse_json_objects(files_df).withColumnRenamed("position", "row_id")
        curated_path = str(tmp_path / "curated")
        return load_evolving_dimension(
            spark,
            DIM_PROPERTY,
            LISTINGS,
            parsed_df,
            curated_path,
            path,
            run_date,
            **options,
        )

    return run


def test_schema_evolution_applies_added_and_renamed_fields(spark, path, evolve):
    evolve(
        [
            {"propertyId": member, "price": "1", "floorArea": 80}
            for member in ("P1", "P2", "P3")
        ],
        MAY,
    )
    second_batch = [
        {"propertyId": "P1", "price": "2", "listedOn": "01-06-2025"},
        {"PROPERTY_ID": "P2", "price": "1", "amenities": ["lift"], "is current": "no"},
        {"propertyId": "P3", "price": "1", "size": 80},
    ]
    renames = {"listedOn": "listing_date", "size": "floor_area"}
    evolve(second_batch, JUNE, renames=renames)
    assert evolve(second_batch, JUNE, renames=renames) is None
    versions_df = read_table(spark, path)
    added_columns = ["floor_area", "amenities", "sent_is_current"]
    assert set(versions_df.columns) == {*DIM_PROPERTY.layout, *added_columns}
    assert set(
        rows_of(
            versions_df, "property_id", "is_current", "listing_date", *added_columns
        )
    ) == {
        ("P1", "N", None, "80", None, None),
        ("P1", "Y", "01-06-2025", "80", None, None),
        ("P2", "N", None, "80", None, None),
        ("P2", "Y", None, "80", '["lift"]', "no"),
        ("P3", "Y", None, "80", None, None),
    }


def test_schema_evolution_preserves_values_of_many_extra_fields(spark, path, evolve):
    evolve(
        [{"propertyId": "P1", **{f"f{i:03}": i for i in range(101)}, "zx": "keep"}], MAY
    )
    evolve([{"propertyId": "P1", "zy": "new"}], JUNE)
    current_df = read_table(spark, path).filter("is_current = 'Y'")
    assert rows_of(current_df, "f000", "f100", "zx", "zy") == {
        ("0", "100", "keep", "new"): 1
    }


def test_field_name_variants_map_to_one_column_across_same_day_batches(
    spark, path, evolve
):
    evolve(
        [{"propertyId": "P1", "floorArea": 1}, {"propertyId": "P2", "FLOORAREA": 2}],
        MAY,
    )
    evolve([{"propertyId": "P3", "Floor-area": 3}], MAY)
    versions_df = read_table(spark, path)
    assert set(versions_df.columns) == {*DIM_PROPERTY.layout, "floor_area"}
    assert dict(versions_df.select("property_id", "floor_area").collect()) == {
        "P1": "1",
        "P2": "2",
        "P3": "3",
    }


def test_listing_files_are_merged_in_filename_order(spark, tmp_path, path):
    write_text(
        tmp_path / "files/1.json", json.dumps([{"propertyId": "P1", "floorArea": 70}])
    )
    write_text(
        tmp_path / "files/2.json",
        json.dumps({"propertyId": "P1", "floorArea": 80, "listedOn": "01-05-2025"}),
    )
    # Simulate corruption with a truncated file.
    write_text(
        tmp_path / "files/3.json", '[{"propertyId": "P1", "floorArea": 90}, {"prop'
    )
    load_listing_files(
        spark, str(tmp_path / "files"), str(tmp_path / "curated"), path, MAY
    )
    assert rows_of(read_table(spark, path), "floor_area", "listing_date") == {
        ("80", "01-05-2025"): 1
    }
    assert rows_of(
        read_table(spark, str(tmp_path / "curated_set_aside")), "row_id.file_name"
    ) == {("3.json",): 1}


def test_evolving_dimension_handles_edge_case_files(spark, odd_data, tmp_path, path):
    landed_df = Dataset(spark, odd_data).landed_files()
    files_df = landed_df.selectExpr(
        "date(landed_at) AS load_date", "file_id AS row_id", "body"
    )
    load_evolving_dimension(
        spark,
        DIM_PROPERTY,
        LISTINGS,
        parse_json_objects(files_df),
        str(tmp_path / "curated"),
        path,
        MAY,
    )
    assert set(read_histories(spark, path)) == {"P1", " P2", "P3", "P4"}
