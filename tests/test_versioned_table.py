from datetime import date

import pytest

from dimkit.jobs import maintenance
from dimkit.jobs.maintenance import (
    adopt_table,
    compact_table,
    table_changes,
    table_history,
)
from dimkit.model import OPEN_END_DATE
from dimkit.sources.versioned_table import (
    UnreadableTableError,
    VersionedTable,
    read_validated_table,
    read_table,
)
from tests.support import (
    get_executed_plan,
    rows_of,
    stopping_after,
    create_dataframe,
    write_parquet,
    write_text,
)

LAYOUT = {"id": "string", "value": "bigint"}


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a table")


def rows(spark, **values):
    return create_dataframe(spark, "id string, value bigint", values.items())


def content(df):
    pairs = df.select("id", "value").collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


@pytest.mark.parametrize("large", [False, True])
def test_upsert_replaces_by_key_and_preserves_earlier_versions(
    spark, path, request, large
):
    if large:
        request.getfixturevalue("nothing_is_small")
    table = VersionedTable(spark, path, "id")
    assert not table.exists
    first = table.upsert(rows(spark, a=1, b=1, c=1))
    second = table.upsert(rows(spark, b=2, c=2, d=2))
    third = table.upsert(rows(spark, c=None))
    assert content(read_table(spark, path)) == {"a": 1, "b": 2, "c": None, "d": 2}
    assert content(table.read(first)) == {"a": 1, "b": 1, "c": 1}
    assert content(table.written_by(third)) == {"c": None}
    assert {
        row.id
        for row in table.read_marking(second, "touched").filter("touched").collect()
    } == {"b", "d"}


def test_read_after_large_upsert_avoids_shuffle(spark, path, nothing_is_small):
    table = VersionedTable(spark, path, "id")
    table.upsert(rows(spark, a=1, b=1))
    table.upsert(rows(spark, b=2))
    assert "Exchange" not in get_executed_plan(read_table(spark, path))
    assert set(rows_of(table.changes_since(1))) == {("b", 1, -1), ("b", 2, 1)}


def test_key_lookup_returns_only_matching_rows(spark, path, nothing_is_small):
    table = VersionedTable(spark, path, "id", read_whole=False)
    table.upsert(rows(spark, **{f"k{number}": 1 for number in range(500)}))
    table.upsert(rows(spark, k1=2, k3=2))
    assert len(table.head.layers) == 2
    assert content(table.rows_for(rows(spark, k1=0, k2=0, absent=0))) == {
        "k1": 2,
        "k2": 1,
    }


def test_upsert_deduplicates_batch_by_key(spark, path):
    VersionedTable(spark, path, "id").upsert(
        rows(spark, a=1, b=1).union(rows(spark, a=2, b=1))
    )
    assert content(read_table(spark, path)) == {"a": 2, "b": 1}


def test_empty_upsert_commits_only_to_create_table_or_record_progress(spark, path):
    table = VersionedTable(spark, path, "id")
    assert table.upsert(rows(spark)).number == 1
    assert table.upsert(rows(spark)) is None
    assert table.upsert(rows(spark), {"delivery": "2025-02-01"}).number == 2
    table.upsert(rows(spark, a=1))
    assert VersionedTable(spark, path).progress == {"delivery": "2025-02-01"}


def test_interrupted_write_is_not_visible_and_retry_succeeds(spark, path):
    for batch, previous_content in [({"a": 1}, None), ({"a": 2}, {"a": 1})]:
        with stopping_after(0), pytest.raises(InterruptedError):
            VersionedTable(spark, path, "id").upsert(rows(spark, **batch))
        table = VersionedTable(spark, path, "id")
        assert (content(table.read()) if table.exists else None) == previous_content
        table.upsert(rows(spark, **batch))
        assert content(read_table(spark, path)) == batch
    assert maintenance.unused_folders(spark, path).count() == 2


def test_stale_writer_fails_on_commit_conflict(spark, path):
    VersionedTable(spark, path, "id").upsert(rows(spark, a=1))
    first_writer = VersionedTable(spark, path)
    stale_writer = VersionedTable(spark, path)
    first_writer.upsert(rows(spark, a=2))
    with pytest.raises(FileExistsError):
        stale_writer.upsert(rows(spark, a=3))
    assert content(read_table(spark, path)) == {"a": 2}


# These corruption cases are synthetic.
@pytest.mark.parametrize(
    "name",
    [
        "_commits/00000001.json",
        "part-0.parquet",
        "data/00000007-0a0a0a0a/part-0.parquet",
    ],
)
def test_corrupt_table_is_not_treated_as_missing(spark, path, name):
    write_text(f"{path}/{name}", "{ cut short")
    with pytest.raises(UnreadableTableError):
        VersionedTable(spark, path, "id")


def test_rejects_schema_mismatches_and_allows_new_columns(spark, path):
    table = VersionedTable(spark, path, "id")
    table.upsert(rows(spark, a=1))
    for invalid_df in (
        rows(spark, b=2).drop("value"),
        rows(spark, b=2).selectExpr("id", "string(value) AS value"),
    ):
        with pytest.raises(ValueError, match="value"):
            table.upsert(invalid_df)
    commit = table.upsert(
        rows(spark, b=2).selectExpr("'x' AS extra", "'why' AS note", "*"),
        notes=["note"],
    )
    assert sorted(table.read().collect()) == [("a", 1, None), ("b", 2, "x")]
    assert table.written_by(commit).first().note == "why"
    with pytest.raises(ValueError, match="keyed by id"):
        VersionedTable(spark, path, "value")
    with pytest.raises(UnreadableTableError, match="value"):
        read_validated_table(spark, path, {"id": "string", "value": "string"})


def test_compaction_preserves_content_and_change_feed(spark, path):
    table = VersionedTable(spark, path, "id", max_layers=2)
    for value in range(4):
        commit = table.upsert(rows(spark, same=value, **{f"k{value}": value}))
    assert [row.action for row in table_history(spark, path).collect()] == [
        "upsert"
    ] * 3 + ["compact", "upsert"]
    expected = {"same": 3, "k0": 0, "k1": 1, "k2": 2, "k3": 3}
    assert content(table.read()) == expected
    assert set(rows_of(table.changes_since(2))) == {
        ("same", 1, -1),
        ("same", 3, 1),
        ("k2", 2, 1),
        ("k3", 3, 1),
    }

    assert len(compact_table(spark, path).layers) == 1
    assert content(read_table(spark, path)) == expected
    assert VersionedTable(spark, path).changes_since(commit.number).isEmpty()


def test_small_upserts_do_not_rewrite_large_table(spark, path):
    table = VersionedTable(spark, path, "id", max_layers=2)
    initial_rows = {f"k{n}": n for n in range(5000)}
    first = table.upsert(rows(spark, **initial_rows))
    for value in range(3):
        table.upsert(rows(spark, k9=-value, **{f"k{value}": None}))
    assert table.head.layers[:-1] == first.layers
    assert content(table.read()) == initial_rows | {
        "k9": -2,
        "k0": None,
        "k1": None,
        "k2": None,
    }


def test_changes_since_includes_table_replacement(spark, path):
    table = VersionedTable(spark, path, "id")
    table.upsert(rows(spark, a=1))
    table.replace(rows(spark, b=2))
    assert set(rows_of(table.changes_since(1))) == {("a", 1, -1), ("b", 2, 1)}


def test_restore_rolls_back_rows_and_progress_and_appears_in_change_feed(spark, path):
    table = VersionedTable(spark, path, "id")
    table.upsert(rows(spark, same=1, altered=1), {"delivery": "2025-02-01"})
    table.upsert(rows(spark, same=1, altered=2, added=2), {"delivery": "2025-03-01"})
    upsert_changes = {
        ("altered", 1, "update_before"),
        ("altered", 2, "update_after"),
        ("added", 2, "insert"),
    }
    assert set(rows_of(table_changes(spark, path, since=1))) == upsert_changes

    assert maintenance.restore_table(spark, path, 1).progress == {
        "delivery": "2025-02-01"
    }
    restore_changes = {
        ("altered", 2, "update_before"),
        ("altered", 1, "update_after"),
        ("added", 2, "delete"),
    }
    assert set(rows_of(table_changes(spark, path, since=2))) == restore_changes
    VersionedTable(spark, path).upsert(rows(spark, altered=3))
    assert content(read_table(spark, path)) == {"same": 1, "altered": 3}


def test_external_table_can_be_imported_only_once(spark, tmp_path, path):
    schema = "_written_at string, broker_id string, broker_name string, company_name string, start_date date"
    schema += ", end_date string, is_current string, broker_key bigint"
    source = str(tmp_path / "foreign")
    start = date(2024, 1, 1)
    create_dataframe(
        spark, schema, [("20240101", "B1", "Ana", "Elm", start, "9999-12-31", "Y", 7)]
    ).write.orc(source)
    maintenance.import_table(spark, "dim_broker", source, path, "orc")
    assert read_table(spark, path).collect() == [
        (7, "B1", "Ana", "Elm", start, OPEN_END_DATE, "Y")
    ]
    with pytest.raises(FileExistsError):
        maintenance.import_table(spark, "dim_broker", source, path, "orc")


def test_adopted_and_branched_tables_do_not_modify_source(spark, tmp_path, path):
    parquet_path = write_parquet(
        tmp_path / "plain.parquet", LAYOUT, [("a", 1), ("b", 1)]
    )
    adopt_table(spark, parquet_path, path, "id")
    table = VersionedTable(spark, path)
    for value in (2, 3, 4):
        table.upsert(rows(spark, b=value, c=value))
    branch = VersionedTable(spark, str(tmp_path / "branch"))
    branch.branch_from(table)
    branch.upsert(rows(spark, c=5))
    assert content(branch.read()) == {"a": 1, "b": 4, "c": 5}
    assert content(read_table(spark, path)) == {"a": 1, "b": 4, "c": 4}
    assert content(read_table(spark, parquet_path)) == {"a": 1, "b": 1}


def test_adopt_table_rejects_duplicate_keys(spark, tmp_path, path):
    with pytest.raises(ValueError, match="'a' occurs 2 times"):
        adopt_table(
            spark,
            write_parquet(tmp_path / "plain.parquet", LAYOUT, [("a", 1), ("a", 2)]),
            path,
            "id",
        )


def test_keyless_table_keeps_duplicates_and_rejects_upserts(spark, path):
    log = VersionedTable(spark, path)
    log.append(rows(spark, a=1))
    log.append(rows(spark, a=1))
    assert rows_of(log.read()) == {("a", 1): 2}
    with pytest.raises(ValueError, match="no key"):
        log.upsert(rows(spark, a=2))


@pytest.mark.parametrize("read_whole", [False, True])
def test_non_key_lookup_excludes_superseded_rows(
    spark, path, nothing_is_small, read_whole
):
    table = VersionedTable(spark, path, "id", read_whole=read_whole)
    for value, ids in enumerate([range(500), (10, 20, 500), (11, 20, 500, 501)]):
        table.upsert(
            create_dataframe(
                spark,
                "id bigint, member bigint, value bigint",
                [(n, n // 2, value) for n in ids],
            )
        )
    matched_df = table.rows_sharing(
        "member",
        create_dataframe(spark, "member bigint", [(5,), (10,), (250,), (None,)]),
    )
    upserted_rows = {10: 1, 11: 2, 20: 2, 500: 2, 501: 2}
    assert content(matched_df) == upserted_rows | {21: 0}
    assert bool(table.fold()) != read_whole and len(table.head.layers) == 1
    assert content(table.read()) == dict.fromkeys(range(500), 0) | upserted_rows
