"""Check that every plan with a reference SQL file matches DuckDB's result for that query."""

import pytest

from dimkit.plans import discover_plans
from tests.support import SQL_STATEMENTS, assert_same_rows, read_rows, run_reference_sql

# Plans with nondeterministic surrogate keys, mapped to the stored table whose maximum key new keys must exceed.
NONDETERMINISTIC_KEYS = {
    "dim_broker_initial_load": None,
    "dim_property_initial_load": None,
    "dim_property_backfill": None,
    "dim_broker_merge": "stored_dim_broker",
    "dim_property_merge": "stored_dim_property",
    "dim_property_merge_null_safe": "stored_dim_property",
    "inferred_property_members": "stored_dim_property",
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(spark, data_dir, name)


def assert_matches_sql(spark, data_dir, name):
    actual = discover_plans()[name](spark, data_dir).toArrow()
    expected = run_reference_sql(name, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )

    rows = [tuple(row.values()) for row in actual.to_pylist()]
    if name in NONDETERMINISTIC_KEYS:
        stored = (
            read_rows(data_dir, NONDETERMINISTIC_KEYS[name])
            if NONDETERMINISTIC_KEYS[name]
            else []
        )
        max_stored_key = max((row[actual.schema.names[0]] for row in stored), default=0)
        assert len({key for key, *_ in rows}) == len(rows)
        rows = [(None if key > max_stored_key else key, *rest) for key, *rest in rows]
    assert_same_rows(rows, (row.values() for row in expected.to_pylist()))
