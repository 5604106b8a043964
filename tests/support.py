"""Test helpers for building small tables, comparing results and injecting job failures."""

from collections import Counter
from contextlib import contextmanager
from importlib.resources import files
from itertools import count
from pathlib import Path
from threading import Lock
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dimkit.model import DIMENSIONS, FACT_SCHEMA, FEEDS
from dimkit.sources import storage
from dimkit.sources.dataset import LANDED_FILES_LAYOUT

LAYOUTS = {
    **{feed.archive_table: feed.archive_layout for feed in FEEDS},
    **{f"stored_{dimension.table}": dimension.layout for dimension in DIMENSIONS},
    "stored_fact_sales": FACT_SCHEMA,
    "landed_files": LANDED_FILES_LAYOUT,
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SQL_STATEMENTS = {
    path.stem: path.read_text()
    for path in sorted(files("dimkit.plans").glob("*/*.sql"))
}
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def write_parquet(path, layout, rows):
    """Write tuples to a single Parquet file. Values must follow the column order of ``layout``."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in layout.items()]
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(layout, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(path)


def write_dataset(folder, **tables):
    """Write every dataset table to ``folder``. Tables not provided are written empty."""
    for name, layout in LAYOUTS.items():
        write_parquet(Path(folder) / f"{name}.parquet", layout, tables.pop(name, []))
    assert not tables
    return str(folder)


def write_text(path, text):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(text.encode())
    return str(path)


def read_rows(data_dir, table):
    """Read a table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_sql(name, data_dir):
    """Run a plan's reference SQL file in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in LAYOUTS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(SQL_STATEMENTS[name]).to_arrow_table()


def rows_of(df, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual, expected, rel=1e-9):
    """Assert that two collections of rows match in any order, with relative tolerance ``rel`` for floats."""

    def sort_rows(rows):
        return sorted(
            map(tuple, rows),
            key=lambda row: [repr(v) for v in row if not isinstance(v, float)],
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, rel=rel) if isinstance(v, float) else v
            for v in expected_row
        )


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stopping_after(commits):
    """Allow the first ``commits`` commits, then fail the rest, leaving their rows written but unpublished."""
    original_publish = storage.publish_text
    commit_counter = count()
    lock = Lock()

    def publish_or_fail(*args):
        with lock:
            if next(commit_counter) >= commits:
                raise InterruptedError("stopped on purpose")
        original_publish(*args)

    with patch.object(storage, "publish_text", publish_or_fail):
        yield


def run_with_stops(job):
    """Retry ``job`` until it completes, injecting one failure before each commit. Return the failure count."""
    for num_failures in range(40):
        try:
            with stopping_after(min(num_failures, 1)):
                job()
            return num_failures
        except Exception as error:
            if "stopped on purpose" not in str(error):
                raise
    raise AssertionError("the job makes no progress between restarts")


def create_dataframe(spark, schema, rows):
    """Create a DataFrame from tuples and a schema string such as ``"id string, amount bigint"``."""
    return storage.create_small_dataframe(
        spark, list(rows), dict(column.split() for column in schema.split(","))
    )
