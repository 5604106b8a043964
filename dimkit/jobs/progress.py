"""Track loaded deliveries and their content markers in each table's commit metadata.

A date alone does not show that a delivery is complete, because feeds and files rarely land together. Each table
therefore stores a marker (a checksum or fingerprint) per feed, and a delivery with a new or changed marker is
reloaded idempotently. Deliveries must be applied in order. Late-arriving data, dated before the table's latest
delivery, is neither skipped nor loaded out of order: it raises an error until the table is rolled back to before
that date.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dimkit.functions.dates import date_literal
from dimkit.model import Feed
from dimkit.sources.feeds import compute_delivery_checksums, split_deliveries
from dimkit.sources.versioned_table import Commit, Progress, VersionedTable

# Maps feed name to content marker for each feed with data in a delivery.
DeliveryMarkers = Mapping[str, str]


class LateDelivery(RuntimeError):
    """Raised when new data arrives for a date earlier than the table's latest loaded delivery."""


def get_loaded_deliveries(table_or_commit: VersionedTable | Commit) -> list[date]:
    """Return the deliveries loaded into a table, currently or as of a given commit, in date order."""
    return [
        date.fromisoformat(day)
        for day in table_or_commit.progress.get("deliveries", [])
    ]


def get_pending_deliveries(
    table: VersionedTable, available: Mapping[date, DeliveryMarkers]
) -> list[date]:
    """Return the sorted dates of deliveries that are new or have changed since they were loaded."""
    loaded_dates = set(get_loaded_deliveries(table))
    stored_markers = table.progress.get("marks", {})
    return sorted(
        day
        for day, markers in available.items()
        if day not in loaded_dates
        or markers.items() - stored_markers.get(str(day), {}).items()
    )


def build_progress(
    table: VersionedTable, delivery: date | None, markers: DeliveryMarkers | None = None
) -> Progress:
    """Build the progress metadata to commit with a delivery. Raise ``LateDelivery`` if it is out of order."""
    if delivery is None:
        return {}
    loaded_dates = get_loaded_deliveries(table)
    stored_markers = table.progress.get("marks", {})
    if loaded_dates and delivery < loaded_dates[-1]:
        raise LateDelivery(
            f"{table.path} holds {loaded_dates[-1]} but not {delivery} as it is now; take it back to before"
        )
    return {
        "deliveries": [str(day) for day in dict.fromkeys([*loaded_dates, delivery])],
        "marks": {
            **stored_markers,
            str(delivery): {**stored_markers.get(str(delivery), {}), **(markers or {})},
        },
    }


def iter_pending_batches(
    table: VersionedTable,
    feed: Feed,
    records_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> Iterator[tuple[date, DataFrame, Progress]]:
    """Yield the date, transformed records and progress of each pending delivery. Commit each batch before the next."""
    available = {
        day: {feed.name: checksum}
        for day, checksum in compute_delivery_checksums(records_df).items()
    }
    if pending_dates := get_pending_deliveries(table, available):
        is_pending = col("load_date").isin(*map(date_literal, pending_dates))
        for day, batch_df in split_deliveries(transform(records_df.filter(is_pending))):
            yield day, batch_df, build_progress(table, day, available[day])


def roll_back_before_delivery(
    table: VersionedTable, late_date: date, available: Collection[date]
) -> None:
    """Roll a table back to before ``late_date`` if it has later deliveries, which must be ``available`` to reload."""
    dates_to_reload = {day for day in get_loaded_deliveries(table) if day > late_date}
    if not dates_to_reload:
        return
    earlier_commits = [
        commit
        for commit in table.history()
        if max(get_loaded_deliveries(commit), default=date.min) < late_date
    ]
    if not earlier_commits:
        raise LateDelivery(
            f"{table.path} has no state from before {late_date}; load a new table instead"
        )
    if missing_dates := dates_to_reload - set(available):
        raise LateDelivery(
            f"{table.path} cannot be rewound, as {min(missing_dates)} is no longer there to be loaded again"
        )
    table.restore(earlier_commits[-1].number)
