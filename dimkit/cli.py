"""Command-line interface with one subcommand per job and per named plan.

Arguments are derived from each function's signature. Parameters without a default are positional; the rest are
options. If the function returns a DataFrame, it is printed, or written as Parquet when ``--save-to`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from dimkit.jobs import (
    curation,
    dimensions,
    evolution,
    facts,
    latest_state,
    lineage,
    maintenance,
    star_sql,
    summaries,
    warehouse,
)
from dimkit.model import DIMENSIONS, FEEDS, Dimension, Feed
from dimkit.plans import discover_plans
from dimkit.session import session_builder
from dimkit.sources.versioned_table import read_table
from dimkit.streaming import file_loads, ingest, listings, tables, weekly

JOBS = (
    warehouse.load_warehouse,
    warehouse.catch_up,
    warehouse.load_landed_files,
    lineage.trace_records,
    curation.curate_feed,
    curation.curate_typed,
    curation.quarantine_transactions,
    latest_state.upsert_deliveries,
    dimensions.load_dimension,
    dimensions.replay_dimension,
    dimensions.rebuild_dimension,
    dimensions.retire_missing,
    dimensions.overwrite_attributes,
    dimensions.infer_properties,
    dimensions.fill_placeholders,
    dimensions.repair_dimension,
    dimensions.compact_dimension,
    evolution.load_listing_files,
    facts.load_facts,
    facts.backfill_brokers,
    facts.preview_facts,
    facts.rekey_facts,
    facts.publish_by_month,
    summaries.refresh_monthly_summary,
    star_sql.run_sql,
    read_table,
    maintenance.adopt_table,
    maintenance.import_table,
    maintenance.table_history,
    maintenance.table_changes,
    maintenance.restore_table,
    maintenance.compact_table,
    maintenance.unused_folders,
    ingest.ingest_deliveries,
    ingest.drop_resends,
    tables.merge_dimension_stream,
    file_loads.load_broker_files,
    tables.upsert_enriched_sales,
    tables.total_daily_sales,
    weekly.total_weeks,
    listings.alert_price_changes,
    listings.match_sales_to_listings,
)

_CHOICES_BY_TYPE = {
    Feed: {feed.name: feed for feed in FEEDS},
    Dimension: {dimension.name: dimension for dimension in DIMENSIONS},
}


def main(argv: Sequence[str] | None = None, commands: Sequence[Callable] = ()) -> None:
    """Parse ``argv`` and run the selected command. ``commands`` defaults to the warehouse jobs and plans."""
    options = vars(
        _build_parser(commands or (*JOBS, *discover_plans().values())).parse_args(argv)
    )
    function = options.pop("function")
    save_to = options.pop("save_to", None)
    num_rows = options.pop("show", 0)
    type_hints = get_type_hints(function)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dimkit").setLevel(logging.INFO)
    spark = session_builder(f"dimkit {function.__name__}").getOrCreate()
    result = function(
        spark,
        **{
            name: _resolve_argument(value, type_hints[name])
            for name, value in options.items()
        },
    )
    if save_to:
        result.write.parquet(save_to)
    elif isinstance(result, DataFrame):
        result.printSchema()
        result.show(num_rows, truncate=40)


def _build_parser(functions: Sequence[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dimkit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in functions:
        description = inspect.getdoc(function)
        type_hints = get_type_hints(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            function.__name__,
            help=summary,
            description=description,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            options = _get_argument_options(type_hints[parameter.name])
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                options["help"] = "default: %(default)s" if parameter.default else None
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    **options,
                )
        if type_hints["return"] is DataFrame:
            subparser.add_argument(
                "--show",
                type=int,
                default=20,
                help="how many rows of the result to print",
            )
            subparser.add_argument(
                "--save-to", help="a new folder to write the result to instead"
            )
    return parser


def _get_argument_options(type_hint: Any) -> dict[str, Any]:
    if isinstance(type_hint, UnionType):
        (type_hint,) = set(get_args(type_hint)) - {NoneType}
    if type_hint is bool:
        return {"action": "store_true"}
    if type_hint is warehouse.Zones:
        return {
            "nargs": 3,
            "metavar": "folder",
            "help": "the raw, curated and analytics folders",
        }
    if type_hint in _CHOICES_BY_TYPE:
        return {"choices": list(_CHOICES_BY_TYPE[type_hint])}
    if get_origin(type_hint) is Literal:
        return {"choices": get_args(type_hint)}
    if get_origin(type_hint) is Collection:
        return {"nargs": "+"}
    return {
        "type": type_hint.fromisoformat if type_hint in (date, datetime) else type_hint
    }


def _resolve_argument(value: Any, type_hint: Any) -> Any:
    if type_hint is warehouse.Zones:
        return warehouse.Zones(*value)
    return (
        _CHOICES_BY_TYPE[type_hint][value] if type_hint in _CHOICES_BY_TYPE else value
    )
