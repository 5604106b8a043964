"""Check Spark execution for redundant scans, shuffles and output files, and for oversized broadcasts."""

import re
from datetime import date

import pytest

from dimkit.model import DIM_BROKER, DIM_PROPERTY, LISTINGS
from dimkit.operators.lookups import build_property_lookup
from dimkit.operators.quantiles import exact_quantiles
from dimkit.operators.scd2 import compute_merge_changes, find_affected_members
from dimkit.operators.sizes import fits_broadcast, repartition_for_write
from dimkit.operators.timelines import build_timeline
from dimkit.operators.versions import current_rows
from dimkit.session import settings
from dimkit.sources.dataset import Dataset
from dimkit.sources.storage import size_in_bytes
from tests.support import get_executed_plan


@pytest.mark.parametrize("threshold, broadcast", [("10m", True), ("1k", False)])
def test_lookup_broadcasts_only_below_threshold(
    spark, small_data, threshold, broadcast
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = get_executed_plan(
            Dataset(spark, small_data).listed_sales(["sale_price"], ["city"])
        )
    assert ("BroadcastHashJoin" in plan, "_salt" in plan) == (broadcast, not broadcast)


def test_small_batch_merge_does_not_shuffle_dimension(spark, small_data):
    dataset = Dataset(spark, small_data)
    changes_df = compute_merge_changes(
        dataset.versions(DIM_PROPERTY),
        dataset.records(LISTINGS),
        DIM_PROPERTY,
        date(2025, 9, 15),
    )
    shuffle_inputs = re.findall(
        r"- Exchange hashpartitioning[^\n]*\n([^\n]*)", get_executed_plan(changes_df)
    )
    assert len(shuffle_inputs) == 1 and "HashAggregate" in shuffle_inputs[0]


def test_large_batch_merge_shuffles_each_side_once_with_map_side_deduplication(
    spark, small_data, nothing_is_small
):
    dataset = Dataset(spark, small_data)
    plan = get_executed_plan(
        find_affected_members(
            dataset.records(LISTINGS),
            current_rows(dataset.versions(DIM_PROPERTY)),
            DIM_PROPERTY,
        )
    )
    assert (plan.count("FileScan"), plan.count("- Exchange")) == (2, 2)
    assert re.search(
        r"Exchange hashpartitioning[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", plan
    )
    current_df = dataset.current(
        DIM_PROPERTY,
        *(name for name in DIM_PROPERTY.layout if name != DIM_PROPERTY.key)
    )
    changes_df = compute_merge_changes(
        current_df, dataset.records(LISTINGS), DIM_PROPERTY, date(2025, 9, 15), after=0
    )
    assert "Exchange" not in get_executed_plan(changes_df)


def test_point_in_time_join_uses_equi_join_with_whole_stage_codegen(spark, small_data):
    plan = get_executed_plan(
        Dataset(spark, small_data).sales_as_of(DIM_PROPERTY, "city")
    )
    plan_above_join, join_details = re.split(r"BroadcastHashJoin([^\n]*)", plan)[:2]
    assert "start_date" not in join_details
    assert all("*(" in line for line in plan_above_join.splitlines()[3:])


def test_small_output_from_many_partitions_writes_one_file(
    spark, nothing_is_small, tmp_path
):
    repartition_for_write(spark.range(60, numPartitions=16), "id").write.parquet(
        str(tmp_path / "picked")
    )
    assert len(list(tmp_path.glob("picked/*.parquet"))) == 1


def test_reused_column_is_parsed_once(spark, small_data):
    sales_df = (
        Dataset(spark, small_data)
        .sales("sale_price")
        .filter("sale_price BETWEEN 1 AND 9000000 AND broker_id > 'B'")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(sales_df)
    assert plan.count("RLIKE") == 1
    assert "GreaterThan(broker_id,B)" in plan


def test_exact_quantiles_scans_input_once(spark, small_data):
    sales_df = Dataset(spark, small_data).sales("sale_price")
    assert (
        get_executed_plan(
            exact_quantiles(sales_df, ["broker_id"], "sale_price", {"median": 0.5})
        ).count("FileScan")
        == 1
    )


def test_current_rows_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_data
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            Dataset(spark, small_data).current(DIM_PROPERTY, "city")
        )
    assert "EqualTo(is_current,Y)" in plan
    assert (
        "ReadSchema: struct<property_key:bigint,property_id:string,city:string,is_current:string>"
        in plan
    )


def test_broadcast_size_estimate_accounts_for_column_pruning(spark, small_data):
    dataset = Dataset(spark, small_data)
    properties_df = dataset.versions(DIM_PROPERTY)
    lookup_df = build_property_lookup(properties_df, dataset.versions(DIM_BROKER))
    stored_bytes = size_in_bytes(spark, dataset.table_path(DIM_PROPERTY.table))
    for threshold, lookup_fits in [
        (stored_bytes - 1, True),
        (stored_bytes // 10, False),
    ]:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
            assert (fits_broadcast(properties_df), fits_broadcast(lookup_df)) == (
                False,
                lookup_fits,
            )


def test_build_timeline_uses_one_scan_and_two_shuffles(spark, small_data):
    plan = get_executed_plan(
        build_timeline(
            Dataset(spark, small_data).versions(DIM_PROPERTY), DIM_PROPERTY, ["city"]
        )
    )
    assert (plan.count("FileScan"), plan.count("- Exchange")) == (1, 2)
