"""Data skew tests: a hot key with a third of the rows must not be processed by a single task."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from dimkit.jobs.star_sql import run_sql
from dimkit.operators.dedupe import get_latest_per_key
from dimkit.operators.joins import join_on_id, lookup_join
from dimkit.operators.neighbours import with_previous
from dimkit.session import settings
from tests.support import get_executed_plan, rows_of

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    key_expr = "if(id % 3 = 0, 'hot', string(id % 5000)) AS property_id"
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        key_expr, "id AS number", "md5(string(id)) AS payload"
    )


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate cluster-scale joins by disabling auto-broadcast and scaling AQE thresholds down to the test data."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, spark_conf):
        yield


def max_partition_size(df):
    sizes_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("size"), F.max(F.hash(*df.columns))
    )
    return max(row.size for row in sizes_df.collect())


def test_deduplication_applies_partial_group_limit_before_shuffle(skewed):
    plan = get_executed_plan(get_latest_per_key(skewed, ["property_id"], ["number"]))
    assert re.search(
        r"Exchange hashpartitioning[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", plan
    )


def test_join_to_deduplicated_table_splits_skewed_partition(skewed, as_on_a_cluster):
    lookup_df = get_latest_per_key(skewed, ["property_id"], ["number"]).selectExpr(
        "property_id", "number AS latest"
    )
    joined_df = join_on_id(skewed, lookup_df, "property_id")
    assert joined_df.count() == ROW_COUNT
    assert max_partition_size(joined_df) < ROW_COUNT / 10
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("property_id", "latest").agg(F.max("payload"))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", ["'hot'", "NULL"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, skewed, as_on_a_cluster, how, hot
):
    df = skewed.withColumn(
        "property_id", expr(f"if(property_id = 'hot', {hot}, property_id)")
    )
    lookup_df = (
        skewed.filter("number < 4000")
        .groupBy("property_id")
        .agg(F.max("number").alias("latest"))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(df, lookup_df, "property_id", how, spread_by="number")
        assert rows_of(joined_df) == rows_of(df.join(lookup_df, "property_id", how))
        assert max_partition_size(joined_df) < ROW_COUNT / 10


def test_sql_views_allow_skew_join_optimization(
    spark, small_data, skewed, as_on_a_cluster
):
    skewed.createOrReplaceTempView("skewed")
    query = "SELECT payload, city FROM skewed LEFT JOIN current_property USING (property_id)"
    assert "skew=true" in get_executed_plan(run_sql(spark, small_data, query))


def test_with_previous_distributes_hot_key_across_partitions(skewed, as_on_a_cluster):
    assert (
        max_partition_size(
            with_previous(
                skewed, "property_id", ["number"], ["payload"], block_rows=200
            )
        )
        < ROW_COUNT / 10
    )
