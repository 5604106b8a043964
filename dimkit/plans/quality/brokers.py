"""Entity resolution for brokers that appear under multiple ids or name spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, trim

from dimkit.functions.text import fold_name
from dimkit.model import BROKERS, DIM_BROKER
from dimkit.operators.graphs import connected_components
from dimkit.operators.joins import join_on_id
from dimkit.operators.similarity import find_near_duplicates
from dimkit.sources.dataset import Dataset

_HAS_NAME_AND_COMPANY = "name <> '' AND company <> ''"


def broker_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name pairs within a company with an edit distance of at most two, ignoring case and spacing.

    These names probably refer to the same person and should be reviewed before ids are merged. All delivered records
    and stored versions are included, regardless of date.
    """
    pairs = find_near_duplicates(
        _read_broker_identities(spark, data_dir).filter(_HAS_NAME_AND_COMPANY),
        "company",
        "name",
    )
    return pairs.toDF("company", "name_a", "name_b", "edit_distance")


def broker_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster broker ids into connected components, linking ids that share a name and company.

    Each id is linked to the smallest id with the same name and company rather than to all the others, so the
    edge count grows linearly instead of quadratically.
    """
    identities = _read_broker_identities(spark, data_dir).filter("broker_id <> ''")
    candidates = identities.filter(_HAS_NAME_AND_COMPANY).distinct()
    match_groups = candidates.groupBy("name", "company").agg(
        F.min("broker_id").alias("b"), count("*").alias("ids")
    )
    edges = join_on_id(
        candidates, match_groups.filter("ids > 1"), ["name", "company"], "inner"
    ).selectExpr("broker_id AS a", "b")
    components = connected_components(edges).toDF("broker_id", "cluster_id")
    non_root_counts = components.groupBy("cluster_id").agg(
        count("*").alias("followers")
    )
    members = (
        identities.select("broker_id")
        .distinct()
        .join(components, "broker_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "broker_id"))
    )
    members_with_counts = join_on_id(members, non_root_counts, "cluster_id")
    return members_with_counts.selectExpr(
        "broker_id", "cluster_id", "1 + coalesce(followers, 0) AS cluster_size"
    )


def _read_broker_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised id, name and company of every delivered record and stored version."""
    dataset = Dataset(spark, data_dir)
    brokers = (
        dataset.records(BROKERS)
        .select(*BROKERS.columns)
        .union(dataset.versions(DIM_BROKER).select(*BROKERS.columns))
    )
    return brokers.select(
        trim("broker_id").alias("broker_id"),
        fold_name("broker_name").alias("name"),
        fold_name("company_name").alias("company"),
    )
