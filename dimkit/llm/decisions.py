"""Join decisions computed on narrow rows back to the documents, shuffling as little text as possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, struct

from dimkit.llm.columns import alias_columns, row_key_columns
from dimkit.operators.key_filter import split_by_keys
from dimkit.sources.storage import materialize


def pack_documents(docs: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Select ``keys`` and nest all columns of ``docs`` in a ``doc`` struct to avoid name collisions."""
    return docs.select(*alias_columns(keys), struct("*").alias("doc"))


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, keys: dict[str, Column]
) -> DataFrame:
    """Left join ``annotations_df`` to ``docs``. It must have at most one row per value of ``keys``.

    Documents that are guaranteed to have no match bypass the join.
    """
    annotations_df = materialize(annotations_df, "findings")
    added_columns = [name for name in annotations_df.columns if name not in keys]
    candidates, unmatched = split_by_keys(
        pack_documents(docs.drop(*added_columns), keys), annotations_df, list(keys)
    )
    joined = join_null_safe(candidates, annotations_df, list(keys), "left")
    return joined.unionByName(unmatched, allowMissingColumns=True).select(
        "doc.*", *added_columns
    )


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``decisions``, which holds each row's ``row_key_columns``.

    Fully identical rows are deduplicated: one copy is retained if any of them is kept.
    """
    join_keys = list(row_key_columns())
    decisions_by_key = decisions.groupBy(*join_keys).agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    affected_keys = materialize(
        decisions_by_key.filter("NOT kept OR copies > 1"), "contested"
    )
    candidates, unmatched = split_by_keys(
        pack_documents(docs, row_key_columns()), affected_keys, join_keys
    )
    retained = join_null_safe(
        candidates, affected_keys.filter("NOT kept"), join_keys, "left_anti"
    ).dropDuplicates(join_keys)
    return retained.unionByName(unmatched).select("doc.*")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared columns ``on`` using null-safe equality."""
    aliases = {name: f"_other_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
