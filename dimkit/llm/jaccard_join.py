"""Near-duplicate clustering using an exact self-join on the Jaccard similarity of word n-grams.

Sets are compared in tiles; see ``tiles``. Tiling a whole corpus would be quadratic, so two prefix filters first assign
the sets to blocks, with no false negatives. Both rely on the same property: similar sets differ in few shingles, so
under any fixed global ordering their first common shingles appear in the prefix of both.

1. In hash order, a set whose prefix barely overlaps any other prefix cannot have a match. This prunes most documents
   using less than a third of their shingles. The remaining sets are deduplicated.
2. In ascending document frequency, which puts boilerplate last, each prefix shingle gives a set one blocking key: the
   smallest node that contains the shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dimkit.llm.columns import alias_columns, row_key_columns
from dimkit.llm.decisions import join_null_safe, filter_by_decisions
from dimkit.llm.shingles import shingle_set
from dimkit.llm.tiles import link_in_tiles
from dimkit.llm.workspace import Materialiser, workspace
from dimkit.operators.graphs import connected_components
from dimkit.operators.joins import join_on_id
from dimkit.operators.key_filter import prefilter_by_keys
from dimkit.sources.storage import materialize

# The first filter extends the minimum prefix by this percentage of the set, so it can require that many more matches.
_MARGIN_PERCENT = 10


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    strip_sets: int = 512,
) -> DataFrame:
    """Link documents whose ``shingle_set`` values satisfy ``100 * intersection >= min_percent * union``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component), ``n_links`` (the number of other rows linked to it), ``kept`` and ``row_hash``. Each component keeps
    one row, the one with the smallest id. Null ids sort last. Duplicate rows are linked to each other. Null texts and
    texts without words are never linked. ``strip_sets`` limits the tile size and does not affect the result.
    """
    if shingle_words < 1 or strip_sets < 1 or not 1 <= min_percent <= 100:
        raise ValueError(
            "shingle_words and strip_sets must be positive, and min_percent from 1 to 100"
        )
    texts = docs.select(*alias_columns(row_key_columns()), "text")
    shingles = shingle_set(col("text"), shingle_words).alias("shingles")
    with workspace(docs.sparkSession, "shingles") as checkpoint:
        profiles = checkpoint(
            _build_set_profiles(texts.select(*row_key_columns(), shingles), min_percent)
        )
        candidates = checkpoint(_find_candidate_classes(profiles, min_percent))
        sets = checkpoint(
            _get_representative_texts(texts, candidates).select(
                "node", "copies", "size", shingles
            )
        )
        links = checkpoint(
            link_in_tiles(
                sets,
                checkpoint(_assign_blocking_keys(sets, min_percent, checkpoint)),
                min_percent,
                strip_sets,
            )
        )
        components = checkpoint(_with_components(candidates, links))
        canonical_row = coalesce("first", _rank())
        result = profiles.join(components, "digest", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            canonical_row["doc_id"].alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            (canonical_row["number"] == col("number")).alias("kept"),
            "row_hash",
        )
        return materialize(result, "components")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all their original columns."""
    return filter_by_decisions(
        docs, find_near_duplicates(docs, shingle_words, min_percent)
    )


def _ceil_percent(size: Column, percent: int) -> Column:
    """Return ``size * percent / 100``, rounded up."""
    return call_function("div", size * percent + 99, lit(100))


def _prefix_length(min_percent: int) -> Column:
    size = col("size")
    return least(
        size,
        size - _ceil_percent(size, min_percent) + _ceil_percent(size, _MARGIN_PERCENT),
    )


def _rank() -> Column:
    return struct(isnull("doc_id").alias("nameless"), "doc_id", "row_hash", "number")


def _build_set_profiles(sets: DataFrame, min_percent: int) -> DataFrame:
    """Assign each row a unique ``number`` and compute its set's ``size``, 128-bit ``digest`` and ``prefix``."""
    sized = sets.withColumns(
        {
            "size": F.size("shingles").cast("bigint"),
            "number": monotonically_increasing_id(),
        }
    )
    digest = concat_ws(
        ":", *(F.hex(xxhash64(lit(salt), "shingles")) for salt in range(2))
    )
    return sized.withColumns(
        {
            "digest": when(col("size") > 0, digest).otherwise(
                col("number").cast("string")
            ),
            "prefix": F.slice("shingles", 1, _prefix_length(min_percent).cast("int")),
        }
    ).drop("shingles")


def _find_candidate_classes(profiles: DataFrame, min_percent: int) -> DataFrame:
    """Return the distinct sets that pass the first prefix filter, with their ``first`` row and number of ``copies``.

    A prefix contains at least as many of the first common shingles as the length of its margin, and a matching set is
    at least ``min_percent`` of this set's size. This gives a lower bound on the overlap with other prefixes.
    """
    min_overlap = _ceil_percent(
        _ceil_percent(col("size"), min_percent), _MARGIN_PERCENT
    )
    postings = profiles.select("number", explode("prefix").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        F.min("number").alias("number"), count("*").alias("holders")
    )
    singleton_counts = (
        frequencies.filter("holders = 1")
        .groupBy("number")
        .agg(count("*").alias("lone"))
    )
    with_counts = profiles.drop("prefix").join(singleton_counts, "number", "left")
    filtered = with_counts.filter("size > 0").filter(
        _prefix_length(min_percent) - coalesce("lone", lit(0)) >= min_overlap
    )
    candidates = filtered.groupBy("digest", "size").agg(
        F.min(_rank()).alias("first"), count("*").alias("copies")
    )
    return candidates.withColumn("node", col("first.number"))


def _get_representative_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    join_keys = list(row_key_columns())
    representatives = candidates.select(
        "first.doc_id", "first.row_hash", "node", "copies", "size"
    )
    return join_null_safe(
        prefilter_by_keys(texts, representatives, join_keys).dropDuplicates(join_keys),
        representatives,
        join_keys,
    )


def _assign_blocking_keys(
    sets: DataFrame, min_percent: int, checkpoint: Materialiser
) -> DataFrame:
    """Return each ``node`` with its ``size`` and blocking keys (``blocks``). Similar sets share at least one key."""
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("block")
    )
    grouped = postings.join(
        checkpoint(frequencies.filter("holders > 1")), "shingle"
    ).groupBy("node", "size", "holders", "block")
    suffix_length = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("holders"), desc("block"))
    )
    prefix_blocks = (
        grouped.count()
        .withColumn("early", suffix_length >= _ceil_percent(col("size"), min_percent))
        .filter("early")
    )
    return prefix_blocks.groupBy("node", "size").agg(
        sort_array(collect_set("block")).alias("blocks")
    )


def _with_components(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Return each candidate set's ``digest``, ``n_links`` and the ``first`` row of its connected component."""
    roots = connected_components(
        links.select(col("node").alias("a"), col("root").alias("b"))
    )
    neighbour_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    with_roots = candidates.join(neighbour_counts, "node", "left").join(
        roots, "node", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    canonical_rows = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    n_links = col("copies") - 1 + coalesce("partners", lit(0))
    return join_on_id(
        with_roots.select("digest", "root", n_links.alias("n_links")),
        canonical_rows,
        "root",
        "inner",
    )
