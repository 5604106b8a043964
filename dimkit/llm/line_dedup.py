"""Remove boilerplate lines that are repeated across many documents, such as menus and footers.

Only line hashes are shuffled. They are range-partitioned by hash and document, which spreads very frequent lines over
several partitions to avoid skew, and then sorted by position. A streaming pass over each partition finds and counts
the first occurrences. Only a partition's two boundary hashes can also appear in other partitions, so only those are
aggregated across partitions. The result is joined back as one compressed bitmap per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    getbit,
    isnull,
    lag,
    length,
    lit,
    map_from_entries,
    posexplode_outer,
    row_number,
    sequence,
    sha2,
    shiftright,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from dimkit.llm.columns import (
    WHITESPACE_CHARS,
    evaluate_once,
    lower_ascii,
    alias_columns,
    text_key_columns,
    text_or_empty,
)
from dimkit.llm.decisions import join_annotations
from dimkit.sources.storage import create_parquet, materialize, scratch_space

_DOCUMENT_KEY = ("doc_id", "text_hash")


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_dropped`` and ``keep_bitmap`` for each document with lines to drop.

    A line's key is the line with surrounding whitespace trimmed and A-Z lower-cased. Lines are dropped if their key
    has at least ``min_length`` code points and occurs in at least ``min_documents`` documents. With ``keep_first``,
    the first occurrence by id and position is kept. A document is a distinct (id, text) pair, so duplicate rows count
    once. Null ids sort first.

    The bitmap maps ``line // 64`` to a 64-bit word in which bit ``line % 64`` is set if that line is kept. Words with
    all bits set are omitted.
    """
    occurrences = _sorted_occurrences(docs, min_length)
    run_window = Window.partitionBy("range", "key").orderBy(*_DOCUMENT_KEY, "position")
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_counts = occurrences.withColumns(
        {
            "in_range": count_if("opens_document").over(full_run_window),
            "opens_run": row_number().over(run_window) == 1,
        }
    ).join(broadcast(_count_boundary_keys(occurrences)), "key", "left")
    dropped = with_counts.filter(coalesce("in_all_ranges", "in_range") >= min_documents)
    if keep_first:
        dropped = dropped.filter(
            "NOT opens_run OR range > coalesce(first_range, range)"
        )
    bitmap_words = dropped.groupBy(
        *_DOCUMENT_KEY, shiftright("position", 6).alias("word")
    ).agg(expr("bit_or(shiftleft(1L, position % 64))").alias("dropped"))
    return bitmap_words.groupBy(*_DOCUMENT_KEY).agg(
        F.sum(bit_count("dropped")).alias("n_dropped"),
        map_from_entries(collect_list(struct("word", bitwise_not("dropped")))).alias(
            "keep_bitmap"
        ),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``n_dropped``, ``keep_bitmap`` (null if all lines are kept) and ``kept_text`` to every row.

    Lines are split on line feeds. A null or empty text counts as one empty line. ``kept_text`` is empty if every line
    is dropped.
    """
    bitmap = col("keep_bitmap")
    kept_text = evaluate_once(
        _split_lines(), lambda lines: array_join(_filter_lines(lines, bitmap), "\n")
    )
    return join_annotations(docs, bitmaps, text_key_columns()).withColumns(
        {
            "n_lines": size(_split_lines()).cast("bigint"),
            "n_dropped": coalesce("n_dropped", lit(0)),
            "kept_text": when(bitmap.isNull(), text_or_empty()).otherwise(kept_text),
        }
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _filter_lines(lines: Column, bitmap: Column) -> Column:
    word_indices = sequence(lit(0), shiftright(size(lines), 6))
    dense_bitmap = transform(
        word_indices, lambda index: coalesce(try_element_at(bitmap, index), lit(-1))
    )
    return evaluate_once(
        dense_bitmap,
        lambda words: F.filter(
            lines, lambda _, pos: getbit(words[shiftright(pos, 6)], pos % 64) == 1
        ),
    )


def _sorted_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    """Return each line's 128-bit ``key`` and ``range`` partition, flagging a key's first occurrence per document."""
    trimmed_lines = transform(
        _split_lines(), lambda line: btrim(line, lit(WHITESPACE_CHARS))
    )
    lines = docs.select(*alias_columns(text_key_columns()), "text").select(
        *_DOCUMENT_KEY, posexplode_outer(trimmed_lines).alias("position", "line")
    )
    key = substring(unhex(sha2(lower_ascii(col("line")), 256)), 1, 16)
    hashed = lines.filter(length("line") >= min_length).select(
        key.alias("key"), *_DOCUMENT_KEY, "position"
    )
    prev_position = lag("position").over(
        Window.partitionBy("key", *_DOCUMENT_KEY).orderBy("position")
    )
    with scratch_space(docs.sparkSession, "lines") as scratch:
        # Range partitioning runs a separate sampling pass, so write the hashes first to avoid rereading the texts.
        partitioned = create_parquet(hashed, f"{scratch}/hashes").repartitionByRange(
            "key", *_DOCUMENT_KEY
        )
        deduplicated = partitioned.withColumn("previous", prev_position).filter(
            "previous IS DISTINCT FROM position"
        )
        flagged = deduplicated.withColumns(
            {"opens_document": isnull("previous"), "range": spark_partition_id()}
        )
        return materialize(flagged.drop("previous"), "occurrences")


def _count_boundary_keys(occurrences: DataFrame) -> DataFrame:
    """Count documents for keys that may span several partitions. Returns at most two rows per shuffle partition."""
    bounds = occurrences.groupBy("range").agg(
        array(F.min("key"), F.max("key")).alias("keys")
    )
    boundary_rows = occurrences.join(
        broadcast(bounds.select(explode("keys").alias("key"))), "key", "left_semi"
    )
    return boundary_rows.groupBy("key").agg(
        count_if("opens_document").alias("in_all_ranges"),
        F.min("range").alias("first_range"),
    )
