"""Exact deduplication using content-defined chunking.

Chunk boundaries depend on the hash of the last two words, so identical passages produce identical chunks at any
position. Chunks are deduplicated by content, first within each task, and this is the only step that shuffles text.
It determines which chunk hashes are collision-free and can serve as identifiers. A text's ``recipe`` is its sequence
of chunk identifiers, about 2% of its size. Two texts are equal if and only if their sequences are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from dimkit.llm.columns import (
    evaluate_once,
    lower_ascii,
    alias_columns,
    row_key_columns,
    text_or_empty,
)
from dimkit.llm.decisions import filter_by_decisions
from dimkit.operators.joins import join_on_id
from dimkit.sources.storage import create_parquet, materialize, scratch_space

# Caps the chunk length for text with no spaces, or with no word pair that triggers a boundary.
_MAX_CHUNK_LENGTH = 16384


def find_exact_duplicates(
    docs: DataFrame, chunk_words: int = 128, identifier_bits: int = 64
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and mark the row with the largest id as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of the lowercased
    text, its chunk sequence ``recipe``, and ``row_hash``. Null and empty texts form one group. Duplicate rows are
    counted individually, and exactly one row per group is kept, even when ids tie. Null ids rank lowest.
    ``chunk_words`` (mean chunk length) and ``identifier_bits`` (hash width) affect ``recipe`` but never the groups.
    """
    if chunk_words < 1 or not 1 <= identifier_bits <= 64:
        raise ValueError(
            "chunk_words must be positive, and identifier_bits from 1 to 64"
        )
    lowercased = docs.select(
        *alias_columns(row_key_columns()), lower_ascii(text_or_empty()).alias("text")
    )
    chunked = lowercased.select(
        struct(
            "doc_id", "row_hash", monotonically_increasing_id().alias("number")
        ).alias("row"),
        sha2("text", 256).alias("text_sha256"),
        content_defined_chunks(col("text"), chunk_words).alias("chunks"),
    )
    with scratch_space(docs.sparkSession, "chunks") as scratch_dir:
        sequences = materialize(
            _build_chunk_sequences(
                create_parquet(chunked, f"{scratch_dir}/texts"), identifier_bits
            ),
            "recipes",
        )
    duplicate_groups = (
        sequences.groupBy("recipe")
        .agg(F.max("row").alias("keeper"), count("*").alias("size"))
        .filter("size > 1")
    )
    canonical_row = coalesce("keeper", "row")
    return join_on_id(sequences, duplicate_groups, "recipe").select(
        "row.doc_id",
        canonical_row["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (canonical_row["number"] == col("row.number")).alias("kept"),
        "text_sha256",
        "recipe",
        "row.row_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their original columns."""
    return filter_by_decisions(docs, find_exact_duplicates(docs))


def content_defined_chunks(text: Column, chunk_words: int) -> Column:
    """Split ``text`` into one or more chunks that concatenate to ``text`` plus a trailing space."""

    def split_into_chunks(words: Column) -> Column:
        def is_boundary(position: Column) -> Column:
            bigram_hash = F.hash(get(words, position - 2), get(words, position - 1))
            return (bigram_hash % chunk_words == 0) | (position == size(words))

        def build_chunk(ends: Column, index: Column) -> Column:
            start = coalesce(get(ends, index - 1), lit(0))
            return concat(
                array_join(F.slice(words, start + 1, get(ends, index) - start), " "),
                lit(" "),
            )

        boundaries = F.filter(sequence(lit(1), size(words)), is_boundary)
        return evaluate_once(
            boundaries,
            lambda ends: transform(ends, lambda _, index: build_chunk(ends, index)),
        )

    def split_oversized(chunk: Column) -> Column:
        pieces = regexp_extract_all(chunk, lit(f"(?s).{{1,{_MAX_CHUNK_LENGTH}}}"), 0)
        return when(octet_length(chunk) <= _MAX_CHUNK_LENGTH, array(chunk)).otherwise(
            pieces
        )

    return flatten(
        transform(evaluate_once(split(text, " "), split_into_chunks), split_oversized)
    )


def _build_chunk_sequences(chunked: DataFrame, identifier_bits: int) -> DataFrame:
    """Build each row's sequence of chunk identifiers. On a rare hash collision, use the hex-encoded chunk instead."""
    chunk_hash = shiftrightunsigned(xxhash64("chunk"), 64 - identifier_bits).alias(
        "chunk_hash"
    )
    chunks = chunked.select(
        "row", "text_sha256", posexplode("chunks").alias("position", "chunk")
    )
    chunks_per_hash = (
        chunks.select("chunk")
        .distinct()
        .groupBy(chunk_hash)
        .agg(count("*").alias("meanings"))
    )
    collisions = materialize(chunks_per_hash.filter("meanings > 1"), "ambiguous")
    identifier = when(col("meanings").isNull(), F.hex("chunk_hash")).otherwise(
        concat(lit("="), F.hex("chunk"))
    )
    sorted_chunks = sort_array(
        collect_list(struct("position", identifier.alias("identifier")))
    )
    return (
        chunks.select("*", chunk_hash)
        .join(collisions, "chunk_hash", "left")
        .groupBy("row", "text_sha256")
        .agg(array_join(sorted_chunks["identifier"], ",").alias("recipe"))
    )
