"""Permissive readers for folders of files from multiple providers, where the schema can vary by file.

Files are uncompressed UTF-8. Malformed headers, lines and files are flagged instead of failing the read. Every
row includes ``file_name`` and its zero-based record ``position`` within that file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat,
    count,
    first,
    forall,
    get,
    isnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from dimkit.functions.documents import (
    split_csv_line,
    is_blank_json,
    parse_json_records,
    unquote,
    strip_bom,
)
from dimkit.model import Feed
from dimkit.operators.joins import join_on_id
from dimkit.sources.storage import materialize

# CSV files up to this size are read whole, without a shuffle. Larger files are split across tasks.
MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024

_BLANK_LINE_PATTERN = r"\A *+\r?\z"
_GROUPED_DIGITS_PATTERN = r"\A[0-9]{1,3}(?:,[0-9]{3})++\z"


def read_whole_files(
    spark: SparkSession, folder: str | list[str], max_bytes: int | None = None
) -> DataFrame:
    """Return ``file_name`` and ``body`` for each non-empty file.

    Uses the binary source because it opens files faster than the text source.
    """
    files_df = spark.read.format("binaryFile").load(folder)
    if max_bytes is not None:
        files_df = files_df.filter(col("_metadata.file_size") <= max_bytes)
    return files_df.select(
        "_metadata.file_name", col("content").cast("string").alias("body")
    )


def read_csv_files(
    spark: SparkSession,
    feed: Feed,
    folder: str | list[str],
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    rejoin: str | None = None,
) -> DataFrame:
    """Return one row per data line, resolving fields case-insensitively against each file's own header.

    Missing and empty fields are null. ``ragged`` flags lines whose field count differs from the header's, for
    example because of an unquoted comma in a price. If ``rejoin`` names such a column, lines whose extra fields
    come only from its thousands separators are repaired and flagged ``rejoined`` instead. ``keyed`` indicates
    whether the header contains the feed's key.
    """
    lines_df = _read_small_file_lines(spark, feed, folder, whole_file_bytes)
    large_files_df = spark.read.text(folder, lineSep="\n").filter(
        col("_metadata.file_size") > whole_file_bytes
    )
    if not large_files_df.isEmpty():
        lines_df = lines_df.unionByName(_read_large_file_lines(large_files_df, feed))
    split_df = lines_df.select(
        "file_name",
        "position",
        "header",
        split_csv_line(_strip_trailing_cr("line")).alias("fields"),
    )
    if rejoin:
        split_df = _rejoin_amount(split_df, rejoin)
    projected_df = split_df.select(
        *split_df.drop("header", "fields").columns,
        *(
            get("fields", col(f"header.index_of.{name}")).alias(name)
            for name in feed.columns
        ),
        (size("fields") != col("header.width")).alias("ragged"),
        (col(f"header.index_of.{feed.key}") >= 0).alias("keyed"),
    )
    return projected_df.withColumns(
        {name: nullif(unquote(col(name)), lit("")) for name in feed.columns}
    )


def parse_json_objects(files_df: DataFrame) -> DataFrame:
    """Parse each file's ``body`` into one row per object, with its ``position`` and a string map of ``members``.

    A non-blank file that is neither an object nor an array of objects produces one row with null ``members``.
    """
    parsed_df = files_df.filter(~is_blank_json(col("body"))).withColumn(
        "objects", parse_json_records(col("body"))
    )
    is_valid = forall("objects", lambda members: members.isNotNull())
    objects = posexplode(when(is_valid, col("objects")).otherwise(array(lit(None))))
    return parsed_df.select(
        *files_df.drop("body").columns, objects.alias("position", "members")
    )


def read_json_files(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Return one row per object with its declared fields as strings, plus one ``corrupt`` row per malformed file."""
    values = (
        try_element_at("members", lit(field.delivered)).alias(field.name)
        for field in feed.fields
    )
    objects_df = parse_json_objects(read_whole_files(spark, folder))
    return objects_df.select(
        "file_name", "position", *values, isnull("members").alias("corrupt")
    )


def _strip_trailing_cr(line: Column | str) -> Column:
    return regexp_replace(line, r"\r\z", "")


def _rejoin_amount(lines_df: DataFrame, column: str) -> DataFrame:
    index = col(f"header.index_of.{column}")
    width = col("header.width")
    num_parts = size("fields") - width + 1
    amount = when(
        (index >= 0) & (num_parts > 1),
        array_join(F.slice("fields", index + 1, num_parts), ","),
    )
    repaired = concat(
        F.slice("fields", 1, index),
        array(amount),
        F.slice("fields", index + num_parts + 1, width),
    )
    can_rejoin = amount.rlike(_GROUPED_DIGITS_PATTERN).eqNullSafe(True)
    return lines_df.withColumns(
        {
            "fields": when(can_rejoin, repaired).otherwise(col("fields")),
            "rejoined": can_rejoin,
        }
    )


def _with_header(df: DataFrame, feed: Feed, header_line: Column) -> DataFrame:
    """Add a ``header`` struct with the field count and the index of each declared field (-1 if missing)."""
    names = transform(
        split_csv_line(_strip_trailing_cr(header_line)),
        lambda name: lower(unquote(name)),
    )
    indexes = [
        (array_position("names", field.delivered.lower()) - 1)
        .cast("int")
        .alias(field.name)
        for field in feed.fields
    ]
    header = struct(size("names").alias("width"), struct(*indexes).alias("index_of"))
    return df.withColumn("names", names).withColumn("header", header).drop("names")


def _read_small_file_lines(
    spark: SparkSession, feed: Feed, folder: str | list[str], max_bytes: int
) -> DataFrame:
    all_lines = split(strip_bom(col("body")), "\n")
    files_df = read_whole_files(spark, folder, max_bytes).select(
        "file_name",
        F.filter(all_lines, lambda line: ~line.rlike(_BLANK_LINE_PATTERN)).alias(
            "lines"
        ),
    )
    return (
        _with_header(files_df, feed, get("lines", 0))
        .select(
            "file_name", "header", posexplode_outer("lines").alias("number", "line")
        )
        .filter(col("number") > 0)
        .select(
            "file_name",
            "header",
            "line",
            (col("number").cast("bigint") - 1).alias("position"),
        )
    )


def _read_large_file_lines(text_df: DataFrame, feed: Feed) -> DataFrame:
    """Number the lines within each block, then derive file positions from the blocks' cumulative line counts."""
    # The line reader already strips a leading byte-order mark.
    numbered_df = text_df.filter(~col("value").rlike(_BLANK_LINE_PATTERN)).select(
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_block_start",
        col("value").alias("line"),
        monotonically_increasing_id().alias("number"),
    )
    lines_df = materialize(numbered_df, "lines")
    block_keys = ["file_path", "file_block_start"]
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    blocks_df = lines_df.groupBy(*block_keys).agg(
        (F.sum(count("*")).over(cumulative_window) - F.max("number") - 2).alias(
            "shift"
        ),
        first(min_by("line", "number")).over(cumulative_window).alias("first_line"),
    )
    joined_df = join_on_id(
        lines_df,
        materialize(_with_header(blocks_df, feed, col("first_line")), "blocks"),
        block_keys,
        "inner",
    )
    position = (col("number") + col("shift")).alias("position")
    return joined_df.select("file_name", "header", "line", position).filter(
        "position >= 0"
    )
