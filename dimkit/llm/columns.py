"""Column expressions for document text and keys."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z in ``text``. ``lower`` is much faster, but is equivalent only for pure ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it for every array element."""
    return transform(array(value), func)[0]


def text_key_columns() -> dict[str, Column]:
    """Return composite key columns that distinguish documents even when ids are null or duplicated."""
    return {
        "doc_id": col("doc_id").cast("bigint"),
        "text_hash": xxhash64(text_or_empty()),
    }


def row_key_columns() -> dict[str, Column]:
    """Return key columns that identify a row by its full contents. Maps must be cast to string before hashing."""
    return {
        "doc_id": col("doc_id").cast("bigint"),
        "row_hash": xxhash64("text", struct("*").cast("string")),
    }


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def is_held_out(num_folds: int) -> Column:
    """Flag holdout documents, where the CRC-32 of the id string modulo ``num_folds`` is 1. Null ids are not held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 1, lit(False)
    )
