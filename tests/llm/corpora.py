"""Small test corpora. All text is synthetic."""

import random
import re
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

# Names of the intermediate columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "doc row number size start end key range position line digest copies kind term shard order offset text_hash "
    "row_hash shingles node first block toxic folded example token gain known words _word _bits _other_doc_id"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "x"),
    (9004, "x"),
    (9005, "one text under an id"),
    (9005, "another text under that id"),
    (None, "a text without an id"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "\x00 nul \x1c\x1f\x85\xa0  ÄÖ İ ß 😀 梦"),
    (2**63 - 1, "w" * 40_000),
]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    num_columns = len(rows[0]) if rows else 3
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())][
            :num_columns
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(docs):
    """Add columns that collide with internal names, one whose name needs escaping, and a non-comparable map column."""
    edge_case_columns = {
        "odd.name `x`": lit(None).cast("int"),
        "tags": create_map(lit("k"), lit(1)),
    }
    return docs.withColumns(
        dict.fromkeys(INTERNAL_COLUMN_NAMES, lit("mine")) | edge_case_columns
    )


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    """Generate random words of two to five letters."""
    word_ids = (rng.randrange(vocab_size) for _ in range(num_words))
    return [
        "w" + str(word_id).translate(str.maketrans("0123456789", "abcdefghjk"))
        for word_id in word_ids
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def digest(text):
    return sha256(text.encode()).hexdigest()
