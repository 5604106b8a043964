"""Shingling: represent a text's set of word n-grams as a sorted array of hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from dimkit.llm.arrays import (
    apply_in_slices,
    hash_ngrams,
    lengths_to_offsets,
    hash_words,
)


def shingle_set(text: Column, ngram_size: int) -> Column:
    """Return the sorted, distinct 64-bit hashes of the text's word n-grams, after ASCII lower-casing.

    A text with fewer than ``ngram_size`` words yields one shingle of all its words. Nulls and texts without words
    yield none.
    """

    def compute_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_words(pc.ascii_lower(texts))
        ngrams = hash_ngrams(
            np.insert(hashes, np.repeat(offsets[1:], ngram_size - 1), 0), ngram_size
        ).view(np.int64)
        starts = offsets[:-1] + np.arange(len(texts)) * (ngram_size - 1)
        word_counts = np.diff(offsets)
        ends = starts + np.maximum(
            word_counts - ngram_size + 1, np.minimum(word_counts, 1)
        )
        shingle_sets = [
            _sorted_distinct(ngrams[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
            np.concatenate(shingle_sets),
        )

    return apply_in_slices(compute_shingles, text, "array<bigint>")


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )
