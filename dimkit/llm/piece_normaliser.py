"""Text normalisation, the first stage of the SentencePiece pipeline, implemented as a deterministic transducer."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dimkit.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)
from dimkit.llm.piece_model import SPACE_MARK, PieceModel

# Bit masks for a unit of the double-array trie that stores the model's character map.
_IS_VALUE = 1 << 31
_HAS_WIDE_OFFSET = 1 << 9
_HAS_VALUE = 1 << 8
_LABEL = 0xFF


class PieceNormaliser:
    """Applies a model's character map, such as NFKC or case folding, followed by its whitespace rules."""

    def __init__(self, model: PieceModel):
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._adds_space = model.adds_space
        self._trims_spaces = model.trims_spaces
        # Pieces are compiled with plain spaces, so convert any space marks in the input to match.
        self._rewrites = [(SPACE_MARK, " ")]
        if model.trims_spaces:
            self._rewrites = [("^ +", ""), (" {2,}", " "), *self._rewrites, (" +$", "")]

    def __call__(self, raw_texts: pa.Array) -> pa.Array:
        texts = self._character_map(raw_texts) if self._character_map else raw_texts
        for pattern, replacement in self._rewrites:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        if not self._adds_space:
            return texts
        # A text that is empty only after character mapping still gets the prefix space, unless spaces are trimmed.
        needs_prefix = pc.greater(
            pc.binary_length(texts if self._trims_spaces else raw_texts), 0
        )
        return pc.if_else(
            needs_prefix, pc.binary_replace_slice(texts, 0, 0, " "), texts
        )


class CharacterMap:
    """Applies character replacement rules using leftmost-longest matching.

    The rules are stored in a byte-level double-array trie (Aoe, 1989): the arc from state ``s`` on byte ``b`` is unit
    ``s ^ b``, provided that unit has label ``b``. Values are offsets of null-terminated replacement strings.
    """

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled, "<u4", trie_size // 4, 4)
        self._replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_size)
        self._ends = np.flatnonzero(self._replacements == 0)

    def __call__(self, texts: pa.Array) -> pa.Array:
        # The 0xFF separator is invalid in UTF-8 and has no arc, so matches cannot cross text boundaries.
        data, offsets = to_byte_buffer(texts, after=b"\xff")
        starts, lengths, values = _drop_overlapping_matches(
            *self._longest_matches(data)
        )
        source_offsets = np.arange(len(data))
        sizes = np.ones(len(data), np.int64)
        sizes[offsets[1:] - 1] = sizes[concat_ranges(starts, lengths)] = 0
        source_offsets[starts], sizes[starts] = (
            len(data) + values,
            self._ends[np.searchsorted(self._ends, values)] - values,
        )
        mapped = np.concatenate([data, self._replacements])[
            concat_ranges(source_offsets, sizes)
        ]
        return from_byte_buffer(mapped, lengths_to_offsets(sizes)[offsets]).cast(
            pa.string()
        )

    def _longest_matches(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return every position where a rule matches, with the length and value of the longest match."""
        lengths, values = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        states = np.full(len(data), _decode_offset(self._units[0]))
        for length in count(1):
            if not len(starts):
                break
            labels = data[starts + (length - 1)]
            arcs = states ^ labels
            active = self._units[arcs] & (_IS_VALUE | _LABEL) == labels
            starts = starts[active]
            units = self._units[arcs[active]]
            states = arcs[active] ^ _decode_offset(units)
            is_final = units & _HAS_VALUE > 0
            lengths[starts[is_final]], values[starts[is_final]] = (
                length,
                self._units[states[is_final]] - _IS_VALUE,
            )
        match_starts = np.flatnonzero(lengths)
        return match_starts, lengths[match_starts], values[match_starts]


def _decode_offset(units: np.ndarray) -> np.ndarray:
    return np.where(units & _HAS_WIDE_OFFSET, units >> 10 << 8, units >> 10)


def _drop_overlapping_matches(
    starts: np.ndarray, lengths: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop matches that start inside an earlier kept match. The loop only visits the few matches that overlap."""
    ends = starts + lengths
    keep_mask = np.ones(len(starts), bool)
    next_disjoint = np.searchsorted(starts, ends)
    for index in np.flatnonzero(ends[:-1] > starts[1:]).tolist():
        if keep_mask[index]:
            keep_mask[index + 1 : next_disjoint[index]] = False
    return starts[keep_mask], lengths[keep_mask], values[keep_mask]
