"""A SentencePiece model compiled to a weighted transducer from bytes to piece ids.

The transducer is a cascade whose first stage is the ``piece_normaliser``. Pieces are stored in a byte trie, and each
state that completes a piece has an arc back to the root with the piece's id and weight. Out-of-vocabulary (OOV)
characters use byte fallback; a model without it emits one unknown piece per run of OOV characters. Composing an input
with the transducer produces a lattice, and the encoding is its shortest path in the tropical (min-plus) semiring.
A unigram piece's weight is its negative log probability. A BPE piece's weight is 1, or infinity if the merge rules
would never leave it adjacent to the previous piece.
"""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from dimkit.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)
from dimkit.llm.merge_junctions import MergeJunctions
from dimkit.llm.piece_model import PieceType, PieceModel
from dimkit.llm.piece_normaliser import PieceNormaliser

# In a unigram model, an OOV character scores this much lower than the least likely piece.
_UNKNOWN_PENALTY = 10.0


class PieceTransducer:
    """Vectorised SentencePiece encoder and decoder for Arrow arrays."""

    def __init__(self, model: PieceModel):
        pieces = model.pieces
        vocab = {
            piece.surface.decode(): piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.kind is PieceType.NORMAL
        }
        byte_to_id = {
            piece.surface[0]: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.kind is PieceType.BYTE
        }
        # In the lattice, a byte without a piece gets a placeholder id beyond the vocabulary.
        self._size = len(pieces)
        self._fallback = np.array(
            [byte_to_id.get(byte, self._size + byte) for byte in range(256)], np.int32
        )
        scores = np.pad([piece.score for piece in pieces], (0, 256))
        is_leading_byte = np.arange(256) >> 6 != 0b10
        scores[self._fallback] = is_leading_byte * (
            scores[list(vocab.values())].min() - _UNKNOWN_PENALTY
        )
        self._normaliser = PieceNormaliser(model)
        self._junctions = MergeJunctions(vocab, scores) if model.merges else None
        self._weights = np.ones(len(scores)) if model.merges else -scores
        arcs, outputs = {}, {}
        self._within_piece = np.zeros(1 << 16, bool)
        for piece_id in (
            self._junctions.reachable if self._junctions else vocab.values()
        ):
            state = 0
            for byte in pieces[piece_id].surface:
                state = arcs.setdefault(state << 8 | byte, len(arcs) + 1)
            outputs[state] = piece_id
            self._within_piece[
                [a << 8 | b for a, b in pairwise(pieces[piece_id].surface)]
            ] = True
        self._arcs = pd.Index(list(arcs), dtype=np.int64)
        self._outputs = np.array(
            [outputs.get(state, -1) for state in range(len(arcs) + 1)], np.int32
        )
        self._is_character = np.isin(
            range(len(pieces)),
            [piece_id for text, piece_id in vocab.items() if len(text) == 1],
        )
        self._unknown = [piece.kind for piece in pieces].index(PieceType.UNKNOWN)
        dummy_prefix = b" " if model.adds_space or model.trims_spaces else b""
        leading_surfaces = [
            piece.surface.removeprefix(
                dummy_prefix if piece.kind is PieceType.NORMAL else b""
            )
            for piece in pieces
        ]
        self._surfaces = pa.array(
            [piece.surface for piece in pieces] + leading_surfaces
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as lists of piece ids.

        Texts are split at byte boundaries that no piece can span, so each distinct segment is encoded only once.
        """
        data, offsets = to_byte_buffer(self._normaliser(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._within_piece[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = from_byte_buffer(data, segment_offsets).dictionary_encode()
        paths = self._shortest_paths(*to_byte_buffer(segments.dictionary)).take(
            segments.indices
        )
        id_offsets = paths.offsets.take(np.searchsorted(segment_offsets, offsets))
        ids = paths.values
        if self._fallback.max() >= self._size:
            id_offsets, ids = self._with_unknowns(id_offsets.to_numpy(), ids.to_numpy())
        return pa.ListArray.from_arrays(id_offsets, ids)

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode piece ids to text. Invalid ids map to the unknown piece, and each invalid UTF-8 byte to U+FFFD."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        offsets = lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        non_empty = np.append(
            np.flatnonzero(pc.binary_length(self._surfaces).to_numpy()[ids]), len(ids)
        )
        first_non_empty = non_empty[np.searchsorted(non_empty, offsets[:-1])]
        ids[first_non_empty[first_non_empty < offsets[1:]]] += self._size
        data, byte_offsets = to_byte_buffer(self._surfaces.take(ids))
        texts = from_byte_buffer(data, byte_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            replacements = dict.fromkeys(
                range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
            )
            return pa.array(
                [
                    text.decode(errors="surrogateescape").translate(replacements)
                    for text in texts.to_pylist()
                ]
            )

    def _with_unknowns(
        self, offsets: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse each run of OOV bytes within a text into a single unknown piece."""
        is_oov = ids >= self._size
        continues_run = np.append(is_oov & np.roll(is_oov, 1), False)
        continues_run[offsets] = False
        return (
            lengths_to_offsets(~continues_run)[offsets],
            np.where(is_oov, self._unknown, ids)[~continues_run[:-1]],
        )

    def _compose(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the lattice arcs as arrays of start positions, end positions and piece ids.

        ``remaining_bytes`` is the number of bytes from each position to the end of its segment.
        """
        starts = np.flatnonzero(remaining_bytes).astype(np.int32)
        states = np.zeros(len(starts), np.int64)
        needs_fallback = remaining_bytes > 0
        arcs = []
        for length in count(1):
            if not len(starts):
                break
            states = (
                self._arcs.get_indexer(states << 8 | data[starts + (length - 1)]) + 1
            )
            pieces = self._outputs[states]
            arc_starts = starts[pieces >= 0]
            pieces = pieces[pieces >= 0]
            arcs.append((arc_starts, arc_starts + length, pieces))
            needs_fallback[
                arc_starts[self._is_character[pieces], None] + np.arange(length)
            ] = False
            is_active = (states > 0) & (remaining_bytes[starts] > length)
            starts = starts[is_active]
            states = states[is_active]
        arc_starts = np.flatnonzero(needs_fallback).astype(np.int32)
        return tuple(
            map(
                np.concatenate,
                zip(
                    (arc_starts, arc_starts + 1, self._fallback[data[arc_starts]]),
                    *arcs,
                ),
            )
        )

    def _shortest_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Run Viterbi over all segments at once: relax arcs in order of end position, then backtrack.

        Each node stores only one last piece, because BPE allows only one path to any position.
        """
        lengths = np.diff(offsets)
        positions = concat_ranges(0, lengths + 1).astype(
            np.min_scalar_type(lengths.max(initial=0))
        )
        remaining_bytes = (np.repeat(lengths, lengths + 1) - positions).astype(np.int32)
        starts, ends, pieces = self._compose(
            np.insert(data, offsets[1:], 0), remaining_bytes
        )
        distance = np.where(positions == 0, 0, np.inf)
        last_piece = np.full(len(positions), self._unknown, np.int32)
        backpointers = np.zeros(len(positions), np.int32)
        arcs_by_end = np.argsort(positions[ends], kind="stable")
        for low, high in pairwise(
            lengths_to_offsets(np.bincount(positions[ends])).tolist()
        ):
            arcs = arcs_by_end[low:high]
            if self._junctions:
                arcs = arcs[
                    self._junctions.allow(last_piece[starts[arcs]], pieces[arcs])
                ]
            start = starts[arcs]
            end = ends[arcs]
            piece = pieces[arcs]
            candidate_distance = distance[start] + self._weights[piece]
            np.minimum.at(distance, end, candidate_distance)
            is_best = candidate_distance == distance[end]
            last_piece[end[is_best]], backpointers[end[is_best]] = (
                piece[is_best],
                start[is_best],
            )
        on_path = np.zeros(len(positions), bool)
        nodes = np.flatnonzero(remaining_bytes == 0)
        while len(nodes):
            on_path[nodes] = True
            nodes = backpointers[nodes]
            nodes = nodes[positions[nodes] > 0]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(on_path)[lengths_to_offsets(lengths + 1)],
            last_piece[on_path],
        )
