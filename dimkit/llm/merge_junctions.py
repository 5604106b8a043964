"""Determine which pieces can be adjacent in a byte-pair encoding (BPE).

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the encoding of that pair's
text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Greedy merging is therefore a finite-state
constraint whose only state is the previous piece.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from dimkit.llm.arrays import GOLDEN_RATIO_64

_NO_MERGE_RANK = np.iinfo(np.int32).max
_CACHE_BITS = 20


class MergeJunctions:
    """Stores each piece's merge history: the rank of every merge and the leftmost and rightmost pieces at that step.

    ``ids`` maps the mergeable pieces to their ids, and ``scores`` holds the scores of all pieces. Higher scores merge
    first, with ties broken left to right. ``reachable`` lists the ids of pieces whose text encodes to that same piece.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self._size = len(scores) + 1
        rank_by_id = np.unique(-scores, return_inverse=True)[1].tolist()
        ranks = {piece: rank_by_id[piece_id] for piece, piece_id in ids.items()}
        merges = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: rank
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._merges = pd.Index(list(merges), dtype=np.int64)
        self._merge_ranks = np.array([*merges.values(), _NO_MERGE_RANK])
        sentinel = len(scores)
        steps = [(_NO_MERGE_RANK, sentinel, sentinel)]
        self._first_step = np.zeros(self._size, np.int64)
        for piece, piece_id in ids.items():
            history = _trace_merges(piece, ranks)
            if history[-1][1] == piece:
                self._first_step[piece_id] = len(steps)
                steps += [
                    (rank, ids.get(left, sentinel), ids.get(right, sentinel))
                    for rank, left, right in history
                ]
        self._ranks, self._left_ends, self._right_ends = np.array(
            steps, np.int32
        ).T.copy()
        self.reachable = np.flatnonzero(self._first_step).tolist()

    def allow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each right piece may follow its left piece. Non-mergeable pieces can be adjacent to any."""
        pair_keys = left_ids.astype(np.int64) * self._size + right_ids
        slots = (
            pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._cache[slots]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            codes, unique_keys = pd.factorize(pair_keys[cache_misses])
            new_entries = 2 * unique_keys + self._stay_apart(
                *np.divmod(unique_keys, self._size)
            )
            entries[cache_misses] = self._cache[slots[cache_misses]] = new_entries[
                codes
            ]
        return (entries & 1).astype(bool)

    @cached_property
    def _cache(self) -> np.ndarray:
        return np.full(1 << _CACHE_BITS, -1)

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in order and return True where no merge would cross the junction."""
        allowed = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        left_step = self._first_step[left_ids]
        right_step = self._first_step[right_ids]
        while len(pending):
            junction_keys = (
                self._right_ends[left_step].astype(np.int64) * self._size
                + self._left_ends[right_step]
            )
            junction_rank = self._merge_ranks[self._merges.get_indexer(junction_keys)]
            left_rank = self._ranks[left_step]
            right_rank = self._ranks[right_step]
            merged = (junction_rank < left_rank) & (junction_rank <= right_rank)
            allowed[pending[merged]] = False
            active = ~merged & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            left_step = left_step + (left_rank <= right_rank)
            right_step = right_step + (left_rank > right_rank)
            pending = pending[active]
            left_step = left_step[active]
            right_step = right_step[active]
        return allowed


def _trace_merges(text: str, ranks: Mapping[str, int]) -> list[tuple[int, str, str]]:
    """Run BPE on ``text`` and return each merge's rank, with the first and last part before that merge.

    The final entry has rank ``_NO_MERGE_RANK`` and holds the first and last of the remaining parts.
    """
    parts, history = list(text), []
    while True:
        candidates = (
            (ranks.get(a + b, _NO_MERGE_RANK), pos)
            for pos, (a, b) in enumerate(pairwise(parts))
        )
        rank, pos = min(candidates, default=(_NO_MERGE_RANK, 0))
        history.append((rank, parts[0], parts[-1]))
        if rank == _NO_MERGE_RANK:
            return history
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
