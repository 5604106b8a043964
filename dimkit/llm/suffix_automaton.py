"""A word-level suffix automaton (Blumer et al., 1985) over multiple passages, built or queried within a single task."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Hashable, Iterable, Iterator
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Stores each state's transitions by word (``arcs``), suffix link, and length of the longest sequence reaching it."""

    arcs: list[dict[Hashable, int]]
    links: list[int]
    lengths: list[int]

    @classmethod
    def of(cls, passages: Iterable[Iterable[Hashable]]) -> SuffixAutomaton:
        """Build an automaton accepting every contiguous word sequence in a passage, with at most two states per word."""
        arcs, links, lengths = [{}], [-1], [0]
        last = 0
        for word in (word for passage in passages for word in (*passage, None)):
            state, last = last, len(arcs)
            arcs.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and word not in arcs[state]:
                arcs[state][word] = last
                state = links[state]
            if state < 0:
                continue
            target = links[last] = arcs[state][word]
            if lengths[target] > lengths[state] + 1:
                clone = len(arcs)
                arcs.append(arcs[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                links[target] = links[last] = clone
                while state >= 0 and arcs[state][word] == target:
                    arcs[state][word] = clone
                    state = links[state]
        return cls(arcs, links, lengths)

    @classmethod
    def from_bytes(cls, data: bytes) -> SuffixAutomaton:
        return cls(*pickle.loads(zlib.decompress(data)))

    def to_bytes(self) -> bytes:
        return zlib.compress(pickle.dumps(tuple(self)), 1)

    def matching_statistics(self, words: Iterable[Hashable]) -> Iterator[int]:
        """Yield, for each word, the length of the longest sequence ending at that word that occurs in a passage."""
        arcs, links, lengths = self
        state = length = 0
        for word in words:
            while state and word not in arcs[state]:
                state = links[state]
                length = lengths[state]
            state = arcs[state].get(word, 0)
            length = length + 1 if state else 0
            yield length
