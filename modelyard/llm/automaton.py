"""An Aho-Corasick automaton over word ids, stored in flat arrays at 16 bytes per state.

States are numbered breadth-first, and by parent and word within each level. The sorted edge list therefore
serves as the goto function, and edge ``i`` leads to state ``i + 1``. The root has an edge for every word.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from modelyard.llm.batches import offsets_from_sizes

# Id for words that appear in no pattern. Also used as the separator between texts.
UNKNOWN = -1

_WORDS_PER_LANE = 96


class Automaton(NamedTuple):
    """Aho-Corasick lookup tables. Pattern ids start at 1, and 0 means no match.

    Indexed by state: ``fail`` is the failure link (the longest proper suffix that is also a state), and
    ``longest`` is the longest pattern ending at that state. Indexed by pattern id: ``length`` is the
    number of words, and ``shorter`` is the output link (the longest proper suffix that is also a pattern).
    """

    edges: np.ndarray
    fail: np.ndarray
    longest: np.ndarray
    length: np.ndarray
    shorter: np.ndarray

    def step(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, word id) pair, following failure links as needed."""
        next_states = word_ids + 1
        pending = np.flatnonzero((states > 0) & (word_ids != UNKNOWN))
        states = states[pending]
        while len(pending):
            edge_keys = _edge_key(states, word_ids[pending])
            edge_indices = np.searchsorted(self.edges, edge_keys)
            found = self.edges.take(edge_indices, mode="clip") == edge_keys
            next_states[pending[found]] = edge_indices[found] + 1
            states = self.fail[states]
            still_pending = ~found & (states > 0)
            pending = pending[still_pending]
            states = states[still_pending]
        return next_states

    def scan(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the id of the longest pattern ending at each position of ``word_ids``.

        A state depends on at most as many words as the longest pattern has. The input can therefore be
        split into lanes that overlap by that many words, and each step is vectorized across all lanes.
        """
        overlap = self._depth()
        n_lanes = len(word_ids) // _WORDS_PER_LANE + 1
        padded = np.full(overlap + n_lanes * _WORDS_PER_LANE, UNKNOWN, np.int32)
        padded[overlap : overlap + len(word_ids)] = word_ids
        states, visited = np.zeros(n_lanes, np.int32), []
        for offset in range(overlap + _WORDS_PER_LANE):
            states = self.step(states, padded[offset::_WORDS_PER_LANE][:n_lanes])
            visited.append(states)
        return self.longest[np.column_stack(visited[overlap:]).ravel()[: len(word_ids)]]

    def with_suffixes(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return the distinct ids of the given patterns and of all patterns that are suffixes of them."""
        matches = [pattern_ids]
        while len(matches[-1]):
            suffix_ids = np.unique(self.shorter[matches[-1]])
            matches.append(suffix_ids[suffix_ids > 0])
        return np.unique(np.concatenate(matches))

    def _depth(self) -> int:
        """Return the length of the longest pattern in words, which is the depth of the last state."""
        state, depth = len(self.edges), 0
        while state:
            state = self.edges[state - 1] >> 32
            depth = depth + 1
        return depth


def build_automaton(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, vocab_size: int
) -> tuple[Automaton, np.ndarray]:
    """Build an automaton from slices of ``word_ids`` and return it with each slice's pattern id.

    All word ids must be less than ``vocab_size``.
    """
    levels = [np.arange(vocab_size)]
    states = word_ids[starts] + 1
    for depth in range(1, lengths.max(initial=0)):
        active = np.flatnonzero(lengths > depth)
        edges, inverse = np.unique(
            _edge_key(states[active], word_ids[starts[active] + depth]),
            return_inverse=True,
        )
        states[active] = 1 + sum(map(len, levels)) + inverse
        levels.append(edges)
    level_offsets = 1 + offsets_from_sizes(list(map(len, levels)))
    edges = np.concatenate(levels)
    levels.clear()

    terminal_states, first_indices, pattern_indices = np.unique(
        states, return_index=True, return_inverse=True
    )
    fail, longest = np.zeros((2, len(edges) + 1), np.int32)
    length, shorter = np.zeros((2, len(terminal_states) + 1), np.int32)
    longest[terminal_states], length[1:] = (
        np.arange(1, len(terminal_states) + 1),
        lengths[first_indices],
    )
    automaton = Automaton(edges, fail, longest, length, shorter)
    for start, end in pairwise(level_offsets[1:]):
        level = slice(start, end)
        incoming_edges = edges[start - 1 : end - 1]
        fail[level] = automaton.step(
            fail[incoming_edges >> 32], incoming_edges.astype(np.int32)
        )
        longest[level] = np.where(longest[level], longest[level], longest[fail[level]])
    shorter[1:] = longest[fail[terminal_states]]
    return automaton, pattern_indices + 1


def _edge_key(states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | word_ids
