"""Aho-Corasick automaton (Aho and Corasick, 1975) over word ids, stored in flat arrays at 16 bytes per state."""

from typing import NamedTuple

import numpy as np

ROOT = 0
# Id for words that appear in no pattern. Also used as a separator between texts.
OOV_WORD_ID = -1
LANE_WORDS = 128


class Automaton(NamedTuple):
    """Automaton with states numbered in breadth-first order. ``level_ends`` holds the last state at each depth.

    ``edges`` is sorted; edge i leads to state i + 1 and is encoded as ``parent * n_words + word_id``. ``fail`` links
    each state to its longest proper suffix that is also a state. ``output`` links it to its longest suffix that is a
    pattern, which may be the state itself.
    """

    n_words: int
    level_ends: np.ndarray
    edges: np.ndarray
    fail: np.ndarray
    output: np.ndarray

    def matches(
        self, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and terminal state of every pattern match in ``word_ids``."""
        outputs = self.output[self._states(word_ids)]
        ends = [np.flatnonzero(outputs)]
        states = [outputs[ends[0]]]
        while (suffix_states := self.output[self.fail[states[-1]]]).any():
            ends.append(ends[-1][suffix_states > ROOT])
            states.append(suffix_states[suffix_states > ROOT])
        ends = np.concatenate(ends) + 1
        states = np.concatenate(states)
        return ends - np.searchsorted(self.level_ends, states), ends, states

    def step(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, word id) pair, following failure links where no edge exists."""
        next_states = np.full(len(states), ROOT)
        pending = np.flatnonzero(word_ids != OOV_WORD_ID)
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) * self.n_words + word_ids[pending]
            edge_idx = np.searchsorted(self.edges, edge_keys)
            has_edge = self.edges.take(edge_idx, mode="clip") == edge_keys
            next_states[pending[has_edge]] = edge_idx[has_edge] + 1
            fallback_idx = np.flatnonzero(~has_edge & (states != ROOT))
            pending = pending[fallback_idx]
            states = self.fail[states[fallback_idx]]
        return next_states

    def _states(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the state after each word.

        A state depends on at most as many words as the longest pattern, so the input is split into lanes that overlap
        enough to supply that context. All lanes then advance together in vectorized steps.
        """
        overlap = max(len(self.level_ends) - 2, 0)
        n_lanes = -(-len(word_ids) // LANE_WORDS)
        padded = np.pad(
            word_ids,
            (overlap, n_lanes * LANE_WORDS - len(word_ids)),
            constant_values=OOV_WORD_ID,
        )
        lane_states = [np.full(n_lanes, ROOT)]
        for offset in range(overlap + LANE_WORDS):
            lane_states.append(
                self.step(lane_states[-1], padded[offset::LANE_WORDS][:n_lanes])
            )
        return np.column_stack(lane_states[-LANE_WORDS:]).ravel()[: len(word_ids)]


def build_automaton(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[Automaton, np.ndarray]:
    """Return the automaton and terminal states for the non-empty patterns at offsets ``starts`` in ``word_ids``."""
    n_words = int(word_ids.max(initial=0)) + 1
    states = np.full(len(starts), ROOT)
    levels = [np.empty(0, np.int64)]
    level_ends = [ROOT]
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > depth)
        edges, edge_idx = np.unique(
            states[active] * n_words + word_ids[starts[active] + depth],
            return_inverse=True,
        )
        states[active] = level_ends[-1] + 1 + edge_idx
        levels.append(edges)
        level_ends.append(level_ends[-1] + len(edges))

    fail, output = np.full((2, level_ends[-1] + 1), ROOT, np.int32)
    output[states] = states
    automaton = Automaton(
        n_words, np.array(level_ends), np.concatenate(levels), fail, output
    )
    # Failure links always point to shallower states, so each level depends only on earlier levels.
    for edges, end in zip(levels[2:], level_ends[2:]):
        level = slice(end - len(edges) + 1, end + 1)
        fail[level] = automaton.step(fail[edges // n_words], edges % n_words)
        output[level] = np.where(
            output[level] > ROOT, output[level], output[fail[level]]
        )
    return automaton, states
