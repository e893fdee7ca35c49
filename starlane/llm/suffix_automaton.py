"""A generalised suffix automaton: the minimal automaton for all substrings of several sequences."""

from itertools import pairwise

import numpy as np

from starlane.llm import arrays

# Long inputs are split into lanes of this many symbols, which are matched in lockstep.
LANE_SYMBOLS = 128


class SuffixAutomaton:
    """Each state represents substrings with the same end positions; state 0 is the empty string.

    `depth` is the length of a state's longest substring. `link` is the suffix link: the state of
    the longest suffix that has more end positions.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        builder = _AutomatonBuilder()
        for start, end in pairwise(offsets):
            state = 0
            for symbol in symbols[start:end].tolist():
                state = builder.extend(state, symbol)
        self.depth = np.array(builder.depth)
        self.link = np.maximum(builder.link, 0)
        edges = (
            (state << 32 | symbol, target)
            for state, targets in enumerate(builder.edges)
            for symbol, target in sorted(targets.items())
        )
        self._edges, self._targets = np.fromiter(
            edges, np.dtype((np.int64, 2))
        ).T.copy()
        self._longest = self.depth.max()

    def stream(
        self, symbols: np.ndarray, offsets: np.ndarray, min_length: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each position.

        A negative symbol is out of vocabulary and resets the automaton. Runs of fewer than
        `min_length` symbols between resets are skipped, leaving their results at zero.
        """
        states, lengths = np.zeros((2, len(symbols)), np.int64)
        position, emit_start, end = self._lanes(symbols, offsets, min_length)
        state, length = np.zeros((2, len(position)), np.int64)
        while len(position):
            edge_key = state << 32 | symbols[position]
            edge = np.minimum(self._edges.searchsorted(edge_key), len(self._edges) - 1)
            has_edge = self._edges[edge] == edge_key
            state = np.where(has_edge, self._targets[edge], self.link[state])
            length = np.where(has_edge, length + 1, self.depth[state])
            emit_mask = has_edge & (position >= emit_start)
            states[position[emit_mask]], lengths[position[emit_mask]] = (
                state[emit_mask],
                length[emit_mask],
            )
            position = position + has_edge
            is_active = position < end
            position, emit_start, end, state, length = (
                values[is_active]
                for values in (position, emit_start, end, state, length)
            )
        return states, lengths

    def suffix_states(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Follow suffix links from `states` to the states for suffixes of the given `lengths`."""
        states, pending = states.copy(), np.arange(len(states))
        while len(pending):
            pending = pending[
                self.depth[self.link[states[pending]]] >= lengths[pending]
            ]
            states[pending] = self.link[states[pending]]
        return states

    def _lanes(
        self, symbols: np.ndarray, offsets: np.ndarray, min_length: int
    ) -> tuple:
        """Return each lane's scan start, emit start and end. The lookback covers any match."""
        starts, ends = arrays.find_true_runs(symbols >= 0, offsets)
        lane_counts = np.where(
            ends - starts >= min_length, -((starts - ends) // LANE_SYMBOLS), 0
        )
        run_indices = arrays.lengths_to_parent_indices(lane_counts)
        emit_starts = starts[run_indices] + LANE_SYMBOLS * arrays.concat_ranges(
            np.zeros_like(lane_counts), lane_counts
        )
        scan_starts = np.maximum(emit_starts - self._longest, starts[run_indices])
        return (
            scan_starts,
            emit_starts,
            np.minimum(emit_starts + LANE_SYMBOLS, ends[run_indices]),
        )


class _AutomatonBuilder:
    """Builds a suffix automaton online, one symbol at a time."""

    def __init__(self):
        self.edges = [{}]
        self.link = [-1]
        self.depth = [0]

    def extend(self, last_state: int, symbol: int) -> int:
        if symbol in self.edges[last_state]:
            return self._split(last_state, symbol)
        new_state = self._add({}, 0, self.depth[last_state] + 1)
        state = last_state
        while state >= 0 and symbol not in self.edges[state]:
            self.edges[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._split(state, symbol)
        return new_state

    def _split(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of `state` followed by `symbol`.

        Clones the transition's target if no such state exists yet.
        """
        target = self.edges[state][symbol]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add(
            dict(self.edges[target]), self.link[target], self.depth[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.edges[state].get(symbol) == target:
            self.edges[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add(self, edges: dict[int, int], link: int, depth: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.depth.append(depth)
        return len(self.edges) - 1
