"""A generalised suffix automaton (Blumer et al., 1987) that recognises every substring of several token sequences.

Each state represents the substrings that share the same set of end positions. Its suffix link points
to the state of their longest suffix that occurs at more positions.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

_ROOT_STATE = 0
_NO_STATE = -1


class Match(NamedTuple):
    """A match of ``length`` tokens between a query text and the sequence at index ``sequence``.

    ``end`` and ``own_end`` are the exclusive end positions in the text and the sequence, respectively.
    """

    sequence: int
    end: int
    own_end: int
    length: int


class SuffixAutomaton:
    """A suffix automaton over ``sequences``, each with its own minimum reported match length (at least 1)."""

    def __init__(self, sequences: Sequence[Sequence[int]], min_lengths: Sequence[int]):
        self.sequences = sequences
        self.least_lengths = min_lengths
        self._moves = [{}]
        self._links = [_NO_STATE]
        self._lengths = [0]
        prefix_states = [
            list(accumulate(sequence, self._extend, initial=_ROOT_STATE))
            for sequence in sequences
        ]
        self._ends = [set() for _ in self._moves]
        for sequence_index, states in enumerate(prefix_states):
            for end, state in enumerate(states):
                while self._lengths[state] >= min_lengths[sequence_index]:
                    self._ends[state].add((sequence_index, end))
                    state = self._links[state]

    def matching_statistics(self, text: Sequence[int]) -> Iterator[tuple[int, int]]:
        """For each prefix of ``text``, yield the state and length of its longest suffix found in any sequence."""
        transitions = self._moves
        state = _ROOT_STATE
        length = 0
        for token in text:
            while state != _ROOT_STATE and token not in transitions[state]:
                state = self._links[state]
                length = self._lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(self, text: Sequence[int]) -> Iterator[Match]:
        """Yield matches that meet the minimum length and cannot be extended on either side, ordered by end position."""
        min_length = min(self.least_lengths, default=1)
        for end, (state, length) in enumerate(self.matching_statistics(text), start=1):
            longer_match_ends = set()
            while length >= min_length:
                for sequence_index, sequence_end in sorted(
                    self._ends[state] - longer_match_ends
                ):
                    sequence = self.sequences[sequence_index]
                    extends_right = (
                        end < len(text)
                        and sequence_end < len(sequence)
                        and text[end] == sequence[sequence_end]
                    )
                    if (
                        length >= self.least_lengths[sequence_index]
                        and not extends_right
                    ):
                        yield Match(sequence_index, end, sequence_end, length)
                longer_match_ends = self._ends[state]
                state = self._links[state]
                length = self._lengths[state]

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _extend(self, last_state: int, token: int) -> int:
        """Append ``token`` to the prefix at ``last_state`` and return the state of the extended prefix."""
        if token in self._moves[last_state]:
            return self._split_off(last_state, token)
        state = last_state
        new_state = self._add_state({}, _ROOT_STATE, self._lengths[last_state] + 1)
        while state != _NO_STATE and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state != _NO_STATE:
            self._links[new_state] = self._split_off(state, token)
        return new_state

    def _split_off(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self._moves[state][token]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state != _NO_STATE and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone
