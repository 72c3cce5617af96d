"""A suffix automaton of several token sequences: it follows, in one pass over a text, the longest passage that any of them shares with it."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """States of the automaton, as parallel lists: ``following`` (state by token), ``shorter`` (suffix link) and ``longest`` (length).

    ``ends[state]`` lists where the state's passages end in the sequences, as (sequence, tokens up to there).
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self.following: list[dict[Hashable, int]] = [{}]
        self.shorter = [-1]
        self.longest = [0]
        own: dict[int, list[tuple[int, int]]] = {}
        sequences = list(sequences)
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)
        for number, sequence in enumerate(sequences):
            state = 0
            for length, token in enumerate(sequence, 1):
                state = self.following[state][token]
                own.setdefault(state, []).append((number, length))
        self.ends: list[list[tuple[int, int]]] = [own.get(s, []) for s in range(len(self.longest))]
        for state in sorted(range(1, len(self.longest)), key=lambda s: -self.longest[s]):
            if self.shorter[state]:
                self.ends[self.shorter[state]] = self.ends[self.shorter[state]] + self.ends[state]

    def _state(self, length: int, following: dict[Hashable, int], shorter: int) -> int:
        self.longest.append(length)
        self.following.append(following)
        self.shorter.append(shorter)
        return len(self.longest) - 1

    def _extend(self, state: int, token: Hashable) -> int:
        """The state of ``state``'s longest passage with ``token`` after it."""
        if token in self.following[state]:
            return self._exactly(state, token)
        new = self._state(self.longest[state] + 1, {}, 0)
        while state >= 0 and token not in self.following[state]:
            self.following[state][token] = new
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self._exactly(state, token)
        return new

    def _exactly(self, state: int, token: Hashable) -> int:
        """The state after ``token``, split off if it also stands for longer passages."""
        target = self.following[state][token]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        split = self._state(length, dict(self.following[target]), self.shorter[target])
        self.shorter[target] = split
        while state >= 0 and self.following[state].get(token) == target:
            self.following[state][token] = split
            state = self.shorter[state]
        return split

    def matches(self, tokens: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """After each token: the state and length of the longest passage that ends there."""
        state = length = 0
        for token in tokens:
            while state and token not in self.following[state]:
                state = self.shorter[state]
                length = self.longest[state]
            if token in self.following[state]:
                state = self.following[state][token]
                length += 1
            yield state, length
