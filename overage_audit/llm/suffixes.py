"""Vocabulary tokens that end at each position of a word."""

from __future__ import annotations

from typing import Generic, TypeVar

T = TypeVar("T")


class SuffixMatcher(Generic[T]):
    """An automaton over a vocabulary. Its state is the longest suffix of the
    text read that some token starts with; ``endings[state]`` has the (length,
    value) of all tokens that end there, longest first. States and moves are
    worked out when first met."""

    def __init__(self, tokens: dict[str, T]):
        self.tokens = tokens
        self.prefixes = {"", *(t[:n] for t in tokens for n in range(1, len(t) + 1))}
        self.moves: dict[str, str] = {}
        self.endings: dict[str, list[tuple[int, T]]] = {"": []}

    def move(self, seen: str) -> str:
        """The state after ``seen``, the last state and one more letter."""
        state = seen
        while state not in self.prefixes:
            state = state[1:]
        self.moves[seen] = state
        if state not in self.endings:
            found = ((size, self.tokens.get(state[-size:])) for size in range(len(state), 0, -1))
            self.endings[state] = [x for x in found if x[1] is not None]
        return state


def shared_prefix(a: str, b: str) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n
