"""A two-way full-text index over words that counts phrases by growing them a word at a time."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

#: Stands between pieces of text. No phrase reaches over it.
BREAK = 0


class Phrases(NamedTuple):
    """Phrases as intervals of equal ``size`` among the suffixes and among the reversed prefixes of the text."""

    forward: np.ndarray | None
    backward: np.ndarray | None
    size: np.ndarray


class Side:
    """The Burrows-Wheeler transform of a text whose suffixes are in order up to a few words deep."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, reach = text.astype(np.int64), 1
        while reach < depth:
            pairs = rank * (rank.max() + 1) + np.roll(rank, -reach)
            rank, reach = np.unique(pairs, return_inverse=True)[1], 2 * reach
        #: The word before each suffix.
        self.before = text[np.argsort(rank, kind="stable") - 1]

    @cached_property
    def to_front(self) -> np.ndarray:
        """Where the suffix lies that begins with the word before each suffix."""
        places = np.empty(len(self.before), dtype=np.int32)
        places[np.argsort(self.before, kind="stable")] = np.arange(len(self.before))
        return places


class WordIndex:
    """Finds all phrases of a text of positive word ids and breaks, up to ``longest`` words."""

    def __init__(self, text: np.ndarray, longest: int):
        # Both ways, the text begins and ends with a break, so that neither end runs into the other.
        self._text = np.concatenate([[BREAK], text, [BREAK]])
        self._depth = longest - 1

    @cached_property
    def _forward(self) -> Side:
        return Side(self._text, self._depth)

    @cached_property
    def _backward(self) -> Side:
        return Side(self._text[::-1], self._depth)

    def words(self) -> tuple[np.ndarray, Phrases]:
        """Each word of the text, as a phrase."""
        counts = np.bincount(self._text)
        starts = np.cumsum(counts) - counts
        found = np.flatnonzero(counts[1:]) + 1
        return found, Phrases(starts[found], starts[found], counts[found])

    def grow(self, phrases: Phrases, to_left: bool, last: bool = False) -> tuple[np.ndarray, np.ndarray, Phrases]:
        """All phrases with one word more on one side: the phrase grown from, the word, and the result.

        The ``last`` phrases have a size only and can't be grown further.

        The words next to a phrase stand in its interval of the transform. The
        ones that are equal lead to one interval there, and their place among all
        of them gives the interval on the other side.
        """
        here, there = phrases[:2] if to_left else phrases[1::-1]
        side = self._forward if to_left else self._backward
        ends = np.cumsum(phrases.size)
        parent = np.repeat(np.arange(len(ends)), phrases.size)
        place = np.arange(len(parent)) + np.repeat(here - ends + phrases.size, phrases.size)
        key = parent * (self._text.max() + 1) + side.before[place]
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        size = np.diff(first, append=len(order))
        parent, place = parent[order[first]], place[order[first]]
        word = side.before[place]
        whole = word != BREAK
        if last:
            return parent[whole], word[whole], Phrases(None, None, size[whole])
        grown_there = there[parent] + first - (ends - phrases.size)[parent]
        grown = (side.to_front[place], grown_there) if to_left else (grown_there, side.to_front[place])
        return parent[whole], word[whole], Phrases(grown[0][whole], grown[1][whole], size[whole])
