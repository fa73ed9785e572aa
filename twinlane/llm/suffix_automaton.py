"""A word-level generalised suffix automaton for finding passages from benchmark items in other texts."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

_NORMALISATION_TABLE = bytes(
    byte if WORD.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
_ROOT_STATE = 0


def normalised_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing A-Z."""
    return text.translate(_NORMALISATION_TABLE).split()


class Matches(NamedTuple):
    """Match results for one text. ``spans`` are ``[start, end)`` ranges of word positions and may overlap."""

    spans: list[list[int]]
    items: set[str]
    longest: int


class SuffixAutomaton:
    """An automaton that accepts every contiguous word sequence in any item, using at most two states per word.

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window_size: int):
        self._window_words = window_size
        self._arcs: list[dict[bytes, int]] = [{}]
        self._link, self._length = [-1], [0]
        interned: dict[bytes, bytes] = {}
        tokenized = [
            (
                item_id,
                [interned.setdefault(word, word) for word in normalised_words(text)],
            )
            for item_id, text in items
        ]
        for _, words in tokenized:
            state = _ROOT_STATE
            for word in words:
                state = self._extend(state, word)

        # Each state has at most one window: its strings differ in length, and a whole item is always the longest.
        item_ids_by_state = defaultdict(set)
        for item_id, words in tokenized:
            for state in self._window_states(words):
                item_ids_by_state[state].add(item_id)
        self._owners = {
            state: tuple(item_ids - {None})
            for state, item_ids in item_ids_by_state.items()
        }

        # For each state, precompute the nearest window state and the shortest window length on its suffix-link path.
        self._nearest = [_ROOT_STATE] * len(self._arcs)
        self._shortest = [window_size] * len(self._arcs)
        for state in sorted(range(1, len(self._arcs)), key=self._length.__getitem__):
            link = self._link[state]
            has_window = state in item_ids_by_state
            self._nearest[state] = state if has_window else self._nearest[link]
            self._shortest[state] = min(
                self._shortest[link], self._length[state] if has_window else window_size
            )

    def match(self, words: Sequence[bytes]) -> Matches:
        """Scan ``words`` for windows, tracking the longest match with any item that ends at each position."""
        arcs = self._arcs
        link = self._link
        length = self._length
        min_window_length = self._shortest
        spans, matched_windows = [], set()
        state = match_length = max_match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in arcs[state]:
                state = link[state]
                match_length = length[state]
            if state := arcs[state].get(word, _ROOT_STATE):
                match_length += 1
                if match_length > max_match_length:
                    max_match_length = match_length
                if match_length >= min_window_length[state]:
                    suffix_windows = list(self._windows_ending(state, match_length))
                    matched_windows.update(suffix_windows)
                    start = end - self._window_length(suffix_windows[0])
                    if spans and spans[-1][0] <= start <= spans[-1][1]:
                        spans[-1][1] = end
                    else:
                        spans.append([start, end])
        return Matches(
            spans,
            {item_id for window in matched_windows for item_id in self._owners[window]},
            max_match_length,
        )

    def _windows_ending(self, state: int, match_length: int) -> Iterator[int]:
        """Yield the states of the windows that are suffixes of a match, longest first."""
        while state := self._nearest[state]:
            if self._window_length(state) <= match_length:
                yield state
            state = self._link[state]

    def _window_length(self, state: int) -> int:
        return min(self._length[state], self._window_words)

    def _window_states(self, words: Sequence[bytes]) -> Iterator[int]:
        window_size = min(self._window_words, len(words))
        state = _ROOT_STATE
        for end, word in enumerate(words, 1):
            state = self._arcs[state][word]
            if end >= window_size:
                while self._length[self._link[state]] >= window_size:
                    state = self._link[state]
                yield state

    def _extend(self, last_state: int, word: bytes) -> int:
        """Append ``word`` to the longest string of ``last_state`` and return the state where the result is longest."""
        if word in self._arcs[last_state]:
            return self._solid_target(last_state, word)
        new_state = self._add_state({}, _ROOT_STATE, self._length[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._arcs[state]:
            self._arcs[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: bytes) -> int:
        """Return an arc's target, cloning it first if it also represents strings longer than those using the arc."""
        target = self._arcs[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            dict(self._arcs[target]), self._link[target], self._length[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._arcs[state].get(word) == target:
            self._arcs[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, arcs: dict[bytes, int], link: int, length: int) -> int:
        self._arcs.append(arcs)
        self._link.append(link)
        self._length.append(length)
        return len(self._arcs) - 1
