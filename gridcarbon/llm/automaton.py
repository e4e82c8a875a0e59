"""A generalised suffix automaton over the words of several items.

It answers, word by word along a text, how long the longest run ending here
is that some item contains, and which items hold its last ``window`` words.
"""

from __future__ import annotations


class SuffixAutomaton:
    """Built from word-id lists. An item of fewer than ``window`` words counts
    only as a whole; longer items count with every run of ``window`` words."""

    def __init__(self, items: list[list[int]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._own(items)

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the shorter strings that reach ``target`` from ``state``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def _own(self, items: list[list[int]]) -> None:
        """Note at which states a full window or a whole short item ends."""
        size, window = len(self.next), self.window
        self.anchor = [-1] * size  # the state of the last `window` words of a long enough match
        self.short = [-1] * size  # the nearest state, up the links, that is a whole short item
        self.owners: dict[int, set[int]] = {}
        whole = set()
        for number, words in enumerate(items):
            if 0 < len(words) < window:
                state = 0
                for word in words:
                    state = self.next[state][word]
                whole.add(state)
                self.owners.setdefault(state, set()).add(number)
        for state in sorted(range(1, size), key=self.length.__getitem__):
            up = self.link[state]
            self.short[state] = state if state in whole else self.short[up]
            if self.length[state] >= window:
                self.anchor[state] = state if self.length[up] < window else self.anchor[up]
        for number, words in enumerate(items):
            state = 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= window:
                    self.owners.setdefault(self.anchor[state], set()).add(number)

    def matches(self, words):
        """Yields (end, longest match, words hit before end, ending states) for
        each position at which a window or a whole short item ends."""
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            matched += 1
            ends = []
            if matched >= self.window:
                ends.append(self.anchor[state])
            short = self.short[state]
            if short == state and matched < self.length[state]:
                short = self.short[self.link[state]]
            hit = matched if ends else (self.length[short] if short > 0 else 0)
            while short > 0:
                ends.append(short)
                short = self.short[self.link[short]]
            if ends:
                yield end, matched, hit, ends
