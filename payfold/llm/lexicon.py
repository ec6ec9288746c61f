"""A word lexicon as a minimal acyclic automaton that numbers its words.

Words that end alike share the states of their endings, so tens of thousands of words fit in
a few megabytes. Each arc holds how many words come before those it leads to; the sum along a
word's path is the word's number, which finds its token ids. The whole lexicon is one integer
array, which a process writes to an unnamed file and maps into memory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Mapping

import numpy as np

LONGEST = 32


def compile_lexicon(words: Mapping[bytes, tuple[int, ...]]) -> np.ndarray:
    """The lexicon of words of 1 to LONGEST bytes, without zero bytes, and their ids."""
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    counts: list[int] = []

    def settle(final: bool, arcs: list[tuple[int, int]]) -> int:
        state = (final, tuple(arcs))
        if state not in known:
            known[state] = len(states)
            states.append(state)
            counts.append(final + sum(counts[to] for _, to in arcs))
        return known[state]

    order = sorted(words)
    path: list[list] = [[False, []]]
    last = b""
    for word in [*order, b""]:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        for depth in range(len(last), shared, -1):
            final, arcs = path.pop()
            path[-1][1].append((last[depth - 1], settle(final, arcs)))
        path.extend([False, []] for _ in word[shared:])
        if word:
            path[-1][0] = True
        last = word
    root = settle(*path[0])
    keys, targets, skips = [], [], []
    for state, (final, arcs) in enumerate(states):
        before = int(final)
        for label, to in arcs:
            keys.append(state << 8 | label)
            targets.append(to)
            skips.append(before)
            before += counts[to]
    ids = [words[w] for w in order]
    parts = [keys, targets, skips, [s[0] for s in states], np.cumsum([0, *map(len, ids)]),
             [i for own in ids for i in own]]
    return np.concatenate([np.array([root, *map(len, parts)]), *parts]).astype(np.int64)


class Lexicon:
    """Looks words up in a compiled lexicon, many at once."""

    def __init__(self, compiled: np.ndarray):
        self.file = tempfile.TemporaryFile()
        self.file.write(compiled.tobytes())
        self.file.flush()
        mapped = np.memmap(self.file, dtype=np.int64, mode="r")
        self.root = int(mapped[0])
        ends = 7 + np.cumsum(mapped[1:7])
        self.keys, self.targets, self.skips, self.final, self.starts, self.ids = (
            mapped[e - n:e] for e, n in zip(ends, mapped[1:7]))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1 if the lexicon lacks it."""
        found = np.full(len(words), -1)
        fits = np.array([0 < len(w) <= LONGEST and 0 not in w for w in words], dtype=bool)
        if not fits.any() or not len(self.keys):
            return found
        live = np.flatnonzero(fits)
        letters = np.array([words[i] for i in live], dtype=f"S{LONGEST}").view(np.uint8).reshape(-1, LONGEST)
        state, number = np.full(len(live), self.root), np.zeros(len(live), np.int64)
        for k in range(LONGEST + 1):
            letter = letters[:, k] if k < LONGEST else np.zeros(len(live), np.uint8)
            ended = letter == 0
            done = ended & (self.final[state] == 1)
            found[live[done]] = number[done]
            key = state << 8 | letter
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = ~ended & (self.keys[arc] == key)
            live, letters, arc = live[on], letters[on], arc[on]
            if not len(live):
                break
            state, number = self.targets[arc], number[on] + self.skips[arc]
        return found

    def ids_of(self, number: int) -> np.ndarray:
        return self.ids[self.starts[number]:self.starts[number + 1]]
