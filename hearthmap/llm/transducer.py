"""A minimal acyclic transducer: a sorted word list that gives each word its ordinal.

States that accept the same endings are one state, so words share their
beginnings and their endings. Every edge knows how many words it skips; the
skips along a word add up to its place in the list.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa


class Transducer:
    """Built from distinct words in ascending order."""

    def __init__(self, words: Iterable[bytes]) -> None:
        # a state is (whether a word may end here, its edges); children come before their parents
        states: dict[tuple, int] = {}
        accepted: list[int] = []

        def settle(path: list[tuple[bool, list]], depth: int, last: bytes) -> None:
            """Give the states below ``depth`` their numbers, those of equal states if there are any."""
            while len(path) > depth + 1:
                final, edges = path.pop()
                state = (final, tuple(edges))
                number = states.setdefault(state, len(states))
                if number == len(accepted):
                    accepted.append(final + sum(accepted[child] for _, child in edges))
                if path:
                    path[-1][1].append((last[len(path) - 1], number))

        path: list[tuple[bool, list]] = [(False, [])]
        last = b""
        for word in words:
            shared = len(os.path.commonprefix((last, word)))
            settle(path, shared, last)
            path.extend((False, []) for _ in word[shared:])
            path[-1] = (True, path[-1][1])
            last = word
        settle(path, -1, last)

        edges = []
        for number, (final, children) in enumerate(states):
            skipped = int(final)
            for label, child in children:
                edges.append((number << 8 | label, child, skipped))
                skipped += accepted[child]
        # one edge that no word takes keeps an empty list from being a special case
        table = np.array([*edges, (len(states) << 8, 0, 0)], np.int64)
        self.edges, self.targets, self.skips = table.T.copy()
        self.final = np.array([final for final, _ in states])
        self.start = len(states) - 1

    def ordinals(self, words: pa.BinaryArray) -> np.ndarray:
        """Each word's place in the list, from 0; -1 for words that are not in it."""
        _, offsets, text = words.buffers()
        at = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        at, lengths = at[:-1], np.diff(at)
        text = np.frombuffer(text or b"", np.uint8)
        found = np.full(len(words), -1, np.int64)
        running = np.arange(len(words))
        state, place = np.full(len(words), self.start), np.zeros(len(words), np.int64)
        depth = 0
        while running.size:
            ended = lengths[running] == depth
            accepted = ended & self.final[state]
            found[running[accepted]] = place[accepted]
            running, state, place = running[~ended], state[~ended], place[~ended]
            step = state << 8 | text[at[running] + depth]
            edge = np.searchsorted(self.edges, step)
            known = self.edges[np.minimum(edge, len(self.edges) - 1)] == step
            running, edge = running[known], edge[known]
            state, place = self.targets[edge], place[known] + self.skips[edge]
            depth += 1
        return found
