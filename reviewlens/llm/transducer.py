"""Minimal acyclic transducers: sorted words in, each word's rank out.

The states of equal remainders are shared, so a vocabulary takes a few bytes a
word.  Each arc carries how many words come before those that go through it;
the sum along a word's path is its rank in byte order.
"""

from __future__ import annotations

import io
from collections.abc import Iterable

import numpy as np


class Transducer:
    """Maps the words it was built from to 0, 1, 2, ... in byte order."""

    def __init__(self, arcs: np.ndarray, targets: np.ndarray, before: np.ndarray, final: np.ndarray):
        #: ``arcs`` holds state * 256 + byte in rising order; the last state is the first of every path.
        self.arcs, self.targets, self.before, self.final = arcs, targets, before, final

    @classmethod
    def build(cls, words: Iterable[bytes]) -> Transducer:
        """From different words in byte order.

        A state is finished once no later word can pass it; it is then replaced
        by an equal finished one, if there is any.
        """
        finished: dict[tuple, int] = {}
        path: list[tuple[list, list]] = [([False], [])]
        last = b""

        def finish(depth: int) -> None:
            while len(path) > depth + 1:
                (final,), arcs = path.pop()
                state = finished.setdefault((final, tuple(arcs)), len(finished))
                path[-1][1].append((last[len(path) - 1], state))

        for word in words:
            shared = 0
            while shared < len(last) and last[shared] == word[shared]:
                shared += 1
            finish(shared)
            path.extend(([False], []) for _ in word[shared:])
            path[-1][0][0] = True
            last = word
        finish(0)
        # The first state is always new: no state below it reaches as far.
        states = [*finished, (path[0][0][0], tuple(path[0][1]))]
        sizes, keys, targets, before = [], [], [], []
        for state, (final, arcs) in enumerate(states):
            count = int(final)
            for byte, target in arcs:
                keys.append(state << 8 | byte)
                targets.append(target)
                before.append(count)
                count += sizes[target]
            sizes.append(count)
        return cls(np.array(keys, np.int64), np.array(targets, np.int32), np.array(before, np.int64),
                   np.array([final for final, _ in states], bool))

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Each word's rank, or -1 for an unknown one; all words advance together, byte by byte."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), np.uint8)
        state = np.full(len(words), len(self.final) - 1, np.int64)
        rank, found = np.zeros(len(words), np.int64), np.full(len(words), -1, np.int64)
        live, step = np.arange(len(words)), 0
        while len(live):
            ended = lengths[live] == step
            known = live[ended][self.final[state[live[ended]]]]
            found[known] = rank[known]
            live = live[~ended]
            if not len(live) or not len(self.arcs):
                break
            key = state[live] << 8 | text[starts[live] + step]
            at = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            passes = self.arcs[at] == key
            live, at = live[passes], at[passes]
            rank[live] += self.before[at]
            state[live] = self.targets[at]
            step += 1
        return found

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, self.arcs, self.targets, self.before, self.final)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, packed: bytes) -> Transducer:
        stored = np.load(io.BytesIO(packed))
        return cls(*[stored[name] for name in stored.files])
