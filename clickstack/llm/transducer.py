"""A minimal acyclic transducer from sorted terms to their places in the order."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class Transducer:
    """Arrays of arcs, sorted by state and byte.

    Terms that end alike share states, so a vocabulary takes a few bytes a
    term. Each arc carries how many terms come before those behind it; their
    sum along a term's path is the term's place.
    """

    def __init__(self, arcs: np.ndarray, targets: np.ndarray, skipped: np.ndarray, final: np.ndarray, root: int):
        self.arcs, self.targets, self.skipped, self.final, self.root = arcs, targets, skipped, final, root

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """Add distinct terms in ascending order.

        Once a term departs from the one before it, the old term's states below
        that point are complete, and equal ones become one.
        """
        known: dict[tuple, int] = {}
        sizes: list[int] = []  # terms that each state leads to
        path: list[list] = [[False]]  # open states: whether a term ends there, then byte and state of each arc

        def close(depth: int) -> None:
            while len(path) > depth:
                state = tuple(path.pop())
                number = known.get(state)
                if number is None:
                    number = known[state] = len(sizes)
                    sizes.append(state[0] + sum([sizes[to] for to in state[2::2]]))
                if path:
                    path[-1].append(number)

        before = b""
        for term in terms:
            same = 0
            for a, b in zip(before, term, strict=False):
                if a != b:
                    break
                same += 1
            close(same + 1)
            for byte in term[same:]:
                path[-1].append(byte)
                path.append([False])
            path[-1][0] = True
            before = term
        close(0)
        arcs, targets, skipped, final = [], [], [], np.zeros(len(sizes), bool)
        for number, state in enumerate(known):
            final[number] = state[0]
            first = int(state[0])
            for byte, to in zip(state[1::2], state[2::2], strict=True):
                arcs.append(number << 8 | byte)
                targets.append(to)
                skipped.append(first)
                first += sizes[to]
        return cls(np.array(arcs, np.int64), np.array(targets, np.int64), np.array(skipped, np.int64), final, len(sizes) - 1)

    def places(self, terms: list[bytes]) -> np.ndarray:
        """The place of every term, -1 for unknown ones; all terms take a step at a time."""
        lengths = np.array([len(t) for t in terms], np.int64)
        text, starts = np.frombuffer(b"".join(terms), np.uint8), np.cumsum(lengths) - lengths
        state, place, alive, step = np.full(len(terms), self.root), np.zeros(len(terms), np.int64), np.arange(len(terms)), 0
        found = np.full(len(terms), -1, np.int64)
        while len(alive) and len(self.arcs):
            ended = lengths[alive] == step
            ends = alive[ended]
            found[ends] = np.where(self.final[state[ends]], place[ends], -1)
            alive = alive[~ended]
            wanted = state[alive] << 8 | text[starts[alive] + step]
            at = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            known = self.arcs[at] == wanted
            alive, at = alive[known], at[known]
            state[alive] = self.targets[at]
            place[alive] += self.skipped[at]
            step += 1
        return found

    def term(self, place: int) -> bytes:
        """The term at ``place``."""
        state, spelled = self.root, bytearray()
        while not (self.final[state] and place == 0):
            low, high = np.searchsorted(self.arcs, (state << 8, (state + 1) << 8))
            arc = low + int(np.searchsorted(self.skipped[low:high], place, side="right")) - 1
            spelled.append(int(self.arcs[arc]) & 255)
            place -= int(self.skipped[arc])
            state = int(self.targets[arc])
        return bytes(spelled)
