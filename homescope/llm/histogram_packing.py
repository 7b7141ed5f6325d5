"""How often to use each combination of lengths so that windows of a fixed size are filled.

The method works on the histogram of lengths only, so its cost does not depend
on the number of items: combinations of few lengths that fill the window
exactly are enumerated, non-negative least squares finds how often to repeat
each so that together they use up the histogram, the counts are rounded, and
what is left over is packed greedily.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def combinations(window: int, depth: int) -> Iterator[tuple[int, ...]]:
    """Descending tuples of 2 to ``depth`` lengths below ``window`` that sum to it."""

    def extend(head: tuple[int, ...], rest: int) -> Iterator[tuple[int, ...]]:
        if head and rest <= head[-1]:
            yield (*head, rest)
        if len(head) + 1 < depth:
            for part in range(min(rest - 1, head[-1] if head else window - 1), 0, -1):
                if part * (depth - len(head)) >= rest:
                    yield from extend((*head, part), rest - part)

    yield from extend((), window)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least |a x - b|, by the active-set method."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], dtype=bool)
    tolerance = 1e-10 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * a.shape[1]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= tolerance:
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= 0)
            if not low.any():
                break
            # Move towards the trial as far as every repeat count stays non-negative.
            step = np.min(x[low] / (x[low] - trial[low] + 1e-300))
            x = np.maximum(x + step * (trial - x), 0)
            active &= ~(low & (x <= 1e-12))
            x[~active] = 0
        x = trial
    return x


@dataclass(frozen=True)
class Pattern:
    """Lengths placed one after another, and how often."""

    lengths: tuple[int, ...]
    repeats: int


def plan(histogram: np.ndarray, window: int, depth: int = 4) -> list[Pattern]:
    """Patterns that together use each length exactly as often as ``histogram`` (index = length) says.

    Patterns that fill the window exactly come first.
    """
    left = np.asarray(histogram, dtype=np.int64).copy()
    options = list(combinations(window, depth))
    use = np.zeros((window, len(options)))
    for k, option in enumerate(options):
        np.add.at(use[:, k], list(option), 1)
    total = int(left.sum())
    found = []
    if total:
        wanted = nonnegative_least_squares(use, left / total) * total
        for k in np.argsort(-wanted, kind="stable"):
            needs = use[:, k].astype(np.int64)
            repeats = min(int(np.rint(wanted[k])), int((left[needs > 0] // needs[needs > 0]).min()))
            if repeats > 0:
                found.append(Pattern(options[k], repeats))
                left -= repeats * needs
    return sorted([*found, *_greedy(left, window)], key=lambda p: sum(p.lengths) != window)


def _greedy(left: np.ndarray, window: int) -> Iterator[Pattern]:
    """Longest first: fill a window with the longest length that still fits, and repeat that filling while it lasts."""
    left = left.copy()
    while left.any():
        lengths, room, mine = [], window, left.copy()
        while (fits := np.flatnonzero(mine[: room + 1])).size:
            lengths.append(int(fits[-1]))
            mine[fits[-1]] -= 1
            room -= int(fits[-1])
        needs = np.bincount(lengths, minlength=len(left))
        repeats = int((left[needs > 0] // needs[needs > 0]).min())
        left -= repeats * needs
        yield Pattern(tuple(lengths), repeats)


class Layout:
    """Positions on one line for the items of a plan, from their length and number within that length."""

    def __init__(self, patterns: list[Pattern], lengths: int):
        slots: list[list[tuple[int, int, int]]] = [[] for _ in range(lengths)]
        at = 0
        for p in patterns:
            size, before = sum(p.lengths), 0
            for n in p.lengths:
                slots[n].append((p.repeats, at + before, size))
                before += n
            at += size * p.repeats
        self.total = at
        self._slots = [np.array(s, dtype=np.int64).reshape(-1, 3) for s in slots]

    def positions(self, length: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Start of each item: the ``number``-th (from 0) of its ``length``."""
        out = np.zeros(len(length), dtype=np.int64)
        for n in np.unique(length):
            mine = length == n
            repeats, start, stride = self._slots[n].T
            ends = np.cumsum(repeats)
            slot = np.searchsorted(ends, number[mine], side="right")
            out[mine] = start[slot] + (number[mine] - (ends - repeats)[slot]) * stride[slot]
        return out
