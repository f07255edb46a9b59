"""A grammar of a sequence by recompression, and longest common extensions on it.

Each round first replaces every stretch of equal symbols by one symbol (block
compression) and then every pair of a left and a right symbol by one (pair
compression), where each symbol counts as left or right for the whole round.
Equal stretches are therefore replaced alike wherever they stand, but for a few
symbols at their ends. To find how far two positions agree, both climb the
levels together while they agree, and descend to the first difference.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass
class Level:
    """The symbols of one level, and how the next level groups them."""

    symbols: np.ndarray
    blocks: bool
    parent: np.ndarray
    first: np.ndarray

    def left_in_group(self, at: np.ndarray) -> np.ndarray:
        return self.first[self.parent[at] + 1] - at


def _level(symbols: np.ndarray, blocks: bool, rng: np.random.Generator) -> tuple[Level, np.ndarray]:
    """Group the symbols once; returns this level and the symbols of the next."""
    n = len(symbols)
    starts = np.ones(n, dtype=bool)
    if blocks:
        starts[1:] = symbols[1:] != symbols[:-1]
    else:
        right = rng.random(int(symbols.max()) + 1) < 0.5
        starts[1:] = ~(right[symbols[1:]] & ~right[symbols[:-1]])
    first = np.append(np.flatnonzero(starts), n)
    head, size = symbols[first[:-1]], np.diff(first)
    # A block is named by its symbol and length, a pair by both symbols (0 for a symbol left alone).
    other = size if blocks else np.where(size == 2, symbols[np.minimum(first[:-1] + 1, n - 1)] + 1, 0)
    names, _ = pd.factorize(head * (int(other.max()) + 1) + other)
    return Level(symbols, blocks, np.cumsum(starts) - 1, first), names


class Grammar:
    """The levels of a sequence of whole numbers from 0 on, whose last number occurs only once."""

    def __init__(self, symbols: np.ndarray):
        rng = np.random.default_rng(0)
        self.levels: list[Level] = []
        symbols = np.asarray(symbols, dtype=np.int64)
        while len(symbols) > 1:
            for blocks in (True, False):
                level, symbols = _level(symbols, blocks, rng)
                self.levels.append(level)

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from the positions ``a`` on and from ``b`` on, which differ from each other.

        Some symbol that occurs only once must follow both, so that neither reaches the end.
        """
        a, b = a.astype(np.int64), b.astype(np.int64)
        begin, stopped_at = a.copy(), np.full(len(a), -1)
        active = np.arange(len(a))
        for height, level in enumerate(self.levels):
            if not len(active):
                break
            x, y = a[active], b[active]
            left_x, left_y = level.left_in_group(x), level.left_in_group(y)
            same = level.symbols[x] == level.symbols[y]
            if level.blocks:
                step = np.where(same, np.minimum(left_x, left_y), 0)
                goes_on = same & (left_x == left_y)
            else:
                # Two group starts need no look here: their groups are compared one level up.
                starts = (level.first[level.parent[x]] == x) & (level.first[level.parent[y]] == y)
                step = np.where(same & ~starts, 1, 0)
                goes_on = same | starts
            x, y = x + step, y + step
            a[active], b[active] = np.where(goes_on, level.parent[x], x), np.where(goes_on, level.parent[y], y)
            stopped_at[active[~goes_on]] = height
            active = active[goes_on]
        for height in range(len(self.levels) - 1, 0, -1):
            # At the level where they stopped the symbols differ; find the first difference one level below.
            at = np.flatnonzero(stopped_at >= height)
            level = self.levels[height - 1]
            x, y = level.first[a[at]], level.first[b[at]]
            same = level.symbols[x] == level.symbols[y]
            both = np.minimum(level.left_in_group(x), level.left_in_group(y)) if level.blocks else 1
            step = np.where(same, both, 0)
            a[at], b[at] = x + step, y + step
        return a - begin
