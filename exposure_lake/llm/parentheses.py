"""A tree as balanced parentheses: an opening one where a node begins in preorder, a closing one after its subtree.

The excess at a place is the number of parentheses open after it. Minima of the excess
over blocks of 2, 4, 8 ... places lead to the end of any subtree in a logarithmic number
of steps. All methods answer for many nodes at once.
"""

from __future__ import annotations

import numpy as np


class BalancedParentheses:
    """The parentheses of one tree; nodes are numbered in preorder."""

    def __init__(self, is_open: np.ndarray):
        self.is_open = is_open
        self.opens = np.flatnonzero(is_open)
        excess = np.cumsum(np.where(is_open, 1, -1))
        self.minima = [np.append(excess, [-1] * (-len(excess) % 2)) if len(excess) > 1 else excess]
        while len(self.minima[-1]) > 1:
            level = self.minima[-1].reshape(-1, 2).min(axis=1)
            self.minima.append(np.append(level, -1) if len(level) % 2 and len(level) > 1 else level)
        self._leaves = np.cumsum(np.append(is_open[:-1] & ~is_open[1:], False))

    def find_close(self) -> np.ndarray:
        """The place of the closing parenthesis of every node: the first one after it with a smaller excess."""
        wanted = self.minima[0][self.opens] - 1
        at, level = self.opens + 1, np.full(len(self.opens), -1)
        for k, minima in enumerate(self.minima):  # upwards, past blocks that stay above the wanted excess
            due = np.flatnonzero(level < 0)
            due = due[(at[due] % 2 == 1) | (len(minima) <= 2)]
            hit = minima[np.minimum(at[due], len(minima) - 1)] <= wanted[due]
            level[due[hit]] = k
            at[due[~hit]] += 1
            if k + 1 < len(self.minima):
                at[level < 0] >>= 1
        for k in range(len(self.minima) - 1, 0, -1):  # downwards, to the first place that reaches it
            due = np.flatnonzero(level == k)
            left = at[due] * 2
            at[due] = np.where(self.minima[k - 1][left] <= wanted[due], left, left + 1)
            level[due] = k - 1
        return at

    def leaves_until(self, place: np.ndarray) -> np.ndarray:
        """How many nodes without children open at or before a place: those that close at once."""
        return self._leaves[place]

    def nodes_until(self, place: np.ndarray) -> np.ndarray:
        """How many nodes open at or before a place."""
        return np.searchsorted(self.opens, place, "right")
