"""A segment tree of character and token counts over the consecutive segments of a text."""

from __future__ import annotations

import numpy as np

CHARACTERS, TOKENS = 0, 1


class SegmentTree:
    """An array-backed complete binary tree: the root is node 1, and n has children 2n and 2n + 1.

    Row n of ``sums`` holds the character and token counts of node n's subtree. Leaves may be empty.
    """

    def __init__(self, sums: np.ndarray) -> None:
        self.sums = sums
        self._width = len(sums) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> SegmentTree:
        """Build a tree from per-leaf character and token counts, zero-padded to a power of two."""
        width = 1 << max(0, len(leaves) - 1).bit_length()
        sums = np.zeros((2 * width, 2), np.int32)
        sums[width : width + len(leaves)] = leaves
        while width > 1:
            level = sums[width : 2 * width]
            np.add(level[::2], level[1::2], out=sums[width // 2 : width])
            width //= 2
        return cls(sums)

    @property
    def leaves(self) -> np.ndarray:
        return self.sums[self._width :]

    @property
    def characters(self) -> int:
        return int(self.sums[1, CHARACTERS])

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at a character position, clamped to range."""
        position = max(0, min(position, self.characters - 1))
        node, start = 1, 0
        while node < self._width:
            node *= 2
            if position >= start + (left_chars := int(self.sums[node, CHARACTERS])):
                node, start = node + 1, start + left_chars
        return node - self._width, start, start + int(self.sums[node, CHARACTERS])

    def update(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Replace the leaves starting at ``first_leaf`` and recompute only their ancestors."""
        low = self._width + first_leaf
        high = self._width + first_leaf + len(leaves)
        self.sums[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.sums[2 * low : 2 * high]
            self.sums[low:high] = children[::2] + children[1::2]
