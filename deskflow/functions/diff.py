"""Word-level diff of two texts, as a small per-pair helper.

Tokens are maximal runs of white space and maximal runs of other characters.
The walk keeps equal tokens; otherwise it deletes the old token when that
leaves a longest common subsequence of the remainders at least as long as
inserting the new token would, and it ends by deleting, then inserting, the
leftovers. So keeps plus deletes rebuild the old text and keeps plus inserts
the new one.

The lengths of common subsequences come from a table with one row per old token.
Neighbours in a row differ by at most one, so a row is one large integer with a
bit per new token, and the next row takes a few operations on whole integers.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

TOKEN_RE = re.compile(r"\s+|\S+")
MASKS_KEPT = 256  # tokens whose places in the new text are kept at a time


def tokens(text: str | None) -> list[str]:
    return TOKEN_RE.findall(text or "")


class SuffixTable:
    """Lengths of the longest common subsequences of ``a[i:]`` and ``b[j:]``.

    Bit k of row i stands for the new token k places before the end. It is 0 where
    starting at that token, not after it, makes the common subsequence longer by
    one; so a length is the number of zeros below a place.
    """

    def __init__(self, a: list[int], b: list[int]):
        self.a, self.width = a, len(b)
        self.full = (1 << self.width) - 1
        from_end = np.asarray(b[::-1], np.int64)
        self.places = lru_cache(MASKS_KEPT)(lambda token: int.from_bytes(
            np.packbits(from_end == token, bitorder="little").tobytes(), "little"))

    def above(self, row: int, start: int, end: int) -> Iterator[int]:
        """Rows ``end - 1`` down to ``start``, given row ``end``."""
        for i in range(end - 1, start - 1, -1):
            hits = row & self.places(self.a[i])
            row = ((row + hits) | (row - hits)) & self.full
            yield row

    def rows(self) -> Iterator[int]:
        """All rows from the top. Only the first row of each stretch is kept, and a
        stretch is computed again when it is needed, so that memory follows the
        square root of the number of rows."""
        size = math.isqrt(len(self.a)) + 1
        starts = range(0, len(self.a), size)
        kept = [self.full]
        for start in reversed(starts[1:]):
            for row in self.above(kept[-1], start, min(start + size, len(self.a))):
                first = row
            kept.append(first)
        for start in starts:
            yield from reversed(list(self.above(kept.pop(), start, min(start + size, len(self.a)))))
        yield self.full

    def length(self, row: int, j: int) -> int:
        places = self.width - j
        return places - (row & ((1 << places) - 1)).bit_count()

    def gain(self, row: int, j: int) -> int:
        """By how much the length at ``j`` exceeds the one at ``j + 1``."""
        return 1 - (row >> (self.width - j - 1) & 1)


def _walk(a: list[int], b: list[int]) -> Iterator[str]:
    """The steps until one side is used up."""
    table = SuffixTable(a, b)
    rows = table.rows()
    here, j = table.length(next(rows), 0), 0
    for token, row in zip(a, rows):
        below = table.length(row, j)
        while j < len(b) and token != b[j] and below < here:
            yield "insert"
            below -= table.gain(row, j)
            j += 1
        if j == len(b):
            return
        if token == b[j]:
            yield "keep"
            below -= table.gain(row, j)
            j += 1
        else:
            yield "delete"
        here = below


def diff_tokens(old: str | None, new: str | None) -> list[tuple[str, str]]:
    """[(op, token)] turning ``old`` into ``new``; op is keep, delete or insert."""
    a, b = tokens(old), tokens(new)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    steps = [("keep", token) for token in a[:same]]
    i = j = same
    if i < len(a) and j < len(b):
        ids: dict[str, int] = {}
        for op in _walk([ids.setdefault(t, len(ids)) for t in a[i:]],
                        [ids.setdefault(t, len(ids)) for t in b[j:]]):
            steps.append((op, b[j] if op == "insert" else a[i]))
            i += op != "insert"
            j += op != "delete"
    steps.extend(("delete", t) for t in a[i:])
    steps.extend(("insert", t) for t in b[j:])
    return steps
