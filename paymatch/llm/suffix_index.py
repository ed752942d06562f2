"""Suffix order of a collection of short strings, built column by column."""

from __future__ import annotations

import numpy as np


def suffix_order(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner and length of every suffix in sorted order, and its common prefix with the one before.

    Each round inserts one more symbol of every string, from its end towards its start.
    The collection's Burrows-Wheeler transform at that point, the symbol before each suffix,
    tells where the longer suffixes go: they keep the order of their tails within one first
    symbol. A common prefix is one more than the least one between the tails. Each round
    reads the columns once from front to back. Common prefixes are cut at 255.
    """
    sizes = np.array([len(s) for s in strings])
    kinds, data = np.unique(np.frombuffer(b"".join(strings), np.uint8), return_inverse=True)
    data = (data + 1).astype(np.uint8 if len(kinds) < 256 else np.int16)
    ends = np.cumsum(sizes)
    count = len(strings)
    before = np.zeros(count, data.dtype)  # 0 while unknown
    common = np.zeros(count, np.uint8)
    owner = np.arange(count, dtype=np.int32)
    length = np.zeros(count, np.int32)
    row = np.arange(count)
    for size in range(1, int(sizes.max(initial=0)) + 1):
        growing = np.flatnonzero(sizes >= size)
        tails = row[growing]
        before[tails] = data[ends[growing] - size]
        order = np.argsort(before, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        first = len(order) - np.count_nonzero(before)
        target = place[tails] - first + count

        # Pairs of neighbouring tails on either side of each new suffix.
        sorted_tails = np.append(order, 0)
        later = np.unique(np.concatenate([place[tails], place[tails] + 1]))
        later = later[(later > first) & (later < len(order))]
        later = later[before[order[later]] == before[order[later - 1]]]
        low, high = sorted_tails[later - 1] + 1, sorted_tails[later] + 1
        down = np.argsort(-low, kind="stable")
        cuts = np.column_stack([low[down], high[down]]).ravel()
        least = np.minimum.reduceat(np.append(common, 0), cuts)[::2] if len(cuts) else common[:0]

        old = np.ones(len(order) + len(tails), bool)
        old[target] = False
        columns = []
        for column, new in ((before, 0), (common, 0), (owner, growing), (length, size)):
            grown = np.empty(len(old), column.dtype)
            grown[old] = column
            grown[target] = new
            columns.append(grown)
        before, common, owner, length = columns
        common[later[down] - first + count] = np.minimum(least, 254) + 1
        row[growing] = target
    return owner, length, common


def equal_windows(strings: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, offset and group of every substring of ``size`` bytes; equal ones share a group."""
    owner, length, common = suffix_order(strings)
    group = np.cumsum(common < size)
    long = length >= size
    sizes = np.array([len(s) for s in strings])
    return owner[long], sizes[owner[long]] - length[long], group[long]
