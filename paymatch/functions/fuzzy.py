"""Header similarity as a Spark expression.

The score of two tokens is ``200 * LCS(a, b) / (len(a) + len(b))`` where LCS is
the length of their longest common subsequence (an Indel-distance ratio), 0 when
both are empty. The LCS is a dynamic programme written with nested
``aggregate`` higher-order functions, one row of the table at a time, so it runs
on the executors without Python. It is quadratic in token length, so jobs score
each distinct header token once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lcs_length(a: Column, b: Column) -> Column:
    """Length of the longest common subsequence of two strings."""
    la, lb = F.length(a), F.length(b)

    def next_row(prev: Column, i: Column) -> Column:
        def cell(cur: Column, j: Column) -> Column:
            same = F.substring(a, i, 1) == F.substring(b, j, 1)
            value = F.when(same, F.element_at(prev, j) + 1).otherwise(
                F.greatest(F.element_at(prev, j + 1), F.element_at(cur, j))
            )
            return F.concat(cur, F.array(value))

        return F.aggregate(F.sequence(F.lit(1), lb), F.array(F.lit(0)), cell)

    table = F.aggregate(F.sequence(F.lit(1), la), F.array_repeat(F.lit(0), lb + 1), next_row)
    return F.when((la == 0) | (lb == 0), F.lit(0)).otherwise(F.element_at(table, lb + 1))


def similarity(a: Column, b: Column) -> Column:
    """Indel ratio in [0, 100] of two tokens; 0 when both are empty."""
    total = F.length(a) + F.length(b)
    return F.when(total == 0, F.lit(0.0)).otherwise(F.lit(200.0) * lcs_length(a, b) / total)


def similarity_bound(a: Column, label: str) -> Column:
    """Upper bound of :func:`similarity` against an all-letter label: only letters of
    ``a`` can be in a common subsequence, and at most ``len(label)`` of them."""
    letters = F.length(F.regexp_replace(a, "[^a-z]", ""))
    total = F.length(a) + F.lit(len(label))
    return F.when(total == 0, F.lit(0.0)).otherwise(
        F.lit(200.0) * F.least(letters, F.lit(len(label))) / total
    )


def similarity_above(a: Column, label: str, threshold: float) -> Column:
    """Exact similarity where it can reach ``threshold``; elsewhere a cheaper bound below it."""
    bound = similarity_bound(a, label)
    return F.when(bound >= threshold, similarity(a, F.lit(label))).otherwise(bound)
