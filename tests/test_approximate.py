"""Approximate reports against exact values, within their error bounds."""

from __future__ import annotations

from paymatch.operators.match import LEDGER_UNMATCHED
from paymatch.operators.reports import amount_quantiles


def test_amount_quantiles_are_within_their_rank_error(spark):
    amounts = [float(k * 7919 % 5000 + 1) for k in range(5000)]
    rows = [("A", "reconciled", a, -1.0) for a in amounts] + [("A", "reconciled", None, 9.0)]
    rows += [("LEDGER", LEDGER_UNMATCHED, None, 5.0)]
    outcomes = spark.createDataFrame(rows, "source string, outcome string, statement_amount double, ledger_amount double")
    got = {r.source: r for r in amount_quantiles(outcomes, accuracy=100).collect()}
    assert got["A"].n == 5000
    for found, share in ((got["A"].p50, 0.5), (got["A"].p90, 0.9), (got["A"].p99, 0.99)):
        assert abs(found - share * 5000) <= 5000 / 100 + 1
    assert tuple(got["LEDGER"])[2:] == (5.0, 5.0, 5.0, 1)
