"""Properties that must hold whatever the data: hot keys, partitioning, empty inputs.
Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paymatch.operators import match, reports, results
from tests.test_match import LEDGER_SCHEMA, STATEMENT_SCHEMA, T


def test_hot_reference_gets_the_same_outcomes_however_partitioned(spark):
    # One reference carries most statement rows (many receipts for one payment).
    ledger = spark.createDataFrame(
        [("HOT", T, Decimal("5.00"), "SUCCESS", None, None, "M", None, "l", 0)]
        + [(f"R{i}", T, Decimal("1.00"), "SUCCESS", None, None, "M", None, "l", i + 1) for i in range(50)],
        LEDGER_SCHEMA,
    )
    rows = [("TELECEL", 2, f"T{i}", "HOT", T, Decimal("5.00") if i % 10 == 0 else Decimal("6.00"), "SUCCESS", None, None, "s", i)
            for i in range(2000)]
    rows += [("MTN", 1, f"R{i}", f"R{i}", T, Decimal("1.00"), "SUCCESS", None, None, "s", i) for i in range(50)]
    stmts = spark.createDataFrame(rows, STATEMENT_SCHEMA)
    base = {(r["source"], r["row_key"]): r["outcome"] for r in match.outcome_table(stmts, ledger).collect()}
    again = {(r["source"], r["row_key"]): r["outcome"] for r in match.outcome_table(stmts.repartition(7), ledger.repartition(3)).collect()}
    assert base == again
    hot = [o for (s, k), o in base.items() if s == "TELECEL"]
    assert hot.count("reconciled") == 200 and hot.count("amount_mismatch") == 1800
    assert not any(s == "LEDGER" for s, _ in base)


def test_merchant_summary_lines_are_contiguous_and_add_up(spark):
    names = [f"m{i:04d}" for i in range(300)] + [None]
    df = spark.createDataFrame(
        [(n, Decimal(i)) for i, n in enumerate(names)], "merchant string, amount decimal(18,4)"
    ).repartition(9)
    out = reports.merchant_summary(df).orderBy("line").collect()
    assert [r["line"] for r in out] == list(range(1, len(out) + 1))
    assert out[-1]["is_total"] and out[-1]["merchant"] == "Total"
    assert sum(r["amount"] for r in out[:-1]) == out[-1]["amount"]
    body = [r["merchant"] for r in out[:-1]]
    assert body == sorted(body)
    assert "Unknown" in body


def test_merchant_summary_of_nothing_is_empty(spark):
    empty = spark.createDataFrame([], "merchant string, amount decimal(18,4)")
    assert reports.merchant_summary(empty).count() == 0


def test_category_totals_always_has_four_rows(spark):
    empty = spark.createDataFrame(
        [],
        "outcome string, source string, priority int, row_key string, reference string, statement_ts timestamp_ntz, "
        "statement_amount decimal(18,4), statement_status string, ledger_ts timestamp_ntz, ledger_amount decimal(18,4), "
        "ledger_status string, merchant string, merchant_ref string, payer_mobile string",
    )
    out = {r["category"]: (r["rows"], r["amount"]) for r in reports.category_totals(results.union_reconciled(empty), empty).collect()}
    assert out == {k: (0, Decimal("0.0000")) for k in ("reconciled", "status_conflicts", "statement_unmatched", "ledger_unmatched")}


def test_aging_buckets(spark):
    as_of = dt.datetime(2024, 12, 31, 10)
    ledger = spark.createDataFrame(
        [(as_of,), (as_of - dt.timedelta(days=1),), (as_of - dt.timedelta(days=2),), (as_of - dt.timedelta(days=7),),
         (as_of - dt.timedelta(days=8),), (as_of - dt.timedelta(days=31),), (None,)],
        "txn_ts timestamp_ntz",
    )
    outcomes = ledger.select(
        F.lit("ledger_unmatched").alias("outcome"), F.lit("x").alias("reference"), F.col("txn_ts").alias("ledger_ts"),
        F.lit(Decimal("1.00")).cast("decimal(18,4)").alias("ledger_amount"), F.lit(None).cast("string").alias("ledger_status"),
        F.lit(None).cast("string").alias("merchant_ref"), F.lit(None).cast("string").alias("payer_mobile"),
        F.lit(None).cast("string").alias("merchant"), F.lit("LEDGER").alias("source"),
    )
    got = {r["bucket"]: r["rows"] for r in reports.unmatched_aging(outcomes, ledger).collect()}
    assert got == {"0-1": 2, "2-7": 2, "8-30": 1, "31+": 1, "undated": 1}
