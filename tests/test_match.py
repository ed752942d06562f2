"""Deduplication and the partner cascade on small hand-built tables, including the
awkward cases: both statuses failed, one-cent differences, later partners, several
receipts for one payment and null references. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paymatch.operators import clean, match

LEDGER_SCHEMA = (
    "reference string, txn_ts timestamp_ntz, amount decimal(18,4), status string, merchant_ref string, "
    "payer_mobile string, merchant string, gateway_ref string, file_name string, row_no bigint"
)
STATEMENT_SCHEMA = (
    "source string, priority int, dedup_key string, reference string, txn_ts timestamp_ntz, amount decimal(18,4), "
    "status string, merchant_ref string, payer_mobile string, file_name string, row_no bigint"
)
T = dt.datetime(2024, 5, 1, 12, 0, 0)


def ledger(spark, rows):
    return spark.createDataFrame(
        [(r, T, Decimal(a) if a else None, s, None, None, "M", None, "l.csv", i) for i, (r, a, s) in enumerate(rows)],
        LEDGER_SCHEMA,
    )


def statements(spark, rows):
    return spark.createDataFrame(
        [
            (src, pri, key, ref, T, Decimal(a) if a else None, s, None, None, "s.csv", i)
            for i, (src, pri, key, ref, a, s) in enumerate(rows)
        ],
        STATEMENT_SCHEMA,
    )


def outcomes(spark, led, stmts):
    out = match.outcome_table(statements(spark, stmts), ledger(spark, led))
    return {(r["source"], r["row_key"]): r["outcome"] for r in out.collect()}


def test_status_rules_and_tolerance(spark):
    led = [("A", "100.00", "FAILED"), ("B", "100.00", "FAILED"), ("C", "100.00", "SUCCESS"),
           ("D", "100.00", "SUCCESS"), ("E", "100.00", "SUCCESS")]
    stmts = [("MTN", 1, "A", "A", "100.00", "FAILED"), ("MTN", 1, "B", "B", "100.00", None),
             ("MTN", 1, "C", "C", "100.01", "SUCCESS"), ("MTN", 1, "D", "D", "100.02", "SUCCESS"),
             ("MTN", 1, "E", "E", None, "SUCCESS")]
    got = outcomes(spark, led, stmts)
    assert got[("MTN", "A")] == "status_conflict"
    assert got[("MTN", "B")] == "reconciled"
    assert got[("MTN", "C")] == "reconciled"
    assert got[("MTN", "D")] == "amount_mismatch"
    assert got[("MTN", "E")] == "amount_mismatch"
    assert got[("LEDGER", "D")] == "ledger_unmatched"
    assert got[("LEDGER", "E")] == "ledger_unmatched"
    assert ("LEDGER", "A") not in got and ("LEDGER", "C") not in got


def test_earlier_partner_takes_the_ledger_row(spark):
    led = [("X", "10.00", "SUCCESS"), ("Y", "10.00", "SUCCESS")]
    stmts = [("MTN", 1, "X", "X", "11.00", "SUCCESS"), ("TELECEL", 2, "X", "X", "10.00", "SUCCESS"),
             ("MTN", 1, "Y", "Y", "10.00", "FAILED"), ("TELECEL", 2, "Y", "Y", "10.00", "SUCCESS")]
    got = outcomes(spark, led, stmts)
    assert got[("MTN", "X")] == "amount_mismatch"
    assert got[("TELECEL", "X")] == "reconciled"
    assert got[("MTN", "Y")] == "status_conflict"
    assert got[("TELECEL", "Y")] == "statement_unmatched"
    assert not any(k[0] == "LEDGER" for k in got)


def test_two_receipts_for_one_payment(spark):
    led = [("R", "5.00", "SUCCESS")]
    stmts = [("TELECEL", 2, "T1", "R", "5.00", "SUCCESS"), ("TELECEL", 2, "T2", "R", "9.00", "SUCCESS")]
    got = outcomes(spark, led, stmts)
    assert got == {("TELECEL", "T1"): "reconciled", ("TELECEL", "T2"): "amount_mismatch"}


def test_null_references_never_pair(spark):
    led = [("N", "1.00", "SUCCESS")]
    stmts = [("AHAN", 7, "K1", None, "1.00", "SUCCESS"), ("AHAN", 7, "K2", "ZZ", "1.00", "SUCCESS")]
    got = outcomes(spark, led, stmts)
    assert got[("AHAN", "K1")] == "statement_unmatched"
    assert got[("AHAN", "K2")] == "statement_unmatched"
    assert got[("LEDGER", "N")] == "ledger_unmatched"


def test_every_row_has_one_outcome(spark):
    led = [(f"R{i}", "1.00", "SUCCESS") for i in range(20)]
    stmts = [(s, p, f"R{i}", f"R{i}", "1.00" if i % 3 else "2.00", "SUCCESS")
             for s, p in (("MTN", 1), ("DD", 6)) for i in range(0, 20, 2)]
    out = match.outcome_table(statements(spark, stmts), ledger(spark, led))
    rows = out.collect()
    keys = [(r["source"], r["row_key"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert sum(1 for r in rows if r["source"] != "LEDGER") == len(stmts)
    claimed = {r["reference"] for r in rows if r["outcome"] in ("reconciled", "status_conflict")}
    residual = {r["reference"] for r in rows if r["outcome"] == "ledger_unmatched"}
    assert not claimed & residual and claimed | residual == {f"R{i}" for i in range(20)}
    assert out.repartition(3).count() == len(rows)


def typed_rows(spark, rows):
    schema = "source string, dedup_key string, status string, txn_ts timestamp_ntz, file_name string, row_no bigint, loaded_at timestamp_ntz"
    return spark.createDataFrame([("S", *r, T) for r in rows], schema)


def keep(spark, rows):
    df = typed_rows(spark, rows)
    kept = clean.keep_one(df, ["source", "dedup_key"], ["status", "txn_ts", "file_name", "row_no", "loaded_at"])
    return {r["dedup_key"]: (r["status"], r["txn_ts"], r["row_no"]) for r in kept.collect()}


def test_dedup_rules(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    got = keep(spark, [
        ("A", "SUCCESS", old, "f", 1), ("A", "FAILED", new, "f", 2),
        ("B", "SUCCESS", old, "f", 1), ("B", "SUCCESS", None, "f", 2),
        ("C", "FAILED", old, "f", 1), ("C", None, new, "f", 2),
        ("D", "SUCCESS", old, "f", 1), ("D", "SUCCESS", old, "f", 7),
        (None, "SUCCESS", old, "f", 9),
    ])
    assert got == {"A": ("SUCCESS", old, 1), "B": ("SUCCESS", None, 2), "C": (None, new, 2), "D": ("SUCCESS", old, 7)}


def test_dedup_is_idempotent(spark):
    df = typed_rows(spark, [("A", "SUCCESS", T, "f", 1), ("A", "FAILED", T, "f", 2), ("B", None, None, "g", 1)])
    cols = ["status", "txn_ts", "file_name", "row_no", "loaded_at"]
    once = clean.keep_one(df, ["source", "dedup_key"], cols)
    twice = clean.keep_one(once.select(*df.columns), ["source", "dedup_key"], cols)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_gateway_lookup_prefers_dated_rows(spark):
    rows = spark.createDataFrame(
        [("G1", "R1", None, "f", 1), ("G1", "R2", T, "f", 0), ("G2", "R3", T, "f", 1), ("G2", "R4", T, "f", 2)],
        "gateway_ref string, reference string, txn_ts timestamp_ntz, file_name string, row_no bigint",
    )
    got = {r["gateway_ref"]: r["reference"] for r in clean.gateway_lookup(rows).collect()}
    assert got == {"G1": "R2", "G2": "R4"}


def test_duplicate_rows_treat_null_keys_as_equal(spark):
    df = typed_rows(spark, [("A", "S", T, "f", 1), ("A", "S", T, "f", 1), (None, "S", T, "f", 2),
                            (None, "S", T, "f", 3), ("B", "S", T, "f", 4)])
    dupes = clean.duplicate_rows(df).collect()
    assert sorted((r["dedup_key"] or "", r["n"]) for r in dupes) == [("", 2), ("", 2), ("A", 2), ("A", 2)]


def test_composite_key_match_counts_both_sides(spark):
    schema = "reference string, amount decimal(18,4), payer_mobile string"
    residual = spark.createDataFrame(
        [("L1", Decimal("1"), "m1"), ("L2", Decimal("2"), "m2"), ("L3", Decimal("2"), "m2"), ("L4", Decimal("3"), "m3")],
        schema,
    )
    stmts = spark.createDataFrame(
        [("S1", Decimal("1"), "m1"), ("S2", Decimal("2"), "m2"), ("S3", Decimal("3"), "m3"),
         ("S4", Decimal("3"), "m3"), ("S5", Decimal("4"), "m4"), ("S6", Decimal("4"), "m4"), ("S7", None, "m1")],
        schema,
    )
    got = {(r["amount"], r["payer_mobile"]): (r["match"], r["n_statement"], r["n_ledger"], r["ledger_reference"])
           for r in match.composite_key_match(residual, stmts).collect()}
    assert got == {
        (Decimal("1.0000"), "m1"): ("matched", 1, 1, "L1"),
        (Decimal("2.0000"), "m2"): ("ambiguous", 1, 2, None),
        (Decimal("3.0000"), "m3"): ("ambiguous", 2, 1, "L4"),
        (Decimal("4.0000"), "m4"): ("unmatched", 2, 0, None),
    }


def test_amount_ok_is_exact_and_never_null(spark):
    df = spark.createDataFrame(
        [(Decimal("100.00"), Decimal("100.01")), (Decimal("10.00"), Decimal("10.01")), (Decimal("100.00"), Decimal("100.02")),
         (None, Decimal("1.00"))],
        "statement_amount decimal(18,4), ledger_amount decimal(18,4)",
    )
    assert [r[0] for r in df.select(match.amount_ok()).collect()] == [True, True, False, False]
    assert df.select(F.count_if(match.amount_ok().isNull())).first()[0] == 0


def test_each_table_is_shuffled_once_for_the_outcomes(spark, tmp_path, capsys):
    statements(spark, [("MTN", 1, "A", "A", "1.00", "SUCCESS")]).write.parquet(f"{tmp_path}/statements")
    ledger(spark, [("A", "1.00", "SUCCESS"), ("B", "1.00", "SUCCESS")]).write.parquet(f"{tmp_path}/ledger")
    stmts, led = spark.read.parquet(f"{tmp_path}/statements"), spark.read.parquet(f"{tmp_path}/ledger")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        match.claims(match.pair_with_ledger(stmts, led)).write.parquet(f"{tmp_path}/claims")
        out = match.outcome_table(stmts, led, claimed=spark.read.parquet(f"{tmp_path}/claims"))
        assert out.count() == 2 and len(out.collect()) == 2
        out.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final.count("- Exchange hashpartitioning") == 3
