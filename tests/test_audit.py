"""Follow-up jobs against brute force and the laws that tie them to the outcome table."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from paymatch.operators import audit, match, reports
from paymatch.operators.suggest import suggest_matches
from paymatch.plans import audit_jobs, reconcile_jobs, run
from paymatch.sources.tables import LEDGER_TABLE, STATEMENT_TABLES, read_table


def test_suggestions_equal_comparing_all_pairs(spark):
    rng = random.Random(8)
    start = datetime(2024, 2, 28, 23)

    def points(n):
        cents = lambda: Decimal(rng.choice([-100, 0, 995, 1000, 1001, 1002])) / 100 + Decimal(rng.choice([0, 0, 1])) / 10000
        made = [(str(k), cents(), start + timedelta(seconds=rng.choice([0, 1, 86399, 86400, 86401, rng.randrange(300000)]))) for k in range(n)]
        return made + [("x", None, start), ("y", Decimal(10), None), ("z", None, None)]

    asked, ledger = points(150), points(150) + points(20)
    schema = "reference string, amount decimal(18,4), txn_ts timestamp_ntz"
    found = suggest_matches(spark.createDataFrame(asked, schema), spark.createDataFrame(ledger, schema)).collect()
    want = []
    for ref, amount, ts in asked:
        near = sorted(
            (abs(ts - t), abs(amount - a), r) for r, a, t in ledger
            if None not in (amount, ts, a, t) and abs(amount - a) <= Decimal("0.01") and abs(ts - t) <= timedelta(days=1)
        )
        want.append((ref, amount, ts, len(near), *((near[0][2], near[0][0].total_seconds()) if near else (None, None))))
    assert Counter(map(tuple, found)) == Counter(want)


def test_second_pass_pairs_rows_that_agree_with_each_other_alone(spark):
    schema = (
        "outcome string, source string, priority int, row_key string, reference string, statement_ts timestamp_ntz, statement_amount decimal(18,4), "
        "statement_status string, ledger_ts timestamp_ntz, ledger_amount decimal(18,4), ledger_status string, merchant string, merchant_ref string, payer_mobile string"
    )
    ahan = lambda key, amount: ("statement_unmatched", "AHAN", 7, key, key, None, amount, "FAILED", *[None] * 6)
    booked = lambda key, amount, mobile: ("ledger_unmatched", "LEDGER", None, key, key, None, None, None, None, amount, None, f"shop {key}", None, mobile)
    one, two = Decimal(1), Decimal(2)
    rows = [ahan("a", one), ahan("b", two), ahan("c", two), ahan("d", None), ahan("e", Decimal(3))]
    rows += [booked("r1", one, "024"), booked("r2", two, "024"), booked("r3", one, None), booked("r4", None, "024")]
    rows += [("statement_unmatched", "MTN", 1, "a", "a", None, one, None, *[None] * 6)]
    statements = spark.createDataFrame([("AHAN", k, "024") for k in "abcde"] + [("MTN", "a", "024")], "source string, dedup_key string, payer_mobile string")
    found = match.with_second_pass(spark.createDataFrame(rows, schema), statements, "AHAN").collect()
    got = {(r.source, r.row_key): (r.outcome, r.reference, r.merchant, r.second_pass) for r in found}
    assert len(found) == len(rows) - 1
    assert got["AHAN", "a"] == ("reconciled", "r1", "shop r1", "matched")
    assert {k: got["AHAN", k][3] for k in "bcde"} == {"b": "ambiguous", "c": "ambiguous", "d": "unmatched", "e": "unmatched"}
    assert got["MTN", "a"] == ("statement_unmatched", "a", None, None)
    assert {k for s, k in got if s == "LEDGER"} == {"r2", "r3", "r4"}


def test_audit_trail_accounts_for_every_row(spark, odd_dir):
    found = audit_jobs.audit_trail(spark, odd_dir).collect()
    tables = [read_table(spark, odd_dir, t) for t in (LEDGER_TABLE, *STATEMENT_TABLES)]
    assert len(found) == sum(t.count() for t in tables)
    repeats = sum(t.count() - t.distinct().count() for t in tables)
    assert 0 < sum(r.fate == "repeat" for r in found) <= repeats
    kept = [r for r in found if r.fate not in ("rejected", "repeat", "superseded")]
    assert len({(r.source, r.dedup_key) for r in kept}) == len(kept) == len({(r.source, r.dedup_key) for r in found if r.dedup_key is not None})
    assert all((r.kept_file, r.kept_row) == (r.file_name, r.row_no) for r in kept)

    outcomes = reconcile_jobs.reconcile_statements(spark, odd_dir).collect()
    want = Counter(r.outcome for r in outcomes)
    fates = Counter(r.fate for r in kept)
    assert {k: n for k, n in fates.items() if k != "claimed"} == want


def test_merchant_statements_run_in_time_order(spark):
    start = datetime(2024, 1, 1)
    made = [(f"R{k:03}", ["Shop", "Kiosk", None, "Unknown"][k % 7 % 4], start + timedelta(hours=k * 37 % 50) if k % 11 else None, Decimal(k % 9 - 3)) for k in range(200)]
    ledger = spark.createDataFrame(made, "reference string, merchant string, txn_ts timestamp_ntz, amount decimal(18,4)")
    cascade = spark.createDataFrame([(r, "MTN", "reconciled" if r != "R007" else "status_conflict") for r, *_ in made], "reference string, claimed_by string, outcome string")
    want, lines = {}, Counter()
    balance = Counter()
    for ref, shop, ts, amount in sorted(made, key=lambda r: (r[2] is None, r[2] or start, r[0])):
        if ref != "R007":
            shop = shop or "Unknown"
            lines[shop] += 1
            balance[shop] += amount
            want[ref] = (shop, lines[shop], balance[shop])
    found = reports.merchant_statements(cascade, ledger).collect()
    assert {r.reference: (r.merchant, r.line, r.balance) for r in found} == want and len(found) == len(want)


def test_restated_outcomes_add_up(spark, sf_small):
    changes = audit_jobs.restate_year_end(spark, sf_small, "2024-09-01").collect()
    after = Counter(r.outcome for r in reconcile_jobs.reconcile_statements(spark, sf_small).collect())
    before = after - Counter(r.outcome_after for r in changes if r.outcome_after) + Counter(r.outcome_before for r in changes if r.outcome_before)
    early = run.Reconciliation(spark, sf_small, inputs=run.Inputs(spark, sf_small, loaded_before="2024-09-01")).outcomes
    assert before == Counter(r.outcome for r in early.collect())
    assert {r.change for r in changes} == {"added", "removed", "changed"}


def test_reports_come_from_one_run(spark, sf_small, monkeypatch):
    written = []
    keep = run.write_and_reload
    monkeypatch.setattr(run, "write_and_reload", lambda df, name, *rest: written.append(name) or keep(df, name, *rest))
    rows = reconcile_jobs.reconciliation_report_run(spark, sf_small, second_pass=True).collect()
    assert len(written) == len(set(written)) and {"clean_ledger", "clean_statements", "pairs"} <= set(written)

    total = lambda report, item=None: [r for r in rows if r.report == report and item in (None, r.item)]
    assert sum(r.rows for r in total("residual_by_status")) == total("category_totals", "ledger_unmatched")[0].rows
    assert sum(r.amount or 0 for r in total("merchant_summary")) == total("category_totals", "reconciled")[0].amount
    cleaned = {r.source: r.rows for r in total("cleaning_summary", "cleaned_rows")}
    parts = Counter()
    for r in total("partner_report"):
        parts[r.source] += r.rows if r.item in ("matched", "unmatched", "amount_mismatch") else 0
    assert {s: n for s, n in cleaned.items() if s != "LEDGER"} == {s: n for s, n in parts.items() if n}
    assert len({(r.report, r.dataset, r.source, r.item) for r in rows}) == len(rows)


def test_hidden_reversals_need_a_later_contradicting_row(spark):
    # Payments made up for the test.
    day = lambda n: datetime(2024, 5, n)
    rows = [
        ("MTN", "a", "f1", 1, "SUCCESS", day(1)), ("MTN", "a", "f2", 1, "FAILED", day(2)), ("MTN", "a", "f3", 1, "REVERSED", day(3)),
        ("MTN", "b", "f1", 2, "FAILED", day(1)), ("MTN", "b", "f2", 2, "SUCCESS", day(2)),
        ("LEDGER", "a", "l", 1, "SUCCESS", day(1)), ("LEDGER", "a", "l", 2, None, day(2)), ("LEDGER", "c", "l", 3, "SUCCESS", day(1)),
        ("LEDGER", "c", "l", 4, "PENDING", day(4)), ("LEDGER", None, "l", 5, "FAILED", day(5)),
    ]
    rows = spark.createDataFrame(rows, "source string, dedup_key string, file_name string, row_no bigint, status string, txn_ts timestamp_ntz")
    fates = spark.createDataFrame([("MTN", "a", 5, "reconciled"), ("LEDGER", "a", 5, "reconciled")], "source string, dedup_key string, amount int, outcome string")
    found = audit.hidden_reversals(audit.contradicted_payments(rows), fates).collect()
    assert {tuple(r) for r in found} == {
        ("MTN", "a", 5, "reconciled", day(1), day(3), "REVERSED", "f3", 1), ("LEDGER", "c", None, None, day(1), day(4), "PENDING", "l", 4),
    }
