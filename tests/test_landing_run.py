"""The full run from a landing folder on a small made-up folder in which the partner
files refer to payments of the ledger file."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from paymatch.plans import landing_jobs
from paymatch.sources.tables import read_table

LEDGER = [
    "Ledger export",
    "",
    "Reference No,Transaction Date,Transacted Amount,Posted To Provider Amount,Status,Merchant Ref Code,Payer Mobile,Merchant,Payment Gateway Ref. Code",
    "RC1,01/05/2024 10:00:00,10.50,10.00,SUCCESS,MR1,0240000001,Shop A,GW1",
    "RC2,01/05/2024 11:00:00,20.50,20.00,FAILED,MR2,0240000002,Shop B,GW2",
    "RC3,02/05/2024 09:00:00,30.50,30.00,SUCCESS,MR3,0240000003,Shop A,GW3",
    "RC4,02/05/2024 09:30:00,40.50,40.00,SUCCESS,MR4,0240000004,Shop C,GW4",
]
MTN = [
    "Id;External id;Date;Status;Amount;MSISDN",
    "1;RC1;2024-05-01 10:00:00;SUCCESSFUL;10.00;233240000001",
    "2;RC2;2024-05-01 11:00:00;FAILED;20.00;233240000002",
    "3;RC3;2024-05-02 09:00:00;SUCCESSFUL;31.00;233240000003",
]
PPT = [
    "Merchant Ref.Code,Trans Date,Invoice Amount,Net Amount,Interpay Ref No",
    ",02/05/2024,40.00,39.00,GW4",
    "RC9,02/05/2024,5.00,4.90,",
]


def test_landing_run_reconciles_partner_files_against_ledger_files(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="landing-run-")
    files = {"ledger_export_1.csv": LEDGER, "MTN_may.csv": MTN, "PPT_may.csv": PPT}
    lines = [(f, i + 1, line) for f, ls in files.items() for i, line in enumerate(ls)]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(
        os.path.join(folder, "landing_lines.parquet")
    )
    spark.createDataFrame(
        [], "file_name string, sheet_name string, sheet_index int, row_no bigint, cells array<string>"
    ).write.parquet(os.path.join(folder, "workbook_rows.parquet"))
    read_table(spark, sf_small, "partners").write.parquet(os.path.join(folder, "partners.parquet"))

    got = {(r["source"], r["outcome"]): (r["rows"], r["amount"]) for r in landing_jobs.reconcile_landing_folder(spark, folder).collect()}
    assert got == {
        ("MTN", "reconciled"): (1, Decimal("10.0000")),
        ("MTN", "status_conflict"): (1, Decimal("20.0000")),
        ("MTN", "amount_mismatch"): (1, Decimal("31.0000")),
        ("PPT", "reconciled"): (1, Decimal("40.0000")),
        ("PPT", "statement_unmatched"): (1, Decimal("5.0000")),
        ("LEDGER", "ledger_unmatched"): (1, Decimal("30.0000")),
    }


def test_rows_without_a_mapped_cell_are_kept(spark, odd_dir):
    scan = landing_jobs.scan(spark, odd_dir)
    keys = ["file_name", "row_no"]
    assert landing_jobs.landing_rows(scan).select(*keys).exceptAll(scan.rows.select(*keys)).count() == 0
    assert landing_jobs.landing_rows(scan).count() == scan.cells.select(*keys).distinct().count()
