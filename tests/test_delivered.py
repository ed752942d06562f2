"""Records of delivered text files, whatever parts Spark reads them in. All files are made up."""

from __future__ import annotations

import pytest

from paymatch.plans.delivered_jobs import reconcile_delivered_files
from paymatch.sources.delivered import MISSING_COLUMNS, UNKNOWN_PARTNER, DeliveredFiles, read_lines
from paymatch.sources.tables import read_table

LEDGER = "Reference No,Transaction Date,Posted To Provider Amount,Status,Merchant Ref Code,Payer Mobile,Merchant,Payment Gateway Ref. Code\n"
MTN = "Id,External id,Date,Status,Amount,MSISDN\n"


def test_records_keep_their_order_and_line_breaks(spark, tmp_path):
    records = [f'{k},"a ""b""\n\n, {"x" * (k % 50)}",end' if k % 3 == 0 else f"{k},plain{k},end" for k in range(400)]
    (tmp_path / "a.csv").write_text("\n".join(records) + "\n", encoding="utf-8", newline="")
    (tmp_path / "b.csv").write_text('one\r\n"two\r\nlines"\r\nthree "', encoding="utf-8", newline="")
    (tmp_path / "empty.csv").write_text("")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        found = sorted(tuple(r) for r in read_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [line for name, _, line in found if name == "a.csv"] == records
    assert found[-3:] == [("b.csv", 1, "one"), ("b.csv", 2, '"two\r\nlines"'), ("b.csv", 4, 'three "')]


def test_files_that_cannot_be_read_are_listed(spark, sf_small, tmp_path):
    partners = read_table(spark, sf_small, "partners")
    ledger = LEDGER + 'RC1,01/02/2024,5.00,SUCCESS,M1,024,"Shop, ""A""\nBranch",GW1\nRC2,01/02/2024,7.00,SUCCESS,M1,024, Two ,\n'
    files = {
        "Ledger_1.csv": ledger,
        "mtn_1.csv": "﻿Statement\n\n" + MTN + "T1,RC1,2024-02-01 10:00:00,SUCCESSFUL,5,233\nT2,RC2,2024-02-01,SUCCESSFUL,7,233,extra\n",
        "mtn_2.csv": "Id,Date\n1,2024-02-01\n",
        "bank_1.csv": MTN + "T1,RC1,2024-02-01 10:00:00,SUCCESSFUL,5,233\n",
        "mtn_3.pdf": "%PDF",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    delivered = DeliveredFiles(spark, str(tmp_path), partner_list=partners)
    errors = {r.file_name: (r.error, r.data_rows, r.malformed_rows) for r in delivered.manifest.collect()}
    assert errors == {
        "Ledger_1.csv": (None, 2, 0), "mtn_1.csv": (None, 1, 1), "mtn_2.csv": (MISSING_COLUMNS, 1, 0),
        "bank_1.csv": (UNKNOWN_PARTNER, 1, 0), "mtn_3.pdf": ("unsupported format", None, None),
    }
    found = {(r.source, r.row_key): (r.outcome, r.merchant) for r in reconcile_delivered_files(spark, str(tmp_path), partners).collect()}
    assert found == {("MTN", "RC1"): ("reconciled", 'Shop, "A"\nBranch'), ("LEDGER", "RC2"): ("ledger_unmatched", " Two ")}

    (tmp_path / "ledger_2.csv").write_text("nothing,here\n1,2\n")
    with pytest.raises(ValueError, match="ledger_2.csv"):
        reconcile_delivered_files(spark, str(tmp_path), partners)
