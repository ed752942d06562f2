"""Withdrawn statement files leave the outcomes of a run without them."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from paymatch.operators.match import OUTCOME_COLUMNS
from paymatch.plans.reconcile_jobs import reconcile_statements
from paymatch.plans.withdraw_jobs import FinishedReconciliation
from paymatch.sources.tables import LEDGER_TABLE, STATEMENT_TABLES, read_table
from tests.compare import spark_rows


def test_withdrawn_files_leave_and_come_back(spark, sf_small):
    without = tempfile.mkdtemp(prefix="delivered-")
    wrong = F.col("file_name").rlike("_2024(03|0[5-9])") & ~F.lower("file_name").contains("ledger")
    for table in (LEDGER_TABLE, *STATEMENT_TABLES, "partners"):
        rows = read_table(spark, sf_small, table)
        rows = rows.where(~wrong) if "file_name" in rows.columns else rows
        rows.write.parquet(f"{without}/{table}.parquet")

    finished = FinishedReconciliation(spark, sf_small)
    first = spark_rows(finished.outcomes(), OUTCOME_COLUMNS)
    files = finished.rows.where(wrong).select("file_name").distinct()
    left = spark_rows(finished.withdraw(files), OUTCOME_COLUMNS)
    assert left == spark_rows(reconcile_statements(spark, without), OUTCOME_COLUMNS) != first
    commits = len(finished.table.commits())
    finished.withdraw(files)
    assert len(finished.table.commits()) == commits
    assert spark_rows(finished.redeliver(files), OUTCOME_COLUMNS) == first
    assert finished.withdrawn().count() == 0
