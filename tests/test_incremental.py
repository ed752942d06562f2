"""Incremental jobs reach the same tables as one batch run over all rows."""

from __future__ import annotations

import tempfile
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from paymatch.operators import clean
from paymatch.operators.match import OUTCOME_COLUMNS
from paymatch.plans import incremental_jobs, reconcile_jobs
from paymatch.sources.tables import LEDGER_TABLE, STATEMENT_TABLES, if_present, read_table
from tests.compare import spark_rows


def test_ledger_upsert_equals_clean_ledger_and_replay_changes_nothing(spark, sf_small):
    state = tempfile.mkdtemp(prefix="ledger-upsert-")
    merged = incremental_jobs.ledger_upsert(spark, sf_small, state_dir=state)
    batch = reconcile_jobs.clean_ledger(spark, sf_small)
    assert spark_rows(merged, clean.LEDGER_COLUMNS) == spark_rows(batch, clean.LEDGER_COLUMNS)
    again = incremental_jobs.ledger_upsert(spark, sf_small, state_dir=state)
    assert spark_rows(again, clean.LEDGER_COLUMNS) == spark_rows(merged, clean.LEDGER_COLUMNS)


def deliver(spark, source: str, before: str) -> str:
    """A copy of the tables' folder holding only what was loaded before a time."""
    folder = tempfile.mkdtemp(prefix="delivered-")
    for table in (LEDGER_TABLE, *STATEMENT_TABLES, "partners"):
        rows = read_table(spark, source, table)
        rows = rows.where(F.col("loaded_at") < before) if "loaded_at" in rows.columns else rows
        rows.write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_later_loads_of_an_applied_quarter_reach_both_tables(spark, sf_small):
    ledger, outcomes = (tempfile.mkdtemp(prefix="state-") for _ in range(2))
    for before in ("2024-05-15", "2024-06-29"):
        folder = deliver(spark, sf_small, before)
        merged = incremental_jobs.ledger_upsert(spark, folder, state_dir=ledger)
        batch = reconcile_jobs.clean_ledger(spark, folder)
        assert spark_rows(merged, clean.LEDGER_COLUMNS) == spark_rows(batch, clean.LEDGER_COLUMNS)
        kept = incremental_jobs.outcome_table_merge(spark, folder, state_dir=outcomes)
        full = reconcile_jobs.reconcile_statements(spark, folder)
        assert spark_rows(kept, OUTCOME_COLUMNS) == spark_rows(full, OUTCOME_COLUMNS)
    rejected = incremental_jobs.rejected_ledger_rows(spark, ledger)
    assert rejected.count() == clean.rejected_rows(clean.ledger_rows(read_table(spark, folder, LEDGER_TABLE))).count()


def test_fuller_copy_of_an_applied_file_is_merged(spark, sf_small):
    """First half of each file, then all of it with one load time per file."""
    state = tempfile.mkdtemp(prefix="state-")
    whole = read_table(spark, sf_small, LEDGER_TABLE).withColumn("loaded_at", F.lit("2024-06-01").cast("timestamp_ntz"))
    for rows in (whole.where("row_no % 2 = 0"), whole):
        folder = tempfile.mkdtemp(prefix="delivered-")
        rows.write.parquet(f"{folder}/{LEDGER_TABLE}.parquet")
        merged = incremental_jobs.ledger_upsert(spark, folder, state_dir=state)
        batch = reconcile_jobs.clean_ledger(spark, folder)
        assert spark_rows(merged, clean.LEDGER_COLUMNS) == spark_rows(batch, clean.LEDGER_COLUMNS)
        assert incremental_jobs.rejected_ledger_rows(spark, state).count() == clean.rejected_rows(clean.ledger_rows(rows)).count()


def test_only_a_missing_path_counts_as_empty(spark, tmp_path):
    (tmp_path / "broken").write_text("no table")
    assert if_present(lambda: spark.read.parquet(f"{tmp_path}/none")) is None
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        if_present(lambda: spark.read.parquet(f"{tmp_path}/broken"))


def test_ledger_upsert_by_month_equals_by_quarter(spark, sf_small):
    monthly = incremental_jobs.ledger_upsert(spark, sf_small, unit="month")
    quarterly = incremental_jobs.ledger_upsert(spark, sf_small, unit="quarter")
    assert spark_rows(monthly, clean.LEDGER_COLUMNS) == spark_rows(quarterly, clean.LEDGER_COLUMNS)


def test_outcome_table_merge_equals_full_run(spark, sf_small):
    merged = incremental_jobs.outcome_table_merge(spark, sf_small)
    full = reconcile_jobs.reconcile_statements(spark, sf_small)
    assert spark_rows(merged, OUTCOME_COLUMNS) == spark_rows(full, OUTCOME_COLUMNS)


def test_restart_after_interruption_equals_uninterrupted_run(spark, sf_small):
    state = tempfile.mkdtemp(prefix="restart-")
    assert incremental_jobs.restart_reconciliation(spark, sf_small, state_dir=state, stop_after=2) is None
    resumed = incremental_jobs.restart_reconciliation(spark, sf_small, state_dir=state)
    full = reconcile_jobs.reconcile_statements(spark, sf_small)
    cols = incremental_jobs.RESTART_COLUMNS
    assert spark_rows(resumed, cols) == spark_rows(full, cols)


def test_each_period_is_merged_from_files_of_its_own(spark, sf_small, monkeypatch):
    merge, read = incremental_jobs.incremental.merge_ledger, []

    def merge_and_note(current, new):
        read.append({r[0] for r in new.select(F.input_file_name()).distinct().collect()})
        return merge(current, new)

    monkeypatch.setattr(incremental_jobs.incremental, "merge_ledger", merge_and_note)
    incremental_jobs.ledger_upsert(spark, sf_small, unit="year")
    assert len(read) > 1 and not any(a & b for a, b in combinations(read, 2))
