"""Jobs that account for delivered rows and follow up on exceptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.operators import audit, match, reports, results
from paymatch.operators.suggest import suggest_matches
from paymatch.plans.run import Reconciliation
from paymatch.sources.routing import LEDGER
from paymatch.sources.tables import ROW_HASH, Inputs, write_and_reload

YEAR_END = "2025-01-01 00:00:00"
ROW_COLUMNS = ["source", "dedup_key", "file_name", "row_no", "status", "txn_ts", "loaded_at", ROW_HASH]


def _run(spark: SparkSession, folder: str, keep_rows: bool | str = True) -> Reconciliation:
    return Reconciliation(spark, folder, inputs=Inputs(spark, folder, row_hash=True), keep_rows=keep_rows)


def _delivered_rows(run: Reconciliation) -> DataFrame:
    return run.ledger_rows.select(*ROW_COLUMNS).unionByName(run.statement_rows.select(*ROW_COLUMNS))


def audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered ledger and statement row: what became of it, and the row kept in its place."""
    run = _run(spark, folder)
    fates = audit.kept_fates(run.outcomes, reports.cascade(run.outcomes, run.ledger))
    return audit.audit_trail(_delivered_rows(run), fates)


def hidden_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Payments kept as successful although a later row says otherwise."""
    run = Reconciliation(spark, folder, keep_rows=True)
    found = write_and_reload(audit.contradicted_payments(run.cleaned.all_rows()), "contradicted_payments")
    # Few payments are contradicted, and only their rows are needed from here on.
    keys = found.select("source", "dedup_key")
    booked = keys.where(F.col("source") == LEDGER).select(F.col("dedup_key").alias("reference"))
    kept = run.ledger.select("reference", "amount").join(booked, "reference", "left_semi")
    ledger = reports.cascade(run.outcomes.join(booked, "reference", "left_semi"), kept).join(kept, "reference")
    fates = run.outcomes.where(F.col("source") != LEDGER).select("source", F.col("row_key").alias("dedup_key"), F.col("statement_amount").alias("amount"), "outcome")
    fates = fates.join(keys, ["source", "dedup_key"], "left_semi").unionByName(ledger.select(
        F.lit(LEDGER).alias("source"), F.col("reference").alias("dedup_key"), "amount", F.coalesce("outcome", F.lit(match.LEDGER_UNMATCHED)).alias("outcome")
    ))
    return audit.hidden_reversals(found, fates)


def restate_year_end(spark: SparkSession, folder: str, close: str = YEAR_END) -> DataFrame:
    """How rows loaded after the close changed the outcomes reported at the close."""
    before = Reconciliation(spark, folder, inputs=Inputs(spark, folder, loaded_before=close))
    return audit.changed_outcomes(before.outcomes_read_once(), Reconciliation(spark, folder).outcomes_read_once())


def suggest_exception_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For each statement row without a ledger row, rejected ones included, the unclaimed
    ledger payment that it most likely is."""
    run = _run(spark, folder, keep_rows="statement_rows")
    columns = ["source", "file_name", "row_no", "reference", "txn_ts", "amount"]
    unmatched = run.outcomes.where(F.col("outcome") == match.STATEMENT_UNMATCHED)
    unmatched = unmatched.withColumnsRenamed({"statement_ts": "txn_ts", "statement_amount": "amount"}).select(*columns)
    rejected = run.statement_rows.where("dedup_key is null").dropDuplicates(["file_name", "row_no", ROW_HASH]).select(*columns)
    return suggest_matches(unmatched.unionByName(rejected), results.ledger_residual(run.outcomes))
