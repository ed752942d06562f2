"""Reconciliation of a folder of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymatch.operators import reports, results
from paymatch.plans.run import Reconciliation
from paymatch.sources.delivered import DeliveredFiles
from paymatch.sources.tables import write_and_reload


def reconcile_delivered_files(spark: SparkSession, folder: str, partners: DataFrame) -> DataFrame:
    """Outcome table of the ledger and statement files in a folder, from the files alone.

    Also writes the manifest of the files (with those skipped and why), the quarantined
    lines, the partner report and the category totals.
    """
    files = DeliveredFiles(spark, folder, partner_list=partners)
    files.manifest  # a ledger file that cannot be read stops the run here
    write_and_reload(files.quarantine, "delivered_quarantine")
    run = Reconciliation(spark, folder, inputs=files)
    write_and_reload(reports.partner_report(run.outcomes, partners), "partner_report")
    write_and_reload(reports.category_totals(results.union_reconciled(run.outcomes), run.outcomes), "category_totals")
    return run.outcome_columns()
