"""A finished reconciliation from which delivered statement files can be withdrawn."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.operators import match
from paymatch.operators.affected import update_outcomes
from paymatch.operators.incremental import VersionedTable
from paymatch.plans.run import Reconciliation
from paymatch.session import new_table_path
from paymatch.sources.tables import read_parquet


class FinishedReconciliation:
    """The persisted outcome table of a folder and the statement files withdrawn from it.

    Each commit of the table names the list of withdrawn files that it leaves out, so
    both change at once. The ledger and the statement rows are written once, at the start.
    """

    def __init__(self, spark: SparkSession, folder: str, state_dir: str | None = None):
        self.spark = spark
        self.base = state_dir or new_table_path(spark, "finished_reconciliation")
        template = Reconciliation(spark, folder, persist=False).outcome_columns()
        self.table = VersionedTable(spark, f"{self.base}/outcomes", template.schema)
        if not self.table.commits():
            batch = f"{self.base}/start-{uuid.uuid4().hex[:12]}"
            paths = {"clean_ledger": f"{batch}/ledger", "statement_rows": f"{batch}/rows"}
            run = Reconciliation(spark, folder, keep_rows="statement_rows", stage_paths=paths)
            run.statement_rows.select("file_name").limit(0).write.parquet(f"{batch}/withdrawn")
            self.table.commit(run.outcomes_read_once(), version=1, tag=batch)
        start = self.table.commits()[0][2]
        self.ledger = read_parquet(spark, f"{start}/ledger")
        self.rows = read_parquet(spark, f"{start}/rows")

    def withdrawn(self) -> DataFrame:
        """Names of the files that are withdrawn at present."""
        return self.spark.read.schema("file_name string").parquet(f"{self.table.commits()[-1][2]}/withdrawn")

    def outcomes(self) -> DataFrame:
        return self.table.read()

    def withdraw(self, files: DataFrame) -> DataFrame:
        """Take back the files named in ``files``; those withdrawn before change nothing."""
        new = files.select("file_name").distinct().join(self.withdrawn(), "file_name", "left_anti")
        return self._change(new, self.withdrawn().unionByName(new))

    def redeliver(self, files: DataFrame) -> DataFrame:
        """Count withdrawn files again; others change nothing."""
        back = self.withdrawn().join(files.select("file_name"), "file_name", "left_semi")
        return self._change(back, self.withdrawn().join(back, "file_name", "left_anti"))

    def _change(self, files: DataFrame, withdrawn: DataFrame) -> DataFrame:
        if files.isEmpty():
            return self.outcomes()
        batch = f"{self.base}/change-{uuid.uuid4().hex[:12]}"
        files.write.parquet(f"{batch}/changed")
        withdrawn.write.parquet(f"{batch}/withdrawn")
        changed, gone = (self.spark.read.schema("file_name string").parquet(f"{batch}/{t}") for t in ("changed", "withdrawn"))
        updated = update_outcomes(
            self.outcomes(), self.ledger, self.rows.join(gone, "file_name", "left_anti"), self.rows.join(changed, "file_name", "left_semi")
        )
        return self.table.commit(updated, version=len(self.table.commits()) + 1, tag=batch)


def withdraw_statement_files(
    spark: SparkSession, folder: str, table: str = "mtn_statement", name_part: str = "_202403", state_dir: str | None = None
) -> DataFrame:
    """The outcome table after a partner's files of one month were withdrawn from it."""
    finished = FinishedReconciliation(spark, folder, state_dir)
    wrong = finished.rows.where((F.col("table_name") == table) & F.col("file_name").contains(name_part))
    return finished.withdraw(wrong).select(*match.OUTCOME_COLUMNS)
