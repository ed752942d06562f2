"""One reconciliation run over a folder of raw tables.

The run cleans the ledger first (statement repair needs the whole cleaned
ledger), then the statements, then builds the outcome table. Each of the three
is written once to the shared folder and read back, so every report of the run
reads the same persisted table and a lost executor only recomputes from there.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paymatch.functions.normalize import DEFAULT_TOLERANCE
from paymatch.operators import clean, match
from paymatch.session import apply_recommended_conf
from paymatch.sources.routing import PartnerList
from paymatch.sources.tables import STATEMENT_TABLES, Inputs, write_and_reload


class Reconciliation:
    """Lazy, persisted stages of a run. Attributes build on first use."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: str = DEFAULT_TOLERANCE,
        tables: tuple[str, ...] = STATEMENT_TABLES,
        persist: bool = True,
        inputs: Inputs | None = None,
        keep_rows: bool | str = False,
        typed_rows: tuple[DataFrame, DataFrame] | None = None,
        second_pass: str | None = None,
        stage_paths: dict[str, str] | None = None,
    ):
        apply_recommended_conf(spark)
        self.spark = spark
        self.inputs = inputs or Inputs(spark, folder)
        self.tolerance = tolerance
        self.tables = tables
        self.persist = persist
        # Typed rows before deduplication are written once when several outputs
        # (cleaned table, duplicates, rejected rows, summaries) read them; the name of
        # a stage writes the rows of that one alone.
        self.keep_rows = keep_rows
        # Already typed (ledger rows, statement rows before whole-file rules), for
        # callers that keep typed rows between runs instead of raw rows.
        self.typed_rows = typed_rows
        # A partner whose open rows are matched again, by amount and payer mobile.
        self.second_pass = second_pass
        # Folders for stages that outlive the run, by name of the stage.
        self.stage_paths = stage_paths or {}

    def _write(self, df: DataFrame, name: str) -> DataFrame:
        return write_and_reload(df, name, None, self.stage_paths.get(name))

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self._write(df, name) if self.persist else df

    @cached_property
    def partners(self) -> PartnerList:
        return PartnerList.from_table(self.inputs.partners())

    def _keep_rows(self, df: DataFrame, name: str) -> DataFrame:
        return self._write(df, name) if self.keep_rows in (True, name) else df

    @cached_property
    def ledger_rows(self) -> DataFrame:
        if self.typed_rows is not None:
            return self.typed_rows[0]
        return self._keep_rows(clean.ledger_rows(self.inputs.ledger()), "ledger_rows")

    @cached_property
    def ledger(self) -> DataFrame:
        """Cleaned ledger: one row per reference."""
        return self._keep(clean.clean_ledger_rows(self.ledger_rows), "clean_ledger")

    @cached_property
    def gateway_lookup(self) -> DataFrame:
        return clean.gateway_lookup(self.ledger)

    @cached_property
    def statement_rows_unrepaired(self) -> DataFrame:
        """Typed statement rows before gateway repair, parsed once (and written when the
        run persists stages, since the repair step reads them twice)."""
        if self.typed_rows is not None:
            typed = self.typed_rows[1]
        else:
            typed = clean.typed_statement_rows(clean.staged_statements(self.inputs, self.tables))
        # Written, the list of files has a known size, so a short one is sent to the rows.
        files = self._keep(clean.file_table(typed, self.partners), "statement_files")
        return self._keep(clean.with_file_defaults(typed, files), "statement_rows_unrepaired")

    @cached_property
    def statement_rows(self) -> DataFrame:
        rows = clean.repaired_rows(self.statement_rows_unrepaired, self.gateway_lookup)
        return self._keep_rows(rows, "statement_rows")

    @cached_property
    def statements(self) -> DataFrame:
        """Cleaned statements: one row per (source, dedup_key)."""
        return self._keep(clean.clean_statement_rows(self.statement_rows), "clean_statements")

    @cached_property
    def cleaned(self) -> clean.Cleaned:
        return clean.Cleaned(self.ledger_rows, self.ledger, self.statement_rows, self.statements)

    def _matched(self) -> DataFrame:
        if not self.persist:
            return match.outcome_table(self.statements, self.ledger, self.tolerance)
        pairs = match.pair_with_ledger(self.statements, self.ledger, self.tolerance)
        pairs = self._keep(pairs.select("reference", "priority", "amount_ok"), "pairs")
        claimed = self._keep(match.claims(pairs), "claims")
        return match.outcome_table(self.statements, self.ledger, self.tolerance, claimed)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Outcome table with the statement row's file_name and row_no kept for tracing."""
        outcomes = self._keep(self._matched(), "outcomes")
        if self.second_pass is None or not self.persist:
            return outcomes
        return self._keep(match.with_second_pass(outcomes, self.statements, self.second_pass), "second_pass_outcomes")

    def outcomes_read_once(self) -> DataFrame:
        """The outcome columns before they are written, for a caller that reads them a single
        time: it writes them itself, or needs few of them, and then only those are shuffled."""
        return self._matched().select(*match.OUTCOME_COLUMNS) if self.second_pass is None else self.outcome_columns()

    def outcome_columns(self) -> DataFrame:
        return self.outcomes.select(*match.OUTCOME_COLUMNS)
