"""Result sets of a run, all as filters and projections of one outcome table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.functions.normalize import SUCCESS
from paymatch.operators.match import (
    AMOUNT_MISMATCH,
    LEDGER_UNMATCHED,
    RECONCILED,
    STATEMENT_UNMATCHED,
    STATUS_CONFLICT,
)

VIEW_COLUMNS = ["reference", "txn_ts", "amount", "statement_status", "ledger_status", "merchant", "source"]
MATCHED = (RECONCILED, STATUS_CONFLICT)


def _non_success(c: str):
    return F.col(c).isNotNull() & (F.col(c) != SUCCESS)


def ledger_view(outcomes: DataFrame, kinds: tuple[str, ...] = MATCHED) -> DataFrame:
    """Matched rows on the ledger's date and amount, with both statuses, merchant and source."""
    return outcomes.where(F.col("outcome").isin(*kinds)).select(
        "reference",
        F.col("ledger_ts").alias("txn_ts"),
        F.col("ledger_amount").alias("amount"),
        "statement_status",
        "ledger_status",
        "merchant",
        "source",
    )


def statement_view(outcomes: DataFrame, kinds: tuple[str, ...] = (STATEMENT_UNMATCHED, AMOUNT_MISMATCH)) -> DataFrame:
    """Statement-side rows on the statement's own date, amount and status.

    Rows blank in every data column are dropped.
    """
    rows = outcomes.where(F.col("outcome").isin(*kinds)).select(
        "outcome",
        "reference",
        F.col("statement_ts").alias("txn_ts"),
        F.col("statement_amount").alias("amount"),
        F.col("statement_status").alias("status"),
        "source",
    )
    data = ["reference", "txn_ts", "amount", "status"]
    blank = [F.col(c).isNull() for c in data]
    return rows.where(~(blank[0] & blank[1] & blank[2] & blank[3]))


def statement_non_success(outcomes: DataFrame) -> DataFrame:
    """Amount-agreeing rows whose statement status is present and not SUCCESS (statement side)."""
    return outcomes.where(F.col("outcome").isin(*MATCHED) & _non_success("statement_status")).select(
        "reference",
        F.col("statement_ts").alias("txn_ts"),
        F.col("statement_amount").alias("amount"),
        "statement_status",
        "ledger_status",
        "source",
    )


def ledger_non_success(outcomes: DataFrame) -> DataFrame:
    """Amount-agreeing rows whose ledger status is present and not SUCCESS (ledger side)."""
    return ledger_view(outcomes.where(_non_success("ledger_status")))


def union_reconciled(outcomes: DataFrame) -> DataFrame:
    """Distinct union of every source's reconciled rows (those of a second pass included)."""
    return ledger_view(outcomes, (RECONCILED,)).distinct()


def union_exceptions(outcomes: DataFrame) -> DataFrame:
    """Status conflicts (ledger side) and statement-unmatched rows, repeats kept."""
    conflicts = ledger_view(outcomes, (STATUS_CONFLICT,)).select(
        F.lit("status_conflicts").alias("set"), *[c for c in VIEW_COLUMNS if c != "merchant"]
    )
    unmatched = statement_view(outcomes, (STATEMENT_UNMATCHED,)).select(
        F.lit("statement_unmatched").alias("set"),
        "reference",
        "txn_ts",
        "amount",
        F.col("status").alias("statement_status"),
        F.lit(None).cast("string").alias("ledger_status"),
        "source",
    )
    return conflicts.unionByName(unmatched)


def union_ledger_mapped(outcomes: DataFrame) -> DataFrame:
    """Distinct ledger-side matched rows ('mapped') and non-success rows ('non_success').

    The second set is a part of the first, so repeats are removed once for both.
    """
    mapped, non_success = F.lit("mapped"), F.lit("non_success")
    sets = F.when(_non_success("ledger_status"), F.array(mapped, non_success)).otherwise(F.array(mapped))
    return ledger_view(outcomes).distinct().select(F.explode(sets).alias("set"), *VIEW_COLUMNS)


def ledger_residual(outcomes: DataFrame) -> DataFrame:
    """Cleaned ledger rows no source claimed, on the ledger's canonical fields."""
    return outcomes.where(F.col("outcome") == LEDGER_UNMATCHED).select(
        "reference",
        F.col("ledger_ts").alias("txn_ts"),
        F.col("ledger_amount").alias("amount"),
        F.col("ledger_status").alias("status"),
        "merchant_ref",
        "payer_mobile",
        "merchant",
        "source",
    )


def residual_by_status(outcomes: DataFrame) -> DataFrame:
    """Residual rows with bucket = status, 'NaN' for a null status."""
    return ledger_residual(outcomes).select(
        F.coalesce(F.col("status"), F.lit("NaN")).alias("bucket"), "reference", "txn_ts", "amount", "merchant"
    )


def consolidate(outcomes: DataFrame) -> DataFrame:
    """All result sets of a run in one table, marked by ``result_set``."""
    cols = ["reference", "txn_ts", "amount", "statement_status", "ledger_status", "merchant", "source"]
    reconciled = ledger_view(outcomes, (RECONCILED,)).distinct()
    conflicts = ledger_view(outcomes, (STATUS_CONFLICT,))
    unmatched = outcomes.where(F.col("outcome") == STATEMENT_UNMATCHED).select(
        "reference",
        F.col("statement_ts").alias("txn_ts"),
        F.col("statement_amount").alias("amount"),
        "statement_status",
        F.lit(None).cast("string").alias("ledger_status"),
        F.lit(None).cast("string").alias("merchant"),
        "source",
    )
    residual = outcomes.where(F.col("outcome") == LEDGER_UNMATCHED).select(
        "reference",
        F.col("ledger_ts").alias("txn_ts"),
        F.col("ledger_amount").alias("amount"),
        F.lit(None).cast("string").alias("statement_status"),
        "ledger_status",
        "merchant",
        "source",
    )
    mapped = ledger_view(outcomes).distinct()
    non_success = ledger_non_success(outcomes).distinct()
    sets = [
        ("reconciled", reconciled),
        ("status_conflicts", conflicts),
        ("statement_unmatched", unmatched),
        ("ledger_unmatched", residual),
        ("ledger_mapped", mapped),
        ("ledger_non_success", non_success),
    ]
    out = None
    for name, df in sets:
        df = df.select(F.lit(name).alias("result_set"), *cols)
        out = df if out is None else out.unionByName(df)
    return out
