"""What became of delivered rows, and how the outcomes of two runs differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymatch.functions.normalize import SUCCESS, is_success
from paymatch.operators.match import LEDGER_UNMATCHED
from paymatch.operators.reports import outcome_amount
from paymatch.sources.routing import LEDGER
from paymatch.sources.tables import ROW_HASH, write_and_reload


def kept_fates(outcomes: DataFrame, cascade: DataFrame) -> DataFrame:
    """What the run made of the row kept for each (source, dedup_key): fate, and the partner
    that claimed a ledger row."""
    statements = outcomes.where(F.col("source") != LEDGER).select(
        "source", F.col("row_key").alias("dedup_key"), F.col("outcome").alias("fate"), F.lit(None).cast("string").alias("claimed_by")
    )
    ledger = cascade.select(
        F.lit(LEDGER).alias("source"), F.col("reference").alias("dedup_key"),
        F.when(F.col("claimed_by").isNull(), F.lit(LEDGER_UNMATCHED)).otherwise(F.lit("claimed")).alias("fate"), "claimed_by",
    )
    return statements.unionByName(ledger)


def audit_trail(rows: DataFrame, fates: DataFrame) -> DataFrame:
    """One row for each delivered row with its fate and the row kept in its place.

    ``rows`` are ledger and statement rows before deduplication with their row hash;
    ``fates`` comes from :func:`kept_fates`. Rows are numbered once, so that of exact repeats one is
    kept. The numbers of rows that share a key are combined before the shuffle, and the
    result is written, so a key that holds a large share of the rows can be split.
    """
    rows = write_and_reload(rows.withColumn("row_id", F.monotonically_increasing_id()), "audit_rows")
    same = ["source", "file_name", "row_no", ROW_HASH]
    copies = rows.groupBy(*same).agg(F.min("row_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    rank = F.struct(
        is_success(F.col("status")).alias("ok"), F.col("txn_ts").isNull().alias("undated"), "txn_ts", "file_name", "row_no", "loaded_at",
        ROW_HASH, (-F.col("row_id")).alias("neg_id"),
    )
    best = rows.where("dedup_key is not null").groupBy("source", "dedup_key").agg(F.max(rank).alias("k"))
    best = best.select("source", "dedup_key", (-F.col("k.neg_id")).alias("kept_id"), F.col("k.file_name").alias("kept_file"), F.col("k.row_no").alias("kept_row"))
    kept = write_and_reload(best.join(fates, ["source", "dedup_key"], "left").withColumnRenamed("fate", "kept_fate"), "kept_rows")
    copies = write_and_reload(copies, "repeated_rows")

    keyed = rows.where("dedup_key is not null").join(kept, ["source", "dedup_key"]).join(copies, same, "left")
    chosen = F.col("row_id") == F.col("kept_id")
    fate = (
        F.when(F.col("row_id") != F.coalesce("first_id", "row_id"), F.lit("repeat"))
        .when(~chosen, F.lit("superseded"))
        .otherwise(F.col("kept_fate"))
    )
    columns = ["source", "file_name", "row_no", "dedup_key", "fate", "claimed_by", "kept_file", "kept_row"]
    keyed = keyed.withColumns({"fate": fate, "claimed_by": F.when(chosen, F.col("claimed_by"))}).select(*columns)
    none = {"claimed_by": F.lit(None).cast("string"), "kept_file": F.lit(None).cast("string"), "kept_row": F.lit(None).cast("bigint")}
    return keyed.unionByName(rows.where("dedup_key is null").withColumns({"fate": F.lit("rejected"), **none}).select(*columns))


def contradicted_payments(rows: DataFrame) -> DataFrame:
    """Payments with a successful row and a later one that failed, was reversed or is pending.

    ``rows`` are rows before deduplication. If any contradicting row is later than the last
    success, then the latest one is, so one aggregate finds them.
    """
    ok = F.col("status") == SUCCESS
    news = F.struct("txn_ts", "file_name", "row_no", "status")
    per_key = rows.where("dedup_key is not null and txn_ts is not null and status is not null").groupBy("source", "dedup_key").agg(
        F.max(F.when(ok, F.col("txn_ts"))).alias("success_ts"), F.max(F.when(~ok, news)).alias("later")
    )
    return per_key.where(F.col("later.txn_ts") > F.col("success_ts"))


def hidden_reversals(found: DataFrame, fates: DataFrame) -> DataFrame:
    """Payments from :func:`contradicted_payments` with what the run made of the row kept:
    ``fates`` has its source, dedup_key, amount and outcome."""
    return found.join(fates, ["source", "dedup_key"], "left").select(
        "source", "dedup_key", "amount", "outcome", "success_ts", F.col("later.txn_ts").alias("later_ts"),
        F.col("later.status").alias("later_status"), F.col("later.file_name").alias("later_file"), F.col("later.row_no").alias("later_row"),
    )


def changed_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose outcome, reference or amount differs between two outcome tables, or that only one has."""

    def state(outcomes: DataFrame, name: str) -> DataFrame:
        values = {"outcome": F.col("outcome"), "reference": F.col("reference"), "amount": outcome_amount()}
        return outcomes.select("source", "row_key", *(c.alias(f"{n}_{name}") for n, c in values.items()))

    both = state(before, "before").join(state(after, "after"), ["source", "row_key"], "full")
    same: Column = F.lit(True)
    for name in ("outcome", "reference", "amount"):
        same = same & F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after"))
    change = F.when(F.col("outcome_before").isNull(), F.lit("added")).when(F.col("outcome_after").isNull(), F.lit("removed"))
    return both.where(~same).select(
        "source", "row_key", change.otherwise(F.lit("changed")).alias("change"),
        *(f"{name}_{side}" for name in ("outcome", "reference", "amount") for side in ("before", "after")),
    )
