"""Matching cleaned statements against the cleaned ledger.

Partners are reconciled in priority order, each against the ledger rows earlier
partners left unclaimed. Because priority is data, the whole cascade is a fixed
number of joins and aggregates instead of a join per partner:

1. ``claim`` of a reference is the least priority among its amount-agreeing
   statement rows, found from the keys and amounts alone and joined to the ledger;
2. every statement row with a reference is paired with the ledger row of equal
   reference (null references never pair and skip the shuffle);
3. rows with no ledger row, or from a partner after the claimant, are
   ``statement_unmatched``; other rows whose amounts disagree are
   ``amount_mismatch``; the rest are ``status_conflict`` or ``reconciled``;
4. ledger rows no partner claimed are ``ledger_unmatched``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymatch.functions.normalize import DEFAULT_TOLERANCE, SUCCESS
from paymatch.sources.routing import LEDGER
from paymatch.sources.tables import write_and_reload

OUTCOME_COLUMNS = [
    "outcome", "source", "priority", "row_key", "reference", "statement_ts",
    "statement_amount", "statement_status", "ledger_ts", "ledger_amount", "ledger_status",
    "merchant", "merchant_ref", "payer_mobile",
]
# Outcome rows also keep the statement row they came from, for tracing deliveries.
TRACE_COLUMNS = ["file_name", "row_no"]

RECONCILED = "reconciled"
STATUS_CONFLICT = "status_conflict"
AMOUNT_MISMATCH = "amount_mismatch"
STATEMENT_UNMATCHED = "statement_unmatched"
LEDGER_UNMATCHED = "ledger_unmatched"
OUTCOMES = (RECONCILED, STATUS_CONFLICT, AMOUNT_MISMATCH, STATEMENT_UNMATCHED, LEDGER_UNMATCHED)


def ledger_side(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        "reference",
        F.col("txn_ts").alias("ledger_ts"),
        F.col("amount").alias("ledger_amount"),
        F.col("status").alias("ledger_status"),
        "merchant",
        "merchant_ref",
        "payer_mobile",
        F.lit(True).alias("in_ledger"),
    )


def statement_side(statements: DataFrame) -> DataFrame:
    return statements.select(
        "source",
        "priority",
        F.col("dedup_key").alias("row_key"),
        "reference",
        F.col("txn_ts").alias("statement_ts"),
        F.col("amount").alias("statement_amount"),
        F.col("status").alias("statement_status"),
        *TRACE_COLUMNS,
    )


def amount_ok(tolerance: str = DEFAULT_TOLERANCE) -> Column:
    """Both amounts present and at most ``tolerance`` apart, exactly in decimals; never null."""
    tol = F.lit(Decimal(tolerance)).cast("decimal(18,4)")
    diff = F.abs(F.col("statement_amount") - F.col("ledger_amount"))
    return F.coalesce(diff <= tol, F.lit(False))


def amount_diff() -> Column:
    return (F.col("statement_amount") - F.col("ledger_amount")).cast("decimal(18,4)")


def status_class() -> Column:
    """status_conflict when both statuses are present and not both SUCCESS, else reconciled."""
    both = F.col("statement_status").isNotNull() & F.col("ledger_status").isNotNull()
    agree = (F.col("statement_status") == SUCCESS) & (F.col("ledger_status") == SUCCESS)
    return F.when(both & ~agree, F.lit(STATUS_CONFLICT)).otherwise(F.lit(RECONCILED))


def pair_with_ledger(statements: DataFrame, ledger: DataFrame, tolerance: str = DEFAULT_TOLERANCE) -> DataFrame:
    """Statement rows that carry a reference, each with its ledger row (or nulls) and
    ``amount_ok``. Rows without a reference never pair and are left out here."""
    return _paired(statements, ledger_side(ledger), tolerance)


def _paired(statements: DataFrame, booked: DataFrame, tolerance: str) -> DataFrame:
    stmts = statement_side(statements).where(F.col("reference").isNotNull())
    return stmts.join(booked, "reference", "left").withColumns(
        {"in_ledger": F.coalesce(F.col("in_ledger"), F.lit(False)), "amount_ok": amount_ok(tolerance)}
    )


def claims(pairs: DataFrame) -> DataFrame:
    """Per claimed reference, the least priority among its amount-agreeing rows."""
    return pairs.where(F.col("amount_ok")).groupBy("reference").agg(F.min("priority").alias("claim"))


def booked_ledger(ledger: DataFrame, claimed: DataFrame) -> DataFrame:
    """Cleaned ledger rows with the ``claim`` on each, null where no partner claimed it.

    A cleaned ledger has no null references. Saying so here lets Spark see that the pairs
    and the unclaimed rows need the same rows, so it shuffles the ledger once for both.
    """
    return ledger_side(ledger).where(F.col("reference").isNotNull()).join(claimed, "reference", "left")


def classify(pairs: DataFrame) -> DataFrame:
    """Add the row's outcome to pairs that carry the ``claim`` on their reference."""
    later = F.coalesce(F.col("priority") > F.col("claim"), F.lit(False))
    outcome = (
        F.when(~F.col("in_ledger") | later, F.lit(STATEMENT_UNMATCHED))
        .when(~F.col("amount_ok"), F.lit(AMOUNT_MISMATCH))
        .otherwise(status_class())
    )
    return pairs.withColumn("outcome", outcome)


def unkeyed_outcomes(statements: DataFrame) -> DataFrame:
    """Statement rows without a reference: always statement_unmatched."""
    rows = statement_side(statements).where(F.col("reference").isNull())
    return rows.select(
        F.lit(STATEMENT_UNMATCHED).alias("outcome"),
        "source", "priority", "row_key", "reference", "statement_ts", "statement_amount",
        "statement_status",
        F.lit(None).cast("timestamp_ntz").alias("ledger_ts"),
        F.lit(None).cast("decimal(18,4)").alias("ledger_amount"),
        F.lit(None).cast("string").alias("ledger_status"),
        F.lit(None).cast("string").alias("merchant"),
        F.lit(None).cast("string").alias("merchant_ref"),
        F.lit(None).cast("string").alias("payer_mobile"),
        *TRACE_COLUMNS,
    )


def ledger_unmatched(booked: DataFrame) -> DataFrame:
    """Ledger rows no partner claimed, as outcome rows (``booked``: as from :func:`booked_ledger`)."""
    residual = booked.where(F.col("claim").isNull())
    return residual.select(
        F.lit(LEDGER_UNMATCHED).alias("outcome"),
        F.lit(LEDGER).alias("source"),
        F.lit(None).cast("int").alias("priority"),
        F.col("reference").alias("row_key"),
        "reference",
        F.lit(None).cast("timestamp_ntz").alias("statement_ts"),
        F.lit(None).cast("decimal(18,4)").alias("statement_amount"),
        F.lit(None).cast("string").alias("statement_status"),
        "ledger_ts",
        "ledger_amount",
        "ledger_status",
        "merchant",
        "merchant_ref",
        "payer_mobile",
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("row_no"),
    )


def outcome_table(
    statements: DataFrame, ledger: DataFrame, tolerance: str = DEFAULT_TOLERANCE, claimed: DataFrame | None = None
) -> DataFrame:
    """One outcome row per cleaned statement row and per unclaimed ledger row.

    Carries ``file_name`` and ``row_no`` of the statement row (null for ledger rows)
    besides the published outcome columns. Jobs that persist stages write the
    claims first (see :class:`paymatch.plans.run.Reconciliation`). Claims need only
    references, priorities and amounts; all other columns are joined once.
    """
    claimed = claims(pair_with_ledger(statements, ledger, tolerance)) if claimed is None else claimed
    booked = booked_ledger(ledger, claimed)
    keyed = classify(_paired(statements, booked, tolerance)).select(*OUTCOME_COLUMNS, *TRACE_COLUMNS)
    return keyed.unionByName(unkeyed_outcomes(statements)).unionByName(ledger_unmatched(booked))


def with_second_pass(outcomes: DataFrame, statements: DataFrame, source: str) -> DataFrame:
    """Outcomes after a second pass over a partner's open rows, with ``second_pass``.

    A statement row of ``source`` left unmatched and an unclaimed ledger row that agree on
    amount and payer mobile with each other alone become one reconciled row: 'matched'. Open
    rows that agree with several, or share their ledger row, are 'ambiguous', those without
    any 'unmatched'; all other rows are as they were, with a null. ``outcomes`` should be a
    written table, as it is read several times.
    """
    open_row = (F.col("source") == source) & (F.col("outcome") == STATEMENT_UNMATCHED)
    mobiles = statements.where(F.col("source") == source).select(F.col("dedup_key").alias("row_key"), F.col("payer_mobile").alias("mobile"))
    asked = outcomes.where(open_row).join(mobiles, "row_key", "left")
    residual = outcomes.where(F.col("outcome") == LEDGER_UNMATCHED)
    keys = composite_key_match(
        residual.select("reference", F.col("ledger_amount").alias("amount"), "payer_mobile"),
        asked.select(F.col("row_key").alias("reference"), F.col("statement_amount").alias("amount"), F.col("mobile").alias("payer_mobile")),
    )
    keys = write_and_reload(keys, "second_pass")
    status = keys.select(F.col("amount").alias("statement_amount"), F.col("payer_mobile").alias("mobile"), "match")
    second = F.coalesce("match", F.lit("unmatched"))
    answered = asked.join(status, ["statement_amount", "mobile"], "left").withColumn("second_pass", second)

    pairs = keys.where(F.col("match") == "matched").select(F.col("statement_reference").alias("row_key"), F.col("ledger_reference").alias("reference"))
    from_ledger = ["reference", "ledger_ts", "ledger_amount", "ledger_status", "merchant", "merchant_ref", "payer_mobile"]
    columns = [*outcomes.columns, "second_pass"]
    matched = answered.where(F.col("match") == "matched").drop(*from_ledger).join(pairs, "row_key")
    matched = matched.join(residual.select(*from_ledger), "reference").withColumn("outcome", F.lit(RECONCILED))
    others = outcomes.where(~open_row & (F.col("outcome") != LEDGER_UNMATCHED)).unionByName(residual.join(pairs, "reference", "left_anti"))
    return (
        others.withColumn("second_pass", F.lit(None).cast("string")).select(*columns)
        .unionByName(answered.where("second_pass <> 'matched'").select(*columns))
        .unionByName(matched.select(*columns))
    )


def composite_key_match(residual: DataFrame, statements: DataFrame) -> DataFrame:
    """Match statements to unclaimed ledger rows on (amount, payer_mobile).

    Both sides are aggregated per key before joining, so a key shared by many
    payers never fans out into all pairs. Per key: one ledger and one statement
    row is ``matched``; more on either side is ``ambiguous``; none on the ledger
    side is ``unmatched``. Null amounts or mobiles never match.
    """
    key = ["amount", "payer_mobile"]

    def per_key(df: DataFrame, prefix: str) -> DataFrame:
        return (
            df.where(F.col("amount").isNotNull() & F.col("payer_mobile").isNotNull())
            .groupBy(*key)
            .agg(
                F.count(F.lit(1)).alias(f"n_{prefix}"),
                F.min("reference").alias(f"{prefix}_reference"),
            )
        )

    stmt = per_key(statements, "statement")
    led = per_key(residual, "ledger")
    joined = stmt.join(led, key, "left")
    n_led = F.coalesce(F.col("n_ledger"), F.lit(0))
    status = (
        F.when(n_led == 0, F.lit("unmatched"))
        .when((n_led == 1) & (F.col("n_statement") == 1), F.lit("matched"))
        .otherwise(F.lit("ambiguous"))
    )
    return joined.select(
        *key,
        status.alias("match"),
        F.col("n_statement").cast("bigint").alias("n_statement"),
        n_led.cast("bigint").alias("n_ledger"),
        "statement_reference",
        F.when(n_led == 1, F.col("ledger_reference")).alias("ledger_reference"),
    )
