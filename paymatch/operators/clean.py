"""Cleaning: typed ledger and statement rows, repairs, and one row per payment key.

Deduplication keeps, per key, the row ranked highest by: SUCCESS status first,
then the latest transaction time with an undated row ranking above every date,
then the last ``(file_name, row_no)``. It is written as a ``max`` over a
struct, so Spark combines rows map-side before the shuffle and a key holding a
large share of the rows never gathers them in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymatch.functions.normalize import (
    is_success,
    normalize_status,
    parse_amount,
    parse_timestamp,
    reference_from_details,
    standardize_key,
)
from paymatch.operators.profiles import PROFILES
from paymatch.sources.routing import LEDGER, PartnerList
from paymatch.sources.tables import ROW_HASH, STATEMENT_TABLES, Inputs

LEDGER_COLUMNS = [
    "reference", "txn_ts", "amount", "status", "merchant_ref", "payer_mobile", "merchant",
    "gateway_ref", "file_name", "row_no",
]
STATEMENT_COLUMNS = [
    "source", "priority", "dedup_key", "reference", "txn_ts", "amount", "status",
    "merchant_ref", "payer_mobile", "file_name", "row_no",
]


def keep_one(rows: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """One row per non-null key: SUCCESS first, then latest txn_ts (undated wins),
    then the last (file_name, row_no); remaining columns only break exact ties."""
    rank = [
        is_success(F.col("status")).alias("_rank_success"),
        F.col("txn_ts").isNull().alias("_rank_undated"),
    ]
    ordered = ["txn_ts", "file_name", "row_no", "loaded_at"]
    rest = [c for c in payload if c not in ordered and c not in keys]
    best = F.max(F.struct(*rank, *[F.col(c) for c in ordered + rest])).alias("_best")
    kept = rows.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return kept.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in ordered + rest]
    )


def latest_per_key(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Per non-null ``key``, the ``value`` of the row with the latest txn_ts; undated
    rows lose to any date and remaining ties go to the last (file_name, row_no)."""
    best = F.max(
        F.struct(
            F.col("txn_ts").isNotNull().alias("_dated"),
            F.col("txn_ts"),
            F.col("file_name"),
            F.col("row_no"),
            F.col(value),
        )
    )
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best.alias("_best"))
        .select(key, F.col(f"_best.{value}").alias(value))
    )


# ---------------------------------------------------------------- ledger


def ledger_rows(raw: DataFrame) -> DataFrame:
    """Typed ledger rows before deduplication, one per raw row (exact repeats kept)."""
    return raw.select(
        F.lit(LEDGER).alias("source"),
        standardize_key(F.col("reference_no")).alias("reference"),
        parse_timestamp(F.col("transaction_date")).alias("txn_ts"),
        parse_amount(F.col("posted_to_provider_amount")).alias("amount"),
        normalize_status(F.col("status")).alias("status"),
        F.col("merchant_ref_code").alias("merchant_ref"),
        F.col("payer_mobile"),
        F.col("merchant"),
        standardize_key(F.col("payment_gateway_ref_code")).alias("gateway_ref"),
        F.col("file_name"),
        F.col("row_no").cast("bigint").alias("row_no"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        *(c for c in raw.columns if c == ROW_HASH),
    ).withColumn("dedup_key", F.col("reference"))


def clean_ledger_rows(rows: DataFrame) -> DataFrame:
    """One ledger row per non-null reference."""
    return keep_one(rows, ["reference"], LEDGER_COLUMNS).select(*LEDGER_COLUMNS)


def gateway_lookup(clean_ledger: DataFrame) -> DataFrame:
    """Latest ledger reference per gateway code: ``(gateway_ref, reference)``."""
    return latest_per_key(clean_ledger, "gateway_ref", "reference")


# ------------------------------------------------------------- statements


def staged_statements(inputs: Inputs, tables: tuple[str, ...] = STATEMENT_TABLES) -> DataFrame:
    """All statement tables projected onto one all-text layout by their profiles."""
    frames = [PROFILES[t].staged(inputs.statement(t)) for t in tables]
    return reduce(DataFrame.unionByName, frames)


def file_status_flags(staged: DataFrame) -> DataFrame:
    """Per statement file: whether any row has a non-null normalized status."""
    return staged.groupBy("file_name").agg(
        F.max(normalize_status(F.col("status_raw")).isNotNull()).alias("has_status"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def typed_statement_rows(staged: DataFrame) -> DataFrame:
    """Per-row typing of staged statement rows (reference, time, amount, normalized
    status); whole-file rules and routing come later from :func:`with_file_defaults`."""
    return staged.select(
        F.coalesce(standardize_key(F.col("ref_raw")), reference_from_details(F.col("details"))).alias("reference"),
        parse_timestamp(F.col("date_raw")).alias("txn_ts"),
        parse_amount(F.col("amount_raw")).alias("amount"),
        normalize_status(F.col("status_raw")).alias("status_norm"),
        F.col("status_forced"),
        F.col("merchant_ref"),
        F.col("payer_mobile"),
        standardize_key(F.col("gateway_raw")).alias("gateway_ref"),
        standardize_key(F.col("receipt_raw")).alias("receipt"),
        F.col("table_name"),
        F.col("file_name"),
        F.col("row_no"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        *(c for c in staged.columns if c == ROW_HASH),
    )


def file_table(typed: DataFrame, partners: PartnerList) -> DataFrame:
    """One row per statement file: its partner, priority and whether any row has a
    status. Routing depends only on the file name, so it is evaluated once per file
    here rather than once per row."""
    flags = typed.groupBy("file_name").agg(F.max(F.col("status_norm").isNotNull()).alias("has_status"))
    source = partners.route(F.col("file_name"))
    return flags.select(
        "file_name", "has_status", source.alias("source"), partners.priority_of(source).alias("priority")
    )


def with_file_defaults(typed: DataFrame, files: DataFrame) -> DataFrame:
    """Route each row's file and apply the whole-file default: a file whose status is
    null in every row reports success throughout; files with any status keep theirs,
    nulls included. ``files`` comes from :func:`file_table`."""
    with_file = typed.join(files, "file_name", "left")
    default = F.col("status_forced") | ~F.coalesce(F.col("has_status"), F.lit(False))
    return with_file.select(
        "source",
        "priority",
        "reference",
        "txn_ts",
        "amount",
        F.when(default, F.lit("SUCCESS")).otherwise(F.col("status_norm")).alias("status"),
        "merchant_ref",
        "payer_mobile",
        "gateway_ref",
        "receipt",
        "table_name",
        "file_name",
        "row_no",
        "loaded_at",
        *(c for c in typed.columns if c == ROW_HASH),
    )


def statement_rows_unrepaired(staged: DataFrame, partners: PartnerList) -> DataFrame:
    """Typed statement rows with routing, priority and whole-file default status."""
    typed = typed_statement_rows(staged)
    return with_file_defaults(typed, file_table(typed, partners))


def backfill_from_gateway(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fill a missing reference from the ledger's gateway lookup; never overwrite.

    Only rows that lack a reference but carry a gateway code are joined, so the
    common case skips the shuffle and null keys never meet in one partition.
    """
    needs = F.col("reference").isNull() & F.col("gateway_ref").isNotNull()
    keep = rows.where(~needs).withColumn("backfilled", F.lit(False))
    fill = (
        rows.where(needs)
        .drop("reference")
        .join(lookup, "gateway_ref", "left")
        .withColumn("backfilled", F.col("reference").isNotNull())
    )
    return keep.unionByName(fill)


def statement_rows(
    inputs: Inputs, partners: PartnerList, lookup: DataFrame, tables: tuple[str, ...] = STATEMENT_TABLES
) -> DataFrame:
    """Typed, repaired statement rows before deduplication, with their dedup key."""
    return statement_rows_from_staged(staged_statements(inputs, tables), partners, lookup)


def statement_rows_from_staged(staged: DataFrame, partners: PartnerList, lookup: DataFrame) -> DataFrame:
    """Typed, repaired rows with dedup key from any statement rows in the staging layout."""
    return repaired_rows(statement_rows_unrepaired(staged, partners), lookup)


def repaired_rows(unrepaired: DataFrame, lookup: DataFrame) -> DataFrame:
    """Gateway backfill, then the dedup key: the TELECEL receipt, else the reference.

    The backfill reads ``unrepaired`` twice (rows that need the lookup and rows that
    do not), so callers persist it first when it is expensive to compute.
    """
    rows = backfill_from_gateway(unrepaired, lookup)
    return rows.withColumn(
        "dedup_key",
        F.when(F.col("table_name") == F.lit("telecel_statement"), F.col("receipt")).otherwise(
            F.col("reference")
        ),
    )


def clean_statement_rows(rows: DataFrame) -> DataFrame:
    """One statement row per (source, non-null dedup_key)."""
    payload = [c for c in STATEMENT_COLUMNS if c not in ("source", "dedup_key")]
    return keep_one(rows, ["source", "dedup_key"], payload).select(*STATEMENT_COLUMNS)


# --------------------------------------------------------- shared outputs


def key_counts(rows: DataFrame) -> DataFrame:
    """Rows per (source, dedup_key); null keys form one group per source."""
    return rows.groupBy("source", "dedup_key").agg(F.count(F.lit(1)).alias("n"))


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Every row whose (source, dedup_key) occurs more than once; null keys equal.

    Counts are aggregated first; null-key groups (one per source, so bounded by
    the partner list) are broadcast, and non-null keys join by a normal shuffle.
    """
    counts = key_counts(rows).where(F.col("n") > 1)
    keyed = rows.where(F.col("dedup_key").isNotNull()).join(
        counts.where(F.col("dedup_key").isNotNull()), ["source", "dedup_key"]
    )
    null_counts = counts.where(F.col("dedup_key").isNull()).select("source", "n")
    unkeyed = rows.where(F.col("dedup_key").isNull()).join(F.broadcast(null_counts), "source")
    return keyed.unionByName(unkeyed)


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Rows whose dedup key is null after standardizing and repair."""
    return rows.where(F.col("dedup_key").isNull()).select(
        "source", "file_name", "row_no", F.lit("null_key").alias("reason")
    )


def cleaning_summary(rows: DataFrame) -> DataFrame:
    """Per source: raw, cleaned, duplicated-key, duplicate and rejected row counts.

    Computed from one aggregate of key counts, without joining rows back.
    """
    n = F.col("n")
    keyed = F.col("dedup_key").isNotNull()
    return (
        key_counts(rows)
        .groupBy("source")
        .agg(
            F.sum(n).cast("bigint").alias("total_rows"),
            F.count_if(keyed).cast("bigint").alias("cleaned_rows"),
            F.count_if(keyed & (n > 1)).cast("bigint").alias("duplicated_keys"),
            F.coalesce(F.sum(F.when(n > 1, n)), F.lit(0)).cast("bigint").alias("duplicate_rows"),
            F.coalesce(F.sum(F.when(~keyed, n)), F.lit(0)).cast("bigint").alias("rejected_rows"),
        )
    )


def status_summary(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows and amount per (source, status); an all-null sum stays null."""
    return cleaned.groupBy("source", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("amount").cast("decimal(38,4)").alias("amount"),
    )


@dataclass
class Cleaned:
    """Cleaned ledger and statements plus the rows they were built from."""

    ledger_rows: DataFrame
    ledger: DataFrame
    statement_rows: DataFrame
    statements: DataFrame

    def all_rows(self) -> DataFrame:
        """Ledger and statement rows before deduplication, in one key layout."""
        cols = ["source", "dedup_key", "file_name", "row_no", "status", "txn_ts", "amount"]
        return self.ledger_rows.select(*cols).unionByName(self.statement_rows.select(*cols))

    def all_cleaned(self) -> DataFrame:
        cols = ["source", "status", "amount"]
        ledger = self.ledger.select(F.lit(LEDGER).alias("source"), "status", "amount")
        return ledger.unionByName(self.statements.select(*cols))


def amount_sum(c: Column) -> Column:
    """Sum of non-null amounts as decimal(38,4), 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)")
