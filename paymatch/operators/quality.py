"""Data-quality alerts of a run as a table of rule violations ``(rule, source, n)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.sources.routing import LEDGER, UNKNOWN


def quality_alerts(
    manifest: DataFrame,
    diagnostics: DataFrame,
    summary: DataFrame,
    ledger: DataFrame,
    partners: DataFrame,
) -> DataFrame:
    """Rules: unknown partners, preambles, missing fields, an empty ledger, duplicate rows
    that only null keys explain, and partners whose rows all failed cleaning."""
    unknown = manifest.where(
        (F.col("source") == UNKNOWN) & ~F.lower(F.col("file_name")).contains("ledger")
    ).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("unknown_source").alias("rule"), F.lit(None).cast("string").alias("source"), "n"
    )
    preamble = manifest.where(F.col("header_row") > 0).groupBy("source").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("header_below_first_row").alias("rule"), "source", "n"
    )
    missing = (
        diagnostics.where(F.size("missing_after") > 0)
        .join(manifest.select("file_name", "source"), "file_name")
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("missing_fields").alias("rule"), "source", "n")
    )
    empty_ledger = ledger.agg(F.count(F.lit(1)).alias("_rows")).select(
        F.lit("ledger_empty").alias("rule"),
        F.lit(LEDGER).alias("source"),
        F.when(F.col("_rows") == 0, F.lit(1)).otherwise(F.lit(0)).alias("n"),
    )
    null_keys = summary.where((F.col("duplicate_rows") > 0) & (F.col("duplicated_keys") == 0)).select(
        F.lit("null_key_duplicates").alias("rule"), "source", F.col("duplicate_rows").alias("n")
    )
    empty_statements = (
        summary.join(partners, "source", "left_semi")
        .where((F.col("total_rows") > 0) & (F.col("cleaned_rows") == 0))
        .select(F.lit("statement_empty").alias("rule"), "source", F.col("total_rows").alias("n"))
    )
    alerts = (
        unknown.unionByName(preamble)
        .unionByName(missing)
        .unionByName(empty_ledger)
        .unionByName(null_keys)
        .unionByName(empty_statements)
    )
    return alerts.where(F.col("n") > 0).select("rule", "source", F.col("n").cast("bigint"))
