"""Named reconciliation jobs. Each takes a session and the folder of raw tables
and returns the job's result as a DataFrame; persisted stages are shared
through :class:`~paymatch.plans.run.Reconciliation`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.operators import clean, match, reports, results
from paymatch.operators.profiles import PROFILES
from paymatch.plans.run import Reconciliation
from paymatch.sources.routing import LEDGER
from paymatch.session import new_table_path
from paymatch.sources.export import read_csv, write_csv
from paymatch.sources.tables import write_and_reload


# The partner whose rows carry a payer mobile for the second pass.
SECOND_PASS_SOURCE = "AHAN"

# ------------------------------------------------------------------ cleaning


def clean_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned ledger: one typed row per standardized payment reference.

    Also writes the duplicate-key rows, the rejected null-reference rows and the
    cleaning and status summaries of the ledger next to the cleaned table.
    """
    run = Reconciliation(spark, folder, keep_rows=True)
    rows = run.ledger_rows
    write_and_reload(clean.duplicate_rows(rows), "ledger_duplicates")
    write_and_reload(clean.rejected_rows(rows), "ledger_rejected")
    write_and_reload(clean.cleaning_summary(rows), "ledger_cleaning_summary")
    write_and_reload(clean.status_summary(run.ledger.withColumn("source", F.lit(LEDGER))), "ledger_status_summary")
    return run.ledger.select(*clean.LEDGER_COLUMNS)


def clean_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned partner statements: one typed row per (source, dedup_key).

    Also writes the duplicate-key rows, rejected null-key rows and per-source
    cleaning summary of the statements.
    """
    run = Reconciliation(spark, folder, keep_rows=True)
    rows = run.statement_rows
    write_and_reload(clean.duplicate_rows(rows), "statement_duplicates")
    write_and_reload(clean.rejected_rows(rows), "statement_rejected")
    write_and_reload(clean.cleaning_summary(rows), "statement_cleaning_summary")
    return run.statements.select(*clean.STATEMENT_COLUMNS)


def gateway_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Latest cleaned-ledger reference per gateway code."""
    return Reconciliation(spark, folder).gateway_lookup


def gateway_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """PPT statement rows with the reference, filled from the gateway lookup where missing."""
    run = Reconciliation(spark, folder)
    staged = PROFILES["ppt_statement"].staged(run.inputs.statement("ppt_statement").distinct())
    rows = clean.statement_rows_from_staged(staged, run.partners, run.gateway_lookup)
    return rows.select("file_name", "row_no", "reference", "backfilled")


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger or statement row whose (source, key) occurs more than once."""
    run = Reconciliation(spark, folder, keep_rows=True)
    dupes = clean.duplicate_rows(run.cleaned.all_rows())
    return dupes.select("source", "dedup_key", "file_name", "row_no", "status", "txn_ts", F.col("n").cast("bigint"))


def resolve_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The winning row per (source, non-null dedup_key), ledger included."""
    run = Reconciliation(spark, folder, keep_rows=True)
    ledger = run.ledger_rows.select("source", "dedup_key", "file_name", "row_no", "status", "txn_ts", "loaded_at")
    stmts = run.statement_rows.select("source", "dedup_key", "file_name", "row_no", "status", "txn_ts", "loaded_at")
    kept = clean.keep_one(ledger.unionByName(stmts), ["source", "dedup_key"], ["status", "txn_ts", "file_name", "row_no", "loaded_at"])
    return kept.select("source", "dedup_key", "file_name", "row_no", "status", "txn_ts")


def rejected_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger and statement rows whose key is null after standardizing and repair (written)."""
    run = Reconciliation(spark, folder, keep_rows=True)
    return write_and_reload(clean.rejected_rows(run.cleaned.all_rows()), "rejected_null_keys")


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, cleaned, duplicated and rejected row counts per source and the ledger."""
    run = Reconciliation(spark, folder, keep_rows=True)
    return _cleaning_summary(run)


def _cleaning_summary(run: Reconciliation) -> DataFrame:
    """Sources with cleaned rows, and always the ledger, with zeros if it is empty."""
    summary = clean.cleaning_summary(run.cleaned.all_rows())
    present = run.statements.select("source").distinct().unionByName(
        run.spark.range(1).select(F.lit(LEDGER).alias("source"))
    )
    return present.join(summary, "source", "left").fillna(0)


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows and amount per source and normalized status."""
    return clean.status_summary(Reconciliation(spark, folder).cleaned.all_cleaned())


# ------------------------------------------------------------- reconciliation


def reconcile_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome table: one row per cleaned statement row and per unclaimed ledger row.

    The table is written once; partner reports and category totals are written
    from it alongside.
    """
    run = Reconciliation(spark, folder)
    outcomes = run.outcomes
    write_and_reload(reports.partner_report(outcomes, run.inputs.partners()), "partner_report")
    write_and_reload(reports.category_totals(results.union_reconciled(outcomes), outcomes), "category_totals")
    return run.outcome_columns()


def reconciliation_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and money per partner and outcome, from raw tables end to end."""
    return reports.headline(Reconciliation(spark, folder).outcomes)


def reconcile_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, full outer pairing of its statements with the whole cleaned ledger."""
    run = Reconciliation(spark, folder)
    stmts, ledger = run.statements, run.ledger
    sources = [r["source"] for r in stmts.select("source").distinct().collect()]
    led = ledger.select("reference", F.col("amount").alias("ledger_amount"), F.col("status").alias("ledger_status"))
    stmt = stmts.select(
        "source", "reference", "dedup_key", F.col("amount").alias("statement_amount"), F.col("status").alias("statement_status")
    )
    keyed = stmt.where(F.col("reference").isNotNull()).join(led.withColumn("_in", F.lit(True)), "reference", "left")
    statement_part = keyed.select(
        "source",
        F.when(F.col("_in"), F.lit("both")).otherwise(F.lit("statement_only")).alias("side"),
        "reference", "dedup_key", "statement_amount", "statement_status", "ledger_amount", "ledger_status",
    ).unionByName(
        stmt.where(F.col("reference").isNull()).select(
            "source", F.lit("statement_only").alias("side"), "reference", "dedup_key", "statement_amount",
            "statement_status", F.lit(None).cast("decimal(18,4)").alias("ledger_amount"),
            F.lit(None).cast("string").alias("ledger_status"),
        )
    )
    paired = keyed.where(F.col("_in")).select("source", "reference").distinct()
    ledger_per_source = led.withColumn("source", F.explode(F.array(*[F.lit(s) for s in sources])))
    ledger_only = ledger_per_source.join(paired, ["source", "reference"], "left_anti").select(
        "source", F.lit("ledger_only").alias("side"), "reference", F.lit(None).cast("string").alias("dedup_key"),
        F.lit(None).cast("decimal(18,4)").alias("statement_amount"), F.lit(None).cast("string").alias("statement_status"),
        "ledger_amount", "ledger_status",
    )
    return statement_part.unionByName(ledger_only)


def _pairs(run: Reconciliation) -> DataFrame:
    return match.pair_with_ledger(run.statements, run.ledger, run.tolerance).where(F.col("in_ledger"))


def amount_tolerance(spark: SparkSession, folder: str) -> DataFrame:
    """Per paired statement row: whether amounts agree within one cent, and the difference."""
    pairs = _pairs(Reconciliation(spark, folder))
    return pairs.select(
        "source", F.col("row_key").alias("dedup_key"), "reference", "amount_ok", match.amount_diff().alias("diff")
    )


def status_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Amount-agreeing pairs classified as reconciled or status conflict."""
    pairs = _pairs(Reconciliation(spark, folder)).where(F.col("amount_ok"))
    return pairs.select(
        "source", F.col("row_key").alias("dedup_key"), "reference", "statement_status", "ledger_status",
        match.status_class().alias("class"),
    )


def matched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs agreeing on reference and amount, whatever their statuses, per source."""
    pairs = _pairs(Reconciliation(spark, folder)).where(F.col("amount_ok"))
    return pairs.select(
        "source", F.col("row_key").alias("dedup_key"), "reference", "ledger_ts", "ledger_amount",
        "statement_status", "ledger_status",
    )


def statement_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Statement rows whose reference the ledger never booked, or with no reference."""
    run = Reconciliation(spark, folder)
    stmts = run.statements
    orphans = stmts.join(run.ledger.select("reference"), "reference", "left_anti")
    blank = F.col("reference").isNull() & F.col("txn_ts").isNull() & F.col("amount").isNull() & F.col("status").isNull()
    return orphans.where(~blank).select("source", "dedup_key", "reference", "txn_ts", "amount", "status")


def ledger_residual(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned ledger rows no source claimed."""
    return results.ledger_residual(Reconciliation(spark, folder).outcomes)


def cascade_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """For every ledger reference, the partner that consumed it, or none."""
    run = Reconciliation(spark, folder)
    return reports.cascade(run.outcomes, run.ledger, run.tolerance)


def sequential_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner round in priority order: residual before and after, and outcome counts."""
    run = Reconciliation(spark, folder)
    return reports.sequential_rounds(run.outcomes, run.ledger)


def partner_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner counts of matched, unmatched, non-success and mismatched rows."""
    run = Reconciliation(spark, folder)
    return reports.partner_report(run.outcomes, run.inputs.partners())


def category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Headline rows and money for reconciled, conflicts, statement- and ledger-unmatched."""
    run = Reconciliation(spark, folder)
    return reports.category_totals(results.union_reconciled(run.outcomes), run.outcomes)


def ledger_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows mapped by some source, mapped but non-success, and never used."""
    run = Reconciliation(spark, folder)
    return reports.ledger_coverage(results.union_ledger_mapped(run.outcomes), run.outcomes, run.ledger)


def merchant_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled amount per merchant with a closing Total row."""
    return reports.merchant_summary(results.union_reconciled(Reconciliation(spark, folder).outcomes))


def merchant_summary_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant totals per result set and source."""
    outcomes = Reconciliation(spark, folder).outcomes
    return reports.merchant_summary_by_source(results.union_reconciled(outcomes), outcomes)


def consolidate_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every result set of the run from the one persisted outcome table; each set written."""
    outcomes = Reconciliation(spark, folder).outcomes
    sets = results.consolidate(outcomes)
    return write_and_reload(sets, "result_sets", partition_by=["result_set"]).select(*sets.columns)


def ledger_view(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled and conflicting rows on the ledger's date and amount."""
    return results.ledger_view(Reconciliation(spark, folder).outcomes)


def statement_view(spark: SparkSession, folder: str) -> DataFrame:
    """Statement-unmatched and mismatched rows on the statement's own fields."""
    return results.statement_view(Reconciliation(spark, folder).outcomes)


def statement_non_success(spark: SparkSession, folder: str) -> DataFrame:
    """Amount-agreeing rows whose statement status is present and not SUCCESS."""
    return results.statement_non_success(Reconciliation(spark, folder).outcomes)


def ledger_non_success(spark: SparkSession, folder: str) -> DataFrame:
    """Amount-agreeing rows whose ledger status is present and not SUCCESS."""
    return results.ledger_non_success(Reconciliation(spark, folder).outcomes)


def residual_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Unclaimed ledger rows bucketed by status, written one folder per bucket."""
    rows = results.residual_by_status(Reconciliation(spark, folder).outcomes)
    return write_and_reload(rows, "residual_by_status", partition_by=["bucket"]).select(
        "bucket", "reference", "txn_ts", "amount", "merchant"
    )


def union_reconciled(spark: SparkSession, folder: str, second_pass: bool = False) -> DataFrame:
    """Distinct reconciled rows of every source, and of a second pass if that is switched on."""
    return results.union_reconciled(_run(spark, folder, second_pass).outcomes)


def _run(spark: SparkSession, folder: str, second_pass: bool) -> Reconciliation:
    return Reconciliation(spark, folder, second_pass=SECOND_PASS_SOURCE if second_pass else None)


def merchant_statements(spark: SparkSession, folder: str) -> DataFrame:
    """A statement of reconciled payments for each merchant, written in a folder of its own.

    Folders are named by a hash, as merchants' names may be too long or hold any character.
    """
    run = Reconciliation(spark, folder)
    lines = reports.merchant_statements(reports.cascade(run.outcomes, run.ledger), run.ledger)
    keyed = lines.withColumn("statement", F.md5("merchant")).repartition("statement")
    return write_and_reload(keyed, "merchant_statements", partition_by=["statement"]).select(*lines.columns)


def reconcile_with_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome table with the second pass on: AHAN rows left over are matched to unclaimed
    ledger rows by amount and payer mobile. Its open rows are written by result."""
    run = Reconciliation(spark, folder)
    first_pass = write_and_reload(run.outcomes_read_once(), "outcomes")
    # Not written again: the open rows are few, and the result is read once.
    outcomes = match.with_second_pass(first_pass, run.statements, SECOND_PASS_SOURCE)
    still_open = outcomes.where(F.col("second_pass").isin("ambiguous", "unmatched"))
    write_and_reload(still_open, "second_pass_open", partition_by=["second_pass"])
    return outcomes.select(*match.OUTCOME_COLUMNS, "second_pass")


def reconciliation_report_run(spark: SparkSession, folder: str, second_pass: bool = False) -> DataFrame:
    """The figures of every report in one table, from one run; each report is also written."""
    run = Reconciliation(spark, folder, keep_rows=True, second_pass=SECOND_PASS_SOURCE if second_pass else None)
    outcomes = run.outcomes
    reconciled = write_and_reload(results.union_reconciled(outcomes), "reconciled")
    written = {
        name: write_and_reload(report, name)
        for name, report in {
            "partner_report": reports.partner_report(outcomes, run.inputs.partners()),
            "cleaning_summary": _cleaning_summary(run),
            "ledger_coverage": reports.ledger_coverage(results.union_ledger_mapped(outcomes), outcomes, run.ledger),
            "category_totals": reports.category_totals(reconciled, outcomes),
            "residual_by_status": results.residual_by_status(outcomes),
            "merchant_summary": reports.merchant_summary(reconciled),
            "merchant_summary_by_source": reports.merchant_summary_by_source(reconciled, outcomes),
        }.items()
    }
    return reports.all_figures(written)


def union_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Status conflicts and statement-unmatched rows of every source, repeats kept."""
    return results.union_exceptions(Reconciliation(spark, folder).outcomes)


def union_ledger_mapped(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ledger-side matched rows and ledger non-success rows."""
    return results.union_ledger_mapped(Reconciliation(spark, folder).outcomes)


def amount_mismatch_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Amount mismatches with both amounts, their difference and who later claimed the ledger row."""
    return reports.amount_mismatch_detail(Reconciliation(spark, folder).outcomes)


def double_claimed_references(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger references claimed with an agreeing amount by more than one partner."""
    pairs = _pairs(Reconciliation(spark, folder)).where(F.col("amount_ok"))
    return reports.double_claims(pairs.select("reference", "source", "priority"))


def file_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per statement file, cleaned rows by reconciliation outcome."""
    return reports.file_outcome_summary(Reconciliation(spark, folder).outcomes)


def daily_reconciliation_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and money per partner, statement day and outcome."""
    return reports.daily_trend(Reconciliation(spark, folder).outcomes)


def unmatched_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Unclaimed ledger rows aged by days since payment."""
    run = Reconciliation(spark, folder)
    return reports.unmatched_aging(run.outcomes, run.ledger)


def merchant_exception_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant, money and rows unclaimed or in status conflict."""
    return reports.merchant_exposure(Reconciliation(spark, folder).outcomes)


def top_unmatched_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 merchants with the most unclaimed ledger money."""
    return reports.top_unmatched_merchants(reports.merchant_exposure(Reconciliation(spark, folder).outcomes))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount percentiles per source and outcome."""
    return reports.amount_quantiles(Reconciliation(spark, folder).outcomes)


def _unmatched_statements(run: Reconciliation, source: str) -> DataFrame:
    """A partner's cleaned statement rows that the cascade left without a ledger row."""
    left = run.outcomes.where((F.col("source") == source) & (F.col("outcome") == match.STATEMENT_UNMATCHED))
    rows = run.statements.where(F.col("source") == source)
    return rows.join(left.select(F.col("row_key").alias("dedup_key")), "dedup_key", "left_semi")


def composite_key_match(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched AHAN statement rows against the final ledger residual on (amount, payer mobile)."""
    run = Reconciliation(spark, folder)
    residual = results.ledger_residual(run.outcomes)
    ahan = _unmatched_statements(run, "AHAN")
    return match.composite_key_match(residual, ahan)



def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned ledger written as CSV (header, byte-order mark) and read back as text."""
    ledger = Reconciliation(spark, folder).ledger.select(*clean.LEDGER_COLUMNS)
    path = new_table_path(spark, "clean_ledger_csv")
    write_csv(ledger, path)
    return read_csv(spark, path)


def summary_export(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled rows and per-source merchant totals written as folders partitioned by
    dataset and source; returns rows and money written per partition."""
    outcomes = Reconciliation(spark, folder).outcomes
    reconciled = results.union_reconciled(outcomes)
    totals = reports.merchant_summary_by_source(reconciled, outcomes)
    reconciled = reconciled.withColumn("dataset", F.lit("reconciled"))
    written_rec = write_and_reload(reconciled, "reconciled_rows", partition_by=["dataset", "source"]).select(
        F.lit("reconciled_rows").alias("table"), "dataset", "source", F.col("amount"), F.lit(False).alias("is_total")
    )
    written_tot = write_and_reload(totals, "merchant_totals", partition_by=["dataset", "source"]).select(
        F.lit("merchant_totals").alias("table"), "dataset", "source", "amount", "is_total"
    )
    return (
        written_rec.unionByName(written_tot)
        .groupBy("table", "dataset", "source")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(~F.col("is_total"), F.col("amount"))), F.lit(0)).cast("decimal(38,4)").alias("amount"),
        )
    )


def repeat_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger payments repeating another payment's payer, amount and day."""
    return reports.repeat_payments(Reconciliation(spark, folder).ledger)


def settlement_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner and statement day, reported money against matched ledger money."""
    return reports.settlement_variance(Reconciliation(spark, folder).outcomes)


def statement_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Statement rows no ledger row was left to match (amount mismatches excluded), on
    the statement's own fields; rows blank in every data column are dropped."""
    rows = results.statement_view(Reconciliation(spark, folder).outcomes, (match.STATEMENT_UNMATCHED,))
    return rows.select("reference", "txn_ts", "amount", "status", "source")


def composite_key_residual(spark: SparkSession, folder: str) -> DataFrame:
    """Unclaimed ledger rows left after removing those the composite (amount, payer
    mobile) match pairs one-to-one with an AHAN statement row."""
    run = Reconciliation(spark, folder)
    residual = results.ledger_residual(run.outcomes)
    ahan = _unmatched_statements(run, "AHAN")
    matched = match.composite_key_match(residual, ahan).where(F.col("match") == "matched")
    return residual.join(
        matched.select(F.col("ledger_reference").alias("reference")), "reference", "left_anti"
    )
