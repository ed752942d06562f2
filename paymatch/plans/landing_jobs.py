"""Named jobs over a landing folder of raw partner files (text lines and worksheets)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.functions.normalize import normalize_token
from paymatch.operators import clean, match, quality, reports, schema_match
from paymatch.plans.run import Reconciliation
from paymatch.sources.landing import LandingScan
from paymatch.sources.routing import LEDGER, UNKNOWN, PartnerList
from paymatch.sources.tables import Inputs, write_and_reload


def scan(spark: SparkSession, folder: str) -> LandingScan:
    inputs = Inputs(spark, folder)
    return LandingScan(inputs.landing_lines(), inputs.workbook_rows(), PartnerList.from_table(inputs.partners()))


def delimiter_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Each text file's delimiter, picked from a sample of its start."""
    return scan(spark, folder).delimiters


def header_row_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Each text file's header line below any preamble (0-based) and its mapping score."""
    return scan(spark, folder).header_rows


def sheet_header_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Each worksheet's header row within its first 25 rows (0-based)."""
    return scan(spark, folder).sheet_header_rows


def delimited_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Header-named cells of every accepted data line of every text file."""
    return scan(spark, folder).text_cells


def malformed_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines with more cells than their header, written to a quarantine table."""
    return write_and_reload(scan(spark, folder).quarantine, "quarantine")


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Header-named cells of every data row of each workbook's first sheet."""
    return scan(spark, folder).sheet_cells


def header_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Header cells of every text file and workbook, in position order."""
    return scan(spark, folder).catalogue


def ingest_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the landing folder: partner, format, layout and row counts per file.

    Writes the manifest, the quarantined rows and the parsed cells (in one folder
    for each layout, the headers in their order) to the shared folder.
    """
    s = scan(spark, folder)
    write_and_reload(s.quarantine, "quarantine")
    headers = F.transform(F.sort_array(F.collect_list(F.struct("position", "header"))), lambda h: h["header"])
    layouts = s.catalogue.groupBy("file_name").agg(F.md5(F.to_json(headers)).alias("layout"))
    write_and_reload(s.cells.join(layouts, "file_name"), "landing_cells", partition_by=["layout"])
    return write_and_reload(s.manifest, "manifest")


# ------------------------------------------------------------- header mapping


def normalize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Comparison token of every distinct header text."""
    headers = scan(spark, folder).catalogue.select("header").distinct()
    return headers.select("header", normalize_token(F.col("header")).alias("token"))


def header_rule_match(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical field each distinct header gets from the ordered substring rules."""
    fields = schema_match.header_fields(scan(spark, folder).catalogue)
    return fields.select("header", F.col("rule_field").alias("field"))


def header_fuzzy_match(spark: SparkSession, folder: str) -> DataFrame:
    """Best-scoring field label of each distinct header, kept when the score reaches 80."""
    fields = schema_match.header_fields(scan(spark, folder).catalogue)
    return fields.select("header", F.col("fuzzy_field").alias("field"), F.col("best_score").cast("double"))


def schema_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """At most one header per canonical field for every file."""
    return schema_match.schema_mapping(scan(spark, folder).catalogue)


def header_alias_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Named partner columns found in each file."""
    return schema_match.alias_lookup(scan(spark, folder).catalogue)


# Named columns each source supplies for a canonical field, as in statement
# cleaning; None means the field is always supplied (PPT status).
SUPPLIED_FIELDS = (
    (LEDGER, "amount", "Posted To Provider Amount"),
    ("MTN", "reference", "External id"), ("MTN", "date", "Date"), ("MTN", "amount", "Amount"),
    ("DD", "reference", "External id"), ("DD", "date", "Date"), ("DD", "amount", "Amount"),
    ("PPT", "reference", "Merchant Ref.Code"), ("PPT", "reference", "Merchant Ref Code"),
    ("PPT", "amount", "Invoice Amount"), ("PPT", "status", None),
    ("WESTOM", "reference", "MERCHANT_REFERENCE_CODE"), ("EP", "reference", "MERCHANT_REFERENCE_CODE"),
    ("TELECEL", "reference", "Details"), ("TELECEL", "date", "Completion Time"), ("TELECEL", "amount", "Paid In"),
)


def file_role(partners: PartnerList):
    """Partner of a landing file; unrouted files named like a ledger export are the ledger."""
    routed = partners.route(F.col("file_name"))
    return F.when((routed == UNKNOWN) & F.lower(F.col("file_name")).contains("ledger"), F.lit(LEDGER)).otherwise(routed)


def diagnostics(s: LandingScan) -> DataFrame:
    catalogue = s.catalogue
    mapping = schema_match.schema_mapping(catalogue)
    aliases = schema_match.alias_lookup(catalogue)
    spark = catalogue.sparkSession
    supplies = spark.createDataFrame(list(SUPPLIED_FIELDS), "role string, field string, alias string")
    files = catalogue.groupBy("file_name").agg(
        F.sort_array(F.collect_list(F.struct("position", "header"))).alias("_h")
    ).withColumn("role", file_role(s.partners))
    named = (
        files.select("file_name", "role")
        .join(F.broadcast(supplies.where(F.col("alias").isNotNull())), "role")
        .join(aliases.select("file_name", "alias"), ["file_name", "alias"], "left_semi")
        .select("file_name", "field")
    )
    always = files.select("file_name", "role").join(
        F.broadcast(supplies.where(F.col("alias").isNull())), "role"
    ).select("file_name", "field")
    supplied = named.unionByName(always).groupBy("file_name").agg(F.collect_set("field").alias("_supplied"))
    mapped = mapping.groupBy("file_name").agg(
        F.sort_array(F.collect_list(F.concat(F.col("field"), F.lit("="), F.col("header")))).alias("mapped"),
        F.collect_set("field").alias("_fields"),
    )
    all_fields = F.array(*[F.lit(f) for f in schema_match.FIELDS])
    out = files.join(mapped, "file_name", "left").join(supplied, "file_name", "left")
    fields = F.coalesce(F.col("_fields"), F.array().cast("array<string>"))
    given = F.coalesce(F.col("_supplied"), F.array().cast("array<string>"))
    before = F.filter(all_fields, lambda f: ~F.array_contains(fields, f))
    return out.select(
        "file_name",
        F.transform("_h", lambda h: h["header"]).alias("headers"),
        F.coalesce(F.col("mapped"), F.array().cast("array<string>")).alias("mapped"),
        before.alias("missing_before"),
        F.filter(before, lambda f: ~F.array_contains(given, f)).alias("missing_after"),
        "role",
    )


def schema_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: headers seen, mapping chosen, and canonical fields missing before and
    after the file's partner supplies its named columns."""
    return diagnostics(scan(spark, folder)).drop("role")


def canonical_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed row with the six canonical columns taken from its file's mapping."""
    s = scan(spark, folder)
    tags = schema_match.schema_mapping(s.catalogue).select("file_name", "position", F.col("field").alias("tag"))
    names = {"reference": "reference", "date": "txn_date", "amount": "amount", "status": "status",
             "merchant": "merchant_ref", "mobile": "payer_mobile"}
    return _with_tagged_cells(s.rows, tags, names).select("file_name", "row_no", *names.values(), "raw")


def _with_tagged_cells(rows: DataFrame, tags: DataFrame, names: dict[str, str]) -> DataFrame:
    """Add to each row one column for each tag: the cell at the position that its file has for it, or null."""
    places = tags.groupBy("file_name").agg(*[F.min(F.when(F.col("tag") == t, F.col("position"))).alias(f"_at_{c}") for t, c in names.items()])
    return rows.join(places, "file_name", "left").select(*rows.columns, *[F.get("cells", F.col(f"_at_{c}")).alias(c) for c in names.values()])


def quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality alerts of a run over the landing folder and the raw tables."""
    s = scan(spark, folder)
    run = Reconciliation(spark, folder, keep_rows=True)
    summary = clean.cleaning_summary(run.cleaned.all_rows())
    return quality.quality_alerts(s.manifest, diagnostics(s), summary, run.ledger, run.inputs.partners())


# ------------------------------------------------------ full run from the folder

# Named columns read from landing files besides the partner columns: the ledger's
# merchant name and its gateway code under the header spellings seen in exports.
LEDGER_ALIASES = ("Merchant", "Payment Gateway Ref. Code", "Payment Gateway Ref Code", "Payment Gateway Ref", "Gateway Ref Code")
ALL_ALIASES = schema_match.PLAIN_ALIASES + LEDGER_ALIASES
FIELD_COLUMNS = {f: f"f_{f}" for f in schema_match.FIELDS}


_ALIAS_COLUMNS = {a: f"a_{i}" for i, a in enumerate((*ALL_ALIASES, *schema_match.SUFFIX_ALIASES))}


def _alias_col(alias: str) -> str:
    """Column holding a named partner column's value (one column per alias name)."""
    return _ALIAS_COLUMNS[alias]


def landing_rows(s: LandingScan) -> DataFrame:
    """One row per parsed landing row with its canonical fields (f_*), the values of
    named partner columns (a_*), the names the file has, and the file's role."""
    mapping = schema_match.schema_mapping(s.catalogue).select(
        "file_name", "position", F.concat(F.lit("f:"), F.col("field")).alias("tag")
    )
    aliases = schema_match.alias_lookup(s.catalogue, ALL_ALIASES, schema_match.SUFFIX_ALIASES)
    tags = mapping.unionByName(aliases.select("file_name", "position", F.concat(F.lit("a:"), F.col("alias")).alias("tag")))
    present = aliases.groupBy("file_name").agg(F.collect_set("alias").alias("aliases"))
    wanted = {f"f:{f}": c for f, c in FIELD_COLUMNS.items()} | {f"a:{a}": c for a, c in _ALIAS_COLUMNS.items()}
    rows = _with_tagged_cells(s.rows.select("file_name", "row_no", "cells"), tags, wanted).drop("cells")
    return rows.join(present, "file_name", "left").withColumn("role", file_role(s.partners))


def _has(alias: str):
    return F.coalesce(F.array_contains("aliases", alias), F.lit(False))


def _named(alias: str, otherwise):
    """A named column replaces the automatic one for the whole file, nulls included."""
    return F.when(_has(alias), F.col(_alias_col(alias))).otherwise(otherwise)


def landing_ledger(rows: DataFrame) -> DataFrame:
    """Ledger files of the folder in the ledger export layout."""
    gateway = F.coalesce(*[F.when(_has(a), F.col(_alias_col(a))) for a in LEDGER_ALIASES[1:]])
    return rows.where(F.col("role") == "LEDGER").select(
        "file_name",
        F.col("row_no").cast("bigint"),
        F.col("f_reference").alias("reference_no"),
        F.col("f_date").alias("transaction_date"),
        F.col("f_amount").alias("transacted_amount"),
        _named("Posted To Provider Amount", F.col("f_amount")).alias("posted_to_provider_amount"),
        F.col("f_status").alias("status"),
        F.col("f_merchant").alias("merchant_ref_code"),
        F.col("f_mobile").alias("payer_mobile"),
        F.col(_alias_col("Merchant")).alias("merchant"),
        gateway.alias("payment_gateway_ref_code"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
    )


def landing_statements(rows: DataFrame) -> DataFrame:
    """Partner files of the folder in the statement staging layout, with each partner's
    named columns replacing the automatic mapping and whole-file fallbacks applied."""
    role = F.col("role")
    ref = F.col("f_reference")
    ref = F.when(role.isin("MTN", "DD"), _named("External id", ref)).otherwise(ref)
    ref = F.when(
        role == "PPT", _named("Merchant Ref.Code", _named("Merchant Ref Code", F.col("f_reference")))
    ).otherwise(ref)
    ref = F.when(role.isin("WESTOM", "EP"), _named("MERCHANT_REFERENCE_CODE", F.col("f_reference"))).otherwise(ref)
    date = F.col("f_date")
    date = F.when(role.isin("MTN", "DD"), _named("Date", date)).otherwise(date)
    date = F.when(role == "TELECEL", _named("Completion Time", F.col("f_date"))).otherwise(date)
    amount = F.col("f_amount")
    amount = F.when(role.isin("MTN", "DD"), _named("Amount", amount)).otherwise(amount)
    amount = F.when(role == "PPT", _named("Invoice Amount", F.col("f_amount"))).otherwise(amount)
    amount = F.when(role == "TELECEL", _named("Paid In", F.col("f_amount"))).otherwise(amount)
    stmts = rows.where(role != "LEDGER").withColumns(
        {"_ref": ref, "_date": date, "_amount": amount}
    )
    has_merchant = stmts.groupBy("file_name").agg(F.max(F.col("f_merchant").isNotNull()).alias("_has_merchant"))
    stmts = stmts.join(has_merchant, "file_name", "left")
    fallback = F.when(_has("Trans.ID"), F.col(_alias_col("Trans.ID"))).otherwise(F.col("_ref"))
    keyed_by_receipt = (role == "TELECEL") & _has("Receipt No.")
    return stmts.select(
        F.when(keyed_by_receipt, F.lit("telecel_statement")).otherwise(F.lit("landing")).alias("table_name"),
        "file_name",
        F.col("row_no").cast("bigint"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
        F.col("_ref").alias("ref_raw"),
        F.col("_date").alias("date_raw"),
        F.col("_amount").alias("amount_raw"),
        F.col("f_status").alias("status_raw"),
        (role == "PPT").alias("status_forced"),
        F.when(F.col("_has_merchant"), F.col("f_merchant")).otherwise(fallback).alias("merchant_ref"),
        F.col("f_mobile").alias("payer_mobile"),
        F.when(role == "TELECEL", F.col(_alias_col("Details"))).alias("details"),
        F.when(keyed_by_receipt, F.col(_alias_col("Receipt No."))).alias("receipt_raw"),
        F.when(_has("Interpay Ref No"), F.col(_alias_col("Interpay Ref No"))).alias("gateway_raw"),
    )


def reconcile_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Full run from the raw landing files: route, detect layouts, parse, map headers,
    clean, reconcile the partner files against the ledger files, and report payments
    and money per partner and outcome."""
    s = scan(spark, folder)
    rows = write_and_reload(landing_rows(s), "landing_rows")
    ledger = write_and_reload(clean.clean_ledger_rows(clean.ledger_rows(landing_ledger(rows))), "landing_clean_ledger")
    lookup = clean.gateway_lookup(ledger)
    typed = clean.statement_rows_from_staged(landing_statements(rows), s.partners, lookup)
    statements = write_and_reload(clean.clean_statement_rows(typed), "landing_clean_statements")
    outcomes = write_and_reload(match.outcome_table(statements, ledger), "landing_outcomes")
    return reports.headline(outcomes)
