"""Delivered text files of partners and ledger, read from a folder into the raw table layouts.

Spark reads the files in parallel, large ones in several parts. A line's place in its file
follows from the counts of the parts before it, so no file has to pass through one task. A
line break within quotes belongs to its cell: an odd number of quotes opens or closes such
a record, and only the lines of these records are regrouped.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymatch.operators.profiles import PROFILES
from paymatch.sources.landing import LandingScan
from paymatch.sources.routing import LEDGER, UNKNOWN, PartnerList
from paymatch.sources.tables import LEDGER_TABLE, PARTNERS, STATEMENT_TABLES, Inputs, write_and_reload

LEDGER_COLUMNS = (
    "reference_no", "transaction_date", "posted_to_provider_amount", "status", "merchant_ref_code",
    "payer_mobile", "merchant", "payment_gateway_ref_code",
)
UNKNOWN_PARTNER = "unknown partner"
MISSING_COLUMNS = "columns missing"


def raw_columns(table: str) -> tuple[str, ...]:
    """Columns of a raw table that the reconciliation reads."""
    if table == LEDGER_TABLE:
        return LEDGER_COLUMNS
    p = PROFILES[table]
    named = (p.reference, p.date, p.amount, p.status, p.merchant, p.merchant_fallback, p.mobile, p.details, p.receipt, p.gateway)
    return tuple(dict.fromkeys(c for c in named if c))


def column_name(header: Column) -> Column:
    """Raw column of a header: 'Merchant Ref.Code' becomes merchant_ref_code."""
    return F.btrim(F.regexp_replace(F.lower(header), "[^a-z0-9]+", "_"), F.lit("_"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all text files of a folder: file_name, line_no (of its first line) and line."""
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    lines = write_and_reload(lines, "delivered_text")
    parts = lines.groupBy("file_name", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file_name", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = lines.join(parts, ["file_name", "part"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")

    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    in_order = Window.partitionBy("file_name").orderBy("line_no")
    odd = numbered.where(quotes % 2 == 1).select(
        "file_name", "line_no", F.row_number().over(in_order).alias("k"), F.lead("line_no").over(in_order).alias("last")
    )
    broken = odd.where((F.col("k") % 2 == 1) & F.col("last").isNotNull())
    broken = broken.select("file_name", F.col("line_no").alias("record"), F.explode(F.sequence("line_no", "last")).alias("line_no"))
    joined = numbered.join(broken, ["file_name", "line_no"], "left")
    pieces = joined.where("record is not null").groupBy("file_name", "record").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda p: p["line"]), "\n").alias("line")
    )
    whole = joined.where("record is null").select("file_name", "line_no", "line")
    return whole.unionByName(pieces.withColumnRenamed("record", "line_no")).withColumn(
        "line", F.regexp_replace("line", "\r\\z", "")
    )


@dataclass(frozen=True)
class DeliveredFiles(Inputs):
    """The raw tables of a reconciliation, parsed from a folder of delivered files.

    A file whose name contains 'ledger' is a ledger export; others belong to the partner in
    their name. Headers are found by name below any preamble. ``row_no`` is the line of a row
    in its file; when files were loaded is unknown. Empty cells are null, all other text is as delivered.
    """

    partner_list: DataFrame = field(kw_only=True)

    @cached_property
    def _scan(self) -> LandingScan:
        lines = write_and_reload(read_lines(self.spark, self.folder), "delivered_lines")
        sheets = self.spark.createDataFrame([], "file_name string, sheet_name string, sheet_index int, row_no bigint, cells array<string>")
        return LandingScan(lines, sheets, PartnerList.from_table(self.partner_list))

    @cached_property
    def _layouts(self) -> DataFrame:
        """Per parsed file its raw table, and whether its header has the columns of that table."""
        source = self._scan.partners.route(F.col("file_name"))
        table = F.when(F.lower("file_name").contains("ledger"), F.lit(LEDGER_TABLE))
        for p in self._scan.partners.partners:
            table = table.when(source == p.source, F.lit(p.statement_table))
        names = F.transform("headers", column_name)
        complete = F.lit(False)
        for t in (LEDGER_TABLE, *STATEMENT_TABLES):
            wanted = F.array(*map(F.lit, raw_columns(t)))
            complete = F.when(F.col("tbl") == t, F.size(F.array_except(wanted, names)) == 0).otherwise(complete)
        layouts = self._scan.layouts.select("file_name", table.alias("tbl"), "headers")
        return write_and_reload(layouts.select("file_name", "tbl", names.alias("names"), complete.alias("complete")), "delivered_layouts")

    @cached_property
    def manifest(self) -> DataFrame:
        """One row per file: partner, format, delimiter, header line, row counts, and why it was
        skipped. A ledger file that cannot be read stops the run."""
        ledger = F.lower("file_name").contains("ledger")
        known = self._layouts.select("file_name", "tbl", "complete")
        files = self._scan.manifest.join(known, "file_name", "left").withColumn("source", F.when(ledger, LEDGER).otherwise(F.col("source")))
        error = F.coalesce(
            "error",
            F.when(F.col("source") == UNKNOWN, F.lit(UNKNOWN_PARTNER)),
            F.when(~F.coalesce("complete", F.lit(False)), F.lit(MISSING_COLUMNS)),
        )
        files = write_and_reload(files.withColumn("error", error).drop("tbl", "complete"), "delivered_manifest")
        unread = files.where(ledger & F.col("error").isNotNull()).select("file_name", "error").first()
        if unread:
            raise ValueError(f"ledger file {unread.file_name} cannot be read: {unread.error}")
        return files

    @cached_property
    def _rows(self) -> DataFrame:
        """Accepted data rows of all readable files, with their cells still in a list."""
        rows = self._scan.data_lines.where(~F.col("blank") & ~F.col("malformed"))
        readable = self._layouts.where("complete")
        rows = rows.select("file_name", F.col("line_no").alias("row_no"), "cells").join(readable, "file_name")
        return write_and_reload(rows.drop("complete"), "delivered_rows", partition_by=["tbl"])

    @property
    def quarantine(self) -> DataFrame:
        """Data lines with more cells than their header."""
        return self._scan.quarantine

    def table(self, name: str) -> DataFrame:
        if name == PARTNERS:
            return self.partner_list
        cell = lambda c: F.nullif(F.get("cells", (F.array_position("names", F.lit(c)) - 1).cast("int")), F.lit(""))
        return self._rows.where(F.col("tbl") == name).select(
            "file_name", "row_no", F.lit(None).cast("timestamp_ntz").alias("loaded_at"), *(cell(c).alias(c) for c in raw_columns(name))
        )
