"""Reading a landing folder of partner files whose layout is not known in advance.

Text files arrive as physical lines ``(file_name, line_no, line)`` and workbooks
as worksheet rows ``(file_name, sheet_name, sheet_index, row_no, cells)``. For
every file at once this module detects the delimiter and the header line below
any title or period lines, splits rows into header-named cells honouring
quotes, and quarantines rows wider than their header.

Detection only looks at the start of each file (the first 2,000 characters for
the delimiter, 50 lines or 25 worksheet rows for the header), so the windows it
uses are bounded per file however large the file is. Per-file layouts are one
row per file and reach the rows by a join that adaptive execution broadcasts
when small.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymatch.functions.normalize import strip_space
from paymatch.operators.schema_match import mapped_field_count
from paymatch.sources.routing import PartnerList
from paymatch.sources.tables import write_and_reload

BOM = "\ufeff"
SAMPLE_CHARS = 2000  # characters of a text file sampled for its delimiter
HEADER_SEARCH_LINES = 50  # lines of a text file searched for its header
SHEET_HEADER_ROWS = 25  # worksheet rows searched for the header
# Candidate delimiters, in tie-break order: tab, comma, semicolon, pipe.
DELIMITERS = ("\t", ",", ";", "|")
DEFAULT_DELIMITER = ","
RECEIPT_MARKERS = ("receipt no.", "completion time")
UNSUPPORTED = "unsupported format"

# A cell in double quotes, with quotes inside doubled; no backtracking, whatever its length.
_QUOTED = r'"(?:[^"]++|"")*+"'


def file_format(file_name: Column) -> Column:
    name = F.lower(file_name)
    return F.when(name.endswith(".csv"), F.lit("csv")).when(name.endswith(".xlsx"), F.lit("xlsx"))


def _trim(c: Column) -> Column:
    return strip_space(c)


def _escape(d: str) -> str:
    return "\\t" if d == "\t" else ("\\" + d if d in "|.^$*+?()[]{}\\" else d)


def split_cells(text: Column, delimiter: Column, quote_aware: bool) -> Column:
    """Split on the row's delimiter; when quote-aware, cells may be in double quotes,
    which are removed and may enclose delimiters. A quote elsewhere in a cell is text.

    The quote-aware form puts a delimiter before the line, so that every cell is one
    match of a delimiter and what follows it, found in one pass over the line.
    """
    expr = F.lit(None).cast("array<string>")
    for d in reversed(DELIMITERS):
        e = _escape(d)
        if quote_aware:
            cell = rf"{e}({_QUOTED}(?={e}|\z)|[^{e}]*+)"
            cells = F.regexp_extract_all(F.concat(F.lit(d), text), F.lit(cell), F.lit(1))
        else:
            cells = F.split(text, e)
        expr = F.when(delimiter == F.lit(d), cells).otherwise(expr)
    if not quote_aware:
        return expr
    return F.transform(
        expr,
        lambda c: F.when(
            c.rlike(rf"\A{_QUOTED}\z"), F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(c),
    )


def _dedupe_names(names: DataFrame, group: list[str]) -> DataFrame:
    """Repeated header texts get '.1', '.2' suffixes in position order."""
    nth = F.row_number().over(Window.partitionBy(*group, "header").orderBy("position")) - 1
    return names.withColumn(
        "header", F.when(nth > 0, F.concat(F.col("header"), F.lit("."), nth.cast("string"))).otherwise(F.col("header"))
    )


class LandingScan:
    """Detection and parsing of every file in a landing folder; stages build lazily."""

    def __init__(self, lines: DataFrame, workbook_rows: DataFrame, partners: PartnerList, persist: bool = True):
        self.raw_lines = lines
        self.workbook_rows = workbook_rows
        self.partners = partners
        self.persist = persist

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Per-file layout tables are small and feed many branches: write them once."""
        return write_and_reload(df, name) if self.persist else df

    # ------------------------------------------------------------ text files

    @cached_property
    def lines(self) -> DataFrame:
        """Lines of .csv files with a leading byte-order mark removed and a blank flag."""
        csv = self.raw_lines.where(file_format(F.col("file_name")) == "csv")
        text = F.when(F.col("line_no") == 1, F.regexp_replace(F.col("line"), "^" + BOM, "")).otherwise(F.col("line"))
        return csv.select(
            "file_name",
            F.col("line_no").cast("bigint").alias("line_no"),
            "line",
            text.alias("text"),
            (_trim(text) == "").alias("blank"),
        )

    @cached_property
    def delimiters(self) -> DataFrame:
        """Per .csv file: the most frequent delimiter in its first 2,000 characters."""
        head = self.lines.where(F.col("line_no") <= SAMPLE_CHARS)
        before = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
        start = F.coalesce(F.sum(F.length("text") + 1).over(before), F.lit(0))
        piece = head.withColumn("_start", start).withColumn(
            "_piece",
            F.substring(F.col("text"), 1, F.greatest(F.least(F.length("text"), F.lit(SAMPLE_CHARS) - F.col("_start")), F.lit(0))),
        )
        counts = piece.groupBy("file_name").agg(
            *[
                F.sum(F.length("_piece") - F.length(F.replace(F.col("_piece"), F.lit(d), F.lit("")))).alias(f"_n{i}")
                for i, d in enumerate(DELIMITERS)
            ]
        )
        best = F.greatest(*[F.col(f"_n{i}") for i in range(len(DELIMITERS))])
        choice = F.lit(DEFAULT_DELIMITER)
        for i, d in reversed(list(enumerate(DELIMITERS))):
            choice = F.when(F.col(f"_n{i}") == best, F.lit(d)).otherwise(choice)
        out = counts.select(
            "file_name",
            F.when(best > 0, choice).otherwise(F.lit(DEFAULT_DELIMITER)).alias("delimiter"),
            best.cast("int").alias("n_delim"),
        )
        return self._keep(out, "delimiters")

    @cached_property
    def header_rows(self) -> DataFrame:
        """Per .csv file: the 0-based header line and its mapping score."""
        cand = self.lines.where((F.col("line_no") <= HEADER_SEARCH_LINES) & ~F.col("blank")).join(
            self.delimiters, "file_name"
        )
        lowered = F.lower(F.col("text"))
        cand = cand.withColumns(
            {
                "_receipt": lowered.contains(RECEIPT_MARKERS[0]) & lowered.contains(RECEIPT_MARKERS[1]),
                "_cells": F.transform(split_cells(F.col("text"), F.col("delimiter"), False), _trim),
            }
        ).withColumn("_nonempty", F.size(F.filter("_cells", lambda c: c != "")))
        cells = cand.select("file_name", "line_no", F.explode("_cells").alias("header"))
        scores = mapped_field_count(cells, ["file_name", "line_no"])
        scored = cand.join(scores, ["file_name", "line_no"], "left").withColumn(
            "score", F.coalesce(F.col("score"), F.lit(0))
        )
        per_file = scored.groupBy("file_name").agg(
            F.min(F.when(F.col("_receipt"), F.col("line_no"))).alias("_receipt_line"),
            F.max(
                F.when(
                    F.col("_nonempty") >= 2,
                    F.struct(F.col("score"), F.col("_nonempty"), (-F.col("line_no")).alias("_neg_line")),
                )
            ).alias("_best"),
        )
        best_line = -F.col("_best._neg_line")
        taken = (F.col("_best.score") >= 2) | (F.col("_best._nonempty") >= 5)
        line = F.coalesce(F.col("_receipt_line"), F.when(taken, best_line), F.lit(1))
        chosen = per_file.select("file_name", line.cast("bigint").alias("line_no"))
        files = self.delimiters.select("file_name")
        chosen = files.join(chosen, "file_name", "left").withColumn("line_no", F.coalesce("line_no", F.lit(1)))
        out = chosen.join(scored.select("file_name", "line_no", "score"), ["file_name", "line_no"], "left").select(
            "file_name",
            (F.col("line_no") - 1).cast("int").alias("header_row"),
            F.coalesce(F.col("score"), F.lit(0)).cast("int").alias("score"),
        )
        return self._keep(out, "header_rows")

    @cached_property
    def text_layouts(self) -> DataFrame:
        """Per .csv file: delimiter, header row and header cells (trimmed, '.N' suffixes on repeats)."""
        header_line = self.lines.join(self.header_rows, "file_name").where(
            F.col("line_no") == F.col("header_row") + 1
        )
        header_line = header_line.join(self.delimiters, "file_name")
        cells = header_line.select(
            "file_name",
            F.posexplode(split_cells(F.col("text"), F.col("delimiter"), True)).alias("position", "cell"),
        ).select("file_name", "position", F.regexp_replace(_trim(F.col("cell")), BOM, "").alias("header"))
        out = cells
        return self._keep(out, "text_headers")

    @cached_property
    def text_catalogue(self) -> DataFrame:
        return self.text_layouts.select("file_name", F.col("position").cast("int"), "header")

    @cached_property
    def layouts(self) -> DataFrame:
        """One row per .csv file: delimiter, header row, header count and suffixed header names."""
        named = _dedupe_names(self.text_layouts, ["file_name"])
        headers = named.groupBy("file_name").agg(
            F.sort_array(F.collect_list(F.struct("position", "header"))).alias("_h")
        )
        out = (
            self.delimiters.join(self.header_rows, "file_name")
            .join(headers, "file_name", "left")
            .select(
                "file_name",
                "delimiter",
                "header_row",
                F.transform("_h", lambda s: s["header"]).alias("headers"),
                F.coalesce(F.size("_h"), F.lit(0)).alias("n_header"),
            )
        )
        return self._keep(out, "text_layouts")

    @cached_property
    def data_lines(self) -> DataFrame:
        """Lines after each file's header with quote-aware cells and a malformed flag."""
        lines = self.lines.join(self.layouts, "file_name").where(F.col("line_no") > F.col("header_row") + 1)
        cells = split_cells(F.col("text"), F.col("delimiter"), True)
        return lines.withColumn("cells", F.when(~F.col("blank"), cells)).withColumns(
            {
                "n_cells": F.size("cells"),
                "malformed": ~F.col("blank") & (F.size("cells") > F.col("n_header")),
            }
        )

    @cached_property
    def quarantine(self) -> DataFrame:
        """Data lines with more cells than the header."""
        return self.data_lines.where(F.col("malformed")).select(
            "file_name", "line_no", F.col("n_cells").cast("int"), F.col("n_header").cast("int"), "line"
        )

    @cached_property
    def accepted_lines(self) -> DataFrame:
        return self.data_lines.where(~F.col("blank") & ~F.col("malformed") & (F.col("n_header") > 0))

    @cached_property
    def text_cells(self) -> DataFrame:
        """One row per header position of each accepted data line; missing cells are null."""
        return self.accepted_lines.select(
            "file_name",
            "line_no",
            F.posexplode("headers").alias("position", "header"),
            "cells",
        ).select("file_name", "line_no", F.col("position").cast("int"), "header", F.get("cells", F.col("position")).alias("value"))

    # -------------------------------------------------------------- workbooks

    @cached_property
    def sheet_header_rows(self) -> DataFrame:
        """Per worksheet: the 0-based header row found in its first 25 rows."""
        rows = self.workbook_rows.where(F.col("row_no") <= SHEET_HEADER_ROWS).withColumn(
            "_values", F.filter("cells", lambda c: c.isNotNull())
        )
        rows = rows.where(F.size("_values") > 0).withColumn(
            "_nonblank", F.size(F.filter("_values", lambda c: _trim(c) != ""))
        )
        cells = rows.select("file_name", "sheet_name", "row_no", F.explode("_values").alias("header"))
        scores = mapped_field_count(cells, ["file_name", "sheet_name", "row_no"])
        scored = rows.join(scores, ["file_name", "sheet_name", "row_no"], "left").withColumn(
            "score", F.coalesce(F.col("score"), F.lit(0))
        )
        best = scored.groupBy("file_name", "sheet_name").agg(
            F.max(F.struct("score", "_nonblank", (-F.col("row_no")).alias("_neg_row"))).alias("_best")
        )
        taken = (F.col("_best.score") >= 2) | (F.col("_best._nonblank") >= 5)
        sheets = self.workbook_rows.select("file_name", "sheet_name").distinct()
        out = sheets.join(best, ["file_name", "sheet_name"], "left").select(
            "file_name",
            "sheet_name",
            F.when(taken, -F.col("_best._neg_row") - 1).otherwise(F.lit(0)).cast("int").alias("header_row"),
        )
        return self._keep(out, "sheet_header_rows")

    @cached_property
    def first_sheets(self) -> DataFrame:
        return self.workbook_rows.where(F.col("sheet_index") == 0).where(
            file_format(F.col("file_name")) == "xlsx"
        )

    @cached_property
    def sheet_layouts(self) -> DataFrame:
        """Per workbook (first sheet): header row and the header row's cells."""
        heads = self.sheet_header_rows.join(
            self.first_sheets.select("file_name", "sheet_name").distinct(), ["file_name", "sheet_name"]
        )
        header_cells = self.first_sheets.join(heads, ["file_name", "sheet_name"]).where(
            F.col("row_no") == F.col("header_row") + 1
        )
        out = heads.join(
            header_cells.select("file_name", "sheet_name", F.col("cells").alias("header_cells")),
            ["file_name", "sheet_name"],
            "left",
        )
        return self._keep(out, "sheet_layouts")

    @cached_property
    def sheet_catalogue(self) -> DataFrame:
        cells = self.sheet_layouts.select("file_name", F.posexplode("header_cells").alias("position", "cell"))
        header = F.regexp_replace(_trim(F.col("cell")), BOM, "")
        return cells.where(F.col("cell").isNotNull() & (header != "")).select(
            "file_name", F.col("position").cast("int"), header.alias("header")
        )

    @cached_property
    def sheet_data_rows(self) -> DataFrame:
        rows = self.first_sheets.join(
            self.sheet_layouts.select("file_name", "sheet_name", "header_row", "header_cells"),
            ["file_name", "sheet_name"],
        ).where(F.col("row_no") > F.col("header_row") + 1)
        blank = F.size(F.filter("cells", lambda c: c.isNotNull() & (_trim(c) != ""))) == 0
        return rows.withColumn("blank", blank)

    @cached_property
    def filled_sheet_rows(self) -> DataFrame:
        rows = self.sheet_data_rows.where(F.size(F.filter("cells", lambda c: c.isNotNull())) > 0)
        return rows.select("file_name", F.col("row_no").cast("bigint"), "cells")

    @cached_property
    def sheet_names(self) -> DataFrame:
        """The name of every column of a workbook's first sheet that holds a value."""
        names = self.sheet_layouts.select(
            "file_name", F.posexplode(F.coalesce("header_cells", F.array().cast("array<string>"))).alias("position", "cell")
        )
        last = F.array_max(F.transform("cells", lambda c, k: F.when(c.isNotNull(), k)))
        widest = self.filled_sheet_rows.groupBy("file_name").agg(F.max(last).alias("_w"))
        all_pos = widest.select("file_name", F.explode(F.sequence(F.lit(0), F.col("_w"))).alias("position"))
        named = all_pos.join(names, ["file_name", "position"], "left").select(
            "file_name",
            "position",
            F.when(F.col("cell").isNull(), F.concat(F.lit("Unnamed: "), F.col("position").cast("string")))
            .otherwise(_trim(F.col("cell")))
            .alias("header"),
        )
        return _dedupe_names(named, ["file_name"])

    @cached_property
    def sheet_cells(self) -> DataFrame:
        """One row per non-null cell of each data row of a workbook's first sheet."""
        cells = self.filled_sheet_rows.select("file_name", "row_no", F.posexplode("cells").alias("position", "value"))
        return cells.where(F.col("value").isNotNull()).join(self.sheet_names, ["file_name", "position"]).select(
            "file_name", "row_no", F.col("position").cast("int"), "header", "value"
        )

    # ---------------------------------------------------------------- shared

    @cached_property
    def catalogue(self) -> DataFrame:
        """Header cells of every .csv and .xlsx file, in position order."""
        return self.text_catalogue.unionByName(self.sheet_catalogue)

    @cached_property
    def manifest(self) -> DataFrame:
        """One row per landing file: partner, format, delimiter, header row and row counts."""
        names = self.raw_lines.select("file_name").unionByName(self.workbook_rows.select("file_name")).distinct()
        text_counts = self.data_lines.groupBy("file_name").agg(
            F.count_if(~F.col("blank") & ~F.col("malformed")).alias("data_rows"),
            F.count_if(F.col("blank")).alias("blank_rows"),
            F.count_if(F.col("malformed")).alias("malformed_rows"),
        )
        text = self.layouts.join(text_counts, "file_name", "left").select(
            "file_name", "delimiter", "header_row", "data_rows", "blank_rows", "malformed_rows"
        )
        sheet_counts = self.sheet_data_rows.groupBy("file_name").agg(
            F.count_if(~F.col("blank")).alias("data_rows"), F.count_if(F.col("blank")).alias("blank_rows")
        )
        sheets = self.sheet_layouts.join(sheet_counts, "file_name", "left").select(
            "file_name",
            F.lit(None).cast("string").alias("delimiter"),
            "header_row",
            "data_rows",
            "blank_rows",
            F.lit(0).cast("bigint").alias("malformed_rows"),
        )
        layouts = text.unionByName(sheets)
        fmt = file_format(F.col("file_name"))
        counts = ["data_rows", "blank_rows", "malformed_rows"]
        return names.join(layouts, "file_name", "left").select(
            "file_name",
            self.partners.route(F.col("file_name")).alias("source"),
            fmt.alias("format"),
            "delimiter",
            F.col("header_row").cast("int"),
            *[F.when(fmt.isNotNull(), F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in counts],
            F.when(fmt.isNull(), F.lit(UNSUPPORTED)).alias("error"),
        )

    @cached_property
    def rows(self) -> DataFrame:
        """Every accepted row of text files and workbooks: file_name, row_no, its cells by
        position, and the cells that it has as ``header=value``."""
        text = self.accepted_lines.select(
            "file_name",
            F.col("line_no").alias("row_no"),
            "cells",
            F.transform("headers", lambda h, k: F.concat(h, F.lit("="), F.coalesce(F.get("cells", k), F.lit("")))).alias("raw"),
        )
        names = self.sheet_names.groupBy("file_name").agg(F.sort_array(F.collect_list(F.struct("position", "header")))["header"].alias("headers"))
        named = F.transform("cells", lambda c, k: F.concat(F.get("headers", k), F.lit("="), c))
        sheets = self.filled_sheet_rows.join(names, "file_name")
        return text.unionByName(sheets.select("file_name", "row_no", "cells", F.filter(named, lambda c: c.isNotNull()).alias("raw")))

    @cached_property
    def cells(self) -> DataFrame:
        """Header-named cells of every accepted row of text files and workbooks."""
        return self.text_cells.withColumnRenamed("line_no", "row_no").unionByName(self.sheet_cells)
