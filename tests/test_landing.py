"""Landing-folder detection and parsing on small hand-built files.

The file names, lines and worksheet cells below are made up for the tests; they
mimic partner exports with title lines, blank lines, quoted cells, ragged rows
and a byte-order mark.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paymatch.operators import schema_match
from paymatch.sources.landing import LandingScan, split_cells
from paymatch.sources.routing import Partner, PartnerList

PARTNERS = PartnerList(
    tuple(
        Partner(s, i + 1, r, s.lower(), None)
        for i, (s, r) in enumerate([("MTN", 5), ("TELECEL", 1), ("WESTOM", 7), ("EP", 4), ("PPT", 6), ("DD", 3), ("AHAN", 2)])
    )
    + (Partner("UNKNOWN", 8, 8, None, None),)
)

FILES = {
    "tabs.csv": ["a\tb,c"],
    "none.csv": ["abc", "def"],
    "TELECEL_x.csv": [
        "Telecel statement for May",
        "",
        "Receipt No.,Completion Time,Details,Transaction Status,Paid In",
        "T1,01-05-2024 10:00:00,Payment:RC1,Completed,10.00",
        "   ",
        "T2,01-05-2024 11:00:00,\"Payment:RC2, second\",Failed,11.00",
        "T3,01-05-2024 12:00:00,Payment:RC3",
        "T4,01-05-2024 13:00:00,Payment:RC4,Completed,12.00,extra",
    ],
    "MTN_bom.csv": ["\ufeffId;External id;Date;Status;Amount;MSISDN", "1;RC9;2024-05-01 10:00:00;SUCCESSFUL;5.00;233"],
    "notes.txt": ["whatever"],
}


@pytest.fixture(scope="module")
def landing(spark):
    lines = spark.createDataFrame(
        [(f, i + 1, line) for f, ls in FILES.items() for i, line in enumerate(ls)],
        "file_name string, line_no bigint, line string",
    )
    sheets = spark.createDataFrame(
        [
            ("ep_book.xlsx", "Summary", 0, 1, ["Report", None]),
            ("ep_book.xlsx", "Summary", 0, 2, [None, None]),
            ("ep_book.xlsx", "Summary", 0, 3, ["MERCHANT_REFERENCE_CODE", "TRANSACTION_DATE", "AMOUNT", "STATUS", None]),
            ("ep_book.xlsx", "Summary", 0, 4, ["RC5", "2024-05-01 09:00:00", "7.00", "SUCCESS", "x"]),
            ("ep_book.xlsx", "Summary", 0, 5, [None, None, None, None, None]),
            ("ep_book.xlsx", "Sheet1", 1, 1, ["ignored", "sheet"]),
        ],
        "file_name string, sheet_name string, sheet_index int, row_no bigint, cells array<string>",
    )
    return LandingScan(lines, sheets, PARTNERS)


def by_file(df, *cols):
    return {r["file_name"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_delimiters(landing):
    got = by_file(landing.delimiters, "delimiter", "n_delim")
    assert got["tabs.csv"] == ("\t", 1)
    assert got["none.csv"] == (",", 0)
    assert got["MTN_bom.csv"] == (";", 10)


def test_header_rows(landing):
    got = by_file(landing.header_rows, "header_row")
    assert got["TELECEL_x.csv"] == (2,)
    assert got["MTN_bom.csv"] == (0,)


def test_quarantine_and_padding(landing):
    bad = by_file(landing.quarantine, "line_no", "n_cells", "n_header")
    assert bad == {"TELECEL_x.csv": (8, 6, 5)}
    cells = {(r["line_no"], r["header"]): r["value"] for r in landing.text_cells.collect() if r["file_name"] == "TELECEL_x.csv"}
    assert cells[(6, "Details")] == "Payment:RC2, second"
    assert cells[(7, "Transaction Status")] is None
    assert (5, "Details") not in cells
    assert not any(line == 8 for line, _ in cells)


def test_catalogue_removes_bom(landing):
    headers = [r["header"] for r in landing.catalogue.orderBy("position").collect() if r["file_name"] == "MTN_bom.csv"]
    assert headers == ["Id", "External id", "Date", "Status", "Amount", "MSISDN"]


def test_manifest(landing):
    got = by_file(landing.manifest, "source", "format", "header_row", "data_rows", "blank_rows", "malformed_rows", "error")
    assert got["TELECEL_x.csv"] == ("TELECEL", "csv", 2, 3, 1, 1, None)
    assert got["notes.txt"] == ("UNKNOWN", None, None, None, None, None, "unsupported format")
    assert got["ep_book.xlsx"] == ("EP", "xlsx", 2, 1, 1, 0, None)


def test_workbook_first_sheet_cells(landing):
    cells = {(r["row_no"], r["header"]): r["value"] for r in landing.sheet_cells.collect()}
    assert cells == {
        (4, "MERCHANT_REFERENCE_CODE"): "RC5",
        (4, "TRANSACTION_DATE"): "2024-05-01 09:00:00",
        (4, "AMOUNT"): "7.00",
        (4, "STATUS"): "SUCCESS",
        (4, "Unnamed: 4"): "x",
    }


def catalogue(spark, headers):
    return spark.createDataFrame(
        [("f.csv", i, h) for i, h in enumerate(headers)], "file_name string, position int, header string"
    )


def test_mapping_prefers_label_score(spark):
    got = {r["field"]: r["header"] for r in schema_match.schema_mapping(catalogue(spark, ["Fee Amount", "Transacted Amount"])).collect()}
    assert got == {"amount": "Transacted Amount"}


def test_mapping_fuzzy_only_for_uncovered_fields(spark):
    got = {r["field"]: r["header"] for r in schema_match.schema_mapping(catalogue(spark, ["Statsu", "Status", "RRN"])).collect()}
    assert got == {"status": "Status", "reference": "RRN"}


def test_alias_lookup_suffix(spark):
    got = {r["alias"]: r["header"] for r in schema_match.alias_lookup(catalogue(spark, ["Amount.1", "Amount.2", " external ID "])).collect()}
    assert got == {"Amount": "Amount.2", "External id": " external ID "}
    got = {r["alias"]: r["header"] for r in schema_match.alias_lookup(catalogue(spark, ["Amount.1", "Amount", "Amount.2"])).collect()}
    assert got == {"Amount": "Amount"}


def test_quotes_open_a_cell_only_at_its_start(spark):
    # Made-up lines: delimiters in quotes, doubled and stray quotes, empty cells, a very long line.
    lines = {
        'a,"b,c",d': ["a", "b,c", "d"],
        'a,5" pipe,c,d': ["a", '5" pipe', "c", "d"],
        '"say ""hi""",x': ['say "hi"', "x"],
        ',"",': ["", "", ""],
        '"open,b': ['"open', "b"],
        ",".join(['"1,5"'] * 20000): ["1,5"] * 20000,
        '"' + "x" * 200000 + '",y': ["x" * 200000, "y"],
    }
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r.line: r.cells for r in rows.withColumn("cells", split_cells(F.col("line"), F.lit(","), True)).collect()}
    assert got == lines
