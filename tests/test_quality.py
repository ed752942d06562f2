"""Quality-alert rules on hand-built run summaries (all rows made up for the tests)."""

from __future__ import annotations

from paymatch.operators.quality import quality_alerts

MANIFEST = "file_name string, source string, format string, delimiter string, header_row int, data_rows bigint, blank_rows bigint, malformed_rows bigint, error string"
DIAG = "file_name string, headers array<string>, mapped array<string>, missing_before array<string>, missing_after array<string>"
SUMMARY = "source string, total_rows bigint, cleaned_rows bigint, duplicated_keys bigint, duplicate_rows bigint, rejected_rows bigint"


def test_alert_rules(spark):
    manifest = spark.createDataFrame(
        [
            ("bank_1.csv", "UNKNOWN", "csv", ",", 3, 10, 0, 0, None),
            ("ledger_export_1.csv", "UNKNOWN", "csv", ",", 0, 10, 0, 0, None),
            ("MTN_1.csv", "MTN", "csv", ";", 2, 10, 0, 0, None),
            ("MTN_2.csv", "MTN", "csv", ";", 0, 10, 0, 0, None),
            ("TELECEL_1.csv", "TELECEL", "csv", ",", 0, 10, 0, 0, None),
        ],
        MANIFEST,
    )
    diagnostics = spark.createDataFrame(
        [
            ("MTN_1.csv", [], [], ["reference"], ["merchant"]),
            ("MTN_2.csv", [], [], [], []),
            ("TELECEL_1.csv", [], [], ["merchant"], ["merchant", "mobile"]),
        ],
        DIAG,
    )
    summary = spark.createDataFrame(
        [
            ("LEDGER", 100, 90, 0, 4, 4),  # duplicates only among null keys
            ("MTN", 50, 45, 2, 5, 0),  # real duplicate keys: no alert
            ("DD", 7, 0, 0, 0, 7),  # raw rows but nothing cleaned
            ("UNKNOWN", 3, 0, 0, 0, 3),  # files of no known partner count as a source too
        ],
        SUMMARY,
    )
    ledger = spark.createDataFrame([], "reference string")
    partners = spark.createDataFrame([("MTN",), ("DD",), ("TELECEL",), ("UNKNOWN",)], "source string")
    got = {(r["rule"], r["source"]): r["n"] for r in quality_alerts(manifest, diagnostics, summary, ledger, partners).collect()}
    assert got == {
        ("unknown_source", None): 1,
        ("header_below_first_row", "UNKNOWN"): 1,
        ("header_below_first_row", "MTN"): 1,
        ("missing_fields", "MTN"): 1,
        ("missing_fields", "TELECEL"): 1,
        ("ledger_empty", "LEDGER"): 1,
        ("null_key_duplicates", "LEDGER"): 4,
        ("statement_empty", "DD"): 7,
        ("statement_empty", "UNKNOWN"): 3,
    }
