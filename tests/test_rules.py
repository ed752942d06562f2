"""Value rules, header rules and file routing on hand-written values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paymatch.functions.normalize import (
    normalize_status,
    normalize_token,
    parse_amount,
    parse_timestamp,
    reference_from_details,
    standardize_key,
    strip_space,
    WHITE_SPACE,
)
from paymatch.operators.schema_match import header_fields
from paymatch.sources.routing import Partner, PartnerList


def values(spark, rule, raw):
    df = spark.createDataFrame([(r,) for r in raw], "r string")
    return [row[0] for row in df.select(rule(F.col("r"))).collect()]


def test_standardize_key(spark):
    raw = [" RC01 ", "7001.0", "7001.00", "aB", "None", "NAN", "", "\tRC9\t", "12.50", None, "RC01"]
    assert values(spark, standardize_key, raw) == ["RC01", "7001", "7001", "aB", None, None, None, "RC9", "12.50", None, "RC01"]


def test_standardize_key_is_idempotent(spark):
    raw = [" 123.0 ", "x.0", " none ", "A 1"]
    once = values(spark, standardize_key, raw)
    assert values(spark, standardize_key, once) == once


def test_strip_space_at_either_end(spark):
    raw = [text for c in WHITE_SPACE for text in (c, f"{c}a b", f"a b{c}", f"{c}é{c}")]
    assert values(spark, strip_space, raw) == ["", "a b", "a b", "é"] * len(WHITE_SPACE)
    assert values(spark, strip_space, ["", None, "é", "!", "a\u00a0b", "~"]) == ["", None, "é", "!", "a\u00a0b", "~"]


def test_parse_timestamp_day_first_and_iso(spark):
    raw = [
        "03/04/2024", "31/02/2024", "3/4/2024 7:05", "28-05-2024 19:00:55", "2024-03-04T10:11:12",
        "2024-03-04", "2024-03-04 10:11", "not recorded", "", "01/01/2024 24:00:00", " 05/06/2024 01:02:03 ",
    ]
    assert values(spark, parse_timestamp, raw) == [
        dt.datetime(2024, 4, 3), None, dt.datetime(2024, 4, 3, 7, 5), dt.datetime(2024, 5, 28, 19, 0, 55),
        dt.datetime(2024, 3, 4, 10, 11, 12), dt.datetime(2024, 3, 4), None, None, None, None,
        dt.datetime(2024, 6, 5, 1, 2, 3),
    ]


def test_parse_amount(spark):
    raw = ["-12.5", "1,234.50", " 7.25 ", "GHS 12.00", "n/a", "", "+3", "100.01", None]
    assert values(spark, parse_amount, raw) == [
        Decimal("-12.5000"), None, Decimal("7.2500"), None, None, None, Decimal("3.0000"), Decimal("100.0100"), None,
    ]


def test_normalize_status(spark):
    raw = [" completed ", "nan", "Declined", "Successful", "05", "", None, "NONE", "success"]
    assert values(spark, normalize_status, raw) == [
        "SUCCESS", None, "DECLINED", "SUCCESS", "05", None, None, None, "SUCCESS",
    ]


def test_reference_from_details(spark):
    raw = ["Pay: TX1:a", "no colon", "Merchant Payment: ", "x:None", "x:nan", None, "Merchant Payment:RC1.0", "P:7001.0"]
    assert values(spark, reference_from_details, raw) == ["TX1:a", None, None, None, None, None, "RC1.0", "7001"]


def test_normalize_token(spark):
    raw = ["Merchant Ref.Code", "\ufeffRRN", "Ümlaut Date", None]
    assert values(spark, normalize_token, raw) == ["merchantrefcode", "rrn", "mlautdate", ""]


@pytest.mark.parametrize(
    "header,rule,fuzzy,score",
    [
        ("MERCHANT_REFERENCE_CODE", "reference", "merchant", 83.33),
        ("Ref_No", None, None, None),
        ("Updated By", "date", None, None),
        ("Phone Number", "mobile", None, None),
        ("Paid In", None, None, None),
        ("Statsu", None, "status", 83.33),
        ("Sts", None, None, 66.67),
        ("Stat", None, "status", 80.0),
        ("Transaction ID", None, "date", 85.71),
    ],
)
def test_header_rules_and_fuzzy_scores(spark, header, rule, fuzzy, score):
    df = spark.createDataFrame([(header,)], "header string")
    row = header_fields(df).collect()[0]
    assert row["rule_field"] == rule
    assert row["fuzzy_field"] == fuzzy
    if score is not None:
        assert round(row["best_score"], 2) == score


def test_routing_tokens_must_not_touch_letters(spark):
    partners = PartnerList(
        tuple(
            Partner(s, i + 1, r, s.lower(), None)
            for i, (s, r) in enumerate([("MTN", 5), ("TELECEL", 1), ("WESTOM", 7), ("EP", 4), ("PPT", 6), ("DD", 3), ("AHAN", 2)])
        )
        + (Partner("UNKNOWN", 8, 8, None, None),)
    )
    names = ["mtn_report.csv", "Statement_EP_x.csv", "ledger_export.csv", "bank.csv", "MTN_jan.csv", "telecel-dd.csv"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = [r[0] for r in df.select(partners.route(F.col("file_name"))).collect()]
    assert got == ["MTN", "EP", "UNKNOWN", "UNKNOWN", "MTN", "TELECEL"]
