"""Landing jobs against SQL statements, on the test tables."""

from __future__ import annotations

import pytest

from paymatch.plans import landing_jobs as jobs
from paymatch.plans import landing_sql as sql
from tests.compare import assert_same
from tests.conftest import duck_for


@pytest.mark.parametrize("folder_fixture", ["odd_dir", "sf_small", "sf_mid"])
def test_delimiter_detection_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(jobs.delimiter_detection(spark, folder), duck_for(folder), sql.DELIMITER_DETECTION_SQL)


@pytest.mark.parametrize("folder_fixture", ["odd_dir", "sf_small", "sf_mid"])
def test_header_row_detection_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(jobs.header_row_detection(spark, folder), duck_for(folder), sql.HEADER_ROW_DETECTION_SQL)


@pytest.mark.parametrize("folder_fixture", ["odd_dir", "sf_small", "sf_mid"])
def test_sheet_header_detection_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(jobs.sheet_header_detection(spark, folder), duck_for(folder), sql.SHEET_HEADER_DETECTION_SQL)


@pytest.mark.parametrize("folder_fixture", ["odd_dir", "sf_small", "sf_mid"])
@pytest.mark.parametrize(
    "job,query",
    [
        (jobs.malformed_row_quarantine, sql.MALFORMED_ROW_QUARANTINE_SQL),
        (jobs.delimited_scan, sql.DELIMITED_SCAN_SQL),
    ],
    ids=["malformed_row_quarantine", "delimited_scan"],
)
def test_text_scan_matches_sql(spark, request, folder_fixture, job, query):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(job(spark, folder), duck_for(folder), query)


@pytest.mark.parametrize("folder_fixture", ["odd_dir", "sf_small"])
@pytest.mark.parametrize(
    "job,query",
    [
        (jobs.header_catalogue, sql.HEADER_CATALOGUE_SQL),
        (jobs.normalize_tokens, sql.NORMALIZE_TOKENS_SQL),
        (jobs.header_rule_match, sql.HEADER_RULE_MATCH_SQL),
        (jobs.header_fuzzy_match, sql.HEADER_FUZZY_MATCH_SQL),
    ],
    ids=["header_catalogue", "normalize_tokens", "header_rule_match", "header_fuzzy_match"],
)
def test_header_queries_match_sql(spark, request, folder_fixture, job, query):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(job(spark, folder), duck_for(folder), query)


@pytest.mark.parametrize("folder_fixture", ["odd_dir", "sf_small"])
def test_schema_mapping_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(jobs.schema_mapping(spark, folder), duck_for(folder), sql.SCHEMA_MAPPING_SQL)


@pytest.mark.parametrize("folder_fixture", ["odd_dir", "sf_small", "sf_mid"])
def test_workbook_scan_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(jobs.workbook_scan(spark, folder), duck_for(folder), sql.WORKBOOK_SCAN_SQL)


@pytest.mark.parametrize("folder_fixture", ["odd_dir", "sf_small"])
def test_canonical_projection_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(jobs.canonical_projection(spark, folder), duck_for(folder), sql.CANONICAL_PROJECTION_SQL)


@pytest.mark.parametrize("folder_fixture", ["odd_dir", "sf_small"])
def test_schema_diagnostics_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(jobs.schema_diagnostics(spark, folder), duck_for(folder), sql.SCHEMA_DIAGNOSTICS_SQL)
