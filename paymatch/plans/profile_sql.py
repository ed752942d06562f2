"""Reference SQL (DuckDB dialect) for the profiling jobs, used by the tests.

Each constant is one query over the raw tables registered as views under their
own names; the value rules are the ones of :mod:`paymatch.plans.reconcile_sql`.
"""

from __future__ import annotations

from paymatch.plans import reconcile_sql as r

_KEY, _TS, _AMOUNT, _STATUS, _DETAILS, _ROUTE = r._key, r._ts, r._amount, r._status, r._details, r._route

_STATEMENT_TABLES = (
    "mtn_statement", "dd_statement", "ppt_statement", "card_statement", "telecel_statement", "ahan_statement",
)
_DATE_COLUMNS = {
    "ledger_export": "transaction_date", "mtn_statement": "date", "dd_statement": "date_1",
    "ppt_statement": "trans_date", "card_statement": "transaction_date", "telecel_statement": "completion_time",
    "ahan_statement": "date",
}
_AMOUNT_COLUMNS = {
    "ledger_export": ("transacted_amount", "posted_to_provider_amount"), "mtn_statement": ("amount",),
    "dd_statement": ("amount_1", "amount_2"), "ppt_statement": ("invoice_amount", "net_amount"),
    "card_statement": ("amount",), "telecel_statement": ("paid_in",), "ahan_statement": ("amount",),
}
_STATUS_COLUMNS = {
    "ledger_export": "status", "mtn_statement": "status", "dd_statement": "status", "card_statement": "status",
    "telecel_statement": "transaction_status",
}
# Raw reference, date, amount, status and merchant reference of each statement layout.
_LAYOUT = {
    "mtn_statement": ("external_id", "date", "amount", "status", "external_id"),
    "dd_statement": ("external_id", "date_1", "amount_2", "status", "external_id"),
    "ppt_statement": ("merchant_ref_code", "trans_date", "invoice_amount", "'SUCCESS'", "merchant_ref_code"),
    "card_statement": ("merchant_reference_code", "transaction_date", "amount", "status", "merchant_reference_code"),
    "telecel_statement": ("NULL", "completion_time", "paid_in", "transaction_status", "NULL"),
    "ahan_statement": ("rrn", "date", "amount", "NULL", "trans_id"),
}


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


SOURCE_ROUTING_SQL = f"""
SELECT file_name, {_ROUTE('file_name')} AS source FROM (
  {_union([f"SELECT file_name FROM {t}" for t in ("landing_lines", "workbook_rows", *_STATEMENT_TABLES)]).replace("UNION ALL", "UNION")})"""

STANDARDIZE_REFERENCES_SQL = f"""
SELECT raw, {_KEY('raw')} AS std FROM (
  SELECT reference_no AS raw FROM ledger_export UNION SELECT payment_gateway_ref_code FROM ledger_export
  UNION SELECT external_id FROM mtn_statement UNION SELECT merchant_reference_code FROM card_statement
  UNION SELECT rrn FROM ahan_statement) WHERE raw IS NOT NULL"""

PARSE_DATES_SQL = f"""
SELECT raw, {_TS('raw')} AS ts FROM (
  {_union([f"SELECT {c} AS raw FROM {t}" for t, c in _DATE_COLUMNS.items()]).replace("UNION ALL", "UNION")})
WHERE raw IS NOT NULL"""

PARSE_AMOUNTS_SQL = f"""
SELECT raw, {_AMOUNT('raw')} AS value FROM (
  {_union([f"SELECT {c} AS raw FROM {t}" for t, cs in _AMOUNT_COLUMNS.items() for c in cs]).replace("UNION ALL", "UNION")})
WHERE raw IS NOT NULL"""

NORMALIZE_STATUS_SQL = f"""
SELECT raw, {_STATUS('raw')} AS status FROM (
  {_union([f"SELECT {c} AS raw FROM {t}" for t, c in _STATUS_COLUMNS.items()]).replace("UNION ALL", "UNION")})"""

REFERENCE_FROM_DETAILS_SQL = f"""
SELECT file_name, row_no, {_DETAILS('details')} AS reference FROM (SELECT DISTINCT * FROM telecel_statement)"""

DEFAULT_STATUS_SQL = f"""
SELECT file_name, {_ROUTE('file_name')} AS source, NOT bool_or({_STATUS('st')} IS NOT NULL) AS all_null,
       count(*) AS n_rows
FROM ({_union([f"SELECT file_name, {_LAYOUT[t][3]} AS st FROM {t}" for t in _STATEMENT_TABLES if t != "ppt_statement"])})
GROUP BY file_name"""

MERCHANT_REF_FALLBACK_SQL = f"""
SELECT {_ROUTE('file_name')} AS source, file_name, row_no, merchant_ref FROM (
  {_union([f"SELECT file_name, row_no, {_LAYOUT[t][4]} AS merchant_ref FROM (SELECT DISTINCT * FROM {t})" for t in _STATEMENT_TABLES])})"""

SOURCE_OVERRIDES_SQL = f"""
SELECT {_ROUTE('file_name')} AS source, file_name, row_no, reference, txn_date, amount, status FROM (
  {_union([f"SELECT file_name, row_no, {a} AS reference, {b} AS txn_date, {c} AS amount, {d} AS status FROM (SELECT DISTINCT * FROM {t})" for t, (a, b, c, d, _) in _LAYOUT.items()])})"""

LATE_STATEMENT_ROWS_SQL = f"""
SELECT table_name, file_name, row_no, txn_ts, loaded_at,
       CAST(floor((epoch(loaded_at) - epoch(txn_ts)) / 86400) AS INTEGER) AS lag_days
FROM ({_union([f"SELECT '{t}' AS table_name, file_name, row_no, {_TS(c)} AS txn_ts, loaded_at FROM (SELECT DISTINCT * FROM {t})" for t, c in _DATE_COLUMNS.items()])})
WHERE txn_ts IS NOT NULL AND epoch(loaded_at) - epoch(txn_ts) > 2 * 86400"""

STATUS_VOCABULARY_SQL = f"""
SELECT source, raw, {_STATUS('raw')} AS status, count(*) AS rows FROM (
  {_union([f"SELECT {chr(39) + 'LEDGER' + chr(39) if t == 'ledger_export' else _ROUTE('file_name')} AS source, {c} AS raw FROM {t}" for t, c in _STATUS_COLUMNS.items()])})
GROUP BY source, raw"""

EXACT_REPEAT_ROWS_SQL = f"""
{_union([f"SELECT '{t}' AS table_name, file_name, row_no, copies FROM (SELECT t.*, count(*) AS copies FROM {t} t GROUP BY ALL) WHERE copies > 1" for t in ("ledger_export", *_STATEMENT_TABLES)])}"""

GATEWAY_CODE_CONFLICTS_SQL = f"""WITH {r.LEDGER_ROWS_CTE}
SELECT c.gateway_ref, list(DISTINCT c.reference ORDER BY c.reference) AS "references", g.reference AS chosen,
       CAST(count(DISTINCT c.reference) AS INTEGER) AS n_refs
FROM clean_ledger c JOIN gw_lookup g USING (gateway_ref)
GROUP BY c.gateway_ref, g.reference HAVING count(DISTINCT c.reference) >= 2"""
