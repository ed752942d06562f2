"""Reference SQL (DuckDB dialect) for the reconciliation jobs, used by the tests.

Each constant is one self-contained query over the raw tables registered as
views under their own names. The formulation is deliberately different from
the Spark jobs: deduplication ranks with ``row_number``, and the partner
cascade asks "did an earlier partner agree on this reference?" with a
correlated subquery instead of a minimum-claim window.
"""

from __future__ import annotations


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _key(x: str) -> str:
    t = _strip(x)
    return (
        f"(CASE WHEN {t} IS NULL OR lower({t}) IN ('', 'nan', 'none') THEN NULL "
        rf"WHEN regexp_full_match({t}, '[0-9]+\.0+') THEN regexp_extract({t}, '^([0-9]+)\.', 1) "
        f"ELSE {t} END)"
    )


def _amount(x: str) -> str:
    t = _strip(x)
    return rf"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(18,4)) END)"


def _status(x: str) -> str:
    t = f"upper({_strip(x)})"
    return (
        f"(CASE WHEN {t} IS NULL OR {t} IN ('', 'NAN', 'NONE') THEN NULL "
        f"WHEN {t} IN ('COMPLETED', 'SUCCESSFUL') THEN 'SUCCESS' ELSE {t} END)"
    )


def _ts_layout(t: str, pattern: str, y: int, m: int, d: int) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({t}, '{pattern}', {i})"

    def n(i: int) -> str:
        return f"COALESCE(TRY_CAST(NULLIF({g(i)}, '') AS INTEGER), 0)"

    text = (
        f"printf('%04d-%02d-%02d %02d:%02d:%02d', TRY_CAST({g(y)} AS INTEGER), TRY_CAST({g(m)} AS INTEGER), "
        f"TRY_CAST({g(d)} AS INTEGER), {n(4)}, {n(5)}, {n(6)})"
    )
    return (
        f"(CASE WHEN regexp_matches({t}, '{pattern}') AND {n(4)} < 24 AND {n(5)} < 60 AND {n(6)} < 60 "
        f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END)"
    )


def _ts(x: str) -> str:
    t = _strip(x)
    dmy = r"^([0-9]{1,2})%s([0-9]{1,2})%s([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
    iso = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{2}):([0-9]{2}))?$"
    return (
        f"CAST(COALESCE({_ts_layout(t, dmy % ('/', '/'), 3, 2, 1)}, {_ts_layout(t, dmy % ('-', '-'), 3, 2, 1)}, "
        f"{_ts_layout(t, iso, 1, 2, 3)}) AS TIMESTAMP)"
    )


def _details(x: str) -> str:
    part = f"(CASE WHEN strpos({x}, ':') > 0 THEN {_strip(f'substr({x}, strpos({x}, chr(58)) + 1)')} END)"
    return _key(f"(CASE WHEN {part} NOT IN ('', 'nan', 'None') THEN {part} END)")


def _route(f: str) -> str:
    return (
        "COALESCE((SELECT upper(p.source) FROM partners p WHERE p.file_token IS NOT NULL AND "
        f"regexp_matches(lower({f}), '(^|[^a-z])' || lower(p.file_token) || '($|[^a-z])') "
        "ORDER BY p.route_order LIMIT 1), 'UNKNOWN')"
    )


_WIN_ORDER = (
    "ORDER BY (status = 'SUCCESS') IS TRUE DESC, txn_ts IS NULL DESC, txn_ts DESC, "
    "file_name DESC, row_no DESC, loaded_at DESC NULLS LAST"
)


def _tie_break(*cols: str) -> str:
    # Rows equal on every rule above are ordered by their remaining columns (nulls lowest).
    return "".join(f", {c} DESC NULLS LAST" for c in cols)


_LEDGER_ORDER = _WIN_ORDER + _tie_break("amount", "status", "merchant_ref", "payer_mobile", "merchant", "gateway_ref")
_STATEMENT_ORDER = _WIN_ORDER + _tie_break("priority", "reference", "amount", "status", "merchant_ref", "payer_mobile")

LEDGER_ROWS_CTE = f"""
ledger_rows AS (
  SELECT 'LEDGER' AS source, {_key('reference_no')} AS reference, {_ts('transaction_date')} AS txn_ts,
         {_amount('posted_to_provider_amount')} AS amount, {_status('status')} AS status,
         merchant_ref_code AS merchant_ref, payer_mobile, merchant,
         {_key('payment_gateway_ref_code')} AS gateway_ref, file_name, row_no, loaded_at
  FROM ledger_export
),
clean_ledger AS (
  SELECT reference, txn_ts, amount, status, merchant_ref, payer_mobile, merchant, gateway_ref, file_name, row_no
  FROM (SELECT *, row_number() OVER (PARTITION BY reference {_LEDGER_ORDER}) AS rn
        FROM ledger_rows WHERE reference IS NOT NULL) WHERE rn = 1
),
gw_lookup AS (
  SELECT gateway_ref, reference FROM (
    SELECT gateway_ref, reference, row_number() OVER (PARTITION BY gateway_ref
      ORDER BY txn_ts IS NULL, txn_ts DESC, file_name DESC, row_no DESC, reference DESC) AS rn
    FROM clean_ledger WHERE gateway_ref IS NOT NULL) WHERE rn = 1
)"""

STATEMENT_ROWS_CTE = f"""
staged AS (
  SELECT 'mtn_statement' AS tbl, file_name, row_no, loaded_at, external_id AS ref_raw, date AS date_raw,
         amount AS amount_raw, status AS status_raw, FALSE AS forced, external_id AS merchant_ref,
         msisdn AS payer_mobile, NULL AS details, NULL AS receipt, NULL AS gw FROM mtn_statement
  UNION ALL
  SELECT 'dd_statement', file_name, row_no, loaded_at, external_id, date_1, amount_2, status, FALSE,
         external_id, NULL, NULL, NULL, NULL FROM dd_statement
  UNION ALL
  SELECT 'ppt_statement', file_name, row_no, loaded_at, merchant_ref_code, trans_date, invoice_amount, 'SUCCESS',
         TRUE, merchant_ref_code, NULL, NULL, NULL, interpay_ref_no FROM ppt_statement
  UNION ALL
  SELECT 'card_statement', file_name, row_no, loaded_at, merchant_reference_code, transaction_date, amount, status,
         FALSE, merchant_reference_code, NULL, NULL, NULL, NULL FROM card_statement
  UNION ALL
  SELECT 'telecel_statement', file_name, row_no, loaded_at, NULL, completion_time, paid_in, transaction_status,
         FALSE, NULL, NULL, details, receipt_no, NULL FROM telecel_statement
  UNION ALL
  SELECT 'ahan_statement', file_name, row_no, loaded_at, rrn, date, amount, NULL, FALSE, trans_id,
         phone_number, NULL, NULL, NULL FROM ahan_statement
),
file_flags AS (
  SELECT file_name, bool_or({_status('status_raw')} IS NOT NULL) AS has_status FROM staged GROUP BY file_name
),
typed AS (
  SELECT s.*, {_route('s.file_name')} AS source,
         COALESCE({_key('s.ref_raw')}, {_details('s.details')}) AS ref0,
         {_key('s.gw')} AS gateway_ref,
         {_ts('s.date_raw')} AS txn_ts, {_amount('s.amount_raw')} AS amount,
         CASE WHEN s.forced OR NOT f.has_status THEN 'SUCCESS' ELSE {_status('s.status_raw')} END AS status
  FROM staged s JOIN file_flags f USING (file_name)
),
statement_rows AS (
  SELECT t.source, (SELECT p.priority FROM partners p WHERE p.source = t.source) AS priority,
         COALESCE(t.ref0, g.reference) AS reference, t.txn_ts, t.amount, t.status, t.merchant_ref,
         t.payer_mobile, t.file_name, t.row_no, t.loaded_at, t.tbl,
         CASE WHEN t.tbl = 'telecel_statement' THEN {_key('t.receipt')} ELSE COALESCE(t.ref0, g.reference) END AS dedup_key
  FROM typed t LEFT JOIN gw_lookup g ON t.ref0 IS NULL AND g.gateway_ref = t.gateway_ref
),
clean_statements AS (
  SELECT source, priority, dedup_key, reference, txn_ts, amount, status, merchant_ref, payer_mobile, file_name, row_no
  FROM (SELECT *, row_number() OVER (PARTITION BY source, dedup_key {_STATEMENT_ORDER}) AS rn
        FROM statement_rows WHERE dedup_key IS NOT NULL) WHERE rn = 1
)"""

OUTCOMES_CTE = """
pairs AS (
  SELECT s.*, l.reference IS NOT NULL AS in_ledger, l.txn_ts AS ledger_ts, l.amount AS ledger_amount,
         l.status AS ledger_status, l.merchant, l.merchant_ref AS ledger_merchant_ref,
         l.payer_mobile AS ledger_mobile,
         COALESCE(abs(s.amount - l.amount) <= 0.01, FALSE) AS amount_ok
  FROM clean_statements s LEFT JOIN clean_ledger l ON s.reference = l.reference
),
outcomes AS (
  SELECT CASE
           WHEN NOT p.in_ledger THEN 'statement_unmatched'
           WHEN EXISTS (SELECT 1 FROM pairs q WHERE q.reference = p.reference AND q.amount_ok
                        AND q.priority < p.priority) THEN 'statement_unmatched'
           WHEN NOT p.amount_ok THEN 'amount_mismatch'
           WHEN p.status IS NOT NULL AND p.ledger_status IS NOT NULL
                AND NOT (p.status = 'SUCCESS' AND p.ledger_status = 'SUCCESS') THEN 'status_conflict'
           ELSE 'reconciled' END AS outcome,
         p.source, p.priority, p.dedup_key AS row_key, p.reference, p.txn_ts AS statement_ts,
         p.amount AS statement_amount, p.status AS statement_status, p.ledger_ts, p.ledger_amount,
         p.ledger_status, p.merchant, p.ledger_merchant_ref AS merchant_ref, p.ledger_mobile AS payer_mobile,
         p.file_name
  FROM pairs p
  UNION ALL
  SELECT 'ledger_unmatched', 'LEDGER', NULL, l.reference, l.reference, NULL, NULL, NULL, l.txn_ts, l.amount,
         l.status, l.merchant, l.merchant_ref, l.payer_mobile, NULL
  FROM clean_ledger l
  WHERE NOT EXISTS (SELECT 1 FROM pairs q WHERE q.reference = l.reference AND q.amount_ok)
)"""

_ALL = f"WITH {LEDGER_ROWS_CTE},{STATEMENT_ROWS_CTE},{OUTCOMES_CTE}\n"

CLEAN_LEDGER_SQL = f"WITH {LEDGER_ROWS_CTE}\nSELECT * FROM clean_ledger"

CLEAN_LEDGER_STREAM_SQL = f"WITH {LEDGER_ROWS_CTE}\nSELECT reference, txn_ts, amount, status, merchant, gateway_ref FROM clean_ledger"

CLEAN_STATEMENTS_SQL = f"WITH {LEDGER_ROWS_CTE},{STATEMENT_ROWS_CTE}\nSELECT * FROM clean_statements"

OUTCOME_TABLE_SQL = _ALL + """
SELECT outcome, source, priority, row_key, reference, statement_ts, statement_amount, statement_status, ledger_ts,
       ledger_amount, ledger_status, merchant, merchant_ref, payer_mobile FROM outcomes"""

OUTCOME_KEYS_SQL = _ALL + """
SELECT outcome, source, priority, row_key, reference, statement_amount, ledger_amount FROM outcomes"""

HEADLINE_SQL = _ALL + """
SELECT source, outcome, count(*) AS rows,
       CAST(COALESCE(sum(CASE WHEN outcome IN ('reconciled', 'status_conflict', 'ledger_unmatched')
                              THEN ledger_amount ELSE statement_amount END), 0) AS DECIMAL(38,4)) AS amount
FROM outcomes GROUP BY source, outcome"""

GATEWAY_LOOKUP_SQL = f"WITH {LEDGER_ROWS_CTE}\nSELECT * FROM gw_lookup"

STATUS_SUMMARY_SQL = f"""WITH {LEDGER_ROWS_CTE},{STATEMENT_ROWS_CTE},
cleaned AS (SELECT 'LEDGER' AS source, status, amount FROM clean_ledger
            UNION ALL SELECT source, status, amount FROM clean_statements)
SELECT source, status, count(*) AS rows, CAST(sum(amount) AS DECIMAL(38,4)) AS amount
FROM cleaned GROUP BY source, status"""

CLEANING_SUMMARY_SQL = f"""WITH {LEDGER_ROWS_CTE},{STATEMENT_ROWS_CTE},
all_rows AS (SELECT 'LEDGER' AS source, reference AS dedup_key FROM ledger_rows
             UNION ALL SELECT source, dedup_key FROM statement_rows),
kc AS (SELECT source, dedup_key, count(*) AS n FROM all_rows GROUP BY source, dedup_key)
SELECT source, sum(n)::BIGINT AS total_rows,
       count(*) FILTER (WHERE dedup_key IS NOT NULL) AS cleaned_rows,
       count(*) FILTER (WHERE dedup_key IS NOT NULL AND n > 1) AS duplicated_keys,
       COALESCE(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS duplicate_rows,
       COALESCE(sum(n) FILTER (WHERE dedup_key IS NULL), 0)::BIGINT AS rejected_rows
FROM kc WHERE source = 'LEDGER' OR source IN (SELECT source FROM clean_statements)
GROUP BY source"""

CASCADE_SQL = _ALL + """,
claims AS (
  SELECT reference, arg_min(source, priority) AS claimed_by, min(priority) AS priority,
         bool_or(outcome = 'reconciled') AS any_rec
  FROM outcomes WHERE outcome IN ('reconciled', 'status_conflict') GROUP BY reference),
counts AS (
  SELECT reference, count(*) FILTER (WHERE amount_ok) AS n_claims FROM pairs GROUP BY reference),
mism AS (
  SELECT reference, count(*) FILTER (WHERE outcome = 'amount_mismatch') AS n_mismatch
  FROM outcomes WHERE source <> 'LEDGER' GROUP BY reference)
SELECT l.reference, c.claimed_by, c.priority,
       CASE WHEN c.claimed_by IS NULL THEN NULL WHEN c.any_rec THEN 'reconciled' ELSE 'status_conflict' END AS outcome,
       COALESCE(k.n_claims, 0) AS n_claims, COALESCE(m.n_mismatch, 0) AS n_mismatch
FROM clean_ledger l LEFT JOIN claims c USING (reference) LEFT JOIN counts k USING (reference)
LEFT JOIN mism m USING (reference)"""

_VIEWS = """,
lv AS (SELECT outcome, reference, ledger_ts AS txn_ts, ledger_amount AS amount, statement_status, ledger_status,
              merchant, source FROM outcomes WHERE outcome IN ('reconciled', 'status_conflict')),
sv AS (SELECT outcome, reference, statement_ts AS txn_ts, statement_amount AS amount, statement_status AS status, source
       FROM outcomes WHERE outcome IN ('statement_unmatched', 'amount_mismatch')
         AND NOT (reference IS NULL AND statement_ts IS NULL AND statement_amount IS NULL AND statement_status IS NULL)),
rec AS (SELECT DISTINCT reference, txn_ts, amount, statement_status, ledger_status, merchant, source
        FROM lv WHERE outcome = 'reconciled'),
residual AS (SELECT reference, ledger_ts AS txn_ts, ledger_amount AS amount, ledger_status AS status, merchant_ref,
                    payer_mobile, merchant, source FROM outcomes WHERE outcome = 'ledger_unmatched'),
claims AS (SELECT reference, arg_min(source, priority) AS claimed_by FROM outcomes
           WHERE outcome IN ('reconciled', 'status_conflict') GROUP BY reference)
"""
_WITH_VIEWS = _ALL.rstrip("\n") + _VIEWS

LEDGER_VIEW_SQL = _WITH_VIEWS + "SELECT reference, txn_ts, amount, statement_status, ledger_status, merchant, source FROM lv"

STATEMENT_VIEW_SQL = _WITH_VIEWS + "SELECT * FROM sv"

STATEMENT_NON_SUCCESS_SQL = _WITH_VIEWS + """
SELECT reference, statement_ts AS txn_ts, statement_amount AS amount, statement_status, ledger_status, source
FROM outcomes WHERE outcome IN ('reconciled', 'status_conflict') AND statement_status <> 'SUCCESS'"""

LEDGER_NON_SUCCESS_SQL = _WITH_VIEWS + """
SELECT reference, txn_ts, amount, statement_status, ledger_status, merchant, source FROM lv
WHERE ledger_status <> 'SUCCESS'"""

UNION_RECONCILED_SQL = _WITH_VIEWS + "SELECT * FROM rec"

UNION_EXCEPTIONS_SQL = _WITH_VIEWS + """
SELECT 'status_conflicts' AS set, reference, txn_ts, amount, statement_status, ledger_status, source
FROM lv WHERE outcome = 'status_conflict'
UNION ALL
SELECT 'statement_unmatched', reference, txn_ts, amount, status, NULL, source FROM sv
WHERE outcome = 'statement_unmatched'"""

UNION_LEDGER_MAPPED_SQL = _WITH_VIEWS + """
SELECT DISTINCT 'mapped' AS set, reference, txn_ts, amount, statement_status, ledger_status, merchant, source FROM lv
UNION ALL
SELECT DISTINCT 'non_success', reference, txn_ts, amount, statement_status, ledger_status, merchant, source FROM lv
WHERE ledger_status <> 'SUCCESS'"""

LEDGER_RESIDUAL_SQL = _WITH_VIEWS + "SELECT * FROM residual"

RESIDUAL_BY_STATUS_SQL = _WITH_VIEWS + """
SELECT COALESCE(status, 'NaN') AS bucket, reference, txn_ts, amount, merchant FROM residual"""

CONSOLIDATE_SQL = _WITH_VIEWS + """
SELECT 'reconciled' AS result_set, reference, txn_ts, amount, statement_status, ledger_status, merchant, source FROM rec
UNION ALL
SELECT 'status_conflicts', reference, txn_ts, amount, statement_status, ledger_status, merchant, source
FROM lv WHERE outcome = 'status_conflict'
UNION ALL
SELECT 'statement_unmatched', reference, statement_ts, statement_amount, statement_status, NULL, NULL, source
FROM outcomes WHERE outcome = 'statement_unmatched'
UNION ALL
SELECT 'ledger_unmatched', reference, txn_ts, amount, NULL, status, merchant, source FROM residual
UNION ALL
SELECT * FROM (SELECT DISTINCT 'ledger_mapped', reference, txn_ts, amount, statement_status, ledger_status,
                               merchant, source FROM lv)
UNION ALL
SELECT * FROM (SELECT DISTINCT 'ledger_non_success', reference, txn_ts, amount, statement_status, ledger_status,
                               merchant, source FROM lv WHERE ledger_status <> 'SUCCESS')"""

PARTNER_REPORT_SQL = _WITH_VIEWS + """
SELECT p.source,
       count(o.outcome) FILTER (WHERE o.outcome IN ('reconciled', 'status_conflict')) AS matched,
       count(o.outcome) FILTER (WHERE o.outcome = 'statement_unmatched') AS unmatched,
       count(o.outcome) FILTER (WHERE o.outcome IN ('reconciled', 'status_conflict')
                                AND o.statement_status <> 'SUCCESS') AS statement_non_success,
       count(o.outcome) FILTER (WHERE o.outcome IN ('reconciled', 'status_conflict')
                                AND o.ledger_status <> 'SUCCESS') AS ledger_non_success,
       count(o.outcome) FILTER (WHERE o.outcome = 'amount_mismatch') AS amount_mismatch
FROM (SELECT source FROM partners WHERE source <> 'UNKNOWN'
      UNION SELECT source FROM outcomes WHERE source <> 'LEDGER') p
LEFT JOIN outcomes o ON o.source = p.source
GROUP BY p.source"""

CATEGORY_TOTALS_SQL = _WITH_VIEWS + """
SELECT 'reconciled' AS category, count(*) AS rows, CAST(COALESCE(sum(amount), 0) AS DECIMAL(38,4)) AS amount FROM rec
UNION ALL
SELECT 'status_conflicts', count(*), CAST(COALESCE(sum(amount), 0) AS DECIMAL(38,4)) FROM lv
WHERE outcome = 'status_conflict'
UNION ALL
SELECT 'statement_unmatched', count(*), CAST(COALESCE(sum(amount), 0) AS DECIMAL(38,4)) FROM sv
WHERE outcome = 'statement_unmatched'
UNION ALL
SELECT 'ledger_unmatched', count(*), CAST(COALESCE(sum(amount), 0) AS DECIMAL(38,4)) FROM residual"""

LEDGER_COVERAGE_SQL = _WITH_VIEWS + """
SELECT (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (outcome) FROM lv)) AS mapped,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (outcome) FROM lv WHERE ledger_status <> 'SUCCESS'))
         AS mapped_non_success,
       (SELECT count(*) FROM residual) AS unused,
       (SELECT count(*) FROM clean_ledger) AS ledger_rows"""

MERCHANT_SUMMARY_SQL = _WITH_VIEWS + """,
per AS (SELECT COALESCE(merchant, 'Unknown') AS merchant, CAST(sum(amount) AS DECIMAL(38,4)) AS amount, FALSE AS is_total
        FROM rec GROUP BY 1
        UNION ALL
        SELECT 'Total', CAST(sum(amount) AS DECIMAL(38,4)), TRUE FROM rec HAVING count(*) > 0)
SELECT CAST(row_number() OVER (ORDER BY is_total, merchant) AS INTEGER) AS line, merchant, amount, is_total FROM per"""

MERCHANT_SUMMARY_BY_SOURCE_SQL = _WITH_VIEWS + """,
sets AS (SELECT 'reconciled' AS dataset, COALESCE(source, 'Unknown') AS source, COALESCE(merchant, 'Unknown') AS merchant,
                amount FROM rec
         UNION ALL
         SELECT 'status_conflicts', COALESCE(source, 'Unknown'), COALESCE(merchant, 'Unknown'), amount FROM lv
         WHERE outcome = 'status_conflict'
         UNION ALL
         SELECT 'statement_unmatched', COALESCE(source, 'Unknown'), 'Merchant not available', amount FROM sv
         WHERE outcome = 'statement_unmatched')
SELECT dataset, source, merchant, CAST(sum(amount) AS DECIMAL(38,4)) AS amount, FALSE AS is_total
FROM sets GROUP BY dataset, source, merchant
UNION ALL
SELECT dataset, source, 'Total', CAST(sum(amount) AS DECIMAL(38,4)), TRUE FROM sets GROUP BY dataset, source"""

AMOUNT_TOLERANCE_SQL = _WITH_VIEWS + """
SELECT source, dedup_key, reference, amount_ok, CAST(amount - ledger_amount AS DECIMAL(18,4)) AS diff
FROM pairs WHERE in_ledger"""

STATUS_CLASSIFICATION_SQL = _WITH_VIEWS + """
SELECT source, dedup_key, reference, status AS statement_status, ledger_status,
       CASE WHEN status IS NOT NULL AND ledger_status IS NOT NULL
                 AND NOT (status = 'SUCCESS' AND ledger_status = 'SUCCESS') THEN 'status_conflict'
            ELSE 'reconciled' END AS class
FROM pairs WHERE amount_ok"""

MATCHED_TRANSACTIONS_SQL = _WITH_VIEWS + """
SELECT source, dedup_key, reference, ledger_ts, ledger_amount, status AS statement_status, ledger_status
FROM pairs WHERE amount_ok"""

STATEMENT_ORPHANS_SQL = _WITH_VIEWS + """
SELECT source, dedup_key, reference, txn_ts, amount, status FROM clean_statements s
WHERE (reference IS NULL OR NOT EXISTS (SELECT 1 FROM clean_ledger l WHERE l.reference = s.reference))
  AND NOT (reference IS NULL AND txn_ts IS NULL AND amount IS NULL AND status IS NULL)"""

AMOUNT_MISMATCH_DETAIL_SQL = _WITH_VIEWS + """
SELECT o.source, o.row_key, o.reference, o.statement_amount, o.ledger_amount,
       CAST(o.statement_amount - o.ledger_amount AS DECIMAL(18,4)) AS diff, c.claimed_by AS later_claimed_by
FROM outcomes o LEFT JOIN claims c USING (reference) WHERE o.outcome = 'amount_mismatch'"""

DOUBLE_CLAIMED_SQL = _WITH_VIEWS + """,
agree AS (SELECT DISTINCT reference, source, priority FROM pairs WHERE amount_ok)
SELECT reference, list(source ORDER BY priority, source) AS sources, arg_min(source, priority) AS winner,
       CAST(count(*) AS INTEGER) AS n_sources
FROM agree GROUP BY reference HAVING count(*) >= 2"""

FILE_OUTCOME_SUMMARY_SQL = _WITH_VIEWS + """
SELECT file_name, source, count(*) AS rows,
       count(*) FILTER (WHERE outcome = 'reconciled') AS reconciled,
       count(*) FILTER (WHERE outcome = 'status_conflict') AS status_conflict,
       count(*) FILTER (WHERE outcome = 'amount_mismatch') AS amount_mismatch,
       count(*) FILTER (WHERE outcome = 'statement_unmatched') AS statement_unmatched
FROM outcomes WHERE source <> 'LEDGER' GROUP BY file_name, source"""

DAILY_TREND_SQL = _WITH_VIEWS + """
SELECT source, CAST(statement_ts AS DATE) AS day, outcome, count(*) AS rows,
       CAST(COALESCE(sum(statement_amount), 0) AS DECIMAL(38,4)) AS amount
FROM outcomes WHERE outcome <> 'ledger_unmatched' GROUP BY ALL"""

UNMATCHED_AGING_SQL = _WITH_VIEWS + """,
aged AS (SELECT amount, txn_ts,
                (SELECT max(CAST(txn_ts AS DATE)) FROM clean_ledger) - CAST(txn_ts AS DATE) AS age FROM residual)
SELECT CASE WHEN txn_ts IS NULL THEN 'undated' WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7'
            WHEN age <= 30 THEN '8-30' ELSE '31+' END AS bucket,
       count(*) AS rows, CAST(COALESCE(sum(amount), 0) AS DECIMAL(38,4)) AS amount
FROM aged GROUP BY 1"""

MERCHANT_EXPOSURE_SQL = _WITH_VIEWS + """
SELECT COALESCE(merchant, 'Unknown') AS merchant,
       count(*) FILTER (WHERE outcome = 'ledger_unmatched') AS unmatched_rows,
       CAST(COALESCE(sum(ledger_amount) FILTER (WHERE outcome = 'ledger_unmatched'), 0) AS DECIMAL(38,4))
         AS unmatched_amount,
       count(*) FILTER (WHERE outcome = 'status_conflict') AS conflict_rows,
       CAST(COALESCE(sum(ledger_amount) FILTER (WHERE outcome = 'status_conflict'), 0) AS DECIMAL(38,4))
         AS conflict_amount
FROM outcomes WHERE outcome IN ('ledger_unmatched', 'status_conflict') GROUP BY 1"""

TOP_UNMATCHED_SQL = "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY unmatched_amount DESC, merchant) AS INTEGER) AS rank, merchant, unmatched_amount, unmatched_rows FROM (" + MERCHANT_EXPOSURE_SQL + ")) WHERE rank <= 20"

SEQUENTIAL_CASCADE_SQL = _WITH_VIEWS + """,
rounds AS (SELECT priority, source,
                  count(DISTINCT reference) FILTER (WHERE outcome IN ('reconciled', 'status_conflict')) AS consumed,
                  count(*) FILTER (WHERE outcome = 'reconciled') AS reconciled,
                  count(*) FILTER (WHERE outcome = 'status_conflict') AS status_conflict,
                  count(*) FILTER (WHERE outcome = 'amount_mismatch') AS amount_mismatch,
                  count(*) FILTER (WHERE outcome = 'statement_unmatched') AS statement_unmatched
           FROM outcomes WHERE source <> 'LEDGER' GROUP BY priority, source),
total AS (SELECT count(*) AS n FROM clean_ledger)
SELECT r.priority, r.source,
       (SELECT n FROM total) - COALESCE((SELECT sum(q.consumed) FROM rounds q WHERE q.priority < r.priority), 0)
         AS residual_before,
       r.consumed, r.reconciled, r.status_conflict, r.amount_mismatch, r.statement_unmatched,
       (SELECT n FROM total) - COALESCE((SELECT sum(q.consumed) FROM rounds q WHERE q.priority <= r.priority), 0)
         AS residual_after
FROM rounds r"""

_ROWS = f"""WITH {LEDGER_ROWS_CTE},{STATEMENT_ROWS_CTE},
all_rows AS (SELECT 'LEDGER' AS source, reference AS dedup_key, file_name, row_no, status, txn_ts, loaded_at
             FROM ledger_rows
             UNION ALL SELECT source, dedup_key, file_name, row_no, status, txn_ts, loaded_at FROM statement_rows)
"""

DUPLICATE_ROWS_SQL = _ROWS + """
SELECT * FROM (SELECT source, dedup_key, file_name, row_no, status, txn_ts,
                      count(*) OVER (PARTITION BY source, dedup_key) AS n FROM all_rows) WHERE n > 1"""

RESOLVE_DUPLICATES_SQL = _ROWS + f"""
SELECT source, dedup_key, file_name, row_no, status, txn_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY source, dedup_key {_WIN_ORDER}, status DESC NULLS LAST) AS rn
  FROM all_rows WHERE dedup_key IS NOT NULL) WHERE rn = 1"""

REJECTED_NULL_KEYS_SQL = _ROWS + """
SELECT source, file_name, row_no, 'null_key' AS reason FROM all_rows WHERE dedup_key IS NULL"""

GATEWAY_BACKFILL_SQL = f"""WITH {LEDGER_ROWS_CTE},
typed AS (SELECT file_name, row_no, {_key('merchant_ref_code')} AS ref0, {_key('interpay_ref_no')} AS gateway_ref
          FROM (SELECT DISTINCT * FROM ppt_statement))
SELECT t.file_name, t.row_no, COALESCE(t.ref0, g.reference) AS reference,
       (t.ref0 IS NULL AND g.reference IS NOT NULL) AS backfilled
FROM typed t LEFT JOIN gw_lookup g ON t.ref0 IS NULL AND g.gateway_ref = t.gateway_ref"""

RECONCILE_PAIR_SQL = _WITH_VIEWS + """,
srcs AS (SELECT DISTINCT source FROM clean_statements)
SELECT source, CASE WHEN in_ledger THEN 'both' ELSE 'statement_only' END AS side, reference, dedup_key,
       amount AS statement_amount, status AS statement_status, ledger_amount, ledger_status
FROM pairs
UNION ALL
SELECT s.source, 'ledger_only', l.reference, NULL, NULL, NULL, l.amount, l.status
FROM srcs s CROSS JOIN clean_ledger l
WHERE NOT EXISTS (SELECT 1 FROM clean_statements c WHERE c.source = s.source AND c.reference = l.reference)"""

REPEAT_PAYMENTS_SQL = f"""WITH {LEDGER_ROWS_CTE},
keyed AS (SELECT *, CAST(txn_ts AS DATE) AS day FROM clean_ledger
          WHERE payer_mobile IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL)
SELECT * FROM (SELECT payer_mobile, amount, day, reference, txn_ts, status, merchant,
                      count(*) OVER (PARTITION BY payer_mobile, amount, day) AS n FROM keyed) WHERE n > 1"""

SETTLEMENT_VARIANCE_SQL = _WITH_VIEWS + """
SELECT source, CAST(statement_ts AS DATE) AS day, count(*) AS statement_rows,
       CAST(COALESCE(sum(statement_amount), 0) AS DECIMAL(38,4)) AS statement_amount,
       count(*) FILTER (WHERE outcome IN ('reconciled', 'status_conflict')) AS matched_rows,
       CAST(COALESCE(sum(ledger_amount) FILTER (WHERE outcome IN ('reconciled', 'status_conflict')), 0)
            AS DECIMAL(38,4)) AS matched_ledger_amount,
       CAST(COALESCE(sum(statement_amount), 0)
            - COALESCE(sum(ledger_amount) FILTER (WHERE outcome IN ('reconciled', 'status_conflict')), 0)
            AS DECIMAL(38,4)) AS variance
FROM outcomes WHERE outcome <> 'ledger_unmatched' GROUP BY ALL"""

STATEMENT_UNMATCHED_SQL = _WITH_VIEWS + """
SELECT reference, txn_ts, amount, status, source FROM sv WHERE outcome = 'statement_unmatched'"""

COMPOSITE_KEY_RESIDUAL_SQL = _WITH_VIEWS + """,
lk AS (SELECT amount, payer_mobile, count(*) AS n, min(reference) AS ref FROM residual
       WHERE amount IS NOT NULL AND payer_mobile IS NOT NULL GROUP BY ALL),
sk AS (SELECT amount, payer_mobile, count(*) AS n FROM clean_statements
       WHERE source = 'AHAN' AND amount IS NOT NULL AND payer_mobile IS NOT NULL
         AND dedup_key IN (SELECT row_key FROM outcomes WHERE source = 'AHAN' AND outcome = 'statement_unmatched')
       GROUP BY ALL),
matched AS (SELECT lk.ref FROM lk JOIN sk USING (amount, payer_mobile) WHERE lk.n = 1 AND sk.n = 1)
SELECT * FROM residual WHERE reference NOT IN (SELECT ref FROM matched)"""
