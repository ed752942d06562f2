"""Reference SQL (DuckDB dialect) for landing-folder jobs that SQL can state exactly."""

from __future__ import annotations

# The delimiter of a .csv file: the most frequent of tab, comma, semicolon and pipe
# in the first 2,000 characters of its lines joined by newlines (leading byte-order
# mark removed); ties in that order; comma when none occurs.
DELIMITER_DETECTION_SQL = """
WITH sample AS (
  SELECT file_name,
         left(regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '^' || chr(65279), ''), 2000) AS s
  FROM landing_lines WHERE lower(file_name) LIKE '%.csv' GROUP BY file_name),
counts AS (
  SELECT file_name,
         length(s) - length(replace(s, chr(9), '')) AS n_tab,
         length(s) - length(replace(s, ',', '')) AS n_comma,
         length(s) - length(replace(s, ';', '')) AS n_semi,
         length(s) - length(replace(s, '|', '')) AS n_pipe
  FROM sample),
best AS (SELECT *, greatest(n_tab, n_comma, n_semi, n_pipe) AS n FROM counts)
SELECT file_name,
       CASE WHEN n = 0 THEN ',' WHEN n_tab = n THEN chr(9) WHEN n_comma = n THEN ','
            WHEN n_semi = n THEN ';' ELSE '|' END AS delimiter,
       CAST(n AS INTEGER) AS n_delim
FROM best"""

# Canonical field labels (as tokens) and ordered header rules, as in header mapping.
_LABELS = (
    ("reference", "paymentreferenceno"), ("date", "transactiondate"), ("amount", "transactedamount"),
    ("status", "status"), ("merchant", "merchantrefcode"), ("mobile", "payermobile"),
)
_RULES = (
    ("reference", ("reference", "rrn")), ("date", ("date",)), ("amount", ("amount", "amt")),
    ("status", ("status", "state", "responsecode")), ("merchant", ("merchant", "refcode")),
    ("mobile", ("mobile", "msisdn", "payer", "phonenumber")),
)


def _lcs(a: str, label: str) -> str:
    n = len(label)
    return (
        f"(list_reduce(range(1, length({a}) + 1), lambda prev, i: list_reduce(range(1, {n + 1}), "
        f"lambda cur, j: list_append(cur, CASE WHEN substr({a}, i::INTEGER, 1) = substr('{label}', j::INTEGER, 1) "
        f"THEN prev[j] + 1 ELSE greatest(prev[j + 1], cur[j]) END), [0]), list_resize([0], {n + 1}, 0)))[{n + 1}]"
    )


def _score(a: str, label: str) -> str:
    return f"(CASE WHEN length({a}) + {len(label)} = 0 THEN 0.0 ELSE 200.0 * {_lcs(a, label)} / (length({a}) + {len(label)}) END)"


_RULE_FIELD = "CASE " + " ".join(
    f"WHEN {' OR '.join(f'contains(token, {chr(39)}{p}{chr(39)})' for p in pats)} THEN '{f}'" for f, pats in _RULES
) + " END"
_BEST = "greatest(" + ", ".join(f"s_{f}" for f, _ in _LABELS) + ")"
_FUZZY_FIELD = "CASE WHEN " + _BEST + " >= 80 THEN CASE " + " ".join(
    f"WHEN s_{f} = {_BEST} THEN '{f}'" for f, _ in _LABELS
) + " END END"

# Field each distinct header text maps to by the rules, else by a fuzzy score of 80+.
_HEADER_FIELDS = f"""
tokens AS (SELECT DISTINCT h, regexp_replace(lower(coalesce(h, '')), '[^a-z0-9]', '', 'g') AS token FROM cells),
scored AS (SELECT h, token, {", ".join(f"{_score('token', lab)} AS s_{f}" for f, lab in _LABELS)} FROM tokens),
fields AS (SELECT h, coalesce({_RULE_FIELD}, {_FUZZY_FIELD}) AS field FROM scored)"""

_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"

HEADER_ROW_DETECTION_SQL = f"""
WITH delims AS ({DELIMITER_DETECTION_SQL}),
lines AS (
  SELECT l.file_name, l.line_no,
         CASE WHEN l.line_no = 1 THEN regexp_replace(l.line, '^' || chr(65279), '') ELSE l.line END AS text, d.delimiter
  FROM landing_lines l JOIN delims d USING (file_name) WHERE l.line_no <= 50),
cand AS (
  SELECT file_name, line_no, text,
         contains(lower(text), 'receipt no.') AND contains(lower(text), 'completion time') AS receipt,
         list_transform(string_split(text, delimiter), lambda c: {_TRIM.format(x='c')}) AS cs
  FROM lines WHERE {_TRIM.format(x='text')} <> ''),
cells AS (SELECT file_name, line_no, unnest(cs) AS h FROM cand),{_HEADER_FIELDS},
line_scores AS (
  SELECT c.file_name, c.line_no, count(DISTINCT f.field) AS score FROM cells c JOIN fields f USING (h)
  GROUP BY c.file_name, c.line_no),
ranked AS (
  SELECT c.file_name, c.line_no, c.receipt, COALESCE(s.score, 0) AS score,
         len(list_filter(c.cs, lambda x: x <> '')) AS nonempty
  FROM cand c LEFT JOIN line_scores s USING (file_name, line_no)),
best AS (
  SELECT file_name, line_no, score, nonempty FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, nonempty DESC, line_no) AS rn
    FROM ranked WHERE nonempty >= 2) WHERE rn = 1),
chosen AS (
  SELECT d.file_name,
         COALESCE((SELECT min(line_no) FROM ranked r WHERE r.file_name = d.file_name AND r.receipt),
                  (SELECT b.line_no FROM best b WHERE b.file_name = d.file_name AND (b.score >= 2 OR b.nonempty >= 5)),
                  1) AS line_no
  FROM delims d)
SELECT c.file_name, CAST(c.line_no - 1 AS INTEGER) AS header_row, CAST(COALESCE(r.score, 0) AS INTEGER) AS score
FROM chosen c LEFT JOIN ranked r USING (file_name, line_no)"""

SHEET_HEADER_DETECTION_SQL = f"""
WITH rows AS (
  SELECT file_name, sheet_name, row_no, list_filter(cells, lambda c: c IS NOT NULL) AS vs
  FROM workbook_rows WHERE row_no <= 25),
cand AS (SELECT * FROM rows WHERE len(vs) > 0),
cells AS (SELECT file_name, sheet_name, row_no, unnest(vs) AS h FROM cand),{_HEADER_FIELDS},
row_scores AS (
  SELECT c.file_name, c.sheet_name, c.row_no, count(DISTINCT f.field) AS score FROM cells c JOIN fields f USING (h)
  GROUP BY ALL),
ranked AS (
  SELECT c.file_name, c.sheet_name, c.row_no, COALESCE(s.score, 0) AS score,
         len(list_filter(c.vs, lambda x: {_TRIM.format(x='x')} <> '')) AS nonblank
  FROM cand c LEFT JOIN row_scores s USING (file_name, sheet_name, row_no)),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, sheet_name
                                              ORDER BY score DESC, nonblank DESC, row_no) AS rn FROM ranked)
  WHERE rn = 1),
sheets AS (SELECT DISTINCT file_name, sheet_name FROM workbook_rows)
SELECT s.file_name, s.sheet_name,
       CAST(CASE WHEN b.score >= 2 OR b.nonblank >= 5 THEN b.row_no - 1 ELSE 0 END AS INTEGER) AS header_row
FROM sheets s LEFT JOIN best b USING (file_name, sheet_name)"""


def _cells(text: str, delim: str) -> str:
    """Quote-aware cells of a line. The delimiter is put in front of the line so that
    every cell is one match: a delimiter followed by a double-quoted cell (quotes
    doubled inside) or an unquoted cell."""
    parts = []
    for d, esc in (("\t", r"\t"), (",", ","), (";", ";"), ("|", r"\|")):
        pattern = f'{esc}("(?:[^"]|"")*"|[^{esc}]*)'
        parts.append(f"WHEN {delim} = {_lit(d)} THEN regexp_extract_all({_lit(d)} || {text}, '{pattern}', 1)")
    return "(CASE " + " ".join(parts) + " END)"


def _lit(d: str) -> str:
    return "chr(9)" if d == "\t" else f"'{d}'"


def _unquote(c: str) -> str:
    return f"""(CASE WHEN regexp_full_match({c}, '(?s)".*"') THEN replace(substr({c}, 2, length({c}) - 2), '""', '"') ELSE {c} END)"""


_LAYOUT = f"""
delims AS ({DELIMITER_DETECTION_SQL}),
heads AS ({HEADER_ROW_DETECTION_SQL}),
lines AS (
  SELECT l.file_name, l.line_no, l.line,
         CASE WHEN l.line_no = 1 THEN regexp_replace(l.line, '^' || chr(65279), '') ELSE l.line END AS text,
         d.delimiter, h.header_row
  FROM landing_lines l JOIN delims d USING (file_name) JOIN heads h USING (file_name)),
header_split AS (
  SELECT file_name, {_cells('text', 'delimiter')} AS cs FROM lines WHERE line_no = header_row + 1),
header_cells AS (
  SELECT file_name, CAST(i - 1 AS INTEGER) AS position,
         replace({_TRIM.format(x=_unquote('cs[i]'))}, chr(65279), '') AS header
  FROM (SELECT file_name, cs, generate_subscripts(cs, 1) AS i FROM header_split)),
named AS (
  SELECT file_name, position,
         CASE WHEN row_number() OVER (PARTITION BY file_name, header ORDER BY position) > 1
              THEN header || '.' || CAST(row_number() OVER (PARTITION BY file_name, header ORDER BY position) - 1 AS VARCHAR)
              ELSE header END AS header
  FROM header_cells),
n_head AS (SELECT file_name, count(*) AS n_header FROM header_cells GROUP BY file_name),
data AS (
  SELECT l.file_name, l.line_no, l.line, {_cells('l.text', 'l.delimiter')} AS cells, n.n_header
  FROM lines l JOIN n_head n USING (file_name)
  WHERE l.line_no > l.header_row + 1 AND {_TRIM.format(x='l.text')} <> '')
"""

MALFORMED_ROW_QUARANTINE_SQL = f"""WITH {_LAYOUT}
SELECT file_name, line_no, CAST(len(cells) AS INTEGER) AS n_cells, CAST(n_header AS INTEGER) AS n_header, line
FROM data WHERE len(cells) > n_header"""

DELIMITED_SCAN_SQL = f"""WITH {_LAYOUT}
SELECT d.file_name, d.line_no, n.position, n.header,
       CASE WHEN n.position < len(d.cells) THEN {_unquote('d.cells[n.position + 1]')} END AS value
FROM data d JOIN named n USING (file_name)
WHERE len(d.cells) <= d.n_header"""

_SHEET_HEADERS = f"""
sheet_heads AS ({SHEET_HEADER_DETECTION_SQL}),
sheet_header_cells AS (
  SELECT w.file_name, CAST(i - 1 AS INTEGER) AS position,
         replace({_TRIM.format(x='w.cells[i]')}, chr(65279), '') AS header
  FROM (SELECT w.*, generate_subscripts(w.cells, 1) AS i FROM workbook_rows w) w
  JOIN sheet_heads h ON h.file_name = w.file_name AND h.sheet_name = w.sheet_name
  WHERE w.sheet_index = 0 AND lower(w.file_name) LIKE '%.xlsx' AND w.row_no = h.header_row + 1
    AND w.cells[i] IS NOT NULL AND {_TRIM.format(x='w.cells[i]')} <> '')"""

_CATALOGUE = f"""WITH {_LAYOUT.rstrip()},{_SHEET_HEADERS},
catalogue AS (SELECT file_name, position, header FROM header_cells
              UNION ALL SELECT file_name, position, header FROM sheet_header_cells)
"""

HEADER_CATALOGUE_SQL = _CATALOGUE + "SELECT * FROM catalogue"

NORMALIZE_TOKENS_SQL = _CATALOGUE + """
SELECT DISTINCT header, regexp_replace(lower(header), '[^a-z0-9]', '', 'g') AS token FROM catalogue"""

_CATALOGUE_FIELDS = _CATALOGUE + f""",
tokens AS (SELECT DISTINCT header, regexp_replace(lower(coalesce(header, '')), '[^a-z0-9]', '', 'g') AS token
           FROM catalogue),
scored AS (SELECT header, token, {", ".join(f"{_score('token', lab)} AS s_{f}" for f, lab in _LABELS)} FROM tokens)
"""

HEADER_RULE_MATCH_SQL = _CATALOGUE_FIELDS + f"SELECT header, {_RULE_FIELD} AS field FROM scored"

HEADER_FUZZY_MATCH_SQL = _CATALOGUE_FIELDS + f"""
SELECT header, {_FUZZY_FIELD} AS field, CAST({_BEST} AS DOUBLE) AS best_score FROM scored"""

_LABEL_SCORE = "CASE field " + " ".join(f"WHEN '{f}' THEN s_{f}" for f, _ in _LABELS) + " END"
_LABEL_TOKEN = "CASE field " + " ".join(f"WHEN '{f}' THEN '{lab}'" for f, lab in _LABELS) + " END"

SCHEMA_MAPPING_SQL = _CATALOGUE_FIELDS + f""",
fielded AS (SELECT c.file_name, c.position, c.header, s.*, {_RULE_FIELD} AS rule_field, {_FUZZY_FIELD} AS fuzzy_field
            FROM catalogue c JOIN scored s USING (header)),
rule_c AS (SELECT *, rule_field AS field FROM fielded WHERE rule_field IS NOT NULL),
fuzzy_c AS (SELECT *, fuzzy_field AS field FROM fielded f
            WHERE rule_field IS NULL AND fuzzy_field IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM rule_c r WHERE r.file_name = f.file_name AND r.field = f.fuzzy_field)),
cand AS (SELECT *, {_LABEL_SCORE} AS label_score, token = {_LABEL_TOKEN} AS exact
         FROM (SELECT * FROM rule_c UNION ALL SELECT * FROM fuzzy_c))
SELECT file_name, field, header, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, field
                               ORDER BY label_score DESC, CASE WHEN exact THEN -position ELSE position END) AS rn
  FROM cand) WHERE rn = 1"""

WORKBOOK_SCAN_SQL = f"""
WITH sheet_heads AS ({SHEET_HEADER_DETECTION_SQL}),
first_rows AS (
  SELECT w.*, h.header_row FROM workbook_rows w JOIN sheet_heads h USING (file_name, sheet_name)
  WHERE w.sheet_index = 0 AND lower(w.file_name) LIKE '%.xlsx'),
hdr AS (SELECT file_name, cells AS hcells FROM first_rows WHERE row_no = header_row + 1),
data AS (SELECT file_name, row_no, cells FROM first_rows
         WHERE row_no > header_row + 1 AND len(list_filter(cells, lambda c: c IS NOT NULL)) > 0),
cell_rows AS (
  SELECT file_name, row_no, CAST(i - 1 AS INTEGER) AS position, cells[i] AS value
  FROM (SELECT *, generate_subscripts(cells, 1) AS i FROM data) WHERE cells[i] IS NOT NULL),
positions AS (SELECT file_name, unnest(range(0, max(position) + 1)) AS position FROM cell_rows GROUP BY file_name),
raw_names AS (
  SELECT p.file_name, CAST(p.position AS INTEGER) AS position,
         CASE WHEN h.hcells[p.position + 1] IS NULL THEN 'Unnamed: ' || CAST(p.position AS VARCHAR)
              ELSE {_TRIM.format(x='h.hcells[p.position + 1]')} END AS header
  FROM positions p LEFT JOIN hdr h USING (file_name)),
names AS (
  SELECT file_name, position,
         CASE WHEN row_number() OVER (PARTITION BY file_name, header ORDER BY position) > 1
              THEN header || '.' || CAST(row_number() OVER (PARTITION BY file_name, header ORDER BY position) - 1 AS VARCHAR)
              ELSE header END AS header
  FROM raw_names)
SELECT c.file_name, c.row_no, c.position, n.header, c.value FROM cell_rows c JOIN names n USING (file_name, position)"""

CANONICAL_PROJECTION_SQL = f"""
WITH cells AS (
  SELECT file_name, line_no AS row_no, position, header, value FROM ({DELIMITED_SCAN_SQL})
  UNION ALL SELECT file_name, row_no, position, header, value FROM ({WORKBOOK_SCAN_SQL})),
mapping AS (SELECT file_name, position, field FROM ({SCHEMA_MAPPING_SQL}))
SELECT file_name, row_no,
       max(value) FILTER (WHERE field = 'reference') AS reference,
       max(value) FILTER (WHERE field = 'date') AS txn_date,
       max(value) FILTER (WHERE field = 'amount') AS amount,
       max(value) FILTER (WHERE field = 'status') AS status,
       max(value) FILTER (WHERE field = 'merchant') AS merchant_ref,
       max(value) FILTER (WHERE field = 'mobile') AS payer_mobile,
       list(header || '=' || coalesce(value, '') ORDER BY position) AS raw
FROM cells LEFT JOIN mapping USING (file_name, position)
GROUP BY file_name, row_no"""

# Named columns each partner supplies for a field (NULL: always supplied).
_SUPPLIES = (
    ("LEDGER", "amount", "Posted To Provider Amount"),
    ("MTN", "reference", "External id"), ("MTN", "date", "Date"), ("MTN", "amount", "Amount"),
    ("DD", "reference", "External id"), ("DD", "date", "Date"), ("DD", "amount", "Amount"),
    ("PPT", "reference", "Merchant Ref.Code"), ("PPT", "reference", "Merchant Ref Code"),
    ("PPT", "amount", "Invoice Amount"), ("PPT", "status", None),
    ("WESTOM", "reference", "MERCHANT_REFERENCE_CODE"), ("EP", "reference", "MERCHANT_REFERENCE_CODE"),
    ("TELECEL", "reference", "Details"), ("TELECEL", "date", "Completion Time"), ("TELECEL", "amount", "Paid In"),
)
_FIELDS_LIST = "[" + ", ".join(f"'{f}'" for f, _ in _LABELS) + "]"
_SUPPLY_ROWS = ", ".join(f"('{r}', '{f}', {('NULL' if a is None else repr(a))})" for r, f, a in _SUPPLIES)
_ROUTE_SQL = (
    "COALESCE((SELECT upper(p.source) FROM partners p WHERE p.file_token IS NOT NULL AND "
    "regexp_matches(lower(file_name), '(^|[^a-z])' || lower(p.file_token) || '($|[^a-z])') "
    "ORDER BY p.route_order LIMIT 1), 'UNKNOWN')"
)

SCHEMA_DIAGNOSTICS_SQL = _CATALOGUE + f""",
mapping AS (SELECT file_name, field, header FROM ({SCHEMA_MAPPING_SQL})),
files AS (SELECT file_name, list(header ORDER BY position) AS headers FROM catalogue GROUP BY file_name),
routed AS (SELECT file_name, {_ROUTE_SQL} AS r FROM files),
roles AS (SELECT file_name, CASE WHEN r = 'UNKNOWN' AND contains(lower(file_name), 'ledger') THEN 'LEDGER' ELSE r END AS role
          FROM routed),
supplies AS (SELECT * FROM (VALUES {_SUPPLY_ROWS}) v(role, field, alias)),
found AS (
  SELECT DISTINCT c.file_name, s.field FROM catalogue c JOIN roles r USING (file_name)
  JOIN supplies s ON s.role = r.role AND s.alias IS NOT NULL
   AND (lower({_TRIM.format(x='c.header')}) = lower(s.alias)
        OR (s.alias IN ('Date', 'Amount') AND regexp_full_match(lower({_TRIM.format(x='c.header')}), lower(s.alias) || '\\.[0-9]+')))
  UNION
  SELECT r.file_name, s.field FROM roles r JOIN supplies s ON s.role = r.role AND s.alias IS NULL),
supplied AS (SELECT file_name, list(field) AS fs FROM found GROUP BY file_name),
mapped AS (SELECT file_name, list_sort(list(field || '=' || header)) AS mapped, list(field) AS fields
           FROM mapping GROUP BY file_name)
SELECT f.file_name, f.headers, COALESCE(m.mapped, []) AS mapped,
       list_filter({_FIELDS_LIST}, lambda x: NOT list_contains(COALESCE(m.fields, []), x)) AS missing_before,
       list_filter({_FIELDS_LIST}, lambda x: NOT list_contains(COALESCE(m.fields, []), x)
                                           AND NOT list_contains(COALESCE(s.fs, []), x)) AS missing_after
FROM files f LEFT JOIN mapped m USING (file_name) LEFT JOIN supplied s USING (file_name)"""
