"""Mapping raw headers of many files onto the six canonical fields.

Everything works on a header catalogue ``(file_name, position, header)``.
Rules and fuzzy scores depend only on the header text, so they are computed
once per distinct token and joined back; choices per file are small windows
over that file's headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymatch.functions.fuzzy import similarity, similarity_above
from paymatch.functions.normalize import normalize_token, strip_space

FIELDS = ("reference", "date", "amount", "status", "merchant", "mobile")

# Header rules: substrings of the normalized header token, tried field by field in
# this order; the first hit gives the field.
HEADER_RULES = (
    ("reference", ("reference", "rrn")),
    ("date", ("date",)),
    ("amount", ("amount", "amt")),
    ("status", ("status", "state", "responsecode")),
    ("merchant", ("merchant", "refcode")),
    ("mobile", ("mobile", "msisdn", "payer", "phonenumber")),
)

# Field labels as tokens, in field order, for fuzzy matching (the reference label
# is the platform's own reference header with its brand word replaced).
FIELD_LABELS = (
    ("reference", "paymentreferenceno"),
    ("date", "transactiondate"),
    ("amount", "transactedamount"),
    ("status", "status"),
    ("merchant", "merchantrefcode"),
    ("mobile", "payermobile"),
)

FUZZY_THRESHOLD = 80.0


def rule_field(token: Column) -> Column:
    """First field whose pattern occurs in the token, else null."""
    expr = F.lit(None).cast("string")
    for field, patterns in reversed(HEADER_RULES):
        hit = None
        for p in patterns:
            c = token.contains(p)
            hit = c if hit is None else hit | c
        expr = F.when(hit, F.lit(field)).otherwise(expr)
    return expr


def score_tokens(tokens: DataFrame, exact: bool = True) -> DataFrame:
    """Per distinct ``token``: rule field, per-label scores, best fuzzy field and score.

    With ``exact=False`` scores that cannot reach the threshold are replaced by a
    cheap upper bound; the fuzzy field is unchanged, only ``best_score`` below the
    threshold is approximate. Use it when scoring many data cells.
    """
    if exact:
        scores = {f"score_{f}": similarity(F.col("token"), F.lit(label)) for f, label in FIELD_LABELS}
    else:
        scores = {f"score_{f}": similarity_above(F.col("token"), label, FUZZY_THRESHOLD) for f, label in FIELD_LABELS}
    scored = tokens.select("token").distinct().withColumns(scores)
    best = F.greatest(*[F.col(f"score_{f}") for f, _ in FIELD_LABELS])
    # Earlier label wins ties: pick the first field reaching the best score.
    best_field = F.lit(None).cast("string")
    for f, _ in reversed(FIELD_LABELS):
        best_field = F.when(F.col(f"score_{f}") == best, F.lit(f)).otherwise(best_field)
    return scored.withColumns(
        {
            "rule_field": rule_field(F.col("token")),
            "best_score": best,
            "fuzzy_field": F.when(best >= FUZZY_THRESHOLD, best_field),
        }
    )


def tokens_of(headers: DataFrame) -> DataFrame:
    """Distinct header texts with their comparison token."""
    return headers.select("header").distinct().withColumn("token", normalize_token(F.col("header")))


def header_fields(headers: DataFrame, exact: bool = True) -> DataFrame:
    """Per distinct header text: token, rule field, fuzzy field, best score and label scores."""
    toks = tokens_of(headers)
    return toks.join(score_tokens(toks, exact), "token")


def _label_score(field: Column) -> Column:
    expr = F.lit(None).cast("double")
    for f, _ in FIELD_LABELS:
        expr = F.when(field == F.lit(f), F.col(f"score_{f}")).otherwise(expr)
    return expr


def _label_token(field: Column) -> Column:
    expr = F.lit(None).cast("string")
    for f, label in FIELD_LABELS:
        expr = F.when(field == F.lit(f), F.lit(label)).otherwise(expr)
    return expr


def schema_mapping(catalogue: DataFrame) -> DataFrame:
    """At most one header per (file, field): rule candidates first, fuzzy fallback for
    fields without one, then the best score to the field's label (earliest on ties,
    latest among exact label matches)."""
    scored = catalogue.join(header_fields(catalogue), "header")
    rules = scored.where(F.col("rule_field").isNotNull()).withColumn("field", F.col("rule_field"))
    fuzzy = scored.where(F.col("rule_field").isNull() & F.col("fuzzy_field").isNotNull()).withColumn(
        "field", F.col("fuzzy_field")
    )
    covered = rules.select("file_name", "field").distinct()
    fuzzy = fuzzy.join(covered, ["file_name", "field"], "left_anti")
    candidates = rules.unionByName(fuzzy).withColumns(
        {"label_score": _label_score(F.col("field")), "exact": F.col("token") == _label_token(F.col("field"))}
    )
    order = Window.partitionBy("file_name", "field").orderBy(
        F.col("label_score").desc(),
        F.when(F.col("exact"), -F.col("position")).otherwise(F.col("position")).asc(),
    )
    return (
        candidates.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select("file_name", "field", "header", F.col("position").cast("int"))
    )


def mapped_field_count(cells: DataFrame, group: list[str]) -> DataFrame:
    """Per group of header cells, how many canonical fields the mapping would fill.

    A field is filled when some cell's rule gives it, or when no cell's rule gives
    it and some rule-less cell's fuzzy field is it; so the count is the number of
    distinct ``coalesce(rule_field, fuzzy_field)`` values.
    """
    scored = cells.join(header_fields(cells, exact=False), "header")
    field = F.coalesce(F.col("rule_field"), F.col("fuzzy_field"))
    return scored.groupBy(*group).agg(F.count_distinct(field).cast("int").alias("score"))


# Named partner columns looked up by exact name (ignoring case and outer space),
# and the two looked up by name or by their last numbered copy ("Amount.2").
PLAIN_ALIASES = (
    "External id", "Merchant Ref.Code", "Merchant Ref Code", "MERCHANT_REFERENCE_CODE",
    "Invoice Amount", "Interpay Ref No", "Details", "Completion Time", "Paid In",
    "Receipt No.", "Trans.ID", "Posted To Provider Amount",
)
SUFFIX_ALIASES = ("Date", "Amount")


def alias_lookup(
    catalogue: DataFrame, plain: tuple[str, ...] = PLAIN_ALIASES, suffix: tuple[str, ...] = SUFFIX_ALIASES
) -> DataFrame:
    """Per (file, alias) found: the header and its position."""
    spark = catalogue.sparkSession
    names = spark.createDataFrame(
        [(a, False) for a in plain] + [(a, True) for a in suffix],
        "alias string, by_suffix boolean",
    ).withColumn("_name", F.lower(F.col("alias")))
    h = catalogue.withColumns(
        {
            "_exact": F.lower(strip_space(F.col("header"))),
        }
    ).withColumn("_stem", F.regexp_extract(F.col("_exact"), r"^(.*)\.[0-9]+$", 1))
    exact = h.join(F.broadcast(names), h["_exact"] == names["_name"]).withColumn("_kind", F.lit(0))
    suffix = (
        h.where(F.col("_stem") != "")
        .join(F.broadcast(names.where(F.col("by_suffix"))), F.col("_stem") == F.col("_name"))
        .withColumn("_kind", F.lit(1))
    )
    order = Window.partitionBy("file_name", "alias").orderBy(
        F.col("_kind").asc(), F.when(F.col("_kind") == 0, F.col("position")).otherwise(-F.col("position")).asc()
    )
    return (
        exact.unionByName(suffix)
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select("file_name", "alias", "header", F.col("position").cast("int"))
    )
