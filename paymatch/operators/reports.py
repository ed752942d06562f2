"""Reports of a run: aggregates of the outcome table and the cleaned tables.

All reports aggregate with partial (map-side) aggregation; the few that need a
row order or global position work on already-aggregated, small tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymatch.functions.normalize import DEFAULT_TOLERANCE
from paymatch.operators.clean import amount_sum
from paymatch.operators.match import (
    AMOUNT_MISMATCH,
    LEDGER_UNMATCHED,
    RECONCILED,
    STATEMENT_UNMATCHED,
    STATUS_CONFLICT,
    amount_ok,
)
from paymatch.operators.results import MATCHED, ledger_residual, union_exceptions
from paymatch.sources.routing import LEDGER, UNKNOWN
from paymatch.sources.tables import write_and_reload

LEDGER_SIDE_OUTCOMES = (RECONCILED, STATUS_CONFLICT, LEDGER_UNMATCHED)


def outcome_amount() -> Column:
    """Ledger amount for reconciled, conflict and ledger-unmatched rows, else the statement's."""
    return F.when(F.col("outcome").isin(*LEDGER_SIDE_OUTCOMES), F.col("ledger_amount")).otherwise(
        F.col("statement_amount")
    )


def headline(outcomes: DataFrame) -> DataFrame:
    """Rows and money per (source, outcome)."""
    return outcomes.groupBy("source", "outcome").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), amount_sum(outcome_amount()).alias("amount")
    )


def _non_success(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "SUCCESS")


def partner_report(outcomes: DataFrame, partners: DataFrame) -> DataFrame:
    """Per partner: matched, unmatched, non-success and mismatch counts, zeros included.

    Every partner except UNKNOWN is listed; UNKNOWN only when it has rows.
    """
    o = F.col("outcome")
    matched = o.isin(*MATCHED)
    counts = (
        outcomes.where(F.col("source") != LEDGER)
        .groupBy("source")
        .agg(
            F.count_if(matched).alias("matched"),
            F.count_if(o == STATEMENT_UNMATCHED).alias("unmatched"),
            F.count_if(matched & _non_success("statement_status")).alias("statement_non_success"),
            F.count_if(matched & _non_success("ledger_status")).alias("ledger_non_success"),
            F.count_if(o == AMOUNT_MISMATCH).alias("amount_mismatch"),
        )
    )
    listed = partners.select("source").where(F.col("source") != UNKNOWN)
    everyone = listed.unionByName(counts.select("source")).distinct()
    metrics = ["matched", "unmatched", "statement_non_success", "ledger_non_success", "amount_mismatch"]
    return everyone.join(counts, "source", "left").select(
        "source", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics]
    )


def category_totals(reconciled: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Four headline categories with rows and money; empty categories give 0 and 0."""
    exceptions = union_exceptions(outcomes)

    def total(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), amount_sum(F.col("amount")).alias("amount")).select(
            F.lit(name).alias("category"), "rows", "amount"
        )

    return (
        total("reconciled", reconciled)
        .unionByName(total("status_conflicts", exceptions.where(F.col("set") == "status_conflicts")))
        .unionByName(total("statement_unmatched", exceptions.where(F.col("set") == "statement_unmatched")))
        .unionByName(total("ledger_unmatched", ledger_residual(outcomes)))
    )


def ledger_coverage(mapped_sets: DataFrame, outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row: ledger rows mapped, mapped but non-success, never used, and all ledger rows."""
    tagged = (
        mapped_sets.select(F.col("set").alias("tag"))
        .unionByName(ledger_residual(outcomes).select(F.lit("unused").alias("tag")))
        .unionByName(ledger.select(F.lit("ledger").alias("tag")))
    )
    t = F.col("tag")
    return tagged.agg(
        F.count_if(t == "mapped").cast("bigint").alias("mapped"),
        F.count_if(t == "non_success").cast("bigint").alias("mapped_non_success"),
        F.count_if(t == "unused").cast("bigint").alias("unused"),
        F.count_if(t == "ledger").cast("bigint").alias("ledger_rows"),
    )


def with_line_numbers(df: DataFrame, order: list[Column], name: str = "line") -> DataFrame:
    """Number rows 1..n in ``order`` without moving all rows into one partition.

    The sorted table is written once with each row's partition and position;
    per-partition counts (one row per partition) give each partition's offset.
    """
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    ordered = write_and_reload(ordered, "ordered")
    offsets = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = offsets.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    return (
        ordered.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("int"))
        .drop("_part", "_pos", "_offset")
    )


def merchant_summary(reconciled: DataFrame) -> DataFrame:
    """Reconciled amount per merchant (null as 'Unknown'), ascending by name, then a Total row."""
    totals = (
        reconciled.withColumn("merchant", F.coalesce(F.col("merchant"), F.lit("Unknown")))
        .rollup("merchant")
        .agg(F.sum("amount").cast("decimal(38,4)").alias("amount"), F.grouping("merchant").alias("_g"))
        .select(
            F.when(F.col("_g") == 1, F.lit("Total")).otherwise(F.col("merchant")).alias("merchant"),
            "amount",
            (F.col("_g") == 1).alias("is_total"),
        )
    )
    numbered = with_line_numbers(totals, [F.col("is_total").asc(), F.col("merchant").asc()])
    return numbered.select("line", "merchant", "amount", "is_total")


def merchant_summary_by_source(reconciled: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Merchant totals per (dataset, source) with a Total row each; no total across sources."""
    exceptions = union_exceptions(outcomes)
    conflicts_with_merchant = outcomes.where(F.col("outcome") == STATUS_CONFLICT).select(
        F.lit("status_conflicts").alias("dataset"), "source", "merchant", F.col("ledger_amount").alias("amount")
    )
    unmatched = exceptions.where(F.col("set") == "statement_unmatched").select(
        F.lit("statement_unmatched").alias("dataset"),
        "source",
        F.lit("Merchant not available").alias("merchant"),
        "amount",
    )
    rows = (
        reconciled.select(F.lit("reconciled").alias("dataset"), "source", "merchant", "amount")
        .unionByName(conflicts_with_merchant)
        .unionByName(unmatched)
        .withColumns(
            {
                "source": F.coalesce(F.col("source"), F.lit("Unknown")),
                "merchant": F.coalesce(F.col("merchant"), F.lit("Unknown")),
            }
        )
    )
    grouped = rows.groupingSets([["dataset", "source", "merchant"], ["dataset", "source"]], "dataset", "source", "merchant")
    return grouped.agg(
        F.sum("amount").cast("decimal(38,4)").alias("amount"), F.grouping("merchant").alias("_g")
    ).select(
        "dataset",
        "source",
        F.when(F.col("_g") == 1, F.lit("Total")).otherwise(F.col("merchant")).alias("merchant"),
        "amount",
        (F.col("_g") == 1).alias("is_total"),
    )


def file_outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Per statement file: cleaned rows and their count per outcome."""
    o = F.col("outcome")
    return (
        outcomes.where(F.col("source") != LEDGER)
        .groupBy("file_name", "source")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            *[F.count_if(o == k).cast("bigint").alias(k) for k in (RECONCILED, STATUS_CONFLICT, AMOUNT_MISMATCH, STATEMENT_UNMATCHED)],
        )
    )


def daily_trend(outcomes: DataFrame) -> DataFrame:
    """Statement rows and money per (source, statement day, outcome); undated rows one group."""
    return (
        outcomes.where(F.col("outcome") != LEDGER_UNMATCHED)
        .groupBy("source", F.to_date("statement_ts").alias("day"), "outcome")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), amount_sum(F.col("statement_amount")).alias("amount"))
    )


AGING_BUCKETS = (("0-1", 0, 1), ("2-7", 2, 7), ("8-30", 8, 30))


def unmatched_aging(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Unclaimed ledger rows by age in days as of the latest ledger date."""
    as_of = ledger.agg(F.max(F.to_date("txn_ts"))).scalar()
    age = F.datediff(as_of, F.to_date("txn_ts"))
    bucket = F.when(F.col("txn_ts").isNull(), F.lit("undated"))
    for label, lo, hi in AGING_BUCKETS:
        bucket = bucket.when(age.between(lo, hi), F.lit(label))
    bucket = bucket.otherwise(F.lit("31+"))
    return (
        ledger_residual(outcomes)
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), amount_sum(F.col("amount")).alias("amount"))
    )


def merchant_exposure(outcomes: DataFrame) -> DataFrame:
    """Per ledger merchant: unclaimed and conflicting rows and ledger money."""
    o = F.col("outcome")
    unmatched, conflict = o == LEDGER_UNMATCHED, o == STATUS_CONFLICT
    return (
        outcomes.where(unmatched | conflict)
        .groupBy(F.coalesce(F.col("merchant"), F.lit("Unknown")).alias("merchant"))
        .agg(
            F.count_if(unmatched).cast("bigint").alias("unmatched_rows"),
            amount_sum(F.when(unmatched, F.col("ledger_amount"))).alias("unmatched_amount"),
            F.count_if(conflict).cast("bigint").alias("conflict_rows"),
            amount_sum(F.when(conflict, F.col("ledger_amount"))).alias("conflict_amount"),
        )
    )


def top_unmatched_merchants(exposure: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` merchants with the most unclaimed money (distributed top-k, then ranked)."""
    order = [F.col("unmatched_amount").desc(), F.col("merchant").asc()]
    top = exposure.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "merchant",
        "unmatched_amount",
        "unmatched_rows",
    )


def claims(outcomes: DataFrame) -> DataFrame:
    """Per claimed reference: the claiming source, its priority and the claim outcome."""
    return (
        outcomes.where(F.col("outcome").isin(*MATCHED))
        .groupBy("reference")
        .agg(
            F.min_by("source", "priority").alias("claimed_by"),
            F.min("priority").alias("claim_priority"),
            F.max(F.col("outcome") == RECONCILED).alias("_any_reconciled"),
        )
    )


def cascade(outcomes: DataFrame, ledger: DataFrame, tolerance: str = DEFAULT_TOLERANCE) -> DataFrame:
    """Per ledger reference: the consuming partner under priority order, or none."""
    stmt = outcomes.where(F.col("source") != LEDGER)
    per_ref = stmt.where(F.col("reference").isNotNull()).groupBy("reference").agg(
        F.min_by(F.when(F.col("outcome").isin(*MATCHED), F.col("source")), F.when(F.col("outcome").isin(*MATCHED), F.col("priority"))).alias("claimed_by"),
        F.min(F.when(F.col("outcome").isin(*MATCHED), F.col("priority"))).alias("priority"),
        F.max(F.col("outcome") == RECONCILED).alias("_any_reconciled"),
        F.count_if(amount_ok(tolerance)).cast("bigint").alias("n_claims"),
        F.count_if(F.col("outcome") == AMOUNT_MISMATCH).cast("bigint").alias("n_mismatch"),
    )
    return ledger.select("reference").join(per_ref, "reference", "left").select(
        "reference",
        "claimed_by",
        F.col("priority").cast("int").alias("priority"),
        F.when(F.col("priority").isNotNull(), F.when(F.col("_any_reconciled"), F.lit(RECONCILED)).otherwise(F.lit(STATUS_CONFLICT))).alias("outcome"),
        F.coalesce(F.col("n_claims"), F.lit(0)).cast("bigint").alias("n_claims"),
        F.coalesce(F.col("n_mismatch"), F.lit(0)).cast("bigint").alias("n_mismatch"),
    )


def amount_mismatch_detail(outcomes: DataFrame) -> DataFrame:
    """Amount mismatches with both amounts, the difference and the later claimant."""
    claimants = outcomes.where(F.col("outcome").isin(*MATCHED)).groupBy("reference").agg(
        F.min_by("source", "priority").alias("later_claimed_by")
    )
    return (
        outcomes.where(F.col("outcome") == AMOUNT_MISMATCH)
        .join(claimants, "reference", "left")
        .select(
            "source",
            "row_key",
            "reference",
            "statement_amount",
            "ledger_amount",
            (F.col("statement_amount") - F.col("ledger_amount")).cast("decimal(18,4)").alias("diff"),
            "later_claimed_by",
        )
    )


def double_claims(agreeing_pairs: DataFrame) -> DataFrame:
    """References agreeing in two or more sources; sources in priority order (bounded by the partner list)."""
    per_ref = agreeing_pairs.groupBy("reference").agg(
        F.array_sort(F.collect_set(F.struct("priority", "source"))).alias("_s")
    )
    return per_ref.where(F.size("_s") >= 2).select(
        "reference",
        F.transform("_s", lambda s: s["source"]).alias("sources"),
        F.col("_s")[0]["source"].alias("winner"),
        F.size("_s").cast("int").alias("n_sources"),
    )


def sequential_rounds(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per partner round in priority order: residual before, consumed, outcome counts, residual after.

    Counts come from one aggregate per source; the running residual is a window
    over the handful of round rows.
    """
    o = F.col("outcome")
    rounds = (
        outcomes.where(F.col("source") != LEDGER)
        .groupBy("priority", "source")
        .agg(
            F.count_distinct(F.when(o.isin(*MATCHED), F.col("reference"))).cast("bigint").alias("consumed"),
            *[F.count_if(o == k).cast("bigint").alias(k) for k in (RECONCILED, STATUS_CONFLICT, AMOUNT_MISMATCH, STATEMENT_UNMATCHED)],
        )
    )
    total = ledger.agg(F.count(F.lit(1))).scalar()
    before = Window.orderBy("priority", "source").rowsBetween(Window.unboundedPreceding, -1)
    consumed_before = F.coalesce(F.sum("consumed").over(before), F.lit(0))
    return rounds.select(
        F.col("priority").cast("int").alias("priority"),
        "source",
        (total - consumed_before).cast("bigint").alias("residual_before"),
        "consumed",
        RECONCILED,
        STATUS_CONFLICT,
        AMOUNT_MISMATCH,
        STATEMENT_UNMATCHED,
        (total - consumed_before - F.col("consumed")).cast("bigint").alias("residual_after"),
    )


def amount_quantiles(outcomes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 amount per (source, outcome), nulls excluded."""
    amount = F.when(F.col("outcome") == LEDGER_UNMATCHED, F.col("ledger_amount")).otherwise(F.col("statement_amount"))
    q = F.percentile_approx(amount.cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        outcomes.where(amount.isNotNull())
        .groupBy("source", "outcome")
        .agg(q.alias("_q"), F.count(F.lit(1)).cast("bigint").alias("n"))
        .select("source", "outcome", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "n")
    )


def repeat_payments(ledger: DataFrame) -> DataFrame:
    """Cleaned ledger rows sharing payer, amount and calendar day with another reference
    (possible double charges). Group sizes are aggregated first and joined back, so a
    payer number shared by many customers is never collected into one row."""
    keyed = ledger.where(
        F.col("payer_mobile").isNotNull() & F.col("amount").isNotNull() & F.col("txn_ts").isNotNull()
    ).withColumn("day", F.to_date("txn_ts"))
    key = ["payer_mobile", "amount", "day"]
    groups = keyed.groupBy(*key).agg(F.count(F.lit(1)).cast("bigint").alias("n")).where(F.col("n") > 1)
    return keyed.join(groups, key).select(*key, "reference", "txn_ts", "status", "merchant", "n")


def settlement_variance(outcomes: DataFrame) -> DataFrame:
    """Per partner and statement day: money the partner reported, ledger money it was
    matched to, and the difference left to explain."""
    matched = F.col("outcome").isin(*MATCHED)
    return (
        outcomes.where(F.col("outcome") != LEDGER_UNMATCHED)
        .groupBy("source", F.to_date("statement_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("statement_rows"),
            amount_sum(F.col("statement_amount")).alias("statement_amount"),
            F.count_if(matched).cast("bigint").alias("matched_rows"),
            amount_sum(F.when(matched, F.col("ledger_amount"))).alias("matched_ledger_amount"),
        )
        .withColumn("variance", (F.col("statement_amount") - F.col("matched_ledger_amount")).cast("decimal(38,4)"))
    )


def all_figures(written: dict[str, DataFrame]) -> DataFrame:
    """Reports as one table: report, dataset, source, item, rows and amount; Total rows are left out."""
    none = F.lit(None)

    def figures(name: str, df: DataFrame, item: Column, rows: Column = none, amount: Column = none) -> DataFrame:
        own = [F.col(c) if c in df.columns and name not in ("category_totals", "residual_by_status") else none for c in ("dataset", "source")]
        return df.select(
            F.lit(name).alias("report"), *(c.cast("string").alias(n) for n, c in zip(("dataset", "source"), own)),
            item.alias("item"), rows.cast("bigint").alias("rows"), amount.cast("decimal(38,4)").alias("amount"),
        )

    parts = []
    for name in ("partner_report", "cleaning_summary", "ledger_coverage"):
        df = written[name]
        counts = [c for c in df.columns if c != "source"]
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).alias("n")) for c in counts])).alias("f")
        df = df.select(*(c for c in df.columns if c == "source"), pairs)
        parts.append(figures(name, df, F.col("f.item"), F.col("f.n")))
    parts.append(figures("category_totals", written["category_totals"], F.col("category"), F.col("rows"), F.col("amount")))
    buckets = written["residual_by_status"].groupBy("bucket").agg(F.count("*").alias("rows"), amount_sum(F.col("amount")).alias("amount"))
    parts.append(figures("residual_by_status", buckets, F.col("bucket"), F.col("rows"), F.col("amount")))
    for name in ("merchant_summary", "merchant_summary_by_source"):
        parts.append(figures(name, written[name].where("not is_total"), F.col("merchant"), amount=F.col("amount")))
    return reduce(DataFrame.unionByName, parts)


def merchant_statements(cascade: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every merchant's reconciled payments in time order, with line numbers and a running balance.

    The payments are sorted once over all tasks and written. A merchant may span several of
    their parts; the sums of the parts before give each one its start, so that no merchant has to
    fit in one task.
    """
    paid = cascade.where(F.col("outcome") == RECONCILED).select("reference", F.col("claimed_by").alias("source"))
    rows = paid.join(ledger.select("reference", "merchant", "txn_ts", "amount"), "reference")
    rows = rows.withColumn("merchant", F.coalesce("merchant", F.lit("Unknown")))
    order = [F.col("txn_ts").asc_nulls_last(), F.col("reference")]
    rows = write_and_reload(rows.orderBy("merchant", *order).withColumn("part", F.spark_partition_id()), "merchant_payments")

    before = Window.partitionBy("merchant").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("merchant", "part").agg(F.count("*").alias("n"), F.sum("amount").alias("money"))
    starts = parts.select(
        "merchant", "part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "money"))
    )
    within = Window.partitionBy("merchant", "part").orderBy(*order)
    balance = F.coalesce(F.sum("amount").over(within.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)) + F.col("money_before")
    return rows.join(starts, ["merchant", "part"]).select(
        "merchant", (F.row_number().over(within) + F.col("n_before")).cast("bigint").alias("line"), "reference", "txn_ts", "source",
        "amount", balance.cast("decimal(38,4)").alias("balance"),
    )
