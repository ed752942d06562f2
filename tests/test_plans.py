"""Plan shape of the core jobs: built-in expressions only, no single-partition
stage, and as many joins for two partners as for six. Rows are made up for the tests."""

from __future__ import annotations

import contextlib
import io
import re
from decimal import Decimal

from paymatch.operators import clean, match, results
from paymatch.session import apply_recommended_conf
from tests.test_match import LEDGER_SCHEMA, STATEMENT_SCHEMA, T


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def tables(spark, sources):
    ledger = spark.createDataFrame(
        [(f"R{i}", T, Decimal("1.00"), "SUCCESS", None, None, "M", f"G{i}", "l", i) for i in range(10)], LEDGER_SCHEMA
    )
    stmts = spark.createDataFrame(
        [(s, p + 1, f"R{i}", f"R{i}", T, Decimal("1.00"), "SUCCESS", None, None, "s", i)
         for p, s in enumerate(sources) for i in range(10)],
        STATEMENT_SCHEMA,
    )
    return ledger, stmts


def test_outcome_plan_is_built_in_and_independent_of_partner_count(spark):
    two = plan_text(match.outcome_table(*reversed(tables(spark, ["MTN", "DD"]))))
    six = plan_text(match.outcome_table(*reversed(tables(spark, ["MTN", "TELECEL", "WESTOM", "EP", "PPT", "DD"]))))
    for text in (two, six):
        assert "EvalPython" not in text and "PythonUDF" not in text
        assert "SinglePartition" not in text
    assert two.count("Join") == six.count("Join")


def test_dedup_plan_aggregates_before_the_shuffle(spark):
    ledger, _ = tables(spark, ["MTN"])
    rows = ledger.withColumn("loaded_at", ledger["txn_ts"])
    text = plan_text(clean.clean_ledger_rows(rows))
    assert "partial_max" in text
    assert "SinglePartition" not in text


def test_mapped_and_non_success_rows_are_made_distinct_together(spark):
    ledger, stmts = tables(spark, ["MTN", "DD"])
    outcomes = spark.createDataFrame(match.outcome_table(stmts, ledger).collect(), match.outcome_table(stmts, ledger).schema)
    text = plan_text(results.union_ledger_mapped(outcomes))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1


def test_jobs_avoid_methods_too_long_to_be_compiled(spark):
    limit = "spark.sql.codegen.hugeMethodLimit"
    own = spark.newSession()
    apply_recommended_conf(own)
    assert own.conf.get(limit) == "8000"
    own.conf.set(limit, "9000")
    apply_recommended_conf(own)
    assert own.conf.get(limit) == "9000"
