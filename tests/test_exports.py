"""CSV sink round trip and the partitioned summary export."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from paymatch.plans import reconcile_jobs
from paymatch.sources.export import BOM, as_text, read_csv, write_csv
from paymatch.sources.tables import write_and_reload
from tests.compare import spark_rows


def test_csv_round_trip_keeps_odd_values_and_writes_bom(spark):
    # Made-up rows with a delimiter, quotes, a null and a timestamp.
    df = spark.createDataFrame(
        [("A,1", 'say "hi"', None, dt.datetime(2024, 1, 2, 3, 4, 5), Decimal("1.5")),
         ("B", "", "x", None, None)],
        "a string, b string, c string, ts timestamp_ntz, amount decimal(18,4)",
    )
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path)
    assert back.columns == df.columns
    got = {r["a"]: (r["c"], r["ts"], r["amount"]) for r in back.collect()}
    assert got == {"A,1": (None, "2024-01-02 03:04:05", "1.5000"), "B": ("x", None, None)}
    parts = glob.glob(f"{path}/part-*.csv")
    assert parts
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            assert fh.readline().startswith(BOM + "a,")


def test_csv_export_reads_back_the_cleaned_ledger(spark, sf_small):
    back = reconcile_jobs.csv_export(spark, sf_small)
    ledger = as_text(reconcile_jobs.clean_ledger(spark, sf_small))
    assert spark_rows(back, ledger.columns) == spark_rows(ledger, ledger.columns)


def test_summary_export_totals(spark, sf_small):
    written = {(r["table"], r["dataset"], r["source"]): (r["rows"], r["amount"]) for r in reconcile_jobs.summary_export(spark, sf_small).collect()}
    reconciled = reconcile_jobs.union_reconciled(spark, sf_small)
    per_source = {r["source"]: (r["n"], r["s"]) for r in reconciled.groupBy("source").agg(F.count("*").alias("n"), F.sum("amount").alias("s")).collect()}
    for source, (n, total) in per_source.items():
        assert written[("reconciled_rows", "reconciled", source)] == (n, total)
        assert written[("merchant_totals", "reconciled", source)][1] == total


def test_partitioned_tables_keep_their_types(spark):
    rows = spark.createDataFrame([("05", 1), ("NaN", 2), (None, 3)], "bucket string, n int")
    back = write_and_reload(rows, "buckets", partition_by=["bucket"])
    assert {(r.bucket, r.n) for r in back.collect()} == {("05", 1), ("NaN", 2), (None, 3)}
    empty = write_and_reload(rows.where("n > 3"), "buckets", partition_by=["bucket"])
    assert empty.count() == 0 and set(empty.columns) == {"bucket", "n"}
