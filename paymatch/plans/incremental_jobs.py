"""Jobs that keep persisted tables current as new deliveries land.

Deliveries are grouped into periods of their ``loaded_at`` time (a quarter by
default) and applied in time order. Because deduplication keeps a maximum over a
total order, applying loads one at a time, a period at a time or twice yields the
same table; the period only bounds how many Spark jobs a backlog needs.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paymatch.operators import clean, incremental, match
from paymatch.plans.run import Reconciliation
from paymatch.session import new_table_path
from paymatch.sources.tables import LEDGER_TABLE, STATEMENT_TABLES, Inputs, if_present, read_parquet, write_and_reload

DEFAULT_PERIOD = "quarter"
RESTART_COLUMNS = ["outcome", "source", "priority", "row_key", "reference", "statement_amount", "ledger_amount"]


def _loads_by_period(frames: list[DataFrame], unit: str) -> list[tuple]:
    """Each load period, oldest first, with the row count and a checksum of its loads."""
    load = F.xxhash64("file_name", "loaded_at").cast("decimal(38,0)")
    loads = reduce(
        DataFrame.unionByName, [f.select(F.date_trunc(unit, "loaded_at").alias("p"), load.alias("load")) for f in frames]
    )
    found = loads.where("p is not null").groupBy("p").agg(F.count("*").alias("n"), F.sum("load").alias("load"))
    return sorted((r["p"], r["n"], int(r["load"])) for r in found.collect())


def _period_end(period, unit: str) -> tuple[str, str]:
    spark_unit = {"day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months", "year": "1 year"}[unit]
    return f"{period.isoformat(sep=' ')}", spark_unit


def ledger_upsert(
    spark: SparkSession, folder: str, state_dir: str | None = None, unit: str = DEFAULT_PERIOD
) -> DataFrame:
    """Merge ledger export files, in the order they were first loaded, into a persisted cleaned ledger.

    Each commit names a batch folder with the files it applied, the number and a checksum of
    their rows, and their null-reference rows. So a file counts as applied, and its rows as
    rejected, exactly when its merge is committed; a file that now holds other rows than
    those applied is merged again, whatever its load time.
    """
    inputs = Inputs(spark, folder)
    rows = clean.ledger_rows(inputs.ledger())
    template = rows.select(*incremental.LEDGER_STATE_COLUMNS).limit(0)
    table = incremental.VersionedTable(spark, state_dir or new_table_path(spark, "ledger_table"), template.schema)
    files = rows.groupBy("file_name").agg(
        F.date_trunc(unit, F.min("loaded_at")).alias("period"),
        F.count("*").alias("n"),
        F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("checksum"),
    )
    applied = _batch_rows(table, "files")
    if applied is not None:
        files = files.join(applied.select("file_name", "n", "checksum"), ["file_name", "n", "checksum"], "left_anti")
    files = write_and_reload(files, "ledger_files")
    # Typed once and written by period, so that each merge reads only its own rows.
    periods = files.select("file_name", F.col("period").cast("string").alias("period"))
    pending = write_and_reload(rows.join(periods, "file_name"), "pending_ledger_rows", partition_by=["period"])
    for p in _known_periods(files):
        batch = f"{table.base}/batch-{uuid.uuid4().hex[:12]}"
        own = files.where(F.col("period") == F.lit(p)).drop("period")
        new = pending.where(F.col("period") == F.lit(p).cast("string")).drop("period")
        own.write.parquet(f"{batch}/files")
        clean.rejected_rows(new).write.parquet(f"{batch}/rejected")
        table.commit(incremental.merge_ledger(table.read(), new), version=len(table.commits()) + 1, tag=batch)
    return table.read().select(*clean.LEDGER_COLUMNS)


def _known_periods(files: DataFrame) -> list:
    return sorted(r["period"] for r in files.select("period").distinct().collect() if r["period"] is not None)


def _batch_rows(table: incremental.VersionedTable, kind: str) -> DataFrame | None:
    """Rows that the committed batches of a persisted ledger wrote beside it; of a file that was
    applied several times only those of the last time. None before the first commit."""
    batches = [(version, path) for version, _, path in table.commits()]
    if not batches:
        return None

    def read(name: str) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            [read_parquet(table.spark, f"{path}/{name}").withColumn("version", F.lit(version)) for version, path in batches],
        )

    last = read("files").groupBy("file_name").agg(F.max("version").alias("version"))
    return read(kind).join(last, ["file_name", "version"], "left_semi").drop("version")


def rejected_ledger_rows(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Null-reference rows of all files applied to a persisted ledger; None before the first."""
    return _batch_rows(incremental.VersionedTable(spark, state_dir, StructType()), "rejected")


def outcome_table_merge(
    spark: SparkSession, folder: str, state_dir: str | None = None, unit: str = DEFAULT_PERIOD
) -> DataFrame:
    """Keep a persisted outcome table current: one run per cut-off over all rows loaded so far.

    A later load can change the outcome of any earlier row, or the key under which it
    is reported, so each run's outcomes replace the table. A cut-off is skipped only if the
    table was committed from exactly the same loads.
    """
    inputs = Inputs(spark, folder)
    frames = [inputs.table(t) for t in (LEDGER_TABLE, *STATEMENT_TABLES)]
    template = Reconciliation(spark, folder, persist=False)
    schema = template.outcomes.select(*match.OUTCOME_COLUMNS).limit(0).schema
    table = incremental.VersionedTable(spark, state_dir or new_table_path(spark, "outcome_table"), schema)
    rows = loads = 0
    pending = []
    for p, n, checksum in _loads_by_period(frames, unit):
        rows, loads = rows + n, loads + checksum
        pending.append((p, f"{p.isoformat()} {rows} {loads}"))
    latest = table.commits()[-1][2] if table.commits() else None
    done = next((k + 1 for k, (_, tag) in enumerate(pending) if tag == latest), 0)
    for p, tag in pending[done:]:
        start, step = _period_end(p, unit)
        cutoff = spark.range(1).select((F.lit(start).cast("timestamp_ntz") + F.expr(f"INTERVAL {step}")).alias("c"))
        end = cutoff.collect()[0]["c"].isoformat(sep=" ")
        run = Reconciliation(spark, folder, inputs=Inputs(spark, folder, loaded_before=end))
        table.commit(run.outcomes_read_once(), version=len(table.commits()) + 1, tag=tag)
    return table.read()


def _file_periods(inputs: Inputs, unit: str) -> DataFrame:
    """Each delivered file with the period of its first load."""
    files = reduce(
        DataFrame.unionByName,
        [inputs.table(t).select("file_name", "loaded_at") for t in (LEDGER_TABLE, *STATEMENT_TABLES)],
    )
    return files.groupBy("file_name").agg(F.date_trunc(unit, F.min("loaded_at")).alias("period"))


def restart_reconciliation(
    spark: SparkSession,
    folder: str,
    state_dir: str | None = None,
    unit: str = DEFAULT_PERIOD,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Reconcile files batch by batch in load order, resuming from the record of
    processed files after an interruption.

    Each batch copies its files' raw rows to a new folder, then appends the names of the
    files and the folder to the record, a table; a batch counts only once recorded, so a
    stop at any point loses nothing and a resumed run counts no file twice. With
    ``stop_after`` the run stops after that many batches (returns None).
    """
    inputs = Inputs(spark, folder)
    base = state_dir or new_table_path(spark, "restart_state")
    record_path = f"{base}/_processed"

    def record() -> DataFrame | None:
        return if_present(lambda: spark.read.schema("file_name string, batch string").parquet(record_path))

    pending = _file_periods(inputs, unit)
    if record() is not None:
        pending = pending.join(record(), "file_name", "left_anti")
    pending = write_and_reload(pending, "pending_files")
    for done, period in enumerate(_known_periods(pending)):
        if stop_after is not None and done >= stop_after:
            return None
        names = pending.where(F.col("period") == F.lit(period)).select("file_name")
        batch = f"{base}/batch-{uuid.uuid4().hex[:12]}"
        for t in (LEDGER_TABLE, *STATEMENT_TABLES):
            inputs.table(t).join(names, "file_name", "left_semi").write.parquet(f"{batch}/{t}")
        names.withColumn("batch", F.lit(batch)).write.mode("append").parquet(record_path)
    recorded = record()
    batches = [] if recorded is None else sorted(r["batch"] for r in recorded.select("batch").distinct().collect())
    committed = Inputs(
        spark, folder, row_paths=tuple((t, tuple(f"{b}/{t}" for b in batches)) for t in (LEDGER_TABLE, *STATEMENT_TABLES))
    )
    return Reconciliation(spark, folder, inputs=committed).outcomes_read_once().select(*RESTART_COLUMNS)
