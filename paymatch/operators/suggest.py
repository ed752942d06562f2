"""Likely ledger payments for statement rows that have none: near in amount and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.sources.tables import write_and_reload

DAY = 24 * 60 * 60


def suggest_matches(asked: DataFrame, ledger: DataFrame) -> DataFrame:
    """``asked`` with the number of candidates, the nearest one's reference and its gap in seconds.

    Candidates are ledger rows at most 0.01 and 24 hours away; the nearest in time comes
    first, then in amount, then by reference. Both tables have txn_ts and amount, the ledger
    has reference.

    Both sides are reduced to distinct points of amount and time first, so payments that
    repeat are compared once. Points meet in cells as wide as the bounds: each asked point is
    filed in its own and the eight neighbouring cells, so no pair is missed or met twice.
    """
    point = ["amount", "txn_ts"]
    known = F.col("amount").isNotNull() & F.col("txn_ts").isNotNull()
    second = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', txn_ts)")
    cells = {"day": F.floor(second / DAY), "cent": F.floor(F.col("amount") * 100)}
    booked = ledger.where(known).groupBy(*point).agg(F.count("*").alias("n"), F.min("reference").alias("candidate")).withColumns(cells)
    booked = write_and_reload(booked.withColumnsRenamed({"amount": "its_amount", "txn_ts": "its_ts"}), "booked_points")

    near = asked.where(known).select(*point).distinct().withColumns(cells)
    for cell in cells:
        near = near.withColumn(cell, F.explode(F.array(*[F.col(cell) + k for k in (-1, 0, 1)])))
    near = write_and_reload(near, "asked_points")
    gap = F.abs(F.expr("timestampdiff(MICROSECOND, its_ts, txn_ts)"))
    apart = F.abs(F.col("its_amount") - F.col("amount"))
    pairs = near.join(booked, list(cells)).where((gap <= DAY * 1_000_000) & (apart <= F.lit("0.01").cast("decimal(18,4)")))
    found = pairs.groupBy(*point).agg(
        F.sum("n").alias("candidates"), F.min(F.struct(gap.alias("gap"), apart.alias("apart"), "candidate")).alias("best")
    )
    answered = asked.where(known).join(found, point, "left").unionByName(asked.where(~known), allowMissingColumns=True)
    return answered.select(
        *asked.columns, F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.col("best.candidate").alias("suggested_reference"), F.floor(F.col("best.gap") / 1_000_000).cast("bigint").alias("gap_seconds"),
    )
