"""Outcomes after some statement rows came or went, redoing only what they can change.

A row affects the key under which it is deduplicated, since another row of that key may
take its place, and every reference that rows of the key carry, since a partner of
lower priority may gain or lose the ledger row. Everything else keeps its outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.operators import clean, match
from paymatch.sources.tables import write_and_reload

KEY = ["source", "dedup_key"]


def update_outcomes(outcomes: DataFrame, ledger: DataFrame, rows: DataFrame, changed: DataFrame) -> DataFrame:
    """The outcome table over ``rows``, from the one before ``changed`` rows came or went.

    ``rows`` are all statement rows that now count, before deduplication; ``changed`` those
    added to or taken from them, whole files at a time. ``ledger`` is the cleaned ledger,
    which stays the same.
    """
    keys = write_and_reload(changed.where("dedup_key is not null").select(*KEY).distinct(), "affected_keys")
    successors = rows.join(keys, KEY, "left_semi")
    references = successors.select("reference").unionByName(changed.select("reference")).where("reference is not null")
    references = write_and_reload(references.distinct(), "affected_references")

    rivals = rows.where("dedup_key is not null").join(references, "reference", "left_semi").select(*KEY)
    kept = clean.clean_statement_rows(rows.join(rivals.unionByName(keys).distinct(), KEY, "left_semi"))
    # A key may also hold rows of an affected reference and yet keep one of another.
    kept = write_and_reload(kept, "affected_statements")
    concerned = kept.join(references, "reference", "left_semi").select(*kept.columns).unionByName(
        kept.where("reference is null").join(keys, KEY, "left_semi").select(*kept.columns)
    )
    redone = match.outcome_table(write_and_reload(concerned, "concerned_statements"), ledger.join(references, "reference", "left_semi"))
    untouched = outcomes.join(references, "reference", "left_anti").join(keys.withColumnRenamed("dedup_key", "row_key"), ["source", "row_key"], "left_anti")
    return untouched.select(*match.OUTCOME_COLUMNS).unionByName(redone.select(*match.OUTCOME_COLUMNS))
