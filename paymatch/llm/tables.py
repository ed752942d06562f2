"""Corpus tables in the shape that the jobs expect, and joins that move few texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Broadcast key filters hold at most this many rows, whatever the size of the data.
KEY_SLOTS = 1 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def text_key(text: Column) -> Column:
    """Tells apart rows that repeat a document id with another text."""
    return F.xxhash64(text)


def with_keys_in(rows: DataFrame, keys: DataFrame, columns: list[str], how: str = "left_semi") -> DataFrame:
    """Rows whose key may be among ``keys`` (``left_semi``), or surely is not (``left_anti``).

    Keys are hashed to a fixed number of slots and only the slots in use are broadcast,
    so the filter stays small on any data; it saves shuffling texts that a join would drop.
    """
    slot = lambda names: F.pmod(F.xxhash64(*names), F.lit(KEY_SLOTS))
    used = keys.select(slot(columns).alias("slot")).distinct()
    found = slot([f"_rows.{c}" for c in columns]) == F.col("_used.slot")
    return rows.alias("_rows").join(F.broadcast(used).alias("_used"), found, how)


def _join_keys(rows: DataFrame, keys: DataFrame, how: str) -> tuple[DataFrame, DataFrame]:
    """Rows that may have one of the keys, joined with them, and rows that surely have none."""
    names = ["_doc", "_key"]
    rows = rows.withColumns({"_doc": F.col("doc_id").cast("long"), "_key": text_key(F.col("text"))})
    keys = keys.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).distinct()
    same = F.col("r._doc").eqNullSafe(F.col("k._doc")) & (F.col("r._key") == F.col("k._key"))
    joined = with_keys_in(rows, keys, names).alias("r").join(keys.alias("k"), same, how)
    return joined.drop(*names), with_keys_in(rows, keys, names, "left_anti").drop(*names)


def only_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of documents whose doc_id and text key are among ``keys``."""
    return _join_keys(rows, keys, "left_semi")[0]


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of documents whose doc_id and text key are not among ``keys``."""
    doubtful, clear = _join_keys(rows, keys, "left_anti")
    return clear.unionByName(doubtful)
