"""Exact search for the vectors with the highest integer inner products."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
# Query blocks are copied to this many lanes and meet there all blocks of candidates.
LANES = 64
BLOCK_VALUES = 1 << 20
BLOCK_SCHEMA = "ids binary, postings binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors as postings: for each dimension, the weight of every vector."""
    for batch in batches:
        ids = np.asarray(batch.column("vec_id"))
        vectors = batch.column("embedding").to_numpy(zero_copy_only=False)
        width = max(map(len, vectors), default=0)
        rows = max(1, BLOCK_VALUES // max(width, 1))
        for at in range(0, len(ids), rows):
            part = vectors[at : at + rows]
            weights = np.zeros((width, len(part)), np.int64)
            for k, vector in enumerate(part):
                weights[: len(vector), k] = np.floor(np.asarray(vector, np.float64) * SCALE)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[at : at + rows].tobytes()]), pa.array([weights.tobytes()])], ["ids", "postings"]
            )


def _unpack(ids: bytes, postings: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, np.int64)
    return found, np.frombuffer(postings, np.int64).reshape(-1, len(found))


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` of a block of candidates for each query of a block."""
    for batch in batches:
        for row in batch.to_pylist():
            queries, wanted = _unpack(row["query_ids"], row["query_postings"])
            ids, postings = _unpack(row["ids"], row["postings"])
            out = []
            for at, query in enumerate(queries):
                scores = np.zeros(len(ids), np.int64)
                for term in np.flatnonzero(wanted[: len(postings), at]):
                    scores += wanted[term, at] * postings[term]
                others = np.flatnonzero(ids != query)
                if len(others) > k:
                    held = scores[others]
                    others = others[held >= np.partition(held, -k)[-k]]
                best = others[np.lexsort((ids[others], -scores[others]))[:k]]
                out.append((np.full(len(best), query), ids[best], scores[best]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"]
            )


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` vectors of highest score: query_id, rank, vec_id, score.

    Both tables need vec_id and embedding. Components x become floor(1024 * x); the score
    is the inner product, which must fit in a long; missing components count as 0. Ties go to the smaller
    vec_id. Vectors that are null or hold null or non-finite components take no part,
    nor do null ids. Rows with the query's own id are never its results. A repeated
    query id is asked once, with the least of its vectors; repeated candidates each count.

    Each query's terms add their weighted postings to a dense array of scores. Every query
    meets every block of candidates, in lanes that split the candidates; only the best
    ``k`` of a block leave its task, so the final ranking sorts few rows.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = [t.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(F.col("vec_id").isNotNull() & whole) for t in (vectors, queries)]
    asked = rows[1].groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = asked.mapInArrow(_pack, BLOCK_SCHEMA).toDF("query_ids", "query_postings")
    asked = asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))))
    blocks = rows[0].mapInArrow(_pack, BLOCK_SCHEMA).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(LANES)).cast("int"))
    found = blocks.join(asked, "lane").mapInArrow(partial(_search, k=k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
