"""Approximate nearest neighbours by cosine, from a forest of random-projection trees.

The trees are grown from a bounded sample: each split cuts its vectors in halves along a
random direction. Every vector of the table is then filed under its leaf in each tree.
A query walks all trees at once. One priority queue holds the branches not yet taken,
nearest first by the distance to the cuts in between, and yields leaves until enough are
found. Their vectors are ranked by exact cosine. How many leaves are enough is measured on
the sample, where the true neighbours are known.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 3
# Vectors that the trees are grown from, and how many of them a leaf holds at least.
SAMPLE = 16384
LEAF_SAMPLE = 256
# The sampled queries that set the number of leaves, and the share of neighbours these must hold.
TRIALS = 256
RECALL = 0.96
# Vectors meet in packs of this size, and this many results are held before they are thinned out.
PACK = 2048
HELD = 1 << 20
PACKED = "leaf int, ids binary, vectors binary"


def dense(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of doubles; missing components count as 0, those beyond ``width`` are cut."""
    rows = vectors.to_pylist()
    width = max(map(len, rows), default=0) if width is None else width
    out = np.zeros((len(rows), width))
    for k, row in enumerate(rows):
        out[k, : min(len(row), width)] = row[:width]
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.sqrt((rows * rows).sum(1, keepdims=True))
    return rows / np.where(length > 0, length, 1)


@dataclass
class Forest:
    """Cuts of all trees: node k of a tree has the branches 2k+1 and 2k+2, and its last level are leaves."""

    depth: int
    directions: np.ndarray  # tree, node, component
    offsets: np.ndarray  # tree, node
    leaves: int = 1  # how many a query visits

    @classmethod
    def grow(cls, sample: np.ndarray, k: int) -> Forest:
        rng = np.random.default_rng(11)
        depth = max(0, int(np.log2(max(len(sample), 1) / LEAF_SAMPLE)))
        nodes = 2**depth - 1
        directions = _unit(rng.normal(size=(TREES * nodes, sample.shape[1]))).reshape(TREES, nodes, sample.shape[1])
        forest = cls(depth, directions, np.zeros((TREES, nodes)))
        for tree in range(TREES):
            held = {0: np.arange(len(sample))}
            for node in range(nodes):
                rows = held.pop(node)
                along = sample[rows] @ directions[tree, node]
                cut = np.median(along) if len(rows) else 0.0
                forest.offsets[tree, node] = cut
                held[2 * node + 1], held[2 * node + 2] = rows[along <= cut], rows[along > cut]
        forest.leaves = forest._leaves_needed(sample, k)
        return forest

    def _leaves_needed(self, sample: np.ndarray, k: int) -> int:
        """Leaves to visit so that they hold the share RECALL of the sample's true neighbours."""
        asked = np.arange(0, len(sample), max(1, len(sample) // TRIALS))
        near = sample[asked] @ sample.T
        near[np.arange(len(asked)), asked] = -2
        best = np.argsort(-near, axis=1)[:, :k]
        leaf = self.leaf_of(sample)
        needed = [0]
        for row, order in enumerate(self.visits(sample[asked], TREES << self.depth)):
            rank = np.empty(len(order), int)
            rank[order] = np.arange(len(order))
            needed.extend(rank[leaf[best[row]]].min(axis=1))
        return int(np.quantile(needed, RECALL, method="higher")) + 1

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector in each tree; leaves are numbered through all trees."""
        out = np.empty((len(rows), TREES), np.int64)
        for tree in range(TREES):
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                along = np.einsum("ij,ij->i", rows, self.directions[tree, at])
                at = 2 * at + 1 + (along > self.offsets[tree, at])
            out[:, tree] = at - (2**self.depth - 1) + (tree << self.depth)
        return out

    def visits(self, queries: np.ndarray, count: int | None = None) -> Iterator[list[int]]:
        """The first leaves that each query reaches, taking the nearest open branch of any tree."""
        inner = 2**self.depth - 1
        sides = np.stack([queries @ d.T for d in self.directions]).transpose(1, 0, 2) - self.offsets
        for margins in sides.tolist():
            # Entries: squared distance to the cuts crossed so far, tree, node.
            queue = [(0.0, tree, 0) for tree in range(TREES)]
            found: list[int] = []
            while queue and len(found) < (count or self.leaves):
                crossed, tree, node = heapq.heappop(queue)
                if node >= inner:
                    found.append(node - inner + (tree << self.depth))
                    continue
                margin = margins[tree][node]
                near, far = (2, 1) if margin > 0 else (1, 2)
                heapq.heappush(queue, (crossed, tree, 2 * node + near))
                heapq.heappush(queue, (crossed + margin * margin, tree, 2 * node + far))
            yield found


def _grow(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    rows = np.concatenate([np.zeros((0, width)), *(dense(b.column("embedding"), width) for b in batches)])
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(Forest.grow(_unit(rows), k))])], ["forest"])


def _pack(leaf: int, ids: bytes, vectors: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([leaf], pa.int32()), pa.array([ids]), pa.array([vectors])], ["leaf", "ids", "vectors"])


def _file(batches: Iterator[pa.RecordBatch], forest: Forest, kind: str, asking: bool) -> Iterator[pa.RecordBatch]:
    """Vectors under their own leaves, or (``asking``) under the leaves that they visit."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = np.asarray(batch.column("vec_id"))
        rows = dense(batch.column("embedding"), forest.directions.shape[2])
        found = list(forest.visits(_unit(rows))) if asking else forest.leaf_of(_unit(rows))
        owner = np.repeat(np.arange(len(ids)), [len(f) for f in found])
        leaves = np.concatenate(found)
        order = np.argsort(leaves, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(leaves[order])) + 1):
            yield _pack(leaves[part[0]], ids[owner[part]].tobytes(), rows[owner[part]].astype(kind).tobytes())


def _fill_packs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Join the packs of each leaf, which follow one another, to packs of PACK vectors of ``size`` bytes."""
    leaf, ids, vectors = None, b"", b""
    for batch in batches:
        for row in batch.to_pylist():
            if row["leaf"] != leaf:
                if ids:
                    yield _pack(leaf, ids, vectors)
                leaf, ids, vectors = row["leaf"], b"", b""
            ids, vectors = ids + row["ids"], vectors + row["vectors"]
            while len(ids) >= 8 * PACK:
                yield _pack(leaf, ids[: 8 * PACK], vectors[: size * PACK])
                ids, vectors = ids[8 * PACK :], vectors[size * PACK :]
    if ids:
        yield _pack(leaf, ids, vectors)


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The first ``k`` results of each query; a vector that several trees yield counts once."""
    query, other, score = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((-score, other, query))
    query, other, score = query[order], other[order], score[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (other[1:] != other[:-1])
    query, other, score = query[new], other[new], score[new]
    order = np.lexsort((other, -score, query))
    query, other, score = query[order], other[order], score[order]
    near = np.ones(len(query), bool)
    near[k:] = query[k:] != query[:-k]
    return query[near], other[near], score[near]


def _rank(batches: Iterator[pa.RecordBatch], k: int, kind: str) -> Iterator[pa.RecordBatch]:
    """The nearest ``k`` of all candidates that a task sees for each query."""
    held: list[tuple[np.ndarray, ...]] = []
    count = 0
    for batch in batches:
        for row in batch.to_pylist():
            queries, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
            asked, rows = (np.frombuffer(row[c], kind).reshape(len(i), -1).astype(float) for c, i in (("query_vectors", queries), ("vectors", ids)))
            near = _unit(asked) @ _unit(rows).T
            near[queries[:, None] == ids] = -2
            least = np.full(len(queries), -1.5)
            if len(ids) > k:
                # Products of whole blocks may differ in their last bits, so near ties stay in.
                least = np.maximum(np.partition(near, -k, axis=1)[:, -k] - 1e-12, least)
            at, other = np.nonzero(near >= least[:, None])
            lengths = [np.sqrt((v * v).sum(1)) for v in (asked, rows)]
            score = (asked[at] * rows[other]).sum(1) / (lengths[0][at] * lengths[1][other])
            held.append((queries[at], ids[other], score))
            count += len(at)
            if count > HELD:
                held = [_best(held, k)]
                count = len(held[0][0])
                if count > HELD // 2:
                    yield _results(held[0])
                    held, count = [], 0
    if held:
        yield _results(_best(held, k))


def _results(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def nearest_by_cosine(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` nearest vectors found: query_id, rank, vec_id and score, the exact cosine.

    Both tables need vec_id and embedding; other columns are ignored. Ties go to the smaller
    vec_id. Vectors that are null, zero or hold null or non-finite components take no part, nor do
    null ids; missing components count as 0. A row with the query's own id is no result.
    Rows that repeat id and vector count once; a repeated id with different vectors gives
    each of them a chance, and its best one counts.

    Of vectors that are equal throughout only the ``k`` + 1 of least id are filed, as no
    other can be among the nearest, so a group of copies does not fill a leaf. With few
    vectors the trees have one leaf and the search is exact.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)
    index, asked = (t.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding") for t in (vectors, queries))
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    index = index.distinct().withColumn("place", place).where(F.col("place") <= k + 1)

    sizes = index.select(F.size("embedding").alias("n")).union(asked.select(F.size("embedding")))
    width = sizes.agg(F.max("n")).first()[0] or 0
    sample = index.orderBy(F.xxhash64("embedding"), "vec_id").limit(SAMPLE).select("embedding")
    grown = sample.repartition(1).mapInArrow(partial(_grow, width=width, k=k), "forest binary").first()
    forest = pickle.loads(grown.forest) if grown else Forest.grow(np.zeros((0, width)), k)

    # Packs travel in the precision of the table.
    kind = "f4" if all("array<float>" in dict(t.dtypes).values() for t in (index, asked)) else "f8"
    fill = partial(_fill_packs, size=width * int(kind[1]))

    def filed(rows: DataFrame, asking: bool) -> DataFrame:
        packs = rows.select("vec_id", "embedding").mapInArrow(partial(_file, forest=forest, kind=kind, asking=asking), PACKED)
        return packs.repartition("leaf").sortWithinPartitions("leaf").mapInArrow(fill, PACKED)

    pairs = filed(index, False).join(filed(asked.distinct(), True).toDF("leaf", "query_ids", "query_vectors"), "leaf")
    found = pairs.drop("leaf").mapInArrow(partial(_rank, k=k, kind=kind), "query_id long, vec_id long, score double")
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
