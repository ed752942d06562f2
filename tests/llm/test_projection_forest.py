"""Approximate neighbours against all cosines, with odd rows."""

from __future__ import annotations

import numpy as np

from paymatch.llm.projection_forest import nearest_by_cosine

SCHEMA = "vec_id long, embedding array<float>, score string, leaf string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", None) for i, v in rows], SCHEMA)


def exact(rows, query: int, k: int) -> list[tuple[int, float]]:
    usable = {i: np.float64(np.float32(v)) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    width = max(map(len, usable.values()))
    padded = {i: np.pad(v, (0, width - len(v))) for i, v in usable.items()}
    own = padded[query]
    near = {i: round(float(v @ own / np.sqrt((v @ v) * (own @ own))), 12) for i, v in padded.items() if i != query}
    return sorted(near.items(), key=lambda r: (-r[1], r[0]))[:k]


def test_few_vectors_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(80, 6)).round(1))]
    rows += [(100 + k, rows[3][1]) for k in range(30)] + [(200, [2 * x for x in rows[3][1]]), (201, [1.0, 2.0])]
    rows += [(300, None), (301, []), (302, [0.0, 0.0]), (303, [1.0, None]), (304, [float("nan")]), (305, [float("inf")]), (None, [1.0]), rows[5]]
    vectors = table(spark, rows)
    found: dict[int, list] = {}
    for r in sorted(nearest_by_cosine(vectors, vectors.where("vec_id % 20 = 0 or vec_id >= 300"), 5).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
        assert r.rank == len(found[r.query_id])
    assert found == {q: exact(rows, q, 5) for q in (0, 20, 40, 60, 100, 120, 200)}


def test_neighbours_of_many_vectors_are_found(spark):
    """Half of the vectors lie in tight groups, a fifth are copies of one, the rest anywhere."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    rows = np.concatenate([centres[rng.integers(0, 40, 3000)] + 0.1 * rng.normal(size=(3000, 16)), rng.normal(size=(2000, 16)), np.tile(centres[0], (1200, 1))])
    rows = np.float64(np.float32(rows))
    vectors = table(spark, [(k, v.tolist()) for k, v in enumerate(rows)])
    found: dict[int, list] = {}
    for r in nearest_by_cosine(vectors, vectors.where("vec_id % 50 = 0"), 5).collect():
        found.setdefault(r.query_id, []).append(r.score)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    hits = 0
    for q in range(0, len(rows), 50):
        near = np.sort(np.delete(unit @ unit[q], q))[-5:]
        assert len(found[q]) == 5
        hits += sum(score >= near[0] - 1e-9 for score in found[q])
    assert hits >= 0.9 * 5 * len(range(0, len(rows), 50))


def test_empty_tables_have_no_neighbours(spark):
    empty, one = table(spark, []), table(spark, [(1, [1.0, 2.0])])
    assert nearest_by_cosine(empty, empty).count() == 0
    assert nearest_by_cosine(one, one).count() == 0
    assert nearest_by_cosine(one, empty).count() == 0
