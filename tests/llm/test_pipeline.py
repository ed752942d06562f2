"""Each stage of the corpus pipeline on small made-up documents with odd rows and clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, n_chars long, kept string, n_bytes string, score string, text_key string"
ODD = [(90, None), (91, ""), (92, "One"), (None, "no id at all"), (None, None)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, None if t is None else len(t), "a", "b", "c", "d") for i, t in rows], SCHEMA)


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def texts(df) -> dict:
    rows = df.collect()
    assert df.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert all((r.kept, r.n_bytes, r.score, r.text_key) == tuple("abcd") for r in rows)
    return {r.doc_id: r.text for r in rows if r.doc_id is not None}


def test_rejected_documents_go(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    found = pipeline.keep_good_text(spark, docs, sf_mid)
    kept = {r.doc_id for r in found.select("doc_id").collect()}
    assert found.columns == docs.columns
    right = [(i in kept) == bool(quality) for i, quality in labels.items() if quality is not None]
    assert sum(right) > 0.9 * len(right)
    assert pipeline.keep_good_text(spark, table(spark, ODD), sf_mid).columns == table(spark, []).columns


def test_one_document_of_each_group_stays(spark):
    base = words(1, 100)
    rows = [(5, base), (3, base), (9, base + " more"), (4, words(2, 100)), (4, words(2, 100)), *ODD]
    assert set(texts(pipeline.keep_one_of_each_group(spark, table(spark, rows), ""))) == {3, 4, 90, 91, 92}


def test_repeated_passages_are_cut(spark):
    passage = words(3, 60)
    rows = [(1, f"{words(4, 20)} {passage} é"), (2, f"{words(5, 20)}é{passage}é{words(6, 20)}"), *ODD]
    found = texts(pipeline.cut_repeated_text(spark, table(spark, rows), ""))
    cut = found.pop(2)
    assert found == dict(rows[:1] + ODD[:3])
    assert passage not in cut and cut.startswith(words(5, 20)) and cut.endswith(words(6, 20))


def test_documents_with_benchmark_passages_go(spark, sf_mid):
    item = max((r.text for r in spark.read.parquet(f"{sf_mid}/benchmark.parquet").collect() if r.text), key=len)
    rows = [(1, f"{words(7, 50)} {item} {words(8, 50)}"), (2, words(9, 100)), *ODD]
    assert set(texts(pipeline.drop_benchmark_leaks(spark, table(spark, rows), sf_mid))) == {2, 90, 91, 92}


def test_documents_are_encoded(spark):
    rows = pipeline.encode(spark, table(spark, [(1, "Two words"), *ODD]), "").collect()
    assert len(rows) == 1 + len(ODD) and all(r.round_trip for r in rows)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_stages_accept_empty_tables(spark, sf_mid, stage):
    assert stage(spark, table(spark, []), sf_mid).count() == 0
