"""Language of a text: first its family, then one-versus-one classifiers within it.

Separating families first lets each classifier within a family use its weights for the
few letter groups that tell close relatives apart. All are linear support vector
machines on letter trigrams.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymatch.llm.text_arrays import LOWER, slices, utf8

FEATURES = 1 << 12
EXAMPLES_PER_LANGUAGE = 800
PARTS = 16
ROWS = 256

# Families by ISO 639-1 code; other labels form one family of their own.
FAMILIES = {
    "germanic": "en de nl sv da no is af",
    "romance": "fr es it pt ro ca gl",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
    "indo_aryan": "hi ur bn mr ne pa gu",
    "semitic": "ar he mt",
    "sinitic": "zh",
    "japonic": "ja",
    "koreanic": "ko",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def trigram_features(texts: pa.Array) -> np.ndarray:
    """Unit vectors of hashed byte trigrams, one row for each text."""
    data, offsets = utf8(texts)
    here = _LETTERS[data].astype(np.int64)
    before, after = np.roll(here, 1), np.roll(here, -1)
    filled = offsets[:-1][np.diff(offsets) > 0]
    before[filled] = 32
    after[offsets[1:][np.diff(offsets) > 0] - 1] = 32
    slot = (((before << 16 | here << 8 | after) * 2654435761) >> 13) & (FEATURES - 1)
    slot[(here == 32) & (before == 32)] = 0  # runs of anything but letters
    row = np.repeat(np.arange(len(texts)) * FEATURES, np.diff(offsets))
    counts = np.bincount(row + slot, minlength=len(texts) * FEATURES).reshape(len(texts), FEATURES)
    shares = np.sqrt(counts.astype(np.float32))
    return shares / np.maximum(np.linalg.norm(shares, axis=1, keepdims=True), 1e-9)


def train_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 10.0, epochs: int = 12) -> np.ndarray:
    """A linear support vector machine by dual coordinate descent; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0)
    w, alpha, norms = np.zeros(x.shape[1]), np.zeros(len(x)), (x**2).sum(axis=1)
    order = np.random.default_rng(3)
    for _ in range(epochs):
        for i in order.permutation(len(x)):
            moved = min(max(alpha[i] - (y[i] * (w @ x[i]) - 1) / norms[i], 0.0), penalty)
            if moved != alpha[i]:
                w += (moved - alpha[i]) * y[i] * x[i]
                alpha[i] = moved
    return w


def _one_versus_one(x: np.ndarray, names: np.ndarray) -> tuple[list[str], dict]:
    kinds = sorted(set(names.tolist()))
    pairs = {}
    for a, b in combinations(kinds, 2):
        rows = (names == a) | (names == b)
        pairs[a, b] = train_svm(x[rows], names[rows] == a)
    return kinds, pairs


def _decide(x: np.ndarray, kinds: list[str], pairs: dict) -> tuple[np.ndarray, np.ndarray]:
    """The kind that wins most comparisons, and how sure its closest comparison is."""
    wins = np.zeros((len(x), len(kinds)))
    sure = np.ones((len(x), len(kinds)))
    for (a, b), w in pairs.items():
        p = 1 / (1 + np.exp(-3 * (x @ w[:-1] + w[-1])))
        for kind, chance in ((kinds.index(a), p), (kinds.index(b), 1 - p)):
            wins[:, kind] += (chance > 0.5) + chance / len(kinds)
            sure[:, kind] = np.minimum(sure[:, kind], chance)
    best = wins.argmax(axis=1)
    return best, sure[np.arange(len(x)), best]


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(list(batches)).sort_by([("lang", "ascending"), ("place", "ascending")])
    if rows.num_rows:
        x = np.vstack([trigram_features(c) for b in rows.to_batches(max_chunksize=ROWS) for c in [b.column("text")]])
        langs = np.array(rows.column("lang").to_pylist(), object)
        families = np.array([FAMILY_OF.get(lang, "other") for lang in langs], object)
        within = {f: _one_versus_one(x[families == f], langs[families == f]) for f in set(families)}
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((_one_versus_one(x, families), within))])], ["model"])


def train_language_id(documents: DataFrame) -> bytes | None:
    """A model from documents with doc_id, text and lang; rows without lang or text are left out.

    Uses at most EXAMPLES_PER_LANGUAGE documents of each language, those of least hashed id.
    Returns None if there are none.
    """
    place = F.xxhash64("doc_id", "text")
    known = documents.where("lang is not null and text is not null").select("lang", "text", place.alias("place"))
    chosen = known.select("lang", "place", (F.spark_partition_id() % PARTS).alias("part"))
    # Parts of a language are ranked first, so that a common one does not fill a single task.
    for group in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("place"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= EXAMPLES_PER_LANGUAGE)
    examples = known.join(F.broadcast(chosen.select("lang", "place").distinct()), ["lang", "place"])
    row = examples.select("lang", "place", "text").repartition(1).mapInArrow(_train, "model binary").first()
    return bytes(row.model) if row else None


def _predict(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    (families, family_pairs), within = pickle.loads(model)
    for whole in batches:
        for held in slices(whole, "text"):
            for at in range(0, held.num_rows, ROWS):
                batch = held.slice(at, ROWS)
                x = trigram_features(batch.column("text"))
                family, score = _decide(x, families, family_pairs)
                names = np.empty(len(x), object)
                for k, kinds in enumerate(families):
                    rows = np.flatnonzero(family == k)
                    if len(rows):
                        langs, pairs = within[kinds]
                        best, sure = _decide(x[rows], langs, pairs)
                        names[rows] = np.array(langs, object)[best]
                        score[rows] *= sure
                keys = [c for c in batch.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in keys), pa.array(names, pa.string()), pa.array(score)], [*keys, "lang_pred", "score"]
                )


def predict_language(documents: DataFrame, model: bytes | None, keys: list[str]) -> DataFrame:
    """The columns ``keys`` of every document, its lang_pred and a score from 0 to 1.

    Whole texts count. A text that is null or has no letter is ``und`` with score 0, as is
    every text without a model.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(model is not None)
    rows = documents.select(*keys, lettered.alias("_lettered"), "text")
    if model is None:
        return rows.select(*keys, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("text").schema)
    found = rows.mapInArrow(partial(_predict, model=model), f"{schema}, lang_pred string, score double")
    return found.select(
        *keys,
        F.when(F.col("_lettered"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("_lettered"), F.col("score")).otherwise(0.0).alias("score"),
    )
