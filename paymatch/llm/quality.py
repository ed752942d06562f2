"""Text quality: logistic regression on hashed word n-grams.

Trained with follow-the-regularised-leader updates, one labelled text at a time.
Tokens keep their case and split words from punctuation, so that shouting, symbol
noise and tables show in the n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymatch.llm.text_arrays import AS_WRITTEN, WORDS_AND_MARKS, ngram_hashes, slices, token_hashes

WEIGHTS = 1 << 18
MAX_EXAMPLES = 6000
EPOCHS = 4
# Follow-the-regularised-leader: learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-4
# N-gram shares of a text are small numbers; this brings them near 1.
GAIN = 20.0


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight indexes of all words and word pairs, and where each text's begin."""
    tokens, bounds = token_hashes(texts, WORDS_AND_MARKS, AS_WRITTEN)
    pairs, pair_bounds = ngram_hashes(tokens, bounds, 2)
    # A word that repeats the one before it is the same feature whatever the word.
    again = np.flatnonzero(tokens[1:] == tokens[:-1]) + 1
    again = again[~np.isin(again, bounds)]
    tokens = tokens.copy()
    tokens[again] = 1
    counts = np.diff(bounds) + np.diff(pair_bounds)
    starts = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(starts[-1], np.uint64)
    for part, begins, shift in ((tokens, bounds, np.zeros(len(counts), np.int64)), (pairs, pair_bounds, np.diff(bounds))):
        sizes = np.diff(begins)
        out[np.arange(len(part)) + np.repeat(starts[:-1] + shift - begins[:-1], sizes)] = part
    return (out % np.uint64(WEIGHTS)).astype(np.int32), starts


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            found, starts = _features(batch.column("text"))
            rows = [found[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("label"), pa.array(rows, pa.binary())], ["place", "label", "features"]
            )


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per-coordinate updates over the examples, several times, in a fixed order."""
    rows = sorted((r["place"], r["label"], r["features"]) for b in batches for r in b.to_pylist())
    z, squares = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    sparse = []
    for _, label, features in rows:
        at, counts = np.unique(np.frombuffer(features, np.int32), return_counts=True)
        sparse.append((label, np.append(at, WEIGHTS), np.append(GAIN * counts / max(counts.sum(), 1), 1.0)))
    for _ in range(EPOCHS):
        for label, at, x in sparse:
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            step = (np.sqrt(squares[at] + gradient**2) - np.sqrt(squares[at])) / ALPHA
            z[at] += gradient - step * w
            squares[at] += gradient**2
    yield pa.RecordBatch.from_arrays([pa.array([weights(slice(None)).astype(np.float32).tobytes()])], ["weights"])


def train_quality(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights from texts with a label of 0 or 1: one for each hashed n-gram, then the bias.

    ``labels`` has doc_id and label. At most MAX_EXAMPLES labelled documents, those of
    least hashed id, are used; a repeated id counts once with its higher label. Without
    labels every weight is 0.
    """
    place = F.xxhash64("doc_id").alias("place")
    chosen = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = chosen.select("doc_id", "label", place).orderBy("place").limit(MAX_EXAMPLES)
    examples = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("place", "label", "text")
    features = examples.mapInArrow(_examples, "place long, label int, features binary")
    row = features.repartition(1).mapInArrow(_train, "weights binary").first()
    return np.frombuffer(row.weights, np.float32) if row else np.zeros(WEIGHTS + 1, np.float32)


def _score(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    scores = []
    for batch in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        found, starts = _features(batch.column("text"))
        sums = np.concatenate([[0.0], np.cumsum(weights[found], dtype=np.float64)])
        total = GAIN * np.diff(sums[starts]) / np.maximum(np.diff(starts), 1) + weights[-1]
        scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
    return pa.array(np.concatenate(scores) if scores else np.zeros(0))


def text_quality(text: Column | str, weights: np.ndarray) -> Column:
    """The score of each text, from 0 to 1 (higher is better).

    It is the dot product of the weights with the text's n-gram shares; a null or empty text
    has none and gets the score of the bias. Only the texts go to Python, and only scores return.
    """

    def score(texts: pa.Array) -> pa.Array:
        return _score(texts, weights)

    return F.arrow_udf(score, "double")(text)
