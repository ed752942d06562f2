"""Documents that hold benchmark passages, found by latent semantic retrieval.

Benchmark passages are cut into pieces as long as a window, which are TF-IDF vectors with
document frequencies of the whole corpus. Randomised singular value decompositions of
blocks of pieces, distributed over tasks, give latent spaces in which short windows of
every document are compared with them by cosine. Near windows are candidates; the passage leaked if most of its words follow in the same order there and
its last sentence, which holds the answer, is there too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.llm.tables import text_key
from paymatch.llm.text_arrays import WORDS_AND_MARKS, slices, token_hashes
from paymatch.sources.tables import write_and_reload

TERMS = 1 << 18
# Pieces of passages that share a latent space, and its most directions.
RANK = 128
WINDOW_WORDS, STEP = 16, 4
LEAST_COSINE = 0.3
LEAST_ORDERED = 0.7
LEAST_ANSWER = 0.5
# About as much of the benchmark is searched for in one pass over the documents.
PASS_PASSAGES, PASS_BYTES = 2000, 1 << 20
LETTERS_ONLY = np.where(WORDS_AND_MARKS == 1, 1, 0).astype(np.uint8)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return token_hashes(texts, LETTERS_ONLY)


def _slots(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(TERMS)).astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(TERMS, np.int64)
    for whole in batches:
        for batch in slices(whole, "text"):
            words, bounds = _words(batch.column("text"))
            rows = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            total += np.bincount(np.unique(rows * TERMS + _slots(words)) % TERMS, minlength=TERMS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])


def term_weights(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of every hashed term, over all documents."""
    rows = documents.select("text").mapInArrow(_frequencies, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = rows.toPandas()  # at most TERMS rows
    counts = np.zeros(TERMS)
    counts[found["slot"]] = found["n"]
    return np.log((documents.count() + 1) / (counts + 0.5)).clip(0.01).astype(np.float32)


def _decompose(batches: Iterator[pa.RecordBatch], weights: np.ndarray, rounds: int = 2) -> Iterator[pa.RecordBatch]:
    """Latent space of each block of pieces, as the cosine share that each of its terms adds to each piece.

    A random basis as wide as the block has pieces is turned into the leading right singular
    vectors of their TF-IDF matrix. They span all pieces, so none loses a part of its norm.
    """
    for batch in batches:
        for block, pieces in zip(batch.column("block").to_pylist(), batch.column("pieces").to_pylist()):
            terms, at = np.unique(np.concatenate(pieces), return_inverse=True)
            matrix = np.zeros((len(pieces), len(terms)), np.float32)
            np.add.at(matrix, (np.repeat(np.arange(len(pieces)), [len(p) for p in pieces]), at), weights[terms[at]])
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            basis = np.random.default_rng(5).standard_normal((len(terms), min(matrix.shape))).astype(np.float32)
            for _ in range(rounds):
                basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
            latent = matrix @ basis
            latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
            nearness = (basis * weights[terms][:, None]) @ latent.T
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([terms.tolist()], pa.list_(pa.int64())), pa.array([nearness.astype(np.float32).tobytes()])],
                ["block", "terms", "nearness"],
            )


@dataclass
class Passages:
    """Benchmark passages prepared for the search."""

    ids: list[int]
    words: list[list[int]]
    answers: list[set[int]]
    weights: np.ndarray  # of all terms
    # Of each block of pieces: its terms, what each adds to the cosine with each piece, and the pieces' passages.
    blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _pieces(length: int) -> list[int]:
    """Where the pieces of a passage begin; all are as long as a window, unless the passage is shorter."""
    return [*range(0, length - WINDOW_WORDS, WINDOW_WORDS), max(length - WINDOW_WORDS, 0)]


def prepare(passages: DataFrame, weights: np.ndarray) -> Passages | None:
    """Passages with at least one word; None if there are none."""
    rows = passages.orderBy("item_id", "text").collect()  # one part of the benchmark
    words, bounds = _words(pa.array([r.text for r in rows], pa.string()))
    kept = np.flatnonzero(np.diff(bounds))
    if not len(kept):
        return None
    slots = _slots(words)
    cut = [(k, slots[bounds[row] + at : bounds[row + 1]][:WINDOW_WORDS].tolist()) for k, row in enumerate(kept) for at in _pieces(bounds[row + 1] - bounds[row])]
    parts = [cut[k : k + RANK] for k in range(0, len(cut), RANK)]
    table = passages.sparkSession.createDataFrame([(k, [p for _, p in part]) for k, part in enumerate(parts)], "block int, pieces array<array<int>>")
    blocks = [
        (np.array(row.terms), np.frombuffer(row.nearness, np.float32).reshape(len(row.terms), -1), np.array([k for k, _ in parts[row.block]]))
        for row in table.mapInArrow(partial(_decompose, weights=weights), "block int, terms array<long>, nearness binary").collect()
    ]
    last = pa.array([[s for s in re.split(r"[.!?\n]+", r.text or "") if re.search(r"\w", s)][-1:] for r in rows], pa.list_(pa.string()))
    ends = [set(_words(s.values)[0].tolist()) if len(s.values) else set() for s in last]
    return Passages(
        [rows[k].item_id for k in kept],
        [words[bounds[k] : bounds[k + 1]].tolist() for k in kept],
        [ends[k] for k in kept],
        weights,
        blocks,
    )


def ordered_share(passage: list[int], text: list[int]) -> float:
    """Length of the longest common subsequence, as a share of the passage; one bit a word."""
    places: dict[int, int] = {}
    for k, word in enumerate(passage):
        places[word] = places.get(word, 0) | 1 << k
    whole = (1 << len(passage)) - 1
    open_bits = whole
    for word in text:
        hit = open_bits & places.get(word, 0)
        open_bits = ((open_bits + hit) | (open_bits - hit)) & whole
    return 1 - open_bits.bit_count() / len(passage)


def _candidates(words: np.ndarray, bounds: np.ndarray, passages: Passages) -> Iterator[tuple[np.ndarray, ...]]:
    """Windows near a piece of a passage: text, passage, first word and cosine."""
    # Steps of each text in rows of a grid, followed by empty ones, so that no window reaches the next text.
    counts = np.diff(bounds)
    steps = -(-counts // STEP)
    spare = WINDOW_WORDS // STEP - 1
    first = np.concatenate([[0], np.cumsum(np.where(counts > 0, steps + spare, 0))])
    text = np.repeat(np.arange(len(counts)), counts)
    grid = np.full(first[-1] * STEP, TERMS, np.int64)
    grid[np.arange(len(words)) - bounds[text] + first[text] * STEP] = _slots(words)
    squares = np.append(passages.weights, 0).astype(np.float64) ** 2
    over_window = lambda sums: np.convolve(sums, np.ones(spare + 1))[spare:]
    norms = over_window(squares[grid].reshape(-1, STEP).sum(1)) if len(grid) else np.zeros(0)
    windows = np.where(counts > 0, np.maximum(steps - spare, 1), 0)
    row = np.repeat(np.arange(len(counts)), windows)
    place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    window = first[row] + place
    begins = bounds[row] + place * STEP
    for terms, nearness, owners in passages.blocks:
        known = np.full(TERMS + 1, len(terms), np.int32)
        known[terms] = np.arange(len(terms))
        nearness = np.concatenate([nearness, np.zeros((1, nearness.shape[1]), np.float32)])
        term = known[grid].reshape(-1, STEP)
        # The cosine is at most the root of the share that the pieces have any words for.
        shared = over_window(np.append(squares[terms], 0)[term].sum(1)) if len(grid) else norms
        near = np.flatnonzero(shared[window] >= LEAST_COSINE**2 * norms[window])
        for at in range(0, len(near), 4096):
            part = near[at : at + 4096]
            start = window[part] - window[part[0]]
            used = np.zeros(start[-1] + spare + 1, bool)
            for k in range(spare + 1):
                used[start + k] = True
            rows = term[np.flatnonzero(used) + window[part[0]]]
            sums = nearness[rows[:, 0]]
            for k in range(1, STEP):
                sums += nearness[rows[:, k]]
            start = np.cumsum(used)[start] - 1
            cosines = sum(sums[start + k] for k in range(spare + 1)) / np.sqrt(norms[window[part]])[:, None].astype(np.float32)
            i, j = np.nonzero(cosines >= LEAST_COSINE)
            yield row[part[i]], owners[j], begins[part[i]], cosines[i, j]


def _regions(near: list[tuple[np.ndarray, ...]]) -> Iterator[tuple]:
    """Near windows of a text and passage, merged where they begin within one window's length.

    Yields text, passage, highest cosine, and where the first and last window begin; the
    regions of one text and passage follow each other, from the highest cosine down.
    """
    if not near:
        return
    text, passage, begin, cosine = (np.concatenate(column) for column in zip(*near))
    if not len(text):
        return
    order = np.lexsort((begin, passage, text))
    text, passage, begin, cosine = text[order], passage[order], begin[order], cosine[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (passage[1:] != passage[:-1])
    # A region ends one window's length after its start, so that a text full of near windows is not one region.
    starts, at = [], 0
    group_ends = np.append(np.flatnonzero(fresh)[1:], len(text))
    for end in group_ends.tolist():
        while at < end:
            starts.append(at)
            at += int(np.searchsorted(begin[at:end], begin[at] + WINDOW_WORDS, "right"))
    starts = np.array(starts)
    ends = np.append(starts[1:], len(text)) - 1
    highest = np.maximum.reduceat(cosine, starts)
    order = np.lexsort((-highest, passage[starts], text[starts]))
    yield from zip(*(c[order].tolist() for c in (text[starts], passage[starts], highest, begin[starts], begin[ends])))


def _search(batches: Iterator[pa.RecordBatch], passages: Passages) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            words, bounds = _words(batch.column("text"))
            found = [[], [], [], []]
            passed = (-1, -1)
            for doc, item, cosine, first, last in _regions([*_candidates(words, bounds, passages)]):
                if (doc, item) == passed:
                    continue
                passage = passages.words[item]
                around = words[max(bounds[doc], first - len(passage)) : min(bounds[doc + 1], last + WINDOW_WORDS + len(passage))].tolist()
                answer = passages.answers[item]
                if len(answer.intersection(around)) < LEAST_ANSWER * len(answer):
                    continue
                share = ordered_share(passage, around)
                if share >= LEAST_ORDERED:
                    passed = doc, item
                    for column, value in zip(found, (doc, passages.ids[item], cosine, share)):
                        column.append(value)
            rows = pa.array(found[0], pa.int64())
            keys = [batch.column(c).take(rows) for c in ("doc_id", "text_key")]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64()), pa.array(found[3], pa.float64())],
                ["doc_id", "text_key", "item_id", "cosine", "ordered_share"],
            )


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in documents: doc_id, text_key, item_id, cosine and ordered_share.

    Needs doc_id and text of the documents, item_id and text of the benchmark. Words are
    runs of letters and digits in lower case. One row for each document and passage of
    which at least LEAST_ORDERED of the words occur in order near any similar window, with
    half of the words of its last sentence; cosine and share are those of the most similar
    such place. Null or empty texts and passages match nothing;
    repeated rows are all reported.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), "text")
    schema = "doc_id long, text_key long, item_id long, cosine double, ordered_share double"
    weights = term_weights(documents)
    size = benchmark.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    passes = max(-(-size.n // PASS_PASSAGES), -(-size.bytes // PASS_BYTES))
    found = documents.sparkSession.createDataFrame([], schema)
    for k in range(passes):
        passages = prepare(benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k), weights)
        if passages:
            found = found.unionByName(documents.mapInArrow(partial(_search, passages=passages), schema))
    return write_and_reload(found, "leaks")
