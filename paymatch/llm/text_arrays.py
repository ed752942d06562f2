"""Hashing of the words of many texts at once, over one shared UTF-8 buffer.

Texts reach Python tasks as Arrow batches. Cutting and hashing words in numpy over
the whole buffer costs a few nanoseconds a byte, against about a microsecond for
each word in a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in parts of this size. A task needs up to a hundred times as much
# memory, and Python keeps it for later stages; smaller parts are hardly slower.
SLICE_BYTES = 1 << 18
SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)

# Byte classes: 0 separates tokens; a token is a run of bytes of one other class.
WORDS = np.ones(256, np.uint8)
WORDS[SPACES] = 0
# Letters, digits and all non-ASCII bytes against punctuation.
WORDS_AND_MARKS = WORDS.copy()
WORDS_AND_MARKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_WRITTEN = np.arange(256, dtype=np.uint8)

_BYTE_WEIGHTS = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_MASK = 2**64 - 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``limit`` bytes of ``column``, or one row."""
    texts = batch.column(column)
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), np.int64)
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins; null counts as empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def span_hasher(data: np.ndarray):
    """A function hashing any ``data[start:end]``, for arrays of starts and ends."""
    power, inverse = _powers(1 << max(int(len(data)).bit_length(), 16))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_WEIGHTS[data] * power[: len(data)], out=sums[1:])
    return lambda start, end: mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def token_hashes(
    texts: pa.Array, classes: np.ndarray = WORDS, case: np.ndarray = LOWER
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and the index of each text's first token (one more at the end)."""
    data, offsets = utf8(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    kinds = classes[data]
    edge = np.ones(len(data) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=edge[1:-1])
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    inside = kinds[edges[:-1]] != 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return span_hasher(case[data])(starts, ends), np.searchsorted(starts, offsets)


def ngram_hashes(tokens: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` tokens within each text; a shorter text is one run."""
    counts = np.diff(bounds)
    last = np.repeat(bounds[1:], counts)
    at = np.arange(len(tokens))
    total = np.zeros(len(tokens), np.uint64)
    for k in range(n):
        inside = at + k < last
        part = np.zeros(len(tokens), np.uint64)
        part[: max(len(tokens) - k, 0)] = tokens[k:]
        total += np.where(inside, part * np.uint64((_BASE * (2 * k + 3)) & _MASK), np.uint64(0))
    first = np.repeat(bounds[:-1], counts)
    keep = (at + n <= last) | (at == first)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(keep)])[bounds]
