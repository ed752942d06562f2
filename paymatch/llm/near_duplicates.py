"""Near-duplicate documents: MinHash signatures joined through an inverted index.

Each distinct shingle set gets a signature of 128 MinHash coordinates. Two sets of
similarity s agree in about 128 * s of them, so similar pairs agree in at least
``needed`` coordinates. Each set is posted under its coordinate-value pairs; as in
prefix filtering, two sets that agree in ``needed`` of 128 must meet in the first
``128 - needed + 1`` of any common order. Ordering from rare to frequent values keeps
values of widespread passages out of the index, except for texts made of little else.

Merging the posting lists skips work that cannot change the components: first every
member is compared with the most central member of its list only; then only members in
different components so far are compared with each other. Edited copies of one text that
are too far from it to be linked all meet there, so that step also compares parity
sketches, which never show more differences than two sets have. Pairs that pass the
signature threshold are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymatch.llm.components import connected_components
from paymatch.llm.tables import text_key, with_keys_in
from paymatch.llm.text_arrays import mix, ngram_hashes, slices, token_hashes
from paymatch.sources.tables import write_and_reload

COORDINATES = 128
SHINGLE_WORDS = 5
COUNTERS = 1 << 16
PARITY_BITS = 512
_SALTS = np.random.default_rng(11).integers(1, 2**63, (2, COORDINATES, 1), np.uint64) | np.uint64(1)

SIGNATURE_SCHEMA = "doc_id long, text_key long, n_shingles long, set_id long, signature binary, parity array<long>"
POSTING_SCHEMA = "posting long, set_id long, n long, bits0 long, bits1 long"


def needed_matches(percent: int) -> int:
    """Coordinates that a pair at the similarity threshold shares, but for one in 30,000."""
    s = percent / 100
    return max(1, math.floor(COORDINATES * s - 4 * math.sqrt(COORDINATES * s * (1 - s))))


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    hashes, bounds = ngram_hashes(*token_hashes(texts), words)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = (shingles[None, at : at + 4096] ^ _SALTS[0]) * _SALTS[1]
        np.minimum(least, part.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of a fixed number of slots, whether an odd number of shingles falls in it.

    A shingle that only one of two sets has flips one bit, so the sketches differ in at
    most as many bits as the sets differ in shingles.
    """
    slots = (mix(shingles) % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits((np.bincount(slots, minlength=PARITY_BITS) & 1).astype(np.uint8)).view(np.int64)


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            sets = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([_signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                    pa.array([parity_sketch(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "n_shingles", "set_id", "signature", "parity"],
            )


def _tokens(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit token for each coordinate and its value."""
    return mix(signatures.astype(np.uint64) + (np.arange(1, COORDINATES + 1, dtype=np.uint64) << np.uint64(32)))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        slots = (_tokens(_matrix(batch.column("signature"))) % np.uint64(COUNTERS)).astype(np.int64)
        total += np.bincount(slots.ravel(), minlength=COUNTERS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])


def _post(batches: Iterator[pa.RecordBatch], counts: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 2000):
            batch = whole.slice(at, 2000)
            signatures = _matrix(batch.column("signature"))
            tokens = np.sort(_tokens(signatures), axis=1)
            seen = counts[(tokens % np.uint64(COUNTERS)).astype(np.int64)]
            rare = np.take_along_axis(tokens, np.argsort(seen, axis=1, kind="stable")[:, :length], axis=1)
            bits = np.packbits(signatures.astype(np.uint8) & 1, axis=1).view(np.int64)
            columns = [np.asarray(batch.column("set_id")), np.asarray(batch.column("n")), bits[:, 0], bits[:, 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rare.ravel().view(np.int64)), *(pa.array(np.repeat(c, length)) for c in columns)],
                ["posting", "set_id", "n", "bits0", "bits1"],
            )


def _may_match(a: str, b: str, percent: int) -> Column:
    """Whether sizes and one bit of each coordinate leave the similarity possible.

    Unequal coordinates differ in that bit half of the time; the bound lies 5 standard
    deviations above the mean of a pair at the threshold.
    """
    miss = (1 - percent / 100) / 2
    most = math.ceil(COORDINATES * miss + 5 * math.sqrt(COORDINATES * miss * (1 - miss)))
    sizes = F.least(f"{a}n", f"{b}n") * 100 >= F.greatest(f"{a}n", f"{b}n") * percent
    differ = sum(F.bit_count(F.col(f"{a}{c}").bitwiseXOR(F.col(f"{b}{c}"))) for c in ("bits0", "bits1"))
    return sizes & (differ <= most)


def _few_differ(a: str, b: str, percent: int) -> Column:
    """Whether the parity sketches leave the similarity possible; true for every pair that has it.

    Sets of n and m shingles that differ in d have similarity (n + m - d) / (n + m + d).
    """
    words = range(PARITY_BITS // 64)
    differ = sum(F.bit_count(F.col(f"{a}parity")[i].bitwiseXOR(F.col(f"{b}parity")[i])) for i in words)
    return differ * (100 + percent) <= (F.col(f"{a}n") + F.col(f"{b}n")) * (100 - percent)


def _sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            sets = [s for s in shingle_sets(batch.column("text")) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["set_id", "shingles"],
            )


def _confirm(batches: Iterator[pa.RecordBatch], percent: int, needed: int) -> Iterator[pa.RecordBatch]:
    signed: dict[int, np.ndarray] = {}
    for batch in batches:
        kept = []
        for a, b, x, y in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "shingles_a", "shingles_b"))):
            if len(signed) > 20000:
                signed.clear()
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            for node, s in ((a, x), (b, y)):
                if node not in signed:
                    signed[node] = _signature(s)
            if (signed[a] == signed[b]).sum() >= needed:
                both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * both >= percent * (len(x) + len(y) - both))
            else:
                kept.append(False)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _links(pairs: DataFrame, documents: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of set ids whose full shingle sets reach the similarity."""
    pairs = write_and_reload(pairs.distinct(), "candidate-pairs")
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    examples = sets.join(wanted, "set_id", "left_semi")
    texts = with_keys_in(documents, examples, ["doc_id", "text_key"]).select("text")
    shingles = texts.mapInArrow(_sets_of, "set_id long, shingles binary").join(wanted, "set_id", "left_semi")
    shingles = write_and_reload(shingles.groupBy("set_id").agg(F.first("shingles").alias("shingles")), "shingle-sets")
    joined = pairs.join(shingles.toDF("a", "shingles_a"), "a").join(shingles.toDF("b", "shingles_b"), "b")
    confirm = partial(_confirm, percent=percent, needed=needed_matches(percent))
    return write_and_reload(joined.mapInArrow(confirm, "a long, b long"), "confirmed-links")


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The near-duplicate component of every document.

    Needs columns doc_id and text; others are ignored. Words are what lies between
    ASCII white space, A-Z in lower case; a text is the set of its runs of five words.
    Documents are linked when ``100 * intersection >= percent * union``.

    Returns one row per input row: doc_id, text_key (tells apart repeated doc_ids),
    n_shingles, component_id (least doc_id reachable over links) and kept. A text
    without words, or null, has no shingles and stands alone. Repeated rows share a
    component, which counts a null doc_id only if it has no other.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key(F.col("text")).alias("text_key"))
    signed = write_and_reload(documents.mapInArrow(_sign, SIGNATURE_SCHEMA), "signatures")
    sets = signed.where("set_id is not null").groupBy("set_id").agg(
        F.first("signature").alias("signature"),
        F.first("parity").alias("parity"),
        F.first("n_shingles").alias("n"),
        F.min(F.struct("doc_id", "text_key")).alias("example"),
    )
    sets = write_and_reload(sets.select("set_id", "signature", "parity", "n", "example.*"), "distinct-sets")

    counted = sets.select("signature").mapInArrow(_count_values, "slot long, n long").groupBy("slot").agg(F.sum("n"))
    counts = np.zeros(COUNTERS, np.int64)
    for slot, n in counted.collect():  # at most COUNTERS rows
        counts[slot] = n
    post = partial(_post, counts=counts, length=COORDINATES - needed_matches(percent) + 1)
    postings = sets.select("set_id", "n", "signature").mapInArrow(post, POSTING_SCHEMA)
    lists = postings.groupBy("posting").agg(F.count("*").alias("members")).where("members > 1")
    shared = write_and_reload(postings.join(lists.select("posting"), "posting"), "shared-postings")

    # Copies of one text share its values but have some of their own, so the original, if
    # it is there, is in the most lists; it links its copies better than they do each other.
    lists_of = shared.groupBy("set_id").agg(F.count("*").alias("lists"))
    member = F.struct("lists", "set_id", "n", "bits0", "bits1")
    centres = shared.join(lists_of, "set_id").groupBy("posting").agg(F.max(member).alias("c"))
    centres = centres.select("posting", *(F.col(f"c.{c}").alias(f"centre_{c}") for c in ("set_id", "n", "bits0", "bits1")))
    shared = write_and_reload(shared.join(centres, "posting"), "centred-postings")
    to_centre = shared.where("set_id <> centre_set_id").where(_may_match("", "centre_", percent))
    near = to_centre.select(F.least("set_id", "centre_set_id").alias("a"), F.greatest("set_id", "centre_set_id").alias("b"))
    links = _links(near, documents, sets, percent)
    labels = connected_components(links)

    # Of two members in different components, one at least is outside that of the centre.
    part = F.coalesce("component", "set_id")
    members = shared.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("part", part).drop("component")
    members = members.join(labels.toDF("centre_set_id", "component"), "centre_set_id", "left")
    members = members.withColumn("centre_part", F.coalesce("component", "centre_set_id"))
    members = write_and_reload(members.join(sets.select("set_id", "parity"), "set_id"), "members")
    outside = members.where("part <> centre_part").select(
        "posting", *(F.col(c).alias(f"other_{c}") for c in ("set_id", "n", "bits0", "bits1", "parity", "part"))
    )
    across = members.where("set_id <> centre_set_id").join(outside, "posting").where(
        (F.col("part") != F.col("other_part")) & _may_match("", "other_", percent) & _few_differ("", "other_", percent)
    )
    across = across.select(F.least("set_id", "other_set_id").alias("a"), F.greatest("set_id", "other_set_id").alias("b"))
    more = _links(across, documents, sets, percent)
    labels = connected_components(links.unionByName(more))

    named = sets.select("set_id", "doc_id").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select("set_id", "component_id")
    out = signed.drop("signature", "parity").join(named, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.withColumn("component_id", component).select(
        "doc_id", "text_key", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
