"""Removal of byte strings that repeat across and within documents, by suffix indexes.

Every window of ``WINDOW`` bytes is filed under an anchor, the short byte run of least
hash inside it. Equal windows have equal anchors, and neighbouring windows mostly share
theirs, so a document becomes a few fragments, each a run of windows around one anchor.
Only fragments whose anchor occurs elsewhere can repeat. Of fragments that are equal as
a whole all but the first go. Different fragments with one anchor are halved, and filed
again under the longer run, the core, that all windows of a half hold. Halves that still
differ may overlap in part, which a suffix index of the halves shows window by window; one
symbol stands for the core in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.llm.suffix_index import equal_windows
from paymatch.llm.tables import text_key, with_keys_in
from paymatch.llm.text_arrays import slices, span_hasher, utf8
from paymatch.sources.tables import write_and_reload

WINDOW = 100
ANCHOR = 32
SPAN = WINDOW - ANCHOR + 1  # byte runs in a window, and the most windows around an anchor
CORE = ANCHOR + SPAN // 2
CORE_MARK = b"\xff"  # in no UTF-8 text
SHORT = WINDOW - CORE + 1  # symbols of a window with its core marked
BLOCK_FRAGMENTS = 1024
# An anchor with more fragments than this is not indexed in one task; its windows are grouped by hash.
MAX_INDEXED = 4096
PLACE = ["doc", "text_key", "start"]


def _least_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """For each position, the least value among it and the ``width - 1`` after it."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :])


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            data, offsets = utf8(batch.column("text"))
            if len(data) < WINDOW:
                continue
            hashed = span_hasher(data)
            at = np.arange(len(data) - ANCHOR + 1)
            anchors = hashed(at, at + ANCHOR)
            # Half of the hash decides, then the leftmost place.
            least = _least_of_next((anchors >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64), SPAN)
            places = (least & np.uint64(2**32 - 1)).astype(np.int64)
            inside = np.ones(len(places), bool)
            for begin, end in zip(offsets[:-1], offsets[1:]):
                inside[max(begin, end - WINDOW + 1) : end] = False
            new = inside.copy()
            new[1:] &= ~inside[:-1] | (places[1:] != places[:-1])
            begins = np.flatnonzero(new)
            lasts = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
            row = pa.array(np.searchsorted(offsets, begins, "right") - 1)
            columns = [
                anchors[places[begins]].view(np.int64),
                hashed(begins, lasts + WINDOW).view(np.int64),
                (begins - offsets[row]).astype(np.int32),
                (lasts - begins + 1).astype(np.int16),
                (places[begins] - begins).astype(np.int16),
            ]
            keys = [batch.column(c).take(row) for c in ("doc", "text_key")]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns)], [*PLACE[:2], "anchor", "fragment", "start", "windows", "reach"])


def _halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted fragments of each document, cut into windows that start far from or near the anchor."""
    for whole in batches:
        for batch in slices(whole, "text"):
            data, offsets = utf8(batch.column("text"))
            wanted = batch.column("wanted")
            row = np.repeat(np.arange(len(wanted)), np.asarray(pc.list_value_length(wanted)))
            start, windows, reach = (np.asarray(pc.struct_field(wanted.flatten(), c), np.int64) for c in ("start", "windows", "reach"))
            begin = offsets[row] + start
            far = np.clip(reach - SPAN // 2 + 1, 0, windows)
            hashed, content, anchor = span_hasher(data), data.tobytes(), begin + reach
            for first, count, core in (
                (begin, far, anchor - SPAN // 2),
                (begin + far, windows - far, anchor),
            ):
                some = np.flatnonzero(count)
                first, last = first[some], (first + count)[some] + WINDOW - 1
                own, core = row[some], core[some]
                parts = zip(first.tolist(), core.tolist(), last.tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).take(pa.array(own)) for c in ("doc", "text_key")),
                        pa.array((first - offsets[own]).astype(np.int32)),
                        pa.array(hashed(core, core + CORE).view(np.int64)),
                        pa.array(hashed(first, last).view(np.int64)),
                        pa.array([content[a:c] + CORE_MARK + content[c + CORE : b] for a, c, b in parts], pa.binary()),
                    ],
                    [*PLACE, "anchor", "fragment", "content"],
                )


def _later_windows(rows: list[tuple]) -> pa.RecordBatch:
    """Runs of windows that start earlier in another fragment, or earlier in the same one."""
    owner, offset, group = equal_windows([r[4] for r in rows], SHORT)
    doc, key, start, anchor = (np.array([r[k] for r in rows], np.int64) for k in range(4))
    place = (doc[owner], key[owner], start[owner] + offset)
    order = np.lexsort((*place[::-1], anchor[owner], group))
    first = np.ones(len(order), bool)
    kinds = group[order], anchor[owner][order]
    first[1:] = np.any([k[1:] != k[:-1] for k in kinds], axis=0)
    earliest = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    later = order[np.any([p[order] != p[earliest] for p in place], axis=0)] if len(order) else order
    owner, offset = owner[later], offset[later]
    order = np.lexsort((offset, owner))
    owner, offset = owner[order], offset[order]
    begins = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1))) if len(owner) else order
    runs = np.diff(np.append(begins, len(owner)))
    owner, offset = owner[begins], offset[begins]
    columns = [doc[owner], key[owner], (start[owner] + offset).astype(np.int32), (runs + WINDOW - 1).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*PLACE, "bytes"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index fragments in blocks; rows come sorted by anchor, and a block holds whole anchors."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in (*PLACE, "anchor", "content"))):
            if len(held) >= BLOCK_FRAGMENTS and row[3] != held[-1][3]:
                yield _later_windows(held)
                held = []
            held.append(row)
    if held:
        yield _later_windows(held)


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            data = b"".join(part.column("content").to_pylist())
            windows = np.asarray(pc.binary_length(part.column("content")), np.int64) - SHORT + 1
            row = np.repeat(np.arange(len(windows)), windows)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            begin = np.repeat(np.cumsum(windows + SHORT - 1) - windows - SHORT + 1, windows) + offset
            found = span_hasher(np.frombuffer(data, np.uint8))(begin, begin + SHORT)
            start = np.asarray(part.column("start"))[row] + offset
            doc, key, anchor = (part.column(c).take(pa.array(row)) for c in ("doc", "text_key", "anchor"))
            columns = [doc, key, pa.array(start.astype(np.int32)), anchor, pa.array(found.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, [*PLACE, "anchor", "window"])


def _not_first(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that are not at the earliest place among those with equal keys."""
    first = rows.groupBy(*keys).agg(F.min(F.struct(*PLACE)).alias("first"))
    return rows.join(first, keys).where(F.struct(*PLACE) != F.col("first")).drop("first")


def _differing(fragments: DataFrame, columns: list[str]) -> DataFrame:
    """The first of each set of equal fragments, where an anchor has several sets."""
    distinct = fragments.groupBy("anchor", "fragment").agg(F.min(F.struct(*PLACE, *columns)).alias("first"))
    members = distinct.groupBy("anchor").agg(F.count("*").alias("members")).where("members > 1")
    return distinct.join(members, "anchor").select("anchor", "members", "first.*")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Byte ranges to remove: doc, text_key, start and bytes; they may overlap.

    ``documents`` has doc (never null), text_key and text.
    """
    place = "doc long, text_key long, start int"
    fragments = documents.mapInArrow(_fragments, "doc long, text_key long, anchor long, fragment long, start int, windows short, reach short")
    shared = fragments.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = write_and_reload(fragments.join(shared, "anchor"), "shared-fragments")
    copies = _not_first(shared, ["anchor", "fragment"]).select(*PLACE, (F.col("windows") + WINDOW - 1).alias("bytes"))

    differing = write_and_reload(_differing(shared, ["windows", "reach"]), "differing-fragments")
    wanted = differing.groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "windows", "reach")).alias("wanted"))
    texts = with_keys_in(documents, differing, ["doc", "text_key"]).join(wanted, ["doc", "text_key"])
    halves = texts.select("doc", "text_key", "wanted", "text").mapInArrow(_halves, f"{place}, anchor long, fragment long, content binary")
    halves = write_and_reload(halves, "fragment-halves")
    equal = _not_first(halves, ["anchor", "fragment"]).select(*PLACE, (F.octet_length("content") + CORE - 1).alias("bytes"))

    unlike = write_and_reload(_differing(halves, ["content"]), "differing-halves")
    crowded = F.col("members") > MAX_INDEXED
    indexed = unlike.where(~crowded).repartition("anchor").sortWithinPartitions("anchor")
    overlaps = indexed.select(*PLACE, "anchor", "content").mapInArrow(_index, f"{place}, bytes int")
    windows = unlike.where(crowded).select(*PLACE, "anchor", "content").mapInArrow(_window_hashes, f"{place}, anchor long, window long")
    same = _not_first(windows, ["anchor", "window"]).select(*PLACE, F.lit(WINDOW).alias("bytes"))
    return copies.unionByName(equal).unionByName(overlaps).unionByName(same)


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, ranges in zip(texts.to_pylist(), spans.to_pylist()):
        data, kept, at, removed, runs = text.encode(), [], 0, 0, 0
        for r in sorted(ranges, key=lambda r: r["start"]):
            end = r["start"] + r["bytes"]
            if r["start"] > at or not runs:
                kept.append(data[at : r["start"]])
                runs += 1
                at = r["start"]
            removed += max(0, end - at)
            at = max(at, end)
        out.append({"kept": b"".join([*kept, data[at:]]), "n_removed": removed, "n_spans": runs})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def remove_repeated_text(documents: DataFrame) -> DataFrame:
    """Every document with the bytes left after removing repeated text.

    Removes each byte covered by a string of 100 bytes that also starts earlier: in a
    document of smaller doc_id, or in the same one. Overlaps count, and strings are judged
    on the input. Needs columns doc_id and text; returns all columns and n_bytes, n_removed,
    n_spans (maximal removed runs) and kept (binary), which replace columns of these names.

    A null text counts as empty. A null doc_id comes first. Rows that repeat both doc_id and
    text are one document, whose result each of them gets; with one doc_id and different
    texts they are ordered by a hash of the text.
    """
    documents = documents.drop("n_bytes", "n_removed", "n_spans", "kept", "_doc", "_key").withColumns(
        {"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))), "_key": text_key(F.col("text"))}
    )
    spans = repeated_spans(documents.select(F.col("_doc").alias("doc"), F.col("_key").alias("text_key"), "text"))
    spans = spans.groupBy(F.col("doc").alias("_doc"), F.col("text_key").alias("_key")).agg(F.collect_list(F.struct("start", "bytes")).alias("_spans"))
    spans = write_and_reload(spans, "removed-spans")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    zero = F.lit(0).cast("long")
    columns = [c for c in documents.columns if c not in ("_doc", "_key")]

    keys = ["_doc", "_key"]
    maybe = with_keys_in(documents, spans, keys).join(spans, keys, "left")
    untouched = with_keys_in(documents, spans, keys, "left_anti").unionByName(maybe.where("_spans is null").drop("_spans"))
    whole = untouched.select(
        *columns, size, zero.alias("n_removed"), zero.alias("n_spans"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("kept")
    )
    without = F.arrow_udf(_without, "struct<kept: binary, n_removed: long, n_spans: long>")
    cut = maybe.where("_spans is not null").withColumn("_cut", without("text", "_spans"))
    return whole.unionByName(cut.select(*columns, size, "_cut.n_removed", "_cut.n_spans", "_cut.kept"))
