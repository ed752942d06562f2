"""SentencePiece encoding and decoding as a weighted finite-state transducer.

Three machines are composed with each text. The normaliser writes a space as the
model's space mark and adds one in front. The lexicon turns character runs into pieces,
and a character that no piece covers into its UTF-8 bytes. The merge acceptor gives two
neighbouring pieces weight 0 if merging their joint text by the model's scores ends in
just these two, and infinite weight if not. In the tropical semiring the shortest path
is then the one segmentation that merging the whole text would give, found in one pass
from left to right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from paymatch.llm.text_arrays import slices

SPACE = "▁"
# Bounds on what a worker remembers of earlier texts; it keeps that memory between jobs.
MAX_CHUNKS, MAX_PAIRS, LONGEST_KEPT = 300_000, 300_000, 40
NEVER = float("-inf")

Vocabulary = tuple[tuple[str, float, str], ...]


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces of a SentencePiece BPE model in id order: text, score and kind."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kind = lambda i: "byte" if model.is_byte(i) else "special" if model.is_control(i) or model.is_unknown(i) else "text"
    return tuple((model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.get_piece_size()))


class PieceTransducer:
    """Encodes texts to piece ids and decodes them, without a normalisation table."""

    def __init__(self, vocabulary: Vocabulary):
        ids = {piece: i for i, (piece, _, kind) in enumerate(vocabulary) if kind == "text"}
        # The lexicon's states: every start of a piece, with the piece's id where one ends.
        self.arcs = {piece[:end]: -1 for piece in ids for end in range(1, len(piece))} | ids
        self.pieces = [piece for piece, _, _ in vocabulary]
        self.scores = {piece: score for piece, score, kind in vocabulary if kind == "text"}
        self.bytes = {int(piece[3:5], 16): i for i, (piece, _, kind) in enumerate(vocabulary) if kind == "byte"}
        output = {"byte": lambda p: bytes([int(p[3:5], 16)]), "special": lambda p: b"", "text": lambda p: p.replace(SPACE, " ").encode()}
        self.output = [output[kind](piece) for piece, _, kind in vocabulary]
        # Where no piece continues, texts can be cut and their chunks remembered.
        inner_space = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in ids)
        alone = "".join(c for c in "\n\t\r" if not any(c in piece for piece in ids))
        single = f"|[{alone}]" if alone else ""
        self.chunks = re.compile("(?s).+" if inner_space else f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+{single}")
        self.known: dict[str, list[int]] = {}
        self.neighbours: dict[int, bool] = {}

    def _accepts(self, left: int, right: int) -> bool:
        """Whether merging the text of both pieces by score never joins across their border."""
        parts = list(self.pieces[left] + self.pieces[right])
        get = self.scores.get
        scores = [get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        border, place = len(self.pieces[left]), list(range(len(parts) + 1))
        while scores and (best := max(scores)) > NEVER:
            at = scores.index(best)
            if place[at + 1] == border:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del place[at + 1], scores[at]
            if at:
                scores[at - 1] = get(parts[at - 1] + parts[at], NEVER)
            if at < len(scores):
                scores[at] = get(parts[at] + parts[at + 1], NEVER)
        return len(parts) == 2

    def _shortest_path(self, chunk: str) -> list[int]:
        """Piece ids along the only path of finite weight."""
        find, neighbours, size = self.arcs.get, self.neighbours, len(chunk)
        # For each place, the last piece of the path that ends there, and where it starts.
        # Bytes and the start of the text are -1: any piece may follow them.
        last, begins = [-1] * (size + 1), [-1] * (size + 1)
        for start in range(size):
            if start and begins[start] < 0:
                begins[start] = start - 1
            left = last[start]
            for end in range(start + 1, size + 1):
                piece = find(chunk[start:end])
                if piece is None:
                    break
                if piece < 0 or begins[end] >= 0:
                    continue
                if left >= 0:
                    pair = left << 24 | piece
                    accepted = neighbours.get(pair)
                    if accepted is None:
                        if len(neighbours) >= MAX_PAIRS:
                            neighbours.clear()
                        accepted = neighbours[pair] = self._accepts(left, piece)
                    if not accepted:
                        continue
                last[end], begins[end] = piece, start
        if begins[size] < 0:
            begins[size] = size - 1
        path, at = [], len(chunk)
        while at:
            if last[at] >= 0:
                path.append(last[at])
            else:
                path += [self.bytes[b] for b in reversed(chunk[at - 1].encode())]
            at = begins[at]
        return path[::-1]

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        if not text:
            return out
        known = self.known
        for chunk in self.chunks.findall(SPACE + text.replace(" ", SPACE)):
            ids = known.get(chunk)
            if ids is None:
                ids = self._shortest_path(chunk)
                if len(chunk) <= LONGEST_KEPT:
                    if len(known) >= MAX_CHUNKS:
                        known.clear()
                    known[chunk] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding adds in front."""
        return b"".join(map(self.output.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _transducer(vocabulary: Vocabulary) -> PieceTransducer:
    """One for each worker, so that later batches find what earlier ones learned."""
    return PieceTransducer(vocabulary)


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    machine = _transducer(vocabulary)
    for whole in batches:
        for batch in slices(whole, "text"):
            encoded, same = [], []
            for text in batch.column("text").to_pylist():
                ids = machine.encode(text or "")
                same.append(machine.decode(ids) == (text or ""))
                encoded.append(np.array(ids, np.int32))
            ends = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(encoded)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends)), ids, pa.array(same)], ["doc_id", "n_tokens", "token_ids", "round_trip"]
            )


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Piece ids of every document: doc_id, n_tokens, token_ids and round_trip.

    Needs columns doc_id and text. ``round_trip`` tells whether decoding the ids gives the
    text back, which only fails for texts that hold the model's space mark itself. A null
    or empty text has no tokens.
    """
    rows = documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(partial(_encode, vocabulary=vocabulary), "doc_id long, n_tokens int, token_ids array<int>, round_trip boolean")
