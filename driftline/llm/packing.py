"""Packing token sequences of documents into windows of equal length.

A document's tokens fill whole windows first. The rest goes online to one of
the partly filled windows: a level array counts these by how full they are, and
the piece goes where the sum of the squared counts ends smallest, which keeps
windows of every level at hand and few of them open. Each task packs its own
documents, and joins the windows still open at its end by cutting their pieces
anew, so that it pads one window at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.pieces import ids
from driftline.session import ship_package

WINDOW = 2048
END_OF_TEXT = 1
# Pieces in an output batch.
BATCH_PIECES = 4096

# One piece: document, its token count, ids before the piece, the piece's ids as bytes.
Piece = tuple[int, int, int, bytes]
SCHEMA = "doc_id long, doc_tokens long, start long, ids binary, sequence_id long, offset long"


class Levels:
    """The partly filled windows of one task by their number of tokens."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def place(self, piece: Piece, size: int) -> list[Piece] | None:
        """Puts a piece of fewer tokens than a window into the best level;
        returns the window's pieces if that fills it."""
        n = self.counts[: self.window - size + 1]
        after = self.counts[size : self.window + 1]
        change = 2 * (after - n)
        change[0] = 2 * after[0] - 1  # a new window leaves no level
        change[-1] = -1 - 2 * n[-1]  # a full window enters none
        usable = n > 0
        usable[0] = True
        level = int(np.where(usable, change, np.iinfo(np.int64).max).argmin())
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append(piece)
        if level + size == self.window:
            return pieces
        self.counts[level + size] += 1
        self.open.setdefault(level + size, []).append(pieces)
        return None

    def rest(self, window_bytes: int) -> Iterator[list[Piece]]:
        """The open windows' pieces in new windows, all full but the last."""
        pieces, room = [], window_bytes
        for level in sorted(self.open, reverse=True):
            for doc, total, start, packed in (p for w in self.open[level] for p in w):
                while packed:
                    head, packed = packed[:room], packed[room:]
                    pieces.append((doc, total, start, head))
                    start += len(head) // 4
                    room -= len(head)
                    if not room:
                        yield pieces
                        pieces, room = [], window_bytes
        if pieces:
            yield pieces


def windows(documents: Iterator[tuple[int, bytes]], window: int) -> Iterator[list[Piece]]:
    """Windows of pieces for documents given as an id and 4-byte token ids."""
    levels, size = Levels(window), 4 * window
    for doc, packed in documents:
        total, whole = len(packed) // 4, len(packed) // size * size
        for at in range(0, whole, size):
            yield [(doc, total, at // 4, packed[at : at + size])]
        if whole < len(packed):
            rest = packed[whole:]
            if full := levels.place((doc, total, whole // 4, rest), len(rest) // 4):
                yield full
    yield from levels.rest(size)


def pack(texts: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """The pieces of all documents of ``texts`` (``doc_id``, ``text``) in windows.

    A document is its text's tokens and an end token; a null text is empty.
    Returns per piece ``doc_id``, ``doc_tokens``, ``start`` (the document's
    tokens before it), ``ids`` (little-endian 32-bit), ``sequence_id`` and
    ``offset`` (its place there). Repeated rows are packed each on their own."""
    ship_package(texts.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = ids(tokenizer_path), np.array([END_OF_TEXT], "<u4").tobytes()
        documents = (
            (doc.as_py(), encode.of(text.as_py()) + end) for b in batches for doc, text in zip(b.column(0), b.column(1))
        )
        sequence, rows = TaskContext.get().partitionId() << 33, []
        for pieces in windows(documents, window):
            offset = 0
            for doc, total, start, packed in pieces:
                rows.append((doc, total, start, packed, sequence, offset))
                offset += len(packed) // 4
            sequence += 1
            if len(rows) >= BATCH_PIECES:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return texts.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(task, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    names = [c.split(" ")[0] for c in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
