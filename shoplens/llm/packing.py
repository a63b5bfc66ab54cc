"""Packing documents into training sequences of equal length.

Documents arrive one by one.  Each goes into one of the open windows, or a new one, and the
choice is made by fill level alone: the level that leaves the smallest sum of squares of the
numbers of open windows per level.  This keeps windows of many levels at hand, so that most
documents find one that they fill exactly, and few documents are cut.  What is still open
in the end is filled by cutting, so no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.bpe import Codec, read_ranks
from shoplens.llm.tokens import pieces

#: Tokens of a sequence.
SIZE = 1024
#: Open windows of a task; when there are more, they are filled up by cutting documents.
MOST_OPEN = 4096
#: The id behind every document.
END = 0

PACKED = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """Consecutive ids of one document."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return (self._replace(ids=self.ids[:length]),
                self._replace(start=self.start + length, ids=self.ids[length:].copy()))


class Packer:
    """Places pieces into windows of ``size`` ids and gives back the windows that are full."""

    def __init__(self, size: int = SIZE, most_open: int = MOST_OPEN):
        self.size, self.most_open = size, most_open
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.n_open = 0
        # How the sum of squares changes when a level loses or gains a window.  Level 0 has
        # a window at any time, and full windows don't count.
        self.loses = np.full(size, np.iinfo(np.int64).min // 4)
        self.gains = np.ones(size + 1, np.int64)
        self.loses[0] = self.gains[size] = 0

    def _count(self, level: int) -> None:
        n = len(self.windows[level])
        self.loses[level] = 2 * n - 1 if n else np.iinfo(np.int64).min // 4
        self.gains[level] = 2 * n + 1

    def _open(self, level: int, window: list[Piece]) -> None:
        self.windows[level].append(window)
        self.n_open += 1
        self._count(level)

    def _take(self, level: int) -> list[Piece]:
        window = self.windows[level].pop()
        self.n_open -= 1
        self._count(level)
        return window

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Takes a document of any length; of one longer than a window only the rest is placed."""
        while len(piece.ids) >= self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        length = len(piece.ids)
        if not length:
            return
        change = self.gains[length:] - self.loses[:self.size - length + 1]
        level = len(change) - 1 - int(np.argmin(change[::-1]))  # the fullest of equally good ones
        window = [*(self._take(level) if level else []), piece]
        if level + length == self.size:
            yield window
        else:
            self._open(level + length, window)
            if self.n_open > self.most_open:
                yield from self.fill()

    def fill(self) -> Iterator[list[Piece]]:
        """Fills open windows, the fullest first, with pieces of the emptiest; one may stay open."""
        waiting = [(level, window) for level in range(1, self.size) for window in self.windows[level]]
        for level in range(1, self.size):
            self.windows[level] = []
            self._count(level)
        self.n_open, last = 0, len(waiting)
        spare: list[Piece] = []
        at = 0
        while at < last or spare:
            if at < last:
                last -= 1
                level, window = waiting[last]
            else:
                level, window = 0, []
            while level < self.size:
                if not spare:
                    if at == last:
                        break
                    spare = waiting[at][1]
                    at += 1
                piece = spare.pop()
                if len(piece.ids) > self.size - level:
                    piece, rest = piece.cut(self.size - level)
                    spare.append(rest)
                window.append(piece)
                level += len(piece.ids)
            if level == self.size:
                yield window
            else:
                self._open(level, window)

    def finish(self) -> Iterator[list[Piece]]:
        """Gives back all that is open; the last window is cut into lengths that are powers of two."""
        yield from self.fill()
        for level in range(1, self.size):
            while self.windows[level]:
                rest = self._take(level)[::-1]
                for bit in reversed(range(level.bit_length())):
                    window, room = [], level & 1 << bit
                    while room:
                        piece = rest.pop()
                        if len(piece.ids) > room:
                            piece, more = piece.cut(room)
                            rest.append(more)
                        window.append(piece)
                        room -= len(piece.ids)
                    if window:
                        yield window


def _rows(windows: Iterator[list[Piece]], first: int) -> Iterator[tuple]:
    for number, window in enumerate(windows, first):
        offset = 0
        for piece in window:
            yield (piece.doc_id, piece.start, piece.ids.tobytes(), piece.doc_tokens, number, offset)
            offset += len(piece.ids)


def pack_documents(documents: DataFrame, ranks_path: str, size: int = SIZE) -> DataFrame:
    """Sequences of at most ``size`` token ids from ``documents`` (doc_id, text), a row per piece.

    Every document's ids, and id 0 behind them, lie in one or more pieces: ``start`` counts the
    document's ids before the piece, ``offset`` the sequence's, and ``ids`` holds unsigned
    32-bit numbers, lowest byte first.  Sequences are full, or as long as a smaller power of
    two, of which each task leaves a few.  Null and empty texts are a document of one id.
    Repeated rows are packed each, null ids are passed on, special tokens in texts are
    ordinary text, and further columns are ignored.  The rank file is a ``.tiktoken`` one.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)
        packer = Packer(size)

        def windows() -> Iterator[list[Piece]]:
            for batch in batches:
                for part in pieces(batch, "text", 1 << 20):
                    for doc_id, text in zip(*(part.column(name).to_pylist() for name in ("doc_id", "text"))):
                        ids = np.array([*codec.encode((text or b"").decode("utf-8", "replace")), END], "<u4")
                        yield from packer.add(Piece(doc_id, 0, ids, len(ids)))
            yield from packer.finish()

        types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        names = [field.split()[0] for field in PACKED.split(", ")]
        held: list[tuple] = []
        for row in _rows(windows(), TaskContext.get().partitionId() << 33):
            held.append(row)
            if len(held) == 2000:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*held), types)], names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*held), types)], names)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(packed, PACKED)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the whole sequences of ``pack_documents``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
