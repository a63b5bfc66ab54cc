"""Fill-in-the-middle training texts: the middle of each text moves behind its end.

Texts are cut only between whole units (lines, sentences or words).  Every character gets
one of four classes.  A wavelet matrix over the classes tells how many characters of a
class lie before any place, so the units before a place are a sum of such counts, and the
place where a given unit ends is found by bisection on them.  All cuts of a batch of texts
are located at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tokens import pieces

#: Characters of each class; all others are class 0.
SPACE, STOP, NEWLINE = 1, 2, 3
CLASSES = {SPACE: " \t", STOP: ".!?。！？", NEWLINE: "\n"}
#: Classes whose characters end a unit.  A text's last unit needs no such end.
UNITS = {"lines": (NEWLINE,), "sentences": (NEWLINE, STOP), "words": (NEWLINE, SPACE)}
#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

FILLED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class Plane:
    """A bit per place, with fast counts of the ones before any place."""

    def __init__(self, bits: np.ndarray):
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed = np.packbits(bits, bitorder="little")
        self.words.view(np.uint8)[:len(packed)] = packed
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones
        self.zeros = len(bits) - int(ones.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Counts of each class before any place: a plane of bits per digit of the class number."""

    def __init__(self, classes: np.ndarray, digits: int = 2):
        self.planes: list[tuple[int, Plane]] = []
        for digit in reversed(range(digits)):
            bits = (classes >> digit & 1).astype(bool)
            self.planes.append((digit, Plane(bits)))
            classes = np.concatenate([classes[~bits], classes[bits]])

    def rank(self, kind: int, at: np.ndarray) -> np.ndarray:
        """Characters of class ``kind`` before each place of ``at``."""
        first = np.zeros(1, np.int64)
        for digit, plane in self.planes:
            if kind >> digit & 1:
                first, at = plane.zeros + plane.ones(first), plane.zeros + plane.ones(at)
            else:
                first, at = first - plane.ones(first), at - plane.ones(at)
        return at - first


class Units:
    """The units of consecutive texts in one string; text ``i`` lies between ``bounds`` i and i + 1."""

    def __init__(self, text: str, bounds: np.ndarray, unit: str):
        letters = np.frombuffer(text.encode("utf-32-le"), "<u4")
        classes = np.zeros(len(letters), np.uint8)
        for kind, marks in CLASSES.items():
            classes[np.isin(letters, [ord(mark) for mark in marks])] = kind
        self.matrix = WaveletMatrix(classes)
        self.kinds = UNITS[unit]
        self.low, self.high = bounds[:-1], bounds[1:]
        self.earlier = self.ends(self.low)
        # A text that goes on behind its last end has one more unit.
        going_on = (self.high > self.low) & (self.ends(self.high) == self.ends(np.maximum(self.high - 1, 0)))
        self.count = self.ends(self.high) - self.earlier + going_on

    def ends(self, at: np.ndarray) -> np.ndarray:
        """Units that end before each place."""
        return sum(self.matrix.rank(kind, at) for kind in self.kinds)

    def cut(self, number: np.ndarray) -> np.ndarray:
        """Where the first ``number`` units of each text end."""
        low, high = self.low.copy(), self.high.copy()
        while (low < high).any():
            middle = (low + high) >> 1
            enough = self.ends(middle) >= self.earlier + number
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        return low


def _draws(doc_id: int | None, seed: int) -> list[int]:
    """Four random 32-bit numbers that depend on the id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]


def fill_in_middle(documents: DataFrame, unit: str = "lines", rate: int = 100, suffix_first: int = 50,
                   seed: int = 7, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with its middle moved to the end.

    ``rate`` percent of the texts are changed; of these, ``suffix_first`` percent begin with
    the suffix (form ``spm``), the others with the prefix (``psm``).  Empty and null texts and
    those that hold a mark stay as they are (``plain``, without ``prefix_chars`` and
    ``middle_chars``).  ``n`` counts the text's units.  Cuts depend on ``doc_id`` and ``seed``
    alone: equal rows get equal results, and rows without an id are cut alike.  Further
    columns are ignored.
    """
    before, behind, between = marks

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", 1 << 20):
                ids = piece.column("doc_id").to_pylist()
                texts = [(x or b"").decode("utf-8", "replace") for x in piece.column("text").to_pylist()]
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in texts])]).astype(np.int64)
                units = Units("".join(texts), bounds, unit)
                draws = np.array([_draws(i, seed) for i in ids], np.int64)
                places = np.sort(draws[:, :2] % (units.count + 1)[:, None], axis=1)
                cuts = np.stack([units.cut(places[:, k]) - units.low for k in (0, 1)], axis=1)
                rows = []
                for text, n, (one, two), (*_, shape, order) in zip(
                        texts, units.count.tolist(), cuts.tolist(), draws.tolist()):
                    if not text or shape % 100 >= rate or any(mark in text for mark in marks):
                        rows.append((n, "plain", None, None, text))
                        continue
                    prefix, middle, suffix = text[:one], text[one:two], text[two:]
                    if order % 100 < suffix_first:
                        rows.append((n, "spm", one, two - one, f"{behind}{suffix}{before}{prefix}{between}{middle}"))
                    else:
                        rows.append((n, "psm", one, two - one, f"{before}{prefix}{behind}{suffix}{between}{middle}"))
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), *map(pa.array, zip(*rows), types)],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(filled, FILLED)


def original_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` was given, rebuilt from its output and form."""
    def part(mark: str, following: str) -> Column:
        return F.substring_index(F.substring_index(output, mark, -1), following, 1)

    before, behind, between = marks
    middle = F.substring_index(output, between, -1)
    return (F.when(form == "psm", F.concat(part(before, behind), middle, part(behind, between)))
            .when(form == "spm", F.concat(part(before, between), middle, part(behind, before)))
            .otherwise(output))
