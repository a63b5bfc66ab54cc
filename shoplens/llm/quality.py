"""Rules that reject texts made of repetition, symbols or too few words.

Rolling hashes of several n-gram lengths find the n-grams that occur more than once in a
text; the characters they cover, and those of repeated lines, are measured against the
text's own size.  Every text is judged alone, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tokens import SAME, WORD_BYTE, Texts, covered, gives_memory_back, mixed, pieces, windows

#: Largest share of a text's word characters inside n-grams that occur more than once.
#: Longer repeats are rarer in ordinary prose, so less of them is allowed.  The short ones
#: find phrases that come again and again between other words.  Texts labelled as good stay
#: below 0.25, 0.25, 0.21, 0.21, 0.21 and 0.18.
MOST_REPEATED = {2: 0.35, 3: 0.30, 4: 0.25, 5: 0.25, 7: 0.22, 10: 0.21}
#: Largest share of word characters on lines that repeat an earlier line; good texts stay below 0.11.
MOST_IN_REPEATED_LINES = 0.20
#: Largest number of symbols per word.
MOST_SYMBOLS = 0.5
#: Largest share of words written in capital letters only, and of words that are a lone bar.
MOST_CAPITALS = 0.5
MOST_BARS = 0.2
#: Largest share of words that only say the word before them again.
MOST_STUTTER = 0.3
LEAST_WORDS = 10

SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1
LINE_BYTE = np.ones(256, bool)
LINE_BYTE[ord("\n")] = False
#: Every byte begins a code point, except UTF-8's continuation bytes.
CHARACTER = ((np.arange(256) & 0xC0) != 0x80).astype(np.int64)

SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, repeated_share map<int, double>, repeated_line_share double,
    base_failed boolean, kept boolean"""


def _sums(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[ends] - total[begins]


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[place] > 1


def measured(column: pa.Array) -> dict[str, np.ndarray]:
    """The measures and the verdict of every text of a column."""
    texts = Texts(column, SAME)
    size, bounds, data = len(texts), texts.bounds, texts.data
    hashes, n_words = texts.hashes(), texts.last - texts.first
    salt = mixed(np.arange(size, dtype=np.uint64))
    owner = np.repeat(np.arange(size), n_words)

    chars = _sums(CHARACTER[data], texts.starts, texts.ends)
    word_chars = _sums(chars, texts.first, texts.last)
    out = {"n_words": n_words, "word_chars": word_chars,
           "n_symbols": _sums(SYMBOLS[data], bounds[:-1], bounds[1:])}

    lines = Texts(column, SAME, LINE_BYTE)
    line_owner = np.repeat(np.arange(size), lines.last - lines.first)
    line_chars = _sums(CHARACTER[data] * WORD_BYTE[data], lines.starts, lines.ends)
    filled = np.flatnonzero(line_chars > 0)
    _, first = np.unique(lines.hashes()[filled] ^ salt[line_owner[filled]], return_index=True)
    again = np.ones(len(filled), bool)
    again[first] = False
    again = filled[again]
    out["n_dup_lines"] = np.bincount(line_owner[again], minlength=size)
    out["repeated_line_share"] = _share(
        np.bincount(line_owner[again], line_chars[again], minlength=size), word_chars)

    failed = out["repeated_line_share"] > MOST_IN_REPEATED_LINES
    for n, most in MOST_REPEATED.items():
        starts, keys = windows(texts, hashes, n)
        inside = covered(starts[_repeats(keys ^ salt[owner[starts]])], n, len(hashes))
        out[f"repeated_{n}"] = _share(_sums(chars * inside, texts.first, texts.last), word_chars)
        failed |= out[f"repeated_{n}"] > most
        if n == 5:
            out["n_repeat_words"] = _sums(inside, texts.first, texts.last)

    capital = (data >= ord("A")) & (data <= ord("Z"))
    small = (data >= ord("a")) & (data <= ord("z"))
    shouted = (_sums(capital, texts.starts, texts.ends) > 1) & (_sums(small, texts.starts, texts.ends) == 0)
    bars = (texts.ends - texts.starts == 1) & (data[texts.starts] == ord("|"))
    failed |= _share(_sums(shouted, texts.first, texts.last), n_words) > MOST_CAPITALS
    failed |= _share(_sums(bars, texts.first, texts.last), n_words) > MOST_BARS
    failed |= _share(out["n_symbols"], n_words) > MOST_SYMBOLS
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    failed |= _share(_sums(same, texts.first, texts.last), n_words) > MOST_STUTTER
    out["base_failed"] = (n_words < LEAST_WORDS) | (100 * out["n_repeat_words"] > 20 * n_words)
    out["kept"] = ~(failed | out["base_failed"])
    return out


@gives_memory_back
def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lengths = list(MOST_REPEATED)
    for batch in batches:
        for piece in pieces(batch, "text"):
            found = measured(piece.column("text"))
            shares = np.stack([found[f"repeated_{n}"] for n in lengths], axis=1).ravel()
            offsets = np.arange(piece.num_rows + 1, dtype=np.int32) * len(lengths)
            keys = np.tile(np.array(lengths, np.int32), piece.num_rows)
            counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id"),
                **{name: pa.array(found[name].astype(np.int64)) for name in counts},
                "repeated_share": pa.MapArray.from_arrays(offsets, pa.array(keys), pa.array(shares)),
                "repeated_line_share": pa.array(found["repeated_line_share"]),
                "base_failed": pa.array(found["base_failed"]), "kept": pa.array(found["kept"]),
            })


def quality_rules(documents: DataFrame) -> DataFrame:
    """One row of measures and a verdict for every row of ``documents`` (doc_id, text).

    A null or empty text has no words and fails.  Repeated rows are judged each on its own,
    null ids are passed on, and further columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(_judged, SCHEMA)


@gives_memory_back
def _passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            yield piece.filter(pa.array(measured(piece.column("text"))["kept"]))


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass the rules, with all their columns.

    Null and empty texts fail, and repeated rows stay or go together.
    """
    return documents.mapInArrow(_passed, documents.schema)
