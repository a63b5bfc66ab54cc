"""Words of whole Arrow text columns as numpy arrays, for code that runs inside Spark tasks.

A word is a maximal run of bytes that are neither a space nor one of the control
characters 0x09 to 0x0D.  UTF-8 never uses those bytes inside a longer character, so the
words are those of the pattern ``[^\\x20\\x09-\\x0D]+``.  All words of a batch are hashed at
once; no Python object is made for a word.
"""

from __future__ import annotations

import functools
import inspect
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time: the working arrays take about 30 times as much memory.
CHUNK_BYTES = 1 << 20

WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
#: Letters and digits of ASCII, and all of UTF-8's longer characters.
LETTER_BYTE = np.zeros(256, bool)
LETTER_BYTE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
SAME = np.arange(256, dtype=np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mixed(np.arange(1, 257, dtype=np.uint64) << np.uint64(32))


class Texts:
    """The words of the texts of one Arrow column; a null text has none.

    ``first[i]`` and ``last[i]`` bound the words of text ``i``; ``starts`` and ``ends`` are
    the words' byte positions in ``data``.
    """

    def __init__(self, column: pa.Array, letters: np.ndarray = LOWER, word_byte: np.ndarray = WORD_BYTE):
        column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
        if column.null_count:
            column = column.fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        values = column.buffers()[2]
        raw = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
        self.data = raw[offsets[0]:offsets[-1]]
        self.bounds = offsets - offsets[0]
        self.letters = letters
        inside = word_byte[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        cuts = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        begins[cuts] |= inside[cuts]
        stops[cuts - 1] |= inside[cuts - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.bounds[:-1])
        self.last = np.searchsorted(self.starts, self.bounds[1:])

    def __len__(self) -> int:
        return len(self.first)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of every word."""
        out = np.zeros(len(self.starts), np.uint64)
        code = mixed(_BYTE_CODE + np.uint64(seed)) if seed else _BYTE_CODE
        code = code[self.letters]
        at = 0
        while at < len(out):
            stop = max(at + 1, int(np.searchsorted(self.ends, self.starts[at] + CHUNK_BYTES, "right")))
            out[at:stop] = self._hashed(at, stop, code)
            at = stop
        return out

    def _hashed(self, at: int, stop: int, code: np.ndarray) -> np.ndarray:
        starts, lengths = self.starts[at:stop], self.ends[at:stop] - self.starts[at:stop]
        begins = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum()), dtype=np.int64) - np.repeat(begins, lengths)
        letters = self.data[np.repeat(starts, lengths) + place]
        weight = mixed(np.arange(int(lengths.max()), dtype=np.uint64)) | np.uint64(1)
        return mixed(np.add.reduceat(code[letters] * weight[place], begins) ^ lengths.astype(np.uint64))

    def words(self, text: int) -> list[bytes]:
        """The words of one text, as bytes."""
        data = self.letters[self.data[self.bounds[text]:self.bounds[text + 1]]].tobytes()
        return data.split()


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive word hashes; none if there are fewer words."""
    size = len(words) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    factor = mixed(np.arange(101, 101 + n, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total += words[k:k + size] * factor[k]
    return mixed(total)


def windows(texts: Texts, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of every ``n``-word window that lies within one text."""
    size = max(0, len(hashes) - n + 1)
    stop = np.repeat(texts.last, texts.last - texts.first)[:size]
    starts = np.flatnonzero(np.arange(size) + n <= stop)
    return starts, grams(hashes, n)[starts]


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``n`` places that begins at one of ``starts``."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(starts + n, minlength=size + 1)[:size + 1]
    return np.cumsum(steps[:size]) > 0


def pieces(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts take about ``most_bytes``; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def gives_memory_back(task: Callable) -> Callable:
    """``task``, a function of Arrow batches or of one table, that leaves no freed memory in its process.

    Python workers wait for further tasks, often more of them than an executor has cores.
    Without this, each would keep the most that any of its tasks has needed.
    """
    def give_back() -> None:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()  # also what numpy and Python have freed

    @functools.wraps(task)
    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        give_back()

    @functools.wraps(task)
    def over_table(table: pa.Table) -> pa.Table:
        result = task(table)
        give_back()
        return result

    return over_batches if inspect.isgeneratorfunction(task) else over_table
