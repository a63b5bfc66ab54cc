"""Byte-level BPE: whole texts to token ids and back to their bytes.

The ranks come from a local ``.tiktoken`` file and the tiktoken library does the merging.
Its regular expression runs out of stack on very long runs of white space, so long texts
are cut first, only where no match of the split pattern can reach across: the ids are those
that the library would give for the whole text.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tokens import gives_memory_back, pieces

#: How a text is split before its bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space (Unicode's White_Space) from this length on are encoded as one piece.
LONG_RUN = 500
#: Texts are given to the library in parts of about this many characters.
PART = 200_000

_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                           0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_LONG_SPACE = re.compile(f"[{_SPACE}]{{{LONG_RUN},}}")
#: No match of the pattern goes on from other characters into white space.
_BOUNDARY = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")

ENCODED = "doc_id long, ids array<int>"


class Codec:
    """An encoder and decoder for one rank file's content."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank)
                  for token, rank in map(bytes.split, filter(None, ranks.splitlines()))}
        self.split = tiktoken.Encoding("split", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=merges, special_tokens={})

    def _parts(self, text: str) -> list[int]:
        ids: list[int] = []
        at = 0
        while at < len(text):
            cut = _BOUNDARY.search(text, at + PART)
            stop = cut.start() if cut else len(text)
            ids += self.split.encode_ordinary(text[at:stop])
            at = stop
        return ids

    def encode(self, text: str) -> list[int]:
        """The token ids of a text; special tokens are ordinary text."""
        if len(text) < LONG_RUN:
            return self.split.encode_ordinary(text)
        ids: list[int] = []
        at = 0
        for run in _LONG_SPACE.finditer(text):
            ids += self._parts(text[at:run.start()])
            # The last space before a word belongs to the word or stands alone.
            at = run.end() if run.end() == len(text) else run.end() - 1
            ids += self.whole.encode_ordinary(text[run.start():at])
        return ids + self._parts(text[at:])

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for, also where they end inside a character."""
        return self.split.decode_bytes(ids)


def _text(value: bytes | None) -> str:
    return (value or b"").decode("utf-8", "replace")


def read_ranks(path: str) -> bytes:
    """The content of a rank file on this machine: a token in base64 and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and token ids of every row of ``documents`` (doc_id, text).

    A null or empty text has no ids.  Repeated rows are encoded each, null ids are passed on,
    and further columns are ignored.  The rank file is read here and sent to the executors.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @gives_memory_back
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)
        for batch in batches:
            for piece in pieces(batch, "text"):  # ids as Python numbers take many times a text's size
                ids = [codec.encode(_text(x)) for x in piece.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(encoded, ENCODED)


def decode_ids(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ids and the decoded bytes of every row of ``tokens`` (doc_id, ids); null ids give no bytes."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @gives_memory_back
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                data = [codec.decode(x or []) for x in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())],
                                                 ["doc_id", "ids", "data"])

    return tokens.select("doc_id", "ids").mapInArrow(decoded, f"{ENCODED}, data binary")


def encoding_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per row: number of ids, SHA-256 of the ids in decimal, and of the bytes decoded from them."""
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @gives_memory_back
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)
        names = [str(i) for i in range(codec.split.n_vocab)]
        for batch in batches:
            sizes, of_ids, of_data = [], [], []
            for piece in pieces(batch, "text", 4 << 20):
                for value in piece.column("text").to_pylist():
                    ids = codec.encode(_text(value))
                    sizes.append(len(ids))
                    of_ids.append(hashlib.sha256(" ".join([names[i] for i in ids]).encode()).hexdigest())
                    of_data.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_data, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
