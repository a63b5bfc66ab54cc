"""Language-model scores of whole texts from a lattice of subword pieces.

The pieces come from an existing tokenizer's vocabulary.  Their probabilities are learned
from the training documents' words, each word counted as often as it occurs.  A word's
probability is the sum over all ways to build it from pieces, by a forward recursion; a word
seen in training is a further piece of its own lattice.  The probability of a text is the
product over its words and one end.

Every different word is scored once, not every occurrence.  The most frequent words, a fixed
number, travel to all tasks; all others are joined with the texts by the words' hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tokens import Texts, mixed, pieces
from shoplens.session import fresh_dir

#: Words looked up in memory rather than joined; 24 bytes each.
FREQUENT_WORDS = 200_000
#: Taken off each seen word's count, and given to the words built from smaller pieces.
DISCOUNT = 0.6
#: Added to each piece's count, so that no piece is impossible.
SMOOTHING = 0.1
#: Documents with this remainder are held out of training.
HELD_OUT, FOLDS = 2, 7

_END = 0  # the end's place among the word hashes


def is_held_out(doc_id):
    """Whether a document, by its id's CRC-32, is kept out of training; one without an id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different words of each piece of the table with their counts in training texts."""
    for batch in batches:
        for piece in pieces(batch, "text", 4 << 20):
            texts = Texts(piece.column("text"))
            keys, first, place = np.unique(texts.hashes(), return_index=True, return_inverse=True)
            train = np.repeat(~piece.column("held_out").to_numpy(zero_copy_only=False), texts.last - texts.first)
            starts, sizes = texts.starts[first], texts.ends[first] - texts.starts[first]
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            where = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
            letters = texts.letters[texts.data[where]].tobytes()
            words = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(keys), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
            counts = np.bincount(place, train, minlength=len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), words.cast(pa.binary()), pa.array(counts)], ["key", "word", "n"])


class Lattice:
    """Log-probability of a word as the sum over its segmentations into pieces."""

    def __init__(self, names: list[str], counts: np.ndarray):
        logs = np.log(counts + SMOOTHING) - math.log(counts.sum() + SMOOTHING * len(counts))
        self.pieces: dict[str, float] = {}
        self.bytes = np.full(256, logs.min())
        for name, log in zip(names, logs):
            if len(name) == 6 and name.startswith("<0x"):
                self.bytes[int(name[3:5], 16)] = log
            else:
                self.pieces[name] = float(log)
        self.longest = max(map(len, self.pieces))

    def score(self, word: str) -> float:
        """Natural logarithm of the word's marginal probability."""
        text = "▁" + word
        reached = [-math.inf] * len(text) + [-math.inf]
        reached[0] = 0.0
        for end in range(1, len(text) + 1):
            ways = [reached[start] + log for start in range(max(0, end - self.longest), end)
                    if (log := self.pieces.get(text[start:end])) is not None]
            if not ways or end > 1 and text[end - 1] not in self.pieces:  # any character can be spelt in bytes
                ways.append(reached[end - 1] + sum(self.bytes[b] for b in text[end - 1].encode("utf-8", "replace")))
            most = max(ways)
            reached[end] = most + math.log(sum([math.exp(way - most) for way in ways]))
        return reached[-1]


def piece_counts(words: DataFrame, model: bytes) -> np.ndarray:
    """How often the tokenizer uses each piece for ``words`` (word, n); as long as its vocabulary."""
    model_bytes = words.sparkSession.sparkContext.broadcast(model)

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model_bytes.value)
        total = np.zeros(tokenizer.vocab_size(), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                part = batch.slice(at, 20_000)
                texts = [word.decode("utf-8", "replace") for word in part.column("word").to_pylist()]
                ids = tokenizer.encode(texts, num_threads=1)
                times = np.repeat(part.column("n").to_numpy(), [len(x) for x in ids])
                total += np.bincount([i for x in ids for i in x], times, minlength=len(total)).astype(np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["piece", "n"])

    counts = np.zeros(sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size(), np.int64)
    rows = words.where("n > 0").select("word", "n").mapInArrow(used, "piece long, n long")
    for piece, n in rows.groupBy("piece").agg(F.sum("n")).collect():
        counts[piece] = n
    return counts


def score_texts(documents: DataFrame, model_path: str) -> DataFrame:
    """Word-model and lattice-model log10 probabilities of every row of ``documents`` (doc_id, text).

    ``base_score`` is the add-one estimate over the training documents' words and ends,
    ``score`` the lattice's.  A null or empty text consists of its end.  Repeated rows are
    scored each and count each in training; further columns are ignored.  ``model_path``
    names a sentencepiece model file on this machine.
    """
    spark = documents.sparkSession
    with open(model_path, "rb") as file:
        model = file.read()
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
        F.col("text").cast("binary").alias("text"), is_held_out(F.col("doc_id")).alias("held_out"))

    path = fresh_dir(spark, "words")
    (rows.select("text", "held_out").mapInArrow(_counted, "key long, word binary, n long")
     .groupBy("key").agg(F.first("word").alias("word"), F.sum("n").alias("n")).write.parquet(path))
    words = spark.read.schema("key long, word binary, n long").parquet(path)
    ends = rows.select(F.count_if(~F.col("held_out"))).first()[0]
    seen, total = words.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    train_tokens, different = total + ends, seen + (ends > 0)

    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [tokenizer.id_to_piece(i) for i in range(tokenizer.vocab_size())]
    counts = piece_counts(words, model)
    size = train_tokens + different + 1
    spared = math.log(max(DISCOUNT * different, 1.0) / max(train_tokens, 1))

    def base_log(n):
        return np.log10((n + 1) / size)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(names, counts)
        for batch in batches:
            built = np.array([lattice.score(word.decode("utf-8", "replace")) for word in batch.column("word").to_pylist()])
            n = batch.column("n").to_numpy()
            own = np.maximum(n - DISCOUNT, 0) / max(train_tokens, 1)
            with np.errstate(divide="ignore"):
                score = np.logaddexp(np.log(own), spared + built) / math.log(10)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n"), pa.array(score)],
                                             ["key", "n", "score"])

    path = fresh_dir(spark, "word-scores")
    words.mapInArrow(scored, "key long, n long, score double").write.parquet(path)
    scores = spark.read.schema("key long, n long, score double").parquet(path)

    frequent = scores.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow()
    order = np.argsort(frequent["key"].to_numpy().view(np.uint64))
    known = spark.sparkContext.broadcast(tuple(
        frequent[name].to_numpy()[order] for name in ("key", "n", "score")))
    end_score = math.log10(max(ends - DISCOUNT, DISCOUNT) / max(train_tokens, 1))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums over each text's frequent words, and one for each other word in it."""
        keys, n, score = known.value
        keys, base = keys.view(np.uint64), base_log(n)
        for batch in batches:
            for piece in pieces(batch, "text", 4 << 20):
                texts = Texts(piece.column("text"))
                hashes, count = texts.hashes(), len(texts)
                owner = np.repeat(np.arange(count), texts.last - texts.first)
                place = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                found = keys[place] == hashes if len(keys) else np.zeros(len(hashes), bool)
                at, of = place[found], owner[found]
                rare = np.flatnonzero(~found)
                sums = [np.bincount(of, values, minlength=count) for values in (n[at] > 0, base[at], score[at])]
                # The sums' key matches no word; different keys spread them over the join.
                own = np.concatenate([mixed(np.arange(count, dtype=np.uint64)), hashes[rare]])
                text = np.concatenate([np.arange(count), owner[rare]])
                none = np.zeros(len(rare))
                rows = piece.select(["row", "doc_id", "held_out"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(own.view(np.int64)),
                     pa.array(np.concatenate([texts.last - texts.first + 1, none]).astype(np.int64)),
                     pa.array(np.concatenate([sums[0] + (ends > 0), none]).astype(np.int64)),
                     pa.array(np.concatenate([sums[1] + base_log(ends), none])),
                     pa.array(np.concatenate([sums[2] + end_score, none])),
                     pa.array(np.arange(len(text)) >= count)],
                    ["row", "doc_id", "held_out", "key", "tokens", "known", "base", "lattice", "rare"])

    parts = rows.mapInArrow(summed, """row long, doc_id long, held_out boolean, key long, tokens long, known long,
        base double, lattice double, rare boolean""")
    matched = parts.join(scores, (parts["key"] == scores["key"]) & parts["rare"], "left")
    extra = lambda value: F.when(F.col("rare"), value).otherwise(F.lit(0))
    return (
        matched.groupBy("row", "doc_id", "held_out")
        .agg(F.sum("tokens").alias("n_tokens"),
             F.sum(F.col("known") + extra((F.col("n") > 0).cast("int"))).alias("n_known"),
             F.lit(train_tokens).cast("long").alias("train_tokens"),
             F.sum(F.col("base") + extra(F.log10((F.col("n") + 1) / F.lit(size)))).alias("base_score"),
             F.sum(F.col("lattice") + extra(F.col("score"))).alias("score"))
        .drop("row"))
