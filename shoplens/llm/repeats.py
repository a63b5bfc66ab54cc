"""Removal of passages that an earlier document has too.

A window is 50 consecutive words.  The smallest hash among a window's eight-word runs is its
minimiser; equal windows have equal minimisers, and neighbouring windows mostly share theirs.
Minimisers that occur in a single document are set aside.  For the others, each stretch of
windows that share one travels as a single piece of text to the minimiser's task, where the
windows of all its pieces are sorted: equal ones come together, and all but those of the
smallest doc_id are repeats.  The whole texts are shuffled once: the search for repeats and
their removal read the same shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import saved
from shoplens.llm.tokens import SAME, Texts, gives_memory_back, grams, pieces, windows

WINDOW = 50
#: Words whose hash can be a window's minimiser.
SEED = 8
#: A minimiser of more documents than this is not gathered in one task; its windows travel
#: one by one, as hashes.
MOST_DOCUMENTS = 2_000
#: Second set of word hashes; two 64-bit hashes together identify a window.
OTHER = 1

_LAST = (1 << 63) - 1


def _order(doc_id: Column) -> Column:
    """Documents without an id come last."""
    return F.coalesce(doc_id.cast("long"), F.lit(_LAST))


def minimisers(texts: Texts, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and minimiser of every window that lies within one text."""
    starts, _ = windows(texts, hashes, WINDOW) if len(hashes) >= WINDOW else (np.zeros(0, np.int64), None)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    least, width, span = grams(hashes, SEED), 1, WINDOW - SEED + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return starts, np.minimum(least[starts], least[starts + span - width])


@gives_memory_back
def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different minimisers of every text."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            texts = Texts(piece.column("text"), SAME)
            starts, keys = minimisers(texts, texts.hashes())
            owner = np.searchsorted(texts.last, starts, "right")
            order = np.lexsort((keys, owner))
            owner, keys = owner[order], keys[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
            who = pa.array(owner[new])
            yield pa.RecordBatch.from_arrays(
                [piece.column("place").take(who), piece.column("digest").take(who), pa.array(keys[new].view(np.int64))],
                ["place", "digest", "key"])


def _listed(owner: np.ndarray, keys: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Places of the windows whose minimiser is in their text's list."""
    listed = np.zeros(len(keys), bool)
    ends = np.searchsorted(owner, np.arange(len(lists) + 1))
    for i, own in enumerate(lists):
        if own.is_valid and len(own.values):
            part = slice(ends[i], ends[i + 1])
            listed[part] = np.isin(keys[part], own.values.to_numpy().view(np.uint64))
    return np.flatnonzero(listed)


@gives_memory_back
def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the search for equal windows needs of every text.

    One piece of text for each stretch of neighbouring windows with the same minimiser, under
    that minimiser; for the most frequent minimisers each window, without text, under its two hashes.
    """
    names = ["key", "other", "text", "place", "digest", "start"]
    for batch in batches:
        for piece in pieces(batch, "text"):
            texts = Texts(piece.column("text"), SAME)
            hashes = texts.hashes()
            starts, keys = minimisers(texts, hashes)
            owner = np.searchsorted(texts.last, starts, "right")

            def origin(at: np.ndarray) -> list[pa.Array]:
                who = pa.array(owner[at])
                return [piece.column("place").take(who), piece.column("digest").take(who),
                        pa.array(starts[at] - texts.first[owner[at]])]

            few = _listed(owner, keys, piece.column("few"))
            if len(few):
                new = np.ones(len(few), bool)
                new[1:] = ((keys[few][1:] != keys[few][:-1]) | (starts[few][1:] != starts[few][:-1] + 1)
                           | (owner[few][1:] != owner[few][:-1]))
                first = few[new]
                final = few[np.append(np.flatnonzero(new)[1:], len(few)) - 1]
                begin, end = texts.starts[starts[first]], texts.ends[starts[final] + WINDOW - 1]
                data = texts.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first].view(np.int64)), pa.array(np.zeros(len(first), np.int64)),
                     pa.array([data[i:j] for i, j in zip(begin, end)], pa.binary()), *origin(first)], names)
            many = _listed(owner, keys, piece.column("many"))
            if len(many):
                one, two = (grams(own, WINDOW)[starts[many]].view(np.int64) for own in (hashes, texts.hashes(OTHER)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one), pa.array(two), pa.nulls(len(many), pa.binary()), *origin(many)], names)


def _sorted_windows(table: pa.RecordBatch) -> pa.RecordBatch:
    """Word ranges of the windows that a smaller doc_id has too, from whole groups of pieces."""
    texts = Texts(table.column("text"), SAME)
    starts, one = windows(texts, texts.hashes(), WINDOW)
    two = grams(texts.hashes(OTHER), WINDOW)[starts]
    owner = np.searchsorted(texts.last, starts, "right")
    place = table.column("place").to_numpy()[owner]
    order = np.lexsort((place, two, one))
    new = np.ones(len(order), bool)
    new[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
    smallest = place[order][new][np.cumsum(new) - 1]
    repeated = np.zeros(len(order), bool)
    repeated[order] = place[order] > smallest
    at = np.flatnonzero(repeated)
    first = np.ones(len(at), bool)
    first[1:] = (np.diff(at) > 1) | (np.diff(owner[at]) > 0)
    begin = at[first]
    end = at[np.append(np.flatnonzero(first)[1:], len(at)) - 1] if len(at) else begin
    who = pa.array(owner[begin])
    offset = table.column("start").to_numpy()[owner[begin]] - texts.first[owner[begin]]
    return pa.RecordBatch.from_arrays(
        [table.column("place").take(who), table.column("digest").take(who),
         pa.array(starts[begin] + offset), pa.array(starts[end] + offset + WINDOW)],
        ["place", "digest", "start", "stop"])


def _later_windows(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Word ranges of the windows that a smaller doc_id has too, and the last window's first row.

    The rows are single windows, sorted by both hashes and place.
    """
    one, two, place = (rows.column(name).to_numpy() for name in ("key", "other", "place"))
    new = np.ones(len(one), bool)
    new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    first = np.flatnonzero(new)
    later = rows.filter(pa.array(place > place[first][np.cumsum(new) - 1]))
    return pa.RecordBatch.from_arrays(
        [later.column("place"), later.column("digest"), later.column("start"), pc.add(later.column("start"), WINDOW)],
        ["place", "digest", "start", "stop"]), rows.slice(first[-1], 1)


@gives_memory_back
def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Handles the pieces, which come sorted by minimiser, some whole groups at a time.

    Of single windows, which come between them, only the first row of the last one is kept.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    window: list[pa.RecordBatch] = []

    def joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]

    for batch in batches:
        single = batch.filter(batch.column("text").is_null())
        if single.num_rows:
            spans, last = _later_windows(joined([*window, single]))
            window = [last]
            yield spans
        for piece in pieces(batch.filter(batch.column("text").is_valid()), "text", 4 << 20):
            held.append(piece)
            size += piece.column("text").nbytes
            if size < 4 << 20:
                continue
            rows = joined(held)
            keys = rows.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield _sorted_windows(rows.slice(0, cut))
                held = [rows.slice(cut)]
                size = held[0].column("text").nbytes * (len(keys) - cut) // len(keys)
    if held:
        yield _sorted_windows(joined(held))


def _placed(documents: DataFrame, *columns: Column) -> DataFrame:
    """The texts as bytes with ``place`` and ``digest``, and further columns."""
    rows = documents.select(*columns, _order(F.col("doc_id")).alias("place"), F.col("text").cast("binary").alias("text"))
    return rows.withColumn("digest", F.xxhash64("text"))


def _spans(rows: DataFrame) -> DataFrame:
    seeds = saved(rows.select("place", "digest", "text").mapInArrow(_seeds, "place long, digest long, key long"),
                  "minimisers")
    common = (seeds.groupBy("key").agg(F.min("place").alias("low"), F.max("place").alias("high"), F.count("*").alias("n"))
              .where("low < high").select("key", (F.col("n") <= MOST_DOCUMENTS).alias("rare")))
    wanted = saved(seeds.join(common, "key").groupBy("place", "digest").agg(
        F.collect_set(F.when(F.col("rare"), F.col("key"))).alias("few"),
        F.collect_set(F.when(~F.col("rare"), F.col("key"))).alias("many")), "common-minimisers")
    # All columns of the rows go along, so that Spark can use this join's shuffle of them again.
    found = rows.join(wanted, ["place", "digest"]).mapInArrow(
        _packed, "key long, other long, text binary, place long, digest long, start long")
    return (found.repartition("key", "other").sortWithinPartitions("key", "other", "place")
            .mapInArrow(_repeated, "place long, digest long, start long, stop long")
            .groupBy("place", "digest").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(place, digest, spans): word ranges of each text that repeat a document with a smaller id.

    ``place`` is the doc_id, or the largest number for null; with ``digest``, the text's hash,
    it tells apart different texts under one id.
    """
    return _spans(_placed(documents))


def _with_spans(documents: DataFrame, *columns: Column) -> DataFrame:
    rows = _placed(documents, *columns)
    return rows.join(_spans(rows), ["place", "digest"], "left").drop("place", "digest")


def removed_words(texts: Texts, spans: pa.Array) -> np.ndarray:
    """Which words of the texts lie in one of their text's spans."""
    steps = np.zeros(len(texts.starts) + 1, np.int64)
    for i, own in enumerate(spans):
        if own.is_valid and len(own.values):
            start, stop = (own.values.field(name).to_numpy() + texts.first[i] for name in ("start", "stop"))
            np.add.at(steps, start, 1)
            np.add.at(steps, stop, -1)
    return np.cumsum(steps[:-1]) > 0


@gives_memory_back
def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            texts = Texts(piece.column("text"), SAME)
            gone = removed_words(texts, piece.column("spans"))
            total = np.concatenate([[0], np.cumsum(gone)])
            hashes = []
            for i, (first, last) in enumerate(zip(texts.first, texts.last)):
                words = texts.words(i)
                if total[last] > total[first]:
                    words = [word for word, out in zip(words, gone[first:last]) if not out]
                hashes.append(hashlib.sha256(b" ".join(words)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(texts.last - texts.first),
                 pa.array(total[texts.last] - total[texts.first]), pa.array(hashes, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256"])


def repeat_digests(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): words, words removed, and the SHA-256 of the rest.

    Texts of fewer than 50 words, empty and null ones lose nothing.  Texts with equal ids keep
    what only they share; those without an id come after all others.  Further columns are ignored.
    """
    rows = _with_spans(documents, F.col("doc_id").cast("long").alias("doc_id"))
    return rows.mapInArrow(_digests, "doc_id long, n_words long, n_removed long, kept_sha256 string")


@gives_memory_back
def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            texts = Texts(piece.column("text"), SAME)
            gone = np.flatnonzero(removed_words(texts, piece.column("spans")))
            owner = np.searchsorted(texts.last, gone, "right")
            # A removed word takes the white space behind it along.
            end = np.minimum(np.append(texts.starts, len(texts.data))[gone + 1], texts.bounds[owner + 1])
            steps = np.zeros(len(texts.data) + 1, np.int64)
            np.add.at(steps, texts.starts[gone], 1)
            np.add.at(steps, end, -1)
            keep = np.cumsum(steps[:-1]) == 0
            sizes = np.concatenate([[0], np.cumsum(keep)])[texts.bounds]
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(texts), [None, pa.py_buffer(sizes.astype(np.int64)),
                                                pa.py_buffer(texts.data[keep].tobytes())])
            kept = pc.if_else(piece.column("text").is_valid(), kept.cast(pa.string()), None)
            yield pa.RecordBatch.from_arrays([piece.column("row"), kept], ["row", "text"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` without the repeated words; a column ``n_chars`` is the new text's length, others stay.

    Null texts stay null, and texts without repeats stay as they are.
    """
    others = [name for name in documents.columns if name not in ("text", "n_chars")]
    rows = _with_spans(documents, F.struct(F.lit(0), *others).alias("row"))  # the text is sent but once
    row_type = rows.schema["row"].dataType.simpleString()
    cut = rows.select("row", "text", "spans").mapInArrow(_cut, f"row {row_type}, text string")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[(changed[name] if name in changed else F.col("row").getField(name)).alias(name)
                        for name in documents.columns])
