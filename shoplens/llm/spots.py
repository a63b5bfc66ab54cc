"""Document fingerprints from spot signatures.

A signature is a common word and the next content words behind it.  Common words are spread
over natural prose but rare in menus and lists, so the set of a text's signatures follows
its subject matter.  Two texts are as alike as the Jaccard similarity of their sets.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.anchors import COMMON_WORDS
from shoplens.llm.tokens import LETTER_BYTE, LOWER, Texts, mixed, pieces

#: Content words behind an anchor that form its signature.
CHAIN = 3
#: Texts at least this alike are near duplicates.
NEAR = 0.8

_ANCHORS = np.sort(Texts(pa.array(sorted(COMMON_WORDS)), LOWER, LETTER_BYTE).hashes())


def signatures(column: pa.Array) -> list[np.ndarray]:
    """The sorted set of spot signatures of every text, as 32-bit hashes.

    The start of a text is an anchor too, so every text with a content word has a signature;
    a chain at the end of a text may be shorter.
    """
    texts = Texts(column, LOWER, LETTER_BYTE)
    hashes = texts.hashes()
    place = np.minimum(np.searchsorted(_ANCHORS, hashes), len(_ANCHORS) - 1)
    anchor = _ANCHORS[place] == hashes
    content = np.flatnonzero(~anchor)
    chained = np.concatenate([hashes[content], np.zeros(CHAIN, np.uint64)])
    factor = mixed(np.arange(CHAIN, dtype=np.uint64)) | np.uint64(1)
    out = []
    for first, last in zip(texts.first, texts.last):
        low, high = np.searchsorted(content, (first, last))
        at = np.flatnonzero(anchor[first:last]) + first
        begins = np.concatenate([[low], np.searchsorted(content, at)])
        keys = np.concatenate([np.ones(1, np.uint64), hashes[at]])[begins < high]
        begins = begins[begins < high]
        for step in range(CHAIN):
            keys = keys + np.where(begins + step < high, chained[begins + step], 0) * factor[step]
        out.append(np.unique((mixed(keys) >> np.uint64(32)).astype(np.uint32)))
    return out


def as_text(signature: np.ndarray) -> str:
    """A fingerprint's compact text form; equal sets have equal forms."""
    return base64.b64encode(signature.astype("<u4").tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray, floor: float = 0.0) -> float:
    """Jaccard similarity of two sets; 0 without comparing them if their sizes rule out ``floor``."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if not small or small < floor * large:
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (small + large - common)


def size_class(n: np.ndarray | int, near: float = NEAR) -> np.ndarray:
    """Partition number of a set's size: sets that can reach ``near`` are in the same or neighbouring ones."""
    return np.floor(np.log(np.maximum(n, 1)) / -np.log(near) + 1e-9).astype(np.int64)


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def with_following(documents: DataFrame) -> DataFrame:
    """Rows (bucket, visitor, doc_id, text) in which every document is followed by its successor.

    Documents follow each other by descending doc_id, nulls last; the first follows the last.
    They are dealt into ranges of ids; each range also gets the first document of the next
    one as a visitor.  Only the ranges' limits, one number each, come to the driver.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # several a task, so that tasks are even
    limits = rows.select("doc_id").approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n)
    splits = [float("-inf"), *sorted({0.0, *limits}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="id", outputCol="range", handleInvalid="keep").transform(
        rows.withColumn("id", F.col("doc_id").cast("double")))
    ranged = ranged.withColumn(
        "bucket", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("range").cast("int"))).drop("id", "range")
    tops = ranged.groupBy("bucket").agg(F.max("doc_id").alias("top")).orderBy(F.desc("bucket")).collect()
    # The first of each range visits the range before it; the very first visits the last.
    visits = spark.createDataFrame(
        [(row.bucket, row.top, tops[i - 1].bucket) for i, row in enumerate(tops)],
        "bucket int, doc_id long, visited int")
    visitors = ranged.alias("d").join(
        F.broadcast(visits).alias("v"), (F.col("d.bucket") == F.col("v.bucket"))
        & F.col("d.doc_id").eqNullSafe(F.col("v.doc_id")), "left")
    targets = F.array(F.struct(F.col("d.bucket").alias("bucket"), F.lit(False).alias("visitor")),
                      F.struct(F.col("visited").alias("bucket"), F.lit(True).alias("visitor")))
    return (visitors.select(F.explode(F.filter(targets, lambda t: t["bucket"].isNotNull())).alias("to"),
                            F.col("d.doc_id").alias("doc_id"), "text")
            .select("to.*", "doc_id", "text")
            .repartition("bucket")
            .sortWithinPartitions("bucket", "visitor", F.desc_nulls_last("doc_id"), "text"))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of consecutive rows; the last row of a piece waits for the next piece."""
    held: list[tuple] = []
    for batch in batches:
        for piece in pieces(batch, "text", 4 << 20):
            names = ("bucket", "visitor", "doc_id", "text")
            held += zip(*(piece.column(name).to_pylist() for name in names))
            yield from _pairs(held)
            held = held[-1:]


def _pairs(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    own = [i for i in range(len(rows) - 1) if not rows[i][1] and rows[i][0] == rows[i + 1][0]]
    if not own:
        return
    texts = [(row[3] or b"").decode("utf-8", "replace") for row in rows]
    changed = [edited(texts[i], texts[i + 1]) for i in own]
    sets = signatures(pa.array(texts))
    changed_sets = signatures(pa.array(changed))
    yield pa.RecordBatch.from_pydict({
        "doc_id": pa.array([rows[i][2] for i in own], pa.int64()),
        "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
        "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in changed],
        "fingerprint": [as_text(sets[i]) for i in own],
        "edited_fingerprint": [as_text(x) for x in changed_sets],
        "near_edited": [likeness(sets[i], x) for i, x in zip(own, changed_sets)],
        "near_next": [likeness(sets[i], sets[i + 1]) for i in own],
    })


def fingerprint_stability(documents: DataFrame) -> DataFrame:
    """Fingerprint of every row of ``documents`` (doc_id, text), of its edited text, and their likeness.

    The edit replaces the text's second half by the beginning of the following document, so a
    useful fingerprint stays partly like it (``near_edited``) and unlike the following
    document itself (``near_next``).  Null texts count as empty; rows with equal ids follow
    each other in the order of their texts; further columns are ignored.
    """
    return with_following(documents).mapInArrow(_compared, """doc_id long, n_chars long, edited_sha256 string,
        fingerprint string, edited_fingerprint string, near_edited double, near_next double""")
