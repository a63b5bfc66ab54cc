"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words.  A document's expected number of copies is its
source's target over the source's size.  Along the documents of a source, ordered by size,
the expected copies are summed up, a random offset is added once, and a document is taken
once for every whole number that its step crosses.  Neighbours have nearly equal sizes, so
the words taken come near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import fresh_dir

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is repeated at most this many times.
MOST_COPIES = 3.0
#: Documents of one source and size class are numbered in this many groups, so that a source
#: with most of the rows, or many copies of one text, is no single task's work.
SALTS = 256


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and 0x09 to 0x0D; 0 for null."""
    spaced = F.concat(F.lit(" "), F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     "))
    # Without letters other than spaces, every word is one mark behind a space.
    return F.regexp_count(spaced, F.lit(" [^ ]")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Target words per source from ``sizes`` (source, source_size), one row per source.

    All words are shared out by weight; a target stops at ``most_copies`` times its source's
    size and the rest is shared by the others.  With the sources ordered by how early they
    stop, the share of one unit of weight follows from two running sums.
    """
    name_order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(most_copies)
    stop_order = Window.orderBy("stops_at", "place")
    before = stop_order.rowsBetween(Window.unboundedPreceding, -1)
    after = stop_order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    return (
        sizes.withColumn("place", F.row_number().over(name_order) - 1)
        .withColumn("weight", weight).withColumn("cap", cap)
        .withColumn("stops_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        # The first source that does not stop fixes the level of all later ones.
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("stops_at"), F.struct("stops_at", "place", "level")))
                    .over(everything)["level"])
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "target"))


def sampled_copies(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most_copies: float = MOST_COPIES, seed: int = 0) -> DataFrame:
    """Per row of ``documents`` (doc_id, text, source): size, source_size, target and copies.

    The same rows and seed give the same copies.  Null texts and texts without words have
    size 0; null sources form one source, the last; equal rows are told apart by nothing, so
    it does not matter which of them is taken.  Further columns are ignored.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "mix-sizes")
    (documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                      word_count(F.col("text")).alias("size"))
     .write.parquet(path))
    sized = spark.read.schema("doc_id long, source string, size long").parquet(path)

    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    size_class = F.floor(F.log2(F.col("size") + 1) * 8).cast("int")
    placed = (sized.withColumn("size_class", size_class)
              .withColumn("salt", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SALTS))))
    cell = ("source", "size_class", "salt")
    before = Window.partitionBy("source").orderBy("size_class", "salt") \
        .rowsBetween(Window.unboundedPreceding, -1)
    cells = (placed.groupBy(*cell).agg(F.count("*").alias("n"))
             .withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))))
    sources = (targets.withColumn("rate", F.coalesce(F.try_divide("target", F.col("source_size")), F.lit(0.0)))
               .withColumn("offset", F.pmod(F.xxhash64("source", F.lit(seed + 1)), F.lit(1 << 30)) / float(1 << 30)))
    start = cells.alias("c").join(sources.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source"))) \
        .select("c.source", "size_class", "salt", "earlier", "source_size", "target", "rate", "offset")
    rank = F.row_number().over(Window.partitionBy(*cell).orderBy("size", F.xxhash64("doc_id"), "doc_id"))
    place = F.col("earlier") + F.col("rank")
    copies = F.floor(place * F.col("rate") + F.col("offset")) \
        - F.floor((place - 1) * F.col("rate") + F.col("offset"))
    numbered = placed.withColumn("rank", rank)
    same = [numbered[c].eqNullSafe(start[c]) for c in cell]
    return (numbered.join(start, on=same[0] & same[1] & same[2])
            .select("doc_id", numbered["source"], "size", "source_size", "target", copies.alias("copies")))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                most_copies: float = MOST_COPIES, seed: int = 0) -> DataFrame:
    """The mix itself: every row of ``documents`` as often as it is taken, with all its columns.

    Rows that share doc_id and source are taken as often as the sampling took them together,
    each about equally often.
    """
    taken = (sampled_copies(documents, weights, most_copies, seed)
             .groupBy("doc_id", "source")
             .agg((F.sum("copies") / F.count("*")).alias("each")).where("each > 0"))
    rows = documents.select(F.struct("*").alias("row")).alias("d")
    joined = rows.join(
        taken.alias("t"), F.col("d.row.doc_id").cast("long").eqNullSafe(F.col("t.doc_id"))
        & F.col("d.row.source").cast("string").eqNullSafe(F.col("t.source")))
    times = F.floor(F.col("each") + F.rand(seed)).cast("int")  # "each" is whole unless rows share an id
    return joined.select("row", F.explode(F.array_repeat(F.lit(1), times)).alias("copy")).select("row.*")
