"""Fixity audit of two copies of a WARC collection by hash trees.

Each record is hashed.  Hashes of the records in a range of offsets form a leaf, neighbouring
ranges form the next level, and so on up to archives, groups of archives and one root.  Equal
roots mean equal copies.  Otherwise only branches whose hashes differ are followed down to
the records, so the audit moves hashes of the damaged parts and no record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import saved

#: Bytes of an archive under one leaf, and how many ranges form one of the next level, as powers of two.
LEAF_BITS = 20
FAN_BITS = 6
#: Hexadecimal digits of an archive name's hash that name its group.
GROUP_DIGITS = 3


def warc_records(pages: DataFrame, per_archive: int = 1000) -> DataFrame:
    """(page_id, archive, start, record): ``pages`` (page_id, url, html) as WARC resource records.

    About ``per_archive`` records make up an archive, in the order of their ids; ``start`` is
    the record's offset.  A null page is an empty record.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"),
                    F.lit("\r\n\r\n"))
    record = F.concat(head.cast("binary"), html, F.lit(b"\r\n\r\n"))
    archives = pages.count() // per_archive + 1
    number = F.pmod(F.xxhash64("page_id", "url"), F.lit(archives))
    before = Window.partitionBy("archive").orderBy("page_id", "url", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = pages.select("page_id", "url", F.format_string("pages-%08d.warc", number).alias("archive"), record.alias("record"))
    return (rows.withColumn("size", F.octet_length("record").cast("long"))
            .withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .select("page_id", "archive", "start", "record"))


def _combined(*parts: Column) -> Column:
    """One hash over the group's parts in order."""
    text = F.concat_ws(":", *[part.cast("string") for part in parts])
    return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(parts[0], text.alias("text")))),
                                           lambda x: x["text"]), "\n"), 256)


def record_hashes(records: DataFrame) -> DataFrame:
    """(archive, start, place, hash, copies) of ``records`` (archive, start, record).

    Equal rows count as one with ``copies``.  A record without an offset is placed by its
    hash, below all offsets; one without an archive belongs to the archive "".
    """
    hashed = records.select(F.coalesce("archive", F.lit("")).alias("archive"), F.col("start").cast("long"),
                            F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("hash"))
    place = F.coalesce("start", -1 - F.pmod(F.xxhash64("hash"), F.lit(1 << 40)))
    return (hashed.groupBy("archive", "start", "hash").agg(F.count("*").alias("copies"))
            .withColumn("place", place))


def _levels(hashes: DataFrame, depth: int) -> list[DataFrame]:
    """Tree levels from the leaves up to the archives; each row has its own and its parent's range."""
    span = F.shiftright("place", LEAF_BITS)
    level = hashes.groupBy("archive", span.alias("span")).agg(
        _combined(F.col("place"), F.col("hash"), F.col("copies")).alias("hash"))
    levels = []
    for _ in range(depth):
        levels.append(saved(level.withColumn("parent", F.shiftright("span", FAN_BITS)), "ranges"))
        level = levels[-1].groupBy("archive", F.col("parent").alias("span")).agg(
            _combined(F.col("span"), F.col("hash")).alias("hash"))
    archives = level.groupBy("archive").agg(_combined(F.col("span"), F.col("hash")).alias("hash"))
    return [*levels, saved(archives.withColumn("group", F.substring(F.sha2("archive", 256), 1, GROUP_DIGITS)), "archives")]


def _differing(one: DataFrame, two: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose hashes differ or that only one side has."""
    a, b = (side.select(*keys, F.col("hash").alias(name)) for side, name in ((one, "one"), (two, "two")))
    return a.join(b, keys, "full").where(~F.col("one").eqNullSafe(F.col("two"))).select(*keys)


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which ``replica`` differs from ``original`` (both: archive, start, record).

    ``finding`` is "changed", "missing" or "added" (not in the original).  Records that share
    an offset are compared as a set.  Equal copies, and two empty ones, give no rows.
    """
    hashes = [saved(record_hashes(side), "record-hashes") for side in (original, replica)]
    top = hashes[0].union(hashes[1]).agg(F.max("place")).first()[0] or 0
    depth = 1
    while top >> (LEAF_BITS + FAN_BITS * depth) > 0:
        depth += 1
    trees = [_levels(side, depth) for side in hashes]
    groups = [tree[-1].groupBy("group").agg(_combined(F.col("archive"), F.col("hash")).alias("hash")) for tree in trees]
    roots = [side.agg(_combined(F.col("group"), F.col("hash"))).first()[0] for side in groups]
    if roots[0] == roots[1]:
        return _findings(*(side.limit(0) for side in hashes))
    wrong = _differing(*groups, ["group"])
    wrong = _differing(*(tree[-1].join(wrong, "group") for tree in trees), ["archive"])
    below = ["archive"]
    for number in range(depth - 1, -1, -1):
        branches = [tree[number].join(wrong, below, "left_semi") for tree in trees]
        wrong = _differing(*branches, ["archive", "span"])
        wrong, below = wrong.withColumnRenamed("span", "parent"), ["archive", "parent"]
    inside = [side.withColumn("parent", F.shiftright("place", LEAF_BITS)).join(wrong, below, "left_semi") for side in hashes]
    return _findings(*inside)


def _findings(original: DataFrame, replica: DataFrame) -> DataFrame:
    found = [side.groupBy("archive", "start", "place").agg(
        F.array_join(F.array_sort(F.collect_list(F.concat_ws("*", "hash", "copies"))), ",").alias(name))
        for side, name in ((original, "one"), (replica, "two"))]
    keys = ["archive", "place"]
    joined = found[0].join(found[1].withColumnRenamed("start", "other_start"), keys, "full")
    finding = F.when(F.col("two").isNull(), "missing").when(F.col("one").isNull(), "added").otherwise("changed")
    return (joined.where(~F.col("one").eqNullSafe(F.col("two")))
            .select("archive", F.coalesce("start", "other_start").alias("start"), finding.alias("finding"),
                    F.substring_index("one", "*", 1).alias("original_sha256"),
                    F.substring_index("two", "*", 1).alias("replica_sha256")))
