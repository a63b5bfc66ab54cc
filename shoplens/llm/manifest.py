"""A hash tree over a dataset's rows, with a proof for every row.

The rows of each tree (a source, say) are its leaves, in order.  Three neighbouring nodes at a
time are hashed into one of the next level until a single node is left, and the trees'
roots form one more tree, whose root stands for the dataset.  A row's witness holds the
nodes that are hashed together with its own at every level: with it, anyone can recompute
the root from the row alone and see whether the row is still the same.

Leaves are appended one after another.  Each finished subtree gets its neighbours attached as
soon as they are finished too, which extends the witnesses of all leaves below it at once.
Trees are dealt out in aligned blocks of leaves; the roots of blocks are appended to the
level above in the same way, so no task holds more than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import saved

#: Nodes that are hashed into one.
FAN = 3
#: Levels of a block, which holds up to FAN ** HEIGHT nodes.
HEIGHT = 8
#: Columns that make up a row's leaf.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

WITNESS = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the columns' values as text, each with its length in front; null is ``-``."""
    values = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.when(value.isNull(), "-").otherwise(
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)) for value in values]), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    return F.aggregate(witness, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 over all nodes of a witness, level by level."""
    return F.sha2(F.array_join(F.transform(witness, lambda level: F.concat(level["before"], level["after"])), ""), 256)


class Subtree:
    """A node whose own level is finished; its witness goes on with that of ``parent``."""

    __slots__ = ("digest", "before", "after", "parent")

    def __init__(self, digest: str):
        self.digest, self.before, self.after, self.parent = digest, "", "", None

    def witness(self) -> tuple[list[str], list[str]]:
        """The neighbours at every level so far, lowest first: those before and those after the node."""
        before, after, node = [], [], self
        while node.parent:
            before.append(node.before)
            after.append(node.after)
            node = node.parent
        return before, after


class Block:
    """Aligned neighbouring leaves, appended in order."""

    def __init__(self) -> None:
        self.open: list[list[Subtree]] = [[]]
        self.size = 0

    def append(self, digest: str) -> Subtree:
        """Adds a leaf and finishes all subtrees that it completes."""
        leaf = Subtree(digest)
        self.open[0].append(leaf)
        self.size += 1
        level = 0
        while len(self.open[level]) == FAN:
            self._finish(level)
            level += 1
        return leaf

    def _finish(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [node.digest for node in run]
        parent = Subtree(hashlib.sha256("".join(digests).encode()).hexdigest())
        for i, node in enumerate(run):
            node.before, node.after, node.parent = "".join(digests[:i]), "".join(digests[i + 1:]), parent
        if level + 1 == len(self.open):
            self.open.append([])
        self.open[level + 1].append(parent)

    def root(self, height: int) -> str:
        """Finishes the subtrees that are short of leaves, up to the level of the block's root."""
        for level in range(height):
            if self.open[level]:
                self._finish(level)
        return self.open[height][0].digest


def _appended(nodes: pa.Table, height: int) -> tuple[pa.Table, list[Subtree], str]:
    """One block's nodes in order, as leaves of their tree, and the block's root."""
    nodes = nodes.sort_by("place")
    block = Block()
    leaves = [block.append(digest) for digest in nodes.column("digest").to_pylist()]
    total, levels = nodes.column("total")[0].as_py(), 0
    while levels < height and FAN ** levels < total:  # a small tree ends below the block's full height
        levels += 1
    return nodes, leaves, block.root(levels)


def _block_root(nodes: pa.Table, height: int) -> pa.Table:
    _, _, root = _appended(nodes, height)
    size = FAN ** height
    tree, place, total = (nodes.column(name)[0].as_py() for name in ("tree", "place", "total"))
    return pa.table({"tree": [tree], "place": [place // size], "digest": [root], "total": [-(-total // size)]})


def _extended(nodes: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """The nodes with their own witness inside the block, followed by the block's."""
    nodes, leaves, _ = _appended(nodes, height)
    upper = above.column("witness")[0].as_py()
    further = [[level[name] for level in upper] for name in ("before", "after")]
    ends, sides = [0], ([], [])
    for leaf in leaves:
        for side, own, rest in zip(sides, leaf.witness(), further):
            side += own + rest
        ends.append(len(sides[0]))
    levels = pa.StructArray.from_arrays([pa.array(side, pa.string()) for side in sides], ["before", "after"])
    columns = {name: nodes.column(name) for name in nodes.column_names if name != "block"}
    columns |= {name: pa.array([above.column(name)[0].as_py()] * len(nodes), pa.string()) for name in ("subroot", "root")}
    return pa.table(columns | {"witness": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), levels)})


def numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` (tree, ...) with each row's ``place`` in its tree, from 0, and the tree's ``total``.

    The rows are sorted in ranges over all trees, so a large tree is several tasks' work.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = saved(ranged.withColumn("number", F.monotonically_increasing_id()), "leaves")
    ranged = ranged.withColumn("part", F.shiftright("number", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("n"))
             .select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("n").over(tree).alias("total")))
    return (ranged.join(parts, ["tree", "part"])
            .withColumn("place", F.col("number") + F.col("shift")).drop("number", "part", "shift"))


def _witnessed(leaves: DataFrame, over: Callable[[DataFrame], DataFrame], height: int) -> DataFrame:
    """``leaves`` (tree, place, total, digest, ...) with subroot, root and witness.

    ``over`` gives the roots of the trees (tree, digest) what is above them.
    """
    block = F.floor(F.col("place") / FAN ** height).alias("block")
    levels = [leaves]
    while True:
        roots = saved(levels[-1].select("tree", "place", "total", "digest", block).groupBy("tree", "block")
                      .applyInArrow(lambda nodes: _block_root(nodes, height),
                                    "tree string, place long, digest string, total long"), "blocks")
        if roots.where("total > 1").isEmpty():
            break
        levels.append(roots)
    above = over(roots)
    for nodes in reversed(levels):
        schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in nodes.schema)
        above = (nodes.select("*", block).groupBy("tree", "block")
                 .cogroup(above.select("tree", F.col("place").alias("block"), "subroot", "root", "witness")
                          .groupBy("tree", "block"))
                 .applyInArrow(lambda nodes, above: _extended(nodes, above, height),
                               f"{schema}, subroot string, root string, witness {WITNESS}"))
    return above


def _dataset(subroots: DataFrame, height: int) -> DataFrame:
    """What is above the trees' roots: one tree of them all, in the order of the trees' names."""
    names = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = _witnessed(numbered(names, [F.col("name")]), lambda roots: roots.select(
        "tree", "place", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
        F.array().cast(WITNESS).alias("witness")), height)
    return top.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"),
                      F.col("digest").alias("subroot"), "root", "witness")


def with_witnesses(documents: DataFrame, fields: tuple[str, ...] = FIELDS, also: tuple[str, ...] = (),
                   height: int = HEIGHT) -> DataFrame:
    """Every row of ``documents`` (doc_id, source, and ``fields``) with its leaf and what proves it.

    ``leaf`` is the digest of the fields, ``subroot`` that of the row's source, ``root`` that of
    the dataset, and ``witness`` holds the neighbours from the leaf up to the root.  The leaves
    of a source lie in the order of doc_id, null first, and equal ids in that of their leaves;
    null is a source of its own, the first.  Of further columns only those named in ``also`` are
    kept.  An empty table gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit(""))
    leaves = documents.select(
        name.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        row_digest(*map(F.col, fields)).alias("digest"), F.struct(F.lit(0), *also).alias("also"))
    # Written first: sorting samples its input, and the texts are to be read and hashed only once.
    proofs = _witnessed(numbered(saved(leaves, "digests"), [F.col("doc_id"), F.col("digest")]), lambda roots: _dataset(roots, height), height)
    source = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30))
    return proofs.select("doc_id", source.alias("source"), F.col("digest").alias("leaf"), "subroot", "root", "witness",
                         *[F.col("also").getField(column).alias(column) for column in also])
