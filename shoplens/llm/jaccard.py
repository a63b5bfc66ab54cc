"""Groups of near-duplicate texts by an n-gram Jaccard join.

A text is the set of its distinct five-word shingles.  Texts too few of whose shingles occur
elsewhere have no near duplicate.  The shingles of the others have one global order, rare
ones first.  Two sets that are similar enough share a shingle among the first few of both, so
only those prefixes are joined.  Sizes, positions and the spread of the remaining shingles
rule out most pairs; the others are compared once, exactly.

Texts with equal sets are one node from the start.  Shared prefix shingles connect the nodes
to candidate groups, unless they are too few for a pair to be similar, and each group is searched for links from text to text: a text already
reached is not compared again, so a large group of near copies does not cost all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import saved
from shoplens.llm.tokens import Texts, gives_memory_back, grams, mixed, pieces
from shoplens.operators.components import connected_components

WORDS = 5
#: Least intersection over union, in percent.
PERCENT = 80
#: Shingles are counted in so many cells (a power of two), one byte each when sent to the tasks.
#: More cells tell frequent shingles better from rare ones; the result is the same.
COUNT_CELLS = 1 << 22
_BLOCK = 1 << 16
#: Prefix shingles that are matched together in one group, 24 bytes each; of all shingles, twice as many.
GROUP_SIZE = 1_000_000
#: Texts whose counts of shared shingles are added up in one group.
NODES = 50_000
#: Bits of the filter that picks the texts to compare out of all; it takes an eighth in bytes.
#: When it fills up, more texts than needed are moved, and none is missed.
FILTER_BITS = 1 << 26
#: Bits of a shingle's hash that count when looking for shared ones; equal bits by chance only
#: leave a text in that has no link.
TOKEN_BITS = 44
#: A task sends at most so many texts of one shingle to the shingle's group.  Texts that share a
#: shingle with no more than so many are compared in pairs before they form groups.
FEW = 8
#: Shingles of the texts that one task compares with each other at a time.
BLOCK_SHINGLES = 2_000_000


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a text of fewer words is one shingle."""
    texts = Texts(column)
    hashes = texts.hashes()
    every = grams(hashes, WORDS)
    return [np.unique(every[first:last - WORDS + 1]) if last - first >= WORDS
            else grams(hashes[first:last], last - first) if last > first else hashes[:0]
            for first, last in zip(texts.first, texts.last)]


def node_of(shingles: np.ndarray) -> int:
    """A hash that equal sets share."""
    return int(mixed(np.array([mixed(shingles).sum() ^ np.uint64(len(shingles))]))[0].view(np.int64))


def _least_common(n):
    """Shingles that a set of ``n`` must share with any set that is similar enough."""
    return -(-PERCENT * n // 100)


@gives_memory_back
def _profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node and number of shingles of every text."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            sets = shingle_sets(piece.column("text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array([node_of(x) if len(x) else None for x in sets], pa.int64()),
                 pa.array([len(x) for x in sets], pa.int64())], ["doc_id", "node", "n"])


def _planes(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, compressed."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T).tobytes(), 1)


def _from_planes(data: bytes, kind: type, size: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(-1, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _dealt_shingles(groups: int):
    """All shingles, packed by group; about four bytes each.

    Shingles of several texts in one task are known to be shared: they are counted there, and
    their group gets one mark instead of all the texts.
    """
    def packed(held: list[tuple[int, np.ndarray]]) -> Iterator[dict]:
        nodes = np.array([node for node, _ in held], np.int64)
        text = np.repeat(np.arange(len(held)), [len(x) for _, x in held])
        tokens = np.concatenate([x for _, x in held]) >> np.uint64(64 - TOKEN_BITS)
        order = np.argsort(tokens, kind="stable")
        tokens, text = tokens[order], text[order]
        new = np.concatenate([[True], tokens[1:] != tokens[:-1]])
        count = np.diff(np.append(np.flatnonzero(new), len(tokens)))
        several = np.repeat(count > 1, count)
        shared = np.bincount(text[several], minlength=len(held))
        found = np.flatnonzero(shared)
        yield {"group": int(nodes[0] % groups), "nodes": nodes[found].tobytes(), "size": 0,
               "shared": shared[found].astype(np.int64).tobytes()}
        text[several] = len(held)
        keep = ~several | new
        tokens, text = tokens[keep], text[keep]
        del order, several, keep
        group = (tokens % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(groups + 1))
        for number in np.flatnonzero(np.diff(ends)):
            at = order[ends[number]:ends[number + 1]]
            steps = np.diff(tokens[at] // np.uint64(groups), prepend=np.uint64(0))
            used, place = np.unique(text[at], return_inverse=True)
            own = np.append(nodes, 0)[used]
            yield {"group": int(number), "nodes": own.tobytes(), "tokens": _planes(steps),
                   "texts": _planes(place.astype(np.uint32)), "size": len(at)}

    @gives_memory_back
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, np.ndarray]] = []
        seen: set[int] = set()
        size = 0

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(list(packed(held)), _DEALT)

        for batch in batches:
            for piece in pieces(batch, "text"):
                for shingles in shingle_sets(piece.column("text")):
                    if len(shingles) and (node := node_of(shingles)) not in seen:
                        seen.add(node)
                        held.append((node, shingles))
                        size += len(shingles)
                if size > GROUP_SIZE:
                    yield flushed()
                    held, seen, size = [], set(), 0
        if held:
            yield flushed()

    return dealt


_DEALT = pa.schema([("group", pa.int32()), ("nodes", pa.binary()), ("shared", pa.binary()),
                    ("tokens", pa.binary()), ("texts", pa.binary()), ("size", pa.int64())])


def _group_shared(node_groups: int):
    """How many of each node's shingles in one group other nodes have too, packed by groups of nodes."""
    @gives_memory_back
    def counted(table: pa.Table) -> pa.Table:
        tokens, nodes, found, counts = [], [], [], []
        for part in table.select(["nodes", "shared", "tokens", "texts", "size"]).to_pylist():
            own = np.frombuffer(part["nodes"], np.int64)
            if part["size"]:
                tokens.append(np.cumsum(_from_planes(part["tokens"], np.uint64, part["size"])))
                nodes.append(own[_from_planes(part["texts"], np.uint32, part["size"])])
            else:
                found.append(own)
                counts.append(np.frombuffer(part["shared"], np.int64))
        if tokens:
            token, node = np.concatenate(tokens), np.concatenate(nodes)
            order = np.argsort(token, kind="stable")
            token, node = token[order], node[order]
            first = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
            size = np.diff(np.append(first, len(token)))
            # Equal texts in different tasks are one node and share nothing with each other; 0 is a mark.
            low, high = np.minimum.reduceat(node, first), np.maximum.reduceat(node, first)
            marked = np.bitwise_or.reduceat(node == 0, first)
            node = node[np.repeat((low != high) | marked, size)]
            found.append(node[node != 0])
            counts.append(np.ones(len(found[-1]), np.int64))
        node, place = np.unique(np.concatenate(found), return_inverse=True)
        count = np.bincount(place, np.concatenate(counts), minlength=len(node)).astype(np.uint32)
        rows = []
        for group in range(node_groups):
            own = np.flatnonzero(node % node_groups == group)
            if len(own):
                rows.append({"nodes": group, "ids": node[own].tobytes(), "shared": _planes(count[own])})
        return pa.Table.from_pylist(rows, _COUNTED)

    return counted


_COUNTED = pa.schema([("nodes", pa.int32()), ("ids", pa.binary()), ("shared", pa.binary())])


@gives_memory_back
def _sums_by_node(table: pa.Table) -> pa.Table:
    """Shared shingles of each node over all groups of shingles."""
    ids = [np.frombuffer(x, np.int64) for x in table["ids"].to_pylist()]
    counts = [_from_planes(x, np.uint32, len(own)) for x, own in zip(table["shared"].to_pylist(), ids)]
    node, place = np.unique(np.concatenate(ids), return_inverse=True)
    return pa.table({"node": node, "shared": np.bincount(place, np.concatenate(counts)).astype(np.int64)})


def possible_nodes(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, doc_id, n) of texts that may have a link: other texts have enough of their shingles.

    A similar text has at least ``PERCENT`` of them, so no text left out has a link.
    """
    nodes = texts.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    total, n_texts = texts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    groups, node_groups = int(total // (2 * GROUP_SIZE)) + 1, n_texts // NODES + 1
    counts = (documents.select("text").mapInArrow(
        _dealt_shingles(groups), "group int, nodes binary, shared binary, tokens binary, texts binary, size long")
        .groupBy("group").applyInArrow(_group_shared(node_groups), "nodes int, ids binary, shared binary")
        .groupBy("nodes").applyInArrow(_sums_by_node, "node long, shared long"))
    return nodes.join(counts, "node").where(100 * F.col("shared") >= PERCENT * F.col("n")).drop("shared")


@gives_memory_back
def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's shingle counts in blocks of cells."""
    counts = np.zeros(COUNT_CELLS, np.uint32)
    for batch in batches:
        for piece in _unpacked(batch):
            cells = np.concatenate([*shingle_sets(piece), np.zeros(0, np.uint64)]) & np.uint64(COUNT_CELLS - 1)
            np.add.at(counts, cells.astype(np.int64), 1)
    packer = zstandard.ZstdCompressor(level=1)
    for block in range(COUNT_CELLS // _BLOCK):
        part = counts[block * _BLOCK:(block + 1) * _BLOCK]
        if part.any():
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int32()), "counts": [packer.compress(part.tobytes())]})


def _unpacked(batch: pa.RecordBatch) -> Iterator[pa.Array]:
    """The texts of packed rows, some at a time."""
    for at in range(0, batch.num_rows, 500):
        yield pa.array([zstandard.decompress(x) for x in batch.column("packed").slice(at, 500).to_pylist()],
                       pa.large_binary())


@gives_memory_back
def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of each block that arrives in this task."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, packed in zip(*(column.to_pylist() for column in batch.columns)):
            part = np.frombuffer(zstandard.decompress(packed), np.uint32)
            total[block] = total.get(block, 0) + part.astype(np.uint64)
    for block, counts in total.items():
        levels = np.minimum(np.log2(counts + 1.0) * 8, 255).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "levels": [levels.tobytes()]})


def _prefixes(levels: np.ndarray, groups: int):
    """The shingles in every text's prefix, packed by group."""
    packer = zstandard.ZstdCompressor(level=1)

    def packed(group: int, shared: bool, rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        token, node, n, place = rows
        small = packer.compress(node.tobytes() + n.astype(np.int32).tobytes() + place.astype(np.int32).tobytes())
        return pa.RecordBatch.from_pydict({
            "group": pa.array([group], pa.int32()), "shared": [shared], "tokens": [token.tobytes()], "texts": [small]})

    def flushed(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        token, node, n, place = (np.concatenate(column) for column in zip(*held))
        # Shingles of many texts in this task are known to be shared: their texts can go
        # anywhere, and the shingle's own group gets a mark (a text of size 0) instead.
        _, first, of, count = np.unique(token, return_index=True, return_inverse=True, return_counts=True)
        many = count[of] > FEW
        for group, rows in enumerate(np.array_split(np.flatnonzero(many), max(1, many.sum() // GROUP_SIZE))):
            if len(rows):
                yield packed(int(token[rows[0]] % np.uint64(groups)), True, (token[rows], node[rows], n[rows], place[rows]))
        marks = first[count > FEW]
        rows = np.concatenate([np.flatnonzero(~many), marks])
        n = np.concatenate([n[~many], np.zeros(len(marks), n.dtype)])
        to = (token[rows] % np.uint64(groups)).astype(np.int64)
        order = np.argsort(to, kind="stable")
        ends = np.searchsorted(to[order], np.arange(groups + 1))
        for group in np.flatnonzero(np.diff(ends)):
            at = order[ends[group]:ends[group + 1]]
            yield packed(int(group), False, (token[rows[at]], node[rows[at]], n[at], place[rows[at]]))

    @gives_memory_back
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        seen: set[int] = set()
        for batch in batches:
            for piece in _unpacked(batch):
                for shingles in shingle_sets(piece):
                    n = len(shingles)
                    node = node_of(shingles) if n else 0
                    if not n or node in seen:
                        continue
                    seen.add(node)
                    length = n - _least_common(n) + 1
                    level = levels[(shingles & np.uint64(COUNT_CELLS - 1)).astype(np.int64)]
                    prefix = shingles[np.argsort(level, kind="stable")[:length]]
                    held.append((prefix, np.full(length, node), np.full(length, n), np.arange(length)))
                    size += length
                if size > GROUP_SIZE:
                    yield from flushed(held)
                    held, size, seen = [], 0, set()
        if held:
            yield from flushed(held)

    return prefixes


@gives_memory_back
def _matched(table: pa.Table) -> pa.Table:
    """The prefix entries of one group whose shingle is in the prefix of another text too."""
    parts, known = [], []
    for shared, tokens, texts in zip(*(table[name].to_pylist() for name in ("shared", "tokens", "texts"))):
        token = np.frombuffer(tokens, np.uint64)
        rest, size = zstandard.decompress(texts), len(token)
        part = (token, np.frombuffer(rest, np.int64, size), np.frombuffer(rest, np.int32, size, 8 * size),
                np.frombuffer(rest, np.int32, size, 12 * size))
        (known if shared else parts).append(part)
    if parts:
        token, node, n, place = (np.concatenate(column) for column in zip(*parts))
        order = np.lexsort((node, token))
        token, node, n, place = token[order], node[order], n[order], place[order]
        new = np.concatenate([[True], token[1:] != token[:-1]])
        other = np.concatenate([[True], node[1:] != node[:-1]]) | new
        of = np.cumsum(new) - 1
        texts = np.bincount(of, other)
        marked = np.bincount(of, n == 0) > 0
        keep = other & ((texts > 1) | marked)[of] & (n > 0)
        known.append((token[keep], node[keep], n[keep], place[keep]))
    token, node, n, place = (np.concatenate(column) for column in zip(*known))
    return pa.table({"token": token.view(np.int64), "node": node, "n": n, "place": place})


def prefix_matches(packed: DataFrame, total: int) -> DataFrame:
    """(token, node, n, place): prefix shingles that different texts of ``packed`` (node, packed) share.

    ``total`` is the number of all their shingles.
    """
    spark = packed.sparkSession
    levels = np.zeros(COUNT_CELLS, np.uint8)
    counted = packed.select("packed").mapInArrow(_counted, "block int, counts binary").repartition("block")
    for block, part in counted.mapInArrow(_summed, "block int, levels binary").collect():  # one byte a cell
        levels[block * _BLOCK:(block + 1) * _BLOCK] = np.frombuffer(part, np.uint8)
    shared_levels = spark.sparkContext.broadcast(levels)
    groups = int(total * (100 - PERCENT) // 100 // GROUP_SIZE) + 1

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _prefixes(shared_levels.value, groups)(batches)

    return (packed.select("packed").mapInArrow(prefixes, "group int, shared boolean, tokens binary, texts binary")
            .groupBy("group").applyInArrow(_matched, "token long, node long, n int, place int"))


def _picked(documents: DataFrame, possible: DataFrame) -> DataFrame:
    """Rows of ``documents`` whose id may be among those of ``possible``."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    blocks = (possible.select((F.bitmap_bucket_number(bit) - F.bitmap_bucket_number(F.lit(0))).alias("block"),
                              F.bitmap_bit_position(bit).alias("at"))
              .groupBy("block").agg(F.bitmap_construct_agg("at").alias("bits")).collect())  # FILTER_BITS at most
    size = max([len(bits) for _, bits in blocks], default=1)
    parts = documents.sparkSession.sparkContext.broadcast({block: bytes(bits) for block, bits in blocks})

    @gives_memory_back
    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = np.zeros(FILTER_BITS // 8 + 2 * size, np.uint8)
        for block, bits in parts.value.items():
            filled[block * size:(block + 1) * size] = np.frombuffer(bits, np.uint8)
        for batch in batches:
            block, at = (batch.column(name).to_numpy() for name in ("block", "at"))
            keep = filled[block * size + at // 8] >> (at % 8) & 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(keep.astype(bool)))

    return documents.select(
        "doc_id", "text", (F.bitmap_bucket_number(bit) - F.bitmap_bucket_number(F.lit(0))).alias("block"),
        F.bitmap_bit_position(bit).alias("at")).mapInArrow(picked, "doc_id long, text binary")


@gives_memory_back
def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The compressed text of each node; rows whose id belongs to another text are left out."""
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        for piece in pieces(batch, "text"):
            nodes = [node_of(x) if len(x) else None for x in shingle_sets(piece.column("text"))]
            rows = [(node, packer.compress(text)) for node, wanted, text in
                    zip(nodes, piece.column("node").to_pylist(), piece.column("text").to_pylist()) if node == wanted]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in rows], pa.int64()), pa.array([x[1] for x in rows], pa.binary())],
                ["node", "packed"])


def spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between similar sets that connect all those which any links connect.

    From each set the search goes on to the similar ones not reached yet, so no pair is
    compared twice and groups of near copies take few comparisons.
    """
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, of, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))  # rare ones first
    ranked = np.split(rank[of[np.lexsort((rank[of], owner))]], np.cumsum(sizes)[:-1])
    length = sizes - _least_common(sizes) + 1
    final = np.array([x[n - 1] for x, n in zip(ranked, length)])
    spread = np.stack([np.bincount((x >> np.uint64(58)).astype(np.int64), minlength=64) for x in sets])

    def enough(common, a: int, b) -> np.ndarray:
        return 100 * common >= PERCENT * (sizes[a] + sizes[b] - common)

    def prefix_index(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shingles = np.concatenate([ranked[i][:length[i]] for i in members])
        order = np.argsort(shingles, kind="stable")
        return shingles[order], np.repeat(members, length[members])[order]

    waiting = np.ones(len(sets), bool)
    indexed = len(sets)
    shingles, texts = prefix_index(np.arange(len(sets)))
    links: list[tuple[int, int]] = []
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached = [seed]
        while reached:
            a = reached.pop()
            if waiting.sum() < indexed // 2:
                members = np.flatnonzero(waiting)
                indexed = len(members)
                shingles, texts = prefix_index(members) if indexed else (shingles[:0], texts[:0])
            prefix = ranked[a][:length[a]]
            low, high = np.searchsorted(shingles, prefix), np.searchsorted(shingles, prefix, "right")
            found = np.concatenate([texts[i:j] for i, j in zip(low, high)])
            b, shared = np.unique(found[waiting[found]], return_counts=True)
            # Up to where the shorter-reaching prefix ends, all common shingles have been counted.
            rest = np.where(final[a] <= final[b], sizes[a] - length[a], sizes[b] - length[b])
            b = b[enough(np.minimum(shared + rest, np.minimum(sizes[a], sizes[b])), a, b)]
            # How the sets spread over ranges of hashes bounds what they have in common.
            b = b[enough(np.minimum(spread[a], spread[b]).sum(axis=1), a, b)]
            for other in b:
                if enough(len(np.intersect1d(sets[a], sets[other], assume_unique=True)), a, other):
                    waiting[other] = False
                    reached.append(other)
                    links.append((a, other))
    return links


@gives_memory_back
def _linked(table: pa.Table) -> pa.Table:
    """Links among the texts of one block."""
    nodes = table["node"].to_numpy()
    texts = pa.array([zstandard.decompress(x) for x in table["packed"].to_pylist()], pa.large_binary())
    links = np.array(spanning_links(shingle_sets(texts)), np.int64).reshape(-1, 2)
    return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})


def candidate_links(matches: DataFrame) -> DataFrame:
    """(a, b): pairs that connect all texts which may be similar.

    All texts of a shingle that many share are connected.  Other shingles are mostly shared by
    chance, and in a large collection such chances would join nearly all texts to one group.
    Their pairs are counted, and a pair stays only if what it shares up to its last common
    prefix shingle, and all that follows in the shorter rest, can be enough.
    """
    shingles = matches.groupBy("token").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("texts"))
    entries = matches.join(shingles, "token")
    many = entries.where((F.col("texts") > FEW) & (F.col("a") != F.col("node"))).select("a", F.col("node").alias("b"))
    few = (entries.where(F.col("texts") <= FEW).groupBy("token")
           .agg(F.sort_array(F.collect_list(F.struct("node", "n", "place"))).alias("texts")))
    one = few.select("texts", F.posexplode("texts").alias("at", "one"))
    pairs = one.select("one", F.explode(F.expr("slice(texts, at + 2, size(texts))")).alias("two"))
    rest = F.least(*(F.min(f"{text}.n") - 1 - F.max(f"{text}.place") for text in ("one", "two")))
    counted = (pairs.groupBy(F.col("one.node").alias("a"), F.col("two.node").alias("b"))
               .agg((F.count(F.lit(1)) + rest).alias("common"), F.min(F.col("one.n") + F.col("two.n")).alias("total")))
    return many.union(counted.where((100 + PERCENT) * F.col("common") >= PERCENT * F.col("total")).select("a", "b")).distinct()


def linked_nodes(matches: DataFrame, sizes: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, component) of all nodes that have links.

    Shingles in common prefixes connect texts to candidate groups; links exist only within
    these.  Whole groups are dealt into blocks, and each block is searched by one task.
    """
    groups = connected_components(candidate_links(matches)).withColumnRenamed("component", "candidates").join(sizes, "node")
    totals = groups.groupBy("candidates").agg(F.sum("n").alias("total"))
    groups = saved(groups.join(totals, "candidates")
                   .withColumn("parts", F.ceil(F.col("total") / BLOCK_SHINGLES)), "candidates")
    blocks = int((groups.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]) // BLOCK_SHINGLES) + 1

    def links(members: DataFrame) -> DataFrame:
        return members.join(texts, "node").groupBy("block", "part").applyInArrow(_linked, "a long, b long")

    def dealt(members: DataFrame, turn: int) -> DataFrame:
        """Small groups share blocks; a group too large for one is split at random."""
        block = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("candidates"), F.lit(blocks))).otherwise(F.col("candidates"))
        return members.select("node", block.alias("block"), F.pmod(F.xxhash64("node", F.lit(turn)), "parts").alias("part"))

    found = saved(links(dealt(groups, 0)), "links")
    large = groups.where("parts > 1")
    if not large.isEmpty():
        # Other random splits connect the parts, until most texts of a group are connected.
        for turn in (1, 2):
            found = found.union(saved(links(dealt(large, turn)), "links"))
        found = found.union(saved(links(_unconnected(large, connected_components(found))), "links"))
    return connected_components(found)


def _unconnected(large: DataFrame, components: DataFrame) -> DataFrame:
    """Blocks in which every pair of a large group meets, but for pairs within its largest component."""
    named = large.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    most = (named.groupBy("candidates", "component").agg(F.sum("n").alias("size"))
            .groupBy("candidates").agg(F.max_by("component", "size").alias("main"), F.sum("size").alias("total"),
                                       (F.sum("size") - F.max("size")).alias("others")))
    half = BLOCK_SHINGLES / 2
    split = (named.join(most.drop("total"), "candidates").where("others > 0")
             .withColumn("rows", F.ceil(F.col("others") / half)).withColumn("columns", F.ceil(F.col("total") / half)))
    place = lambda number: F.pmod(F.xxhash64("node"), F.col(number))
    every = lambda number: F.explode(F.sequence(F.lit(0), F.col(number) - 1))
    part = (F.col("row") * F.col("columns") + F.col("column")).alias("part")
    across = split.withColumn("column", place("columns")).withColumn("row", every("rows"))
    along = split.where("component <> main").withColumn("row", place("rows")).withColumn("column", every("columns"))
    return across.select("node", F.col("candidates").alias("block"), part).union(
        along.select("node", F.col("candidates").alias("block"), part)).distinct()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, a document's own included.
    A text without words, or null, has no shingles and no links.  Repeated rows and equal
    texts are in one group; further columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    texts = saved(rows.mapInArrow(_profiled, "doc_id long, node long, n long"), "shingles")
    possible = saved(possible_nodes(rows, texts), "possible")
    packed = saved(
        _picked(rows, possible).alias("d").join(possible.alias("n"), F.col("d.doc_id").eqNullSafe(F.col("n.doc_id")))
        .select("node", "text").mapInArrow(_packed_sets, "node long, packed binary").dropDuplicates(["node"]),
        "packed-texts")
    total = possible.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    matches = saved(prefix_matches(packed, total), "prefix-matches")
    labels = linked_nodes(matches, possible.select("node", "n"), packed)
    nodes = texts.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    grouped = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = grouped.select("node", "component").join(smallest, "component").select("node", "component_id")
    return (texts.join(ids, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with the smallest doc_id of each group of near duplicates, all columns kept.

    Of rows that share this id, one stays.  Rows without an id are kept.
    """
    keep = (near_duplicate_groups(documents).where("doc_id = component_id").select("doc_id").distinct())
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    kept = rows.where("doc_id IS NOT NULL").join(keep, "doc_id").dropDuplicates(["doc_id"])
    return kept.union(rows.where("doc_id IS NULL").select("doc_id", "row")).select("row.*")
