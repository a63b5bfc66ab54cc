"""Fill-in-the-middle texts, packed sequences and the dataset manifest against plain versions."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rows import documents, with_odd_ids
from shoplens.llm import infill, manifest, packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    marked = spark.createDataFrame([(500, "a <S> b\nc", "en", "a", 9, 0, "x", "y"), (501, "é<\n>語。\n\n<P", None, "a", 9, 0, "x", "y")],
                                   documents(spark).schema)
    return documents(spark).union(marked)


UNITS = {"lines": r"[^\n]*\n|[^\n]+", "words": r"[^ \t\n]*[ \t\n]|[^ \t\n]+", "sentences": r"[^.!?。！？\n]*[.!?。！？\n]|[^.!?。！？\n]+"}


@pytest.mark.parametrize("unit", UNITS)
def test_middles_move_behind_the_end(docs, unit):
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    filled = infill.fill_in_middle(docs, unit)
    rows = filled.withColumn("original", infill.original_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {row.form for row in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = texts[row.doc_id]
        units = re.findall(UNITS[unit], text)
        assert row.n == len(units) and row.original == text
        digest = hashlib.sha256(f"7:{row.doc_id}".encode()).hexdigest()
        one, two, _, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
        one, two = sorted((one % (len(units) + 1), two % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
        if not text or re.search("<[PSM]>", text):
            assert (row.form, row.output, row.prefix_chars, row.middle_chars) == ("plain", text, None, None)
            continue
        assert (row.prefix_chars, row.middle_chars) == (len(prefix), len(middle))
        assert (row.form, row.output) == (("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if order % 100 < 50 else
                                          ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}"))


def test_only_the_wanted_share_of_texts_changes(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    count = {row.form: row["count"] for row in infill.fill_in_middle(docs, rate=40, suffix_first=25).groupBy("form").count().collect()}
    assert abs(count["plain"] - 1200) < 100 and abs(count["spm"] - 200) < 60


def test_class_counts_of_random_texts():
    classes = np.random.default_rng(3).integers(0, 4, 1000).astype(np.uint8)
    matrix = infill.WaveletMatrix(classes)
    for kind in range(4):
        expected = np.concatenate([[0], np.cumsum(classes == kind)])
        assert (matrix.rank(kind, np.arange(1001)) == expected).all()


def lengths(seed, n, most):
    draw = random.Random(seed)
    return [draw.choice([1, draw.randint(1, most), draw.randint(1, 60)]) for _ in range(n)]


@pytest.mark.parametrize("sizes", [
    [], [1], [64], [65], [640], [40] * 300, lengths(1, 700, 64), lengths(2, 300, 500), [33] * 5 + [31] * 5])
@pytest.mark.parametrize("most_open", [3, 4096])
def test_windows_hold_every_id_once_without_padding(sizes, most_open):
    packer = packing.Packer(64, most_open)
    found = []
    for i, size in enumerate(sizes):
        found += packer.add(packing.Piece(i, 0, np.arange(size), size))
        assert packer.n_open <= most_open
    found += packer.finish()
    seen = {}
    for window in found:
        length = sum(len(piece.ids) for piece in window)
        assert length == 64 or length & (length - 1) == 0 < length < 64
        for piece in window:
            assert len(piece.ids) and piece.ids[0] == piece.start
            seen.setdefault(piece.doc_id, []).extend(piece.ids.tolist())
    assert {i: sorted(ids) for i, ids in seen.items()} == {i: list(range(size)) for i, size in enumerate(sizes)}
    assert sum(sum(len(piece.ids) for piece in window) < 64 for window in found) <= 6


def test_few_documents_are_cut():
    packer, draw = packing.Packer(1024), np.random.default_rng(5)
    windows = [window for i in range(20_000) for window in packer.add(packing.Piece(i, 0, np.zeros(draw.integers(1, 1024)), 1))]
    windows += packer.finish()
    cuts = sum(map(len, windows)) - 20_000
    assert cuts < len(windows) / 4  # cutting a stream of documents at every window's end: nearly one per window


def test_windows_are_placed_where_the_squares_stay_smallest():
    draw, size = random.Random(8), 32
    packer, levels = packing.Packer(size), [0] * (size + 1)
    for i in range(2000):
        length = draw.randint(1, size - 1)
        options = []
        for level in range(size - length + 1):
            if level and not levels[level]:
                continue
            after = levels.copy()
            after[level] -= 1
            after[level + length] += 1
            options.append((sum(n * n for n in after[1:size]), -level, after))
        levels = min(options)[2]
        list(packer.add(packing.Piece(i, 0, np.zeros(length), length)))
        assert [len(windows) for windows in packer.windows[1:]] == levels[1:size]


def test_packed_documents_are_whole(spark, docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    more = [("It's  12 naïve\n\n  words .. .\x1c x.\x85 z\u3000 y \n don't\t\t 'll " * 40), "<|endoftext|> " + " " * 2000 + "\n\n" * 900 + "b"]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(700 + i, text) for i, text in enumerate(more)], "doc_id long, text string"))
    packed = packing.pack_documents(docs, RANKS, 256)
    got = {}
    for row in packed.orderBy("start").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == len(got.setdefault(row.doc_id, [])) and ids
        got[row.doc_id] += ids
        assert row.doc_tokens >= len(got[row.doc_id])
    assert got == {row.doc_id: tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0] for row in docs.collect()}
    places = {}
    for row in packed.orderBy("offset").collect():
        assert row.offset == places.get(row.sequence_id, 0)
        places[row.sequence_id] = row.offset + len(row.ids) // 4
    assert {row.sequence_id: len(row.ids) // 4 for row in packing.sequences(packed).collect()} == places
    assert all(size == 256 or size & (size - 1) == 0 for size in places.values())


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root of the leaves, and each leaf's neighbours as (before, after) per level."""
    witness, below, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        parents, merged = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for k in range(len(run)):
                for i in below[at + k]:
                    witness[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            parents.append(digest(*run))
            merged.append([i for part in below[at:at + 3] for i in part])
        nodes, below = parents, merged
    return nodes[0], witness


@pytest.mark.parametrize("height", [1, 2, 8])
def test_witnesses_lead_from_every_row_to_the_root(spark, docs, height):
    more = spark.range(1000, 1033).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("en").alias("lang"),
                                          F.lit("z").alias("source"), F.lit(1).cast("long").alias("n_chars"))
    table = docs.select(more.columns).union(more).repartition(5)
    sources = {}
    for row in table.collect():
        fields = [row[name] for name in manifest.FIELDS]
        leaf = digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))
        sources.setdefault(row.source, []).append((row.doc_id, leaf))
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_tree([leaf for _, leaf in sorted(sources[name])]) for name in names]
    root, above = plain_tree([tree[0] for tree in trees])
    expected = {i: (name, leaf, tree[0], root, witness + up)
                for name, tree, up in zip(names, trees, above)
                for (i, leaf), witness in zip(sorted(sources[name]), tree[1])}
    rows = manifest.with_witnesses(table, height=height).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("witness"))).collect()
    assert {r.doc_id: (r.source, r.leaf, r.subroot, r.root, [tuple(level) for level in r.witness]) for r in rows} == expected
    assert all(row.folded == root for row in rows)


def test_odd_and_empty_tables(docs):
    odd = with_odd_ids(docs)
    for operator in (infill.fill_in_middle, manifest.with_witnesses):
        assert operator(odd).count() == odd.count()
        assert operator(docs.limit(0)).count() == 0
    packed = packing.pack_documents(odd, RANKS)
    assert packed.where("start = 0").count() == odd.count()
    assert packing.pack_documents(docs.limit(0), RANKS).count() == 0
