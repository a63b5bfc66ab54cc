"""The text operators against plain versions of their rules, on small tables with odd rows."""

import hashlib
import math
import os
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rows import documents, with_odd_ids, words
from shoplens.llm import bpe, fixity, html_text, jaccard, licenses, likelihood, mixing, quality, repeats, spots

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark)


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text for row in docs.collect()}


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def shingles(text):
    found = words(text, lower=True)
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} - {()}


def expected_groups(texts):
    sets = {i: shingles(text) for i, text in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_near_duplicate_groups(docs, texts, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    got = {i: (row.n_shingles, row.component_id) for i, row in by_id(jaccard.near_duplicate_groups(docs)).items()}
    assert got == expected_groups(texts)


def test_links_of_random_sets():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 60).astype(np.uint64)
    sets = [np.unique(np.where(draw.random(60) < 0.1, draw.integers(0, 2**63, 60).astype(np.uint64), base))
            for _ in range(80)] + [np.unique(draw.integers(0, 2**63, 30).astype(np.uint64)) for _ in range(20)]

    def groups(links):
        label = list(range(len(sets)))
        for _ in sets:
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        return label

    every = [(a, b) for a in range(len(sets)) for b in range(a)
             if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    assert groups(jaccard.spanning_links(sets)) == groups(every)


@pytest.mark.parametrize("most", [50_000, 1])
def test_repeated_passages(docs, texts, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_DOCUMENTS", most)
    seen, expected = {}, {}
    for i in sorted(texts):
        found = words(texts[i])
        gone = set()
        for at in range(len(found) - 49):
            if seen.setdefault(tuple(found[at:at + 50]), i) < i:
                gone.update(range(at, at + 50))
        kept = " ".join(word for at, word in enumerate(found) if at not in gone)
        expected[i] = (len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {i: (row.n_words, row.n_removed, row.kept_sha256) for i, row in by_id(repeats.repeat_digests(docs)).items()}
    assert got == expected
    cut = by_id(repeats.remove_repeats(docs))
    assert all(hashlib.sha256(" ".join(words(cut[i].text)).encode()).hexdigest() == expected[i][2] for i in texts)
    assert all(cut[i].text == texts[i] for i in texts if not expected[i][1])


def test_quality_measures(docs, texts):
    for i, row in by_id(quality.quality_rules(docs)).items():
        text, found = texts[i] or "", words(texts[i])
        windows = [tuple(found[k:k + 5]) for k in range(len(found) - 4)]
        count = Counter(windows)
        inside = {k + j for k, window in enumerate(windows) if count[window] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))
        assert row.base_failed == (len(found) < 10 or 100 * len(inside) > 20 * len(found))
        chars = sum(map(len, found)) or 1
        for n, share in row.repeated_share.items():
            grams = [tuple(found[k:k + n]) for k in range(len(found) - n + 1)]
            count = Counter(grams)
            places = {k + j for k, gram in enumerate(grams) if count[gram] > 1 for j in range(n)}
            assert math.isclose(share, sum(len(found[k]) for k in places) / chars)
        again = [line for k, line in enumerate(lines) if line in lines[:k]]
        assert math.isclose(row.repeated_line_share, sum(len(word) for line in again for word in words(line)) / chars)
        assert not (row.kept and row.base_failed)
        assert row.kept or row.base_failed or i == 91  # all in capitals


def test_repetition_that_no_five_words_show_is_rejected(spark):
    names = [f"word{i}" for i in range(200)]
    phrases = " ".join(f"buy it now {name}" for name in names[:20])
    lines = "\n".join(f"{' '.join(names[3 * i:3 * i + 3])}\nRead more here" for i in range(20))
    prose = " ".join(names) + " buy it now"
    rows = spark.createDataFrame(list(enumerate([phrases, lines, prose])), "doc_id long, text string")
    found = by_id(quality.quality_rules(rows))
    assert not any(row.base_failed for row in found.values())
    assert [found[i].kept for i in range(3)] == [False, False, True]
    assert [row.doc_id for row in quality.keep_good(rows).collect()] == [2]


def test_encoding_equals_the_library_and_decodes(spark):
    codec = bpe.Codec(bpe.read_ranks(RANKS))
    spaces = " " * 600
    for text in ["", "it's 42 naïve  words", f"a{spaces}b", f"a{spaces}", f"{spaces}\nb", f"a\n{spaces}　 é"]:
        assert codec.encode(text) == codec.split.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()
    long = ("word, 12 " * 60_000) + " " * 100_000 + "x" * 300_000
    assert codec.decode(codec.encode(long)) == long.encode()
    encoded = bpe.encode_texts(documents(spark), RANKS)
    assert all(row.data == codec.decode(row.ids) for row in bpe.decode_ids(encoded, RANKS).collect())


def test_license_places(docs, texts):
    import re
    for i, row in by_id(licenses.scan_licenses(docs)).items():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[i] or "").lower())
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(found))
                  if found[k:k + len(phrase.split())] == phrase.split()]
        assert row.n_words == len(found) and row.n_base == len(places)
        assert row.first_word == min([k for k, _ in places], default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))


def license_labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.scan_licenses(docs))
    return [found[i].labels for i in range(len(texts))]


def test_repeated_words_count_once_for_a_license(spark):
    assert license_labels(spark, ["CC BY, CC BY", "CC BY-NC, CC BY", "cc by cc by cc by cc by"]) == [
        "cc-by", "cc-by,cc-by-nc", "cc-by"]


def test_short_names_are_read_to_their_end(spark):
    assert license_labels(spark, [
        "CC BY 4.0", "CC BY-NC 4.0", "CC BY-ND", "CC-BY-SA-4.0", "under CC BY-NC-SA 4.0", "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0", "BSD 3-Clause License", "it is CC0", "CC0",
        "Apache-2.0", "GPLv3 or GPL-2.0", "CC BY-NC-SA and CC BY-NC", "cc", "apache 2.4"]) == [
        "cc-by", "cc-by,cc-by-nc", "cc-by,cc-by-nd", "cc-by,cc-by-sa", "cc-by,cc-by-nc-sa", "cc-by,cc-by-nc-nd",
        "cc-by-nc-sa", "bsd", "cc0", "cc0", "apache", "gpl", "cc-by,cc-by-nc,cc-by-nc-sa", "", ""]


def test_later_clauses_alone_name_their_license(spark):
    warranty = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.'
    assert license_labels(spark, [
        warranty, f"{warranty} Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
        "either in source code form or as a compiled binary, for any purpose.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.',
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
        "The warranty of this kettle is void if the above notice is removed."]) == [
            "mit", "unlicense", "bsd", "apache", "gpl", ""]


def test_likelihood_base_and_held_out_gain(docs, texts):
    import zlib
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    count = Counter(word for i, text in texts.items() if not held[i] for word in [*words(text, lower=True), None])
    total, different = sum(count.values()), len(count)
    for i, row in by_id(likelihood.score_texts(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model"))).items():
        tokens = [*words(texts[i], lower=True), None]
        base = sum(math.log10((count[word] + 1) / (total + different + 1)) for word in tokens)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[i], len(tokens), total)
        assert row.n_known == sum(count[word] > 0 for word in tokens)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def test_lattice_sums_all_segmentations():
    lattice = likelihood.Lattice(["▁", "▁a", "a", "b", "ab"], np.array([5, 4, 3, 2, 1]))
    p = {name: math.exp(value) for name, value in lattice.pieces.items()}
    total = p["▁a"] * p["b"] + p["▁"] * p["ab"] + p["▁"] * p["a"] * p["b"]
    assert math.isclose(lattice.score("ab"), math.log(total))


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 50), ["a", "b", "c", None][min(i % 8, 3)]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.sampled_copies(docs).collect()
    size = {s: sum(r.size for r in got if r.source == s) for s in ("a", "b", "c", None)}
    assert all(r.size == r.doc_id % 50 and r.source_size == size[r.source] and 0 <= r.copies <= 3 for r in got)
    target = {r.source: r.target for r in got}
    assert math.isclose(sum(target.values()), sum(size.values())) and target["a"] == 3 * size["a"]
    for s in size:
        assert abs(sum(r.copies * r.size for r in got if r.source == s) - target[s]) < 0.02 * target[s] + 150
    again = {r.doc_id: r.copies for r in mixing.sampled_copies(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in got}
    assert mixing.mix_sources(docs).count() == sum(again.values())


def test_page_text():
    page = """<html><head><title>T</title></head><body><div class="top-menu"><a href=1>Home</a> <a href=2>News</a></div>
      <div><h2>A title</h2><p>The quick fox is in the garden &amp; it was there for all of the day with the others.</p>
      <p>Short &lt;one&gt;.<br>Next</p><script>if (a < b) { x("<p>no</p>") }</script></div>
      <div id="comments"><p>I think that this is the best of all and it was for me to be with it.</p></div></body>"""
    assert html_text.main_text(page) == (
        "A title\nThe quick fox is in the garden & it was there for all of the day with the others.\nShort <one>. Next")
    assert html_text.main_text(None) == html_text.main_text("<p") == ""
    assert html_text.main_text("<nav>Menu</nav><article><h1>T</h1><p><b>One<br><p>Two</article><footer>F</footer>") == "T\nOne\nTwo"


# Made-up pages: the article, comments that are longer, and a sidebar.
PROSE = "The quick fox is in the garden and it was there for all of the day with the others."
COMMENTS = "<div id='comments'>" + "<article><p>I think that this is the best of all and it was for me.</p></article>" * 9 + "</div>"
SIDEBAR = "<div class='sidebar'><p>All of the news that is in the world and with you on this day.</p></div>"


@pytest.mark.parametrize("wrapper", [
    "div class='site no-sidebar'", "div class='has-sidebar'", "div id='header-fixed'", "div class='page comments-open'", "form"])
@pytest.mark.parametrize("article", ["article", "main", "div"])
def test_layout_elements_around_a_page_keep_its_text(wrapper, article):
    inner = f"<nav>Menu</nav><{article}><p>{PROSE}</p><p>{PROSE}</p></{article}>{SIDEBAR}"
    end = wrapper.split()[0]
    expected = f"{PROSE}\n{PROSE}"
    assert html_text.main_text(f"<body><{wrapper}>{inner}{COMMENTS}</{end}><footer>F</footer></body>") == expected
    assert html_text.main_text(f"<body><{wrapper}>{inner}</{end}>{COMMENTS}</body>") == expected
    assert html_text.main_text(f"<body><form><{wrapper}>{inner}</{end}></form></body>") == expected


@pytest.mark.parametrize("sentence", [
    "Быстрая лиса весь день гуляла по саду вместе с другими зверями. ", "敏捷的狐狸整天和其他动物一起在花园里散步。"])
def test_pages_in_languages_without_listed_words_keep_their_text(sentence):
    text = (sentence * 5).strip()
    menu = "".join(f"<li><a href='/{i}'>{sentence}</a></li>" for i in range(5))
    assert html_text.main_text(f"<body><ul>{menu}</ul><div><p>{text}</p><p>{text}</p></div></body>") == f"{text}\n{text}"


@pytest.mark.parametrize("page", [
    "<body><div>{}</div><article><h3>Other story of the day</h3><p>A few words.</p></article></body>",
    "<html><head><title>T</title><meta charset=utf-8><p>{}</p>",
    "<body><canvas width=3><p>{}</p>", "<body><object data=x><div>{}</div>", "<iframe src=x /><p>{}</p>",
    '<body><p title="x>{}</p><p class="menu"><a href="y">Menu</a></p>', "<body><p title='it's'>{}</p>",
    '<p data-html="<b>no</b>" class="x">{}</p>'])
def test_broken_or_unusual_markup_costs_no_text(page):
    article = " ".join([PROSE] * 4)
    assert html_text.main_text(page.format(article)) == article


@pytest.mark.parametrize("element", ["<div class='ad'>", "<li>x", "<article>", "<aside>", "<canvas>", "<p title='x>", "<li>x</b></i>", "<a "])
def test_many_unclosed_elements_take_little_time(element):
    begin = time.process_time()
    html_text.main_text(element * 100_000 + f"<p>{PROSE}</p>")
    assert time.process_time() - begin < 10  # about a second; minutes if it grew with the square


def test_odd_and_empty_page_tables(spark):
    rows = spark.createDataFrame([(1, "u", f"<p>{PROSE * 3}</p>", "x"), (1, "u", f"<p>{PROSE * 3}</p>", "x"), (None, None, None, None),
                                  (2, "v", "", "y")], "page_id long, url string, html string, text string")
    assert [(r.page_id, r.url, r.text, r.n_chars) for r in html_text.extract_text(rows).collect()] == [
        (1, "u", PROSE * 3, len(PROSE * 3))] * 2 + [(None, None, "", 0), (2, "v", "", 0)]
    assert html_text.extract_text(rows.limit(0)).count() == 0


def test_fingerprints_follow_the_next_document(docs, texts):
    order = sorted(texts, reverse=True)
    got = by_id(spots.fingerprint_stability(docs))
    for i, following in zip(order, order[1:] + order[:1]):
        text = texts[i] or ""
        changed = text[:len(text) - len(text) // 2] + (texts[following] or "")[:len(text) // 2]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1 and (got[i].edited_fingerprint == got[i].fingerprint or changed != text)
    assert got[21].fingerprint == got[84].fingerprint


def test_audit_finds_changed_missing_and_added_records(spark):
    rows = [(f"a{i % 3}", i * 400_000, f"record {i}".encode()) for i in range(60)] + [("a1", None, b"placeless"), (None, 5, None)]
    schema = "archive string, start long, record binary"
    original = spark.createDataFrame(rows, schema)
    assert fixity.audit(original, original).count() == 0
    damaged = [*rows[:7], ("a1", rows[7][1], b"changed"), *rows[9:], ("a9", 3, b"new")]
    got = {(r.archive, r.start, r.finding) for r in fixity.audit(original, spark.createDataFrame(damaged, schema)).collect()}
    assert got == {("a1", rows[7][1], "changed"), (rows[8][0], rows[8][1], "missing"), ("a9", 3, "added")}


def test_odd_and_empty_tables_pass_every_operator(spark, docs):
    ranks, model = RANKS, os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    operators = [jaccard.near_duplicate_groups, repeats.repeat_digests, quality.quality_rules, licenses.scan_licenses,
                 mixing.sampled_copies, spots.fingerprint_stability, lambda d: bpe.encoding_digests(d, ranks),
                 lambda d: likelihood.score_texts(d, model)]
    odd = with_odd_ids(docs)
    for operator in operators:
        assert operator(odd).count() == odd.count()
        assert operator(docs.limit(0)).count() == 0


def test_stages_keep_the_columns(spark, docs):
    table = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, "")
        assert table.columns == docs.columns, name
        table = spark.createDataFrame(table.collect(), docs.schema)
    assert table.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, table, "").count() == table.count()
