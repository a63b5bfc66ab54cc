"""License mentions in whole texts, found by diagonal voting.

All rolling word pairs of every text are joined with the word pairs of short license
phrases and notices.  A pair at word ``i`` of a text that is pair ``j`` of a template votes
for the diagonal ``i - j``.  A phrase that stands in the text unbroken gets a vote from each
of its pairs on one diagonal; a notice with words added or left out votes on diagonals next
to each other, which are merged.  A label needs a span that holds enough of its template;
a pair of the template that a span has several times counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tokens import LETTER_BYTE, LOWER, Texts, grams, pieces

#: Phrases that must stand word for word, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further names that must stand word for word.  Where several begin at one place, the longest names
#: the license, so that each condition of a Creative Commons name counts.
NAMES = {
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "cc0": "cc0",
    "apache 2 0": "apache",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gpl 2 0": "gpl",
    "gpl 3 0": "gpl",
    "gplv2": "gpl",
    "gplv3": "gpl",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "mpl 2 0": "mpl",
}
#: Openings and later clauses of license notices, in which a few words may differ.
NOTICES = [
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is "
               "distributed on an as is basis without warranties or conditions of any kind"),
    ("apache", "see the license for the specific language governing permissions and limitations under the license"),
    ("apache", "you may reproduce and distribute copies of the work or derivative works thereof in any medium with or "
               "without modifications and in source or object form"),
    ("mit", "to deal in the software without restriction including without limitation the rights to use copy modify "
            "merge publish distribute sublicense and or sell copies of the software"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the software"),
    ("mit", "in no event shall the authors or copyright holders be liable for any claim damages or other liability"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the "
            "following disclaimer"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
            "following disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
            "promote products derived from this software without specific prior written permission"),
    ("bsd", "this software is provided by the copyright holders and contributors as is and any express or implied "
            "warranties including but not limited to the implied warranties of merchantability"),
    ("bsd", "in no event shall the copyright holder or contributors be liable for any direct indirect incidental "
            "special exemplary or consequential damages"),
    ("mpl", "covered software is provided under this license on an as is basis without warranty of any kind either "
            "expressed implied or statutory"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("isc", "the software is provided as is and the author disclaims all warranties with regard to this software"),
    ("cc-by", "you must give appropriate credit provide a link to the license and indicate if changes were made"),
    ("cc-by-nc", "you may not use the material for commercial purposes"),
    ("cc-by-nd", "if you remix transform or build upon the material you may not distribute the modified material"),
    ("cc-by-sa", "if you remix transform or build upon the material you must distribute your contributions under the "
                 "same license as the original"),
    ("cc0", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders "
            "all of affirmer s copyright and related rights"),
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software either in source "
                  "code form or as a compiled binary for any purpose"),
    ("unlicense", "we make this dedication for the benefit of the public at large and to the detriment of our heirs "
                  "and successors"),
]
#: Clauses that other licenses have too: they give their usual license's label to texts without another one.
SHARED = [
    ("gpl", "this program is distributed in the hope that it will be useful but without any warranty without even the "
            "implied warranty of merchantability or fitness for a particular purpose"),
    ("mit", "the software is provided as is without warranty of any kind express or implied"),
]
#: Words in a row that are hashed together; a name of one word is hashed alone.
PAIR = 2
#: Diagonals this far apart are merged: so many words may be missing or added between two votes.
SHIFT = 2
#: Share of a notice's pairs that a span must hold.
LEAST_SHARE = 0.75

#: Stands first in every text's list, so that texts without a mention keep a row.
_TEXT_ITSELF = -1


_SINGLE = np.sort(Texts(pa.array([name for name in NAMES if " " not in name]), LOWER, LETTER_BYTE).hashes())


def _keys(texts: Texts) -> np.ndarray:
    """A key for each word: of the word alone if it is a name, else of the pair that it begins."""
    hashes = texts.hashes()
    keys = np.append(grams(hashes, PAIR), np.zeros(min(1, len(hashes)), np.uint64))
    keys[texts.last[texts.last > texts.first] - 1] = 0  # no pair goes on in the next text
    return np.where(np.isin(hashes, _SINGLE), hashes, keys).view(np.int64)


def template_pairs() -> list[tuple[int, int, int, int, str, bool, bool, bool]]:
    """(key, template, place, number of keys, label, whether it is a phrase, word for word, shared)."""
    templates = [(label, phrase, True, True, False) for phrase, label in PHRASES.items()]
    templates += [(label, name, False, True, False) for name, label in NAMES.items()]
    templates += [(label, notice, False, False, False) for label, notice in NOTICES]
    templates += [(label, clause, False, False, True) for label, clause in SHARED]
    rows = [(_TEXT_ITSELF, _TEXT_ITSELF, 0, 1, None, False, False, False)]
    for number, (label, text, *kind) in enumerate(templates):
        keys = _keys(Texts(pa.array([text]), LOWER, LETTER_BYTE))
        keys = keys[keys != 0]
        rows += [(int(key), number, place, len(keys), label, *kind) for place, key in enumerate(keys)]
    return rows


def _paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            texts = Texts(piece.column("text"), LOWER, LETTER_BYTE)
            # The keys of a text, behind one mark for the text itself.
            values = np.insert(_keys(texts), texts.first, _TEXT_ITSELF)
            offsets = np.append(texts.first, len(texts.starts)) + np.arange(len(texts) + 1)
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), piece.column("doc_id"), pa.array(texts.last - texts.first),
                 pa.ListArray.from_arrays(offsets.astype(np.int32), values)],
                ["row", "doc_id", "n_words", "pairs"])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License mentions of every row of ``documents`` (doc_id, text).

    ``n_base`` counts all places of the phrases, ``labels`` adds the names and notices,
    or the shared clauses if there is nothing else,
    and ``score`` is the largest share of a template found in one span.  A null or empty text
    has no words and no mentions; repeated rows are scanned each; further columns are ignored.
    """
    templates = documents.sparkSession.createDataFrame(
        template_pairs(), "pair long, template int, place int, size int, label string, phrase boolean, exact boolean, shared boolean")
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                             F.col("text").cast("binary").alias("text"))
    text = ("row", "doc_id", "n_words")
    template = ("template", "label", "phrase", "exact", "shared", "size")
    votes = (
        texts.mapInArrow(_paired, "row long, doc_id long, n_words long, pairs array<long>")
        .select(*text, F.posexplode("pairs").alias("at", "pair"))
        .join(F.broadcast(templates), "pair")  # as long as the constants above
        .groupBy(*text, *template,
                 (F.col("at") - 1 - F.col("place")).alias("diagonal"))
        .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("places")))  # one bit for each place of the template

    in_order = Window.partitionBy(*text, "template").orderBy("diagonal")
    begins = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > SHIFT, F.lit(True))
    spans = (votes.withColumn("span", F.sum(begins.cast("int")).over(in_order))
             .groupBy(*text, *template, "span")
             .agg(F.bit_or("places").alias("places"), F.min("diagonal").alias("start"))
             .withColumn("share", F.bit_count("places") / F.col("size")))
    verified = F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE)
    base = F.col("phrase") & verified
    longest = F.max(F.when(verified & F.col("exact"), F.col("size"))).over(Window.partitionBy(*text, "exact", "start"))
    spans = spans.withColumn("within_longer", F.col("exact") & (F.col("size") < longest))
    named = verified & (base | ~F.coalesce("within_longer", F.lit(False)))
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return (
        spans.groupBy(*text)
        .agg(F.count_if(base).alias("n_base"),
             F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
             F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
             joined(base).alias("base_labels"),
             F.coalesce(F.nullif(joined(named & ~F.col("shared")), F.lit("")), joined(named)).alias("labels"),
             F.coalesce(F.max(F.when(verified & F.col("label").isNotNull(), F.col("share"))), F.lit(0.0)).alias("score"))
        .drop("row"))
