"""Small tables made up for the tests, with nulls, empty and repeated texts and clashing column names."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, spans string, n_words string"


def prose(seed: int, n: int) -> list[str]:
    """Invented words: many different ones, and some common ones in between."""
    draw = random.Random(seed)
    return [draw.choice(["the", "of", "and", "is"]) if draw.random() < 0.3 else
            "".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 7))) for _ in range(n)]


def documents(spark):
    texts = [" ".join(prose(seed, 60 + 17 * seed)) for seed in range(12)]
    changed = texts[5].split()
    changed[40] = "Other"
    passage = " ".join(prose(99, 60))
    texts += [texts[3], texts[3].upper(), " ".join(changed), None, "", " \n\t ", "one two", "one two", "ONE two\n",
              f"{texts[1]} {passage} end", f"{passage}\n{texts[2]}", "x" * 50_000, "word " * 3000,
              "näive Text\nnäive Text\nMIT License, CC BY 4.0 and Apache\nLicense "]
    rows = [(i * 7 % 101, text, "en", ["b", "a", None, "c"][i % 4], len(text or ""), i, "x", "y")
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def with_odd_ids(docs):
    """The same rows twice, and once more without ids, sources and texts in part."""
    from pyspark.sql import functions as F
    none = docs.withColumn("doc_id", F.lit(None).cast("long")).withColumn("source", F.lit(None).cast("string"))
    return docs.union(docs).union(none)


def words(text, lower=False):
    text = text or ""
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text)
