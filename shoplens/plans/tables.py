"""Tables kept up to date across runs.

A maintained table lives in a folder of *generations*: each change writes the
complete new table to a folder of its own, ``<path>/generation=<k>-<attempt>/``,
and then ``<path>/commits/<k>.json``, which names that folder and notes what the
change covered.  Readers use the latest committed generation, so a run that stops
half way leaves the table as it was; its folder is never committed, and a retry
writes a fresh folder.  Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_generations(spark: SparkSession, path: str) -> dict[int, dict]:
    """Committed generation numbers of the table at ``path`` with their notes."""
    fs, commits = _fs(spark, f"{path}/commits")
    if not fs.exists(commits):
        return {}
    found = {}
    for status in fs.listStatus(commits):
        name = status.getPath().getName()
        if name.endswith(".json"):
            stream = fs.open(status.getPath())
            try:
                reader = spark.sparkContext._jvm.java.io.BufferedReader(
                    spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
                note = json.loads(reader.readLine() or "{}")
                if "folder" in note:
                    found[int(name[:-5])] = note
            finally:
                stream.close()
    return found


def latest_generation(spark: SparkSession, path: str) -> tuple[int | None, dict]:
    """The newest committed generation number and its note, or (None, {})."""
    gens = committed_generations(spark, path)
    if not gens:
        return None, {}
    k = max(gens)
    return k, gens[k]


def generation_path(spark: SparkSession, path: str, k: int) -> str:
    """Folder of committed generation ``k``."""
    return f"{path}/{committed_generations(spark, path)[k]['folder']}"


def read_generation(spark: SparkSession, path: str, k: int, schema=None) -> DataFrame:
    """Committed generation ``k`` of the table at ``path``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(generation_path(spark, path, k))


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The latest committed generation, or None when the table has none yet."""
    k, _ = latest_generation(spark, path)
    return None if k is None else read_generation(spark, path, k, schema)


def _next_number(spark: SparkSession, path: str) -> int:
    """One more than the largest number in use, complete or not."""
    fs, commits = _fs(spark, f"{path}/commits")
    names = [x.getPath().getName() for x in fs.listStatus(commits)] if fs.exists(commits) else []
    return max([int(name[:-5]) for name in names if name.endswith(".json")], default=-1) + 1


def commit_generation(spark: SparkSession, path: str, df: DataFrame, note: dict | None = None) -> int:
    """Write ``df`` as the next generation and mark it committed."""
    nxt = _next_number(spark, path)
    folder = f"generation={nxt:08d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(f"{path}/{folder}")
    # The note gets its name only when it is complete, so a stop leaves no half of one.
    fs, draft = _fs(spark, f"{path}/commits/{nxt:08d}-{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps({**(note or {}), "folder": folder}).encode("utf-8")))
    finally:
        out.close()
    marker = _fs(spark, f"{path}/commits/{nxt:08d}.json")[1]
    if not fs.rename(draft, marker):
        raise RuntimeError(f"another run has committed generation {nxt} of {path}")
    return nxt
