"""Changelog tables written from ``foreachBatch``.

Each micro-batch writes its changed rows below ``<path>/batch_id=<id>/`` in a
folder of its own attempt, so a re-run batch (after a failure) never overwrites
or deletes files; a re-run writes the same rows again, and readers take one value
per key from the latest batch, so repeats cannot double count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append one micro-batch's rows to the changelog at ``path``."""
    batch.write.mode("errorifexists").parquet(f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def finished_writes(spark: SparkSession, path: str, number: int | None = None) -> dict[int, str]:
    """The folder of one complete write per batch, or of batch ``number`` alone.

    A write that stopped half way left no success marker and is passed over.
    """
    jvm = spark.sparkContext._jvm
    batch = "*" if number is None else number
    marks = jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id={batch}/attempt=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return {int(x.getPath().getParent().getParent().getName().split("=")[1]): x.getPath().getParent().toString()
            for x in found}


def read_batches(spark: SparkSession, path: str, after: int = -1) -> DataFrame | None:
    """The rows of all batches ``after`` one, each batch once, with their ``batch_id``."""
    folders = [folder for number, folder in sorted(finished_writes(spark, path).items()) if number > after]
    return spark.read.option("basePath", path).parquet(*folders) if folders else None


def newest_batch(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the newest completely written batch; only that batch's folder is read."""
    folders = finished_writes(spark, path)
    return spark.read.parquet(folders[max(folders)]) if folders else None


def previous_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows of the batch before ``batch_id``, whose folder is found without listing the others."""
    folders = finished_writes(spark, path, batch_id - 1)
    return spark.read.parquet(folders[batch_id - 1]) if folders else None


#: A snapshot of all current values is written after so many batches.
SNAPSHOT_EVERY = 50


def write_changes(batch: DataFrame, batch_id: int, path: str, keys: list[str], values: list[str]) -> None:
    """Append changed keys to the changelog, and at times a snapshot, so that readers need few batches."""
    write_batch(batch, batch_id, f"{path}/changes")
    if (batch_id + 1) % SNAPSHOT_EVERY == 0:
        write_batch(latest_values(batch.sparkSession, path, keys, values), batch_id, f"{path}/snapshots")


def latest_values(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The current row of every key: from the newest snapshot and the batches after it."""
    snapshots = finished_writes(spark, f"{path}/snapshots")
    newest = max(snapshots, default=-1)
    log = read_batches(spark, f"{path}/changes", after=newest)
    if snapshots:
        snapshot = spark.read.parquet(snapshots[newest]).withColumn("batch_id", F.lit(newest))
        log = snapshot if log is None else log.unionByName(snapshot, allowMissingColumns=True)
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return (log.groupBy(*keys).agg(latest.alias("v"))
            .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (a driver-side metadata call)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
