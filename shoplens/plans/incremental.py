"""Incremental maintenance: merging new batches into stored tables instead of
recomputing them, and ingesting newly landed feed files exactly once."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType, LongType, StringType, StructField, StructType,
)

from shoplens.operators.catalog import CATALOG_COLUMNS, product_price_history
from shoplens.plans.tables import commit_generation, latest_generation, read_current
from shoplens.schemas import PRODUCTS
from shoplens.sources import feeds
from shoplens.streaming.sinks import path_exists

# ------------------------------------------------------------- catalog upsert


def merge_catalog_batch(spark: SparkSession, target: str, batch: DataFrame) -> int:
    """Merge catalog feed entries into the current-catalog table at ``target``.

    The table is created when absent.  An entry replaces its product's stored row
    when its ``catalog_row`` is larger and is inserted when the product is new;
    the merge is a max over catalog_row, so batch sizes and order do not matter and
    merging a batch twice changes nothing.
    """
    incoming = batch.select(*CATALOG_COLUMNS)
    current = read_current(spark, target, PRODUCTS)
    both = incoming if current is None else current.unionByName(incoming)
    latest = F.max_by(F.struct(*CATALOG_COLUMNS[1:]), F.col("catalog_row"))
    merged = (both.groupBy("product_id").agg(latest.alias("e"))
              .select("product_id", *[F.col(f"e.{c}").alias(c) for c in CATALOG_COLUMNS[1:]]))
    return commit_generation(spark, target, merged, {"kind": "catalog_merge"})


def current_catalog_table(spark: SparkSession, target: str) -> DataFrame:
    """The current-catalog table as of its latest merge."""
    return read_current(spark, target, PRODUCTS)


# -------------------------------------------------------------- price history

def extend_price_history(spark: SparkSession, target: str, entries: DataFrame) -> int:
    """Add catalog feed entries to the price-history table at ``target``.

    Only products named by the new entries are re-versioned; the rows of all other
    products are carried over unchanged.  Entries already in the history (same
    catalog_row) are not added twice.
    """
    new = entries.select("product_id", "catalog_row", "price", "product_category")
    k, _ = latest_generation(spark, target)
    if k is None:
        history = product_price_history(new.dropDuplicates(["catalog_row"]))
    else:
        stored = read_current(spark, target)
        touched = new.select("product_id").distinct()
        kept = stored.join(touched, "product_id", "left_anti")
        base = (stored.join(touched, "product_id", "left_semi")
                .select("product_id", "catalog_row", "price", "product_category")
                .unionByName(new).dropDuplicates(["catalog_row"]))
        history = kept.unionByName(product_price_history(base))
    return commit_generation(spark, target, history, {"kind": "price_history"})


def price_history_table(spark: SparkSession, target: str) -> DataFrame:
    """The price-history table as of its latest extension."""
    return read_current(spark, target)


# ------------------------------------------------------ revenue totals, merged

# Sums per batch of arrival time, category and product.
BATCH_SUMS_SCHEMA = StructType([
    StructField("batch", LongType()),
    StructField("product_category", StringType()),
    StructField("product_id", StringType()),
    StructField("total_revenue", DecimalType(28, 2)),
    StructField("transactions", LongType()),
])


def update_revenue_totals(spark: SparkSession, target: str, sales: DataFrame,
                          batch_days: int = 30, max_batches: int | None = None) -> int:
    """Merge the sales that arrived since the last run into the sums at ``target``.

    Sums are kept per batch, a ``batch_days``-long range of ``arrived_ts`` aligned to the
    epoch.  Sales may still arrive in the newest stored batch, so it is computed again from
    ``sales``, which must hold all of that batch so far; earlier batches stay as they are.
    A stopped run changes nothing.  All batches of a run take one pass over its sales.
    Returns the number of batches computed, 0 when no sale has arrived since.
    """
    _, note = latest_generation(spark, target)
    days = note.get("batch_days", batch_days)
    day = F.datediff(F.col("arrived_ts").cast("date"), F.lit("1970-01-01").cast("date"))
    batch = F.floor(day / days).cast("bigint")
    fresh = sales.withColumn("batch", batch).where(F.col("batch") >= note.get("newest", -2**62))
    arrived = {row["batch"]: row["n"] for row in
               fresh.groupBy("batch").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row per batch
    numbers = sorted(arrived)
    if numbers and numbers[0] == note.get("newest") and arrived[numbers[0]] == note["rows"]:
        numbers = numbers[1:]
    if max_batches is not None:
        numbers = numbers[:max_batches]
    if not numbers:
        return 0
    sums = (fresh.where(F.col("batch").between(numbers[0], numbers[-1])
                        & F.col("product_category").isNotNull() & F.col("product_id").isNotNull()
                        & F.col("revenue").isNotNull())
            .groupBy("batch", "product_category", "product_id")
            .agg(F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
                 F.count(F.lit(1)).alias("transactions")))
    current = read_current(spark, target, BATCH_SUMS_SCHEMA)
    if current is not None:
        sums = current.where(F.col("batch") < numbers[0]).unionByName(sums)
    commit_generation(spark, target, sums, {
        "kind": "revenue_batches", "batch_days": days, "newest": numbers[-1], "rows": arrived[numbers[-1]],
        "high": (EPOCH + dt.timedelta(days=days * (numbers[-1] + 1))).isoformat()})
    return len(numbers)


EPOCH = dt.datetime(1970, 1, 1)


def revenue_totals_table(spark: SparkSession, target: str) -> DataFrame:
    """The revenue totals over all merged batches; empty before the first."""
    sums = read_current(spark, target, BATCH_SUMS_SCHEMA)
    if sums is None:
        sums = spark.createDataFrame([], BATCH_SUMS_SCHEMA)
    return (sums.groupBy("product_category", "product_id")
            .agg(F.sum("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
                 F.sum("transactions").cast("bigint").alias("transactions"))
            .withColumn("avg_revenue", F.col("total_revenue").cast("double") / F.col("transactions")))


# ------------------------------------------------------------ file ingestion

LEDGER_SCHEMA = StructType([StructField("file_name", StringType())])


def _ledger(spark: SparkSession, target: str) -> DataFrame | None:
    ledger = f"{target}/ledger"
    if not path_exists(spark, ledger):
        return None
    return spark.read.option("basePath", ledger).parquet(f"{ledger}/run=*")


def ingest_landed_files(spark: SparkSession, lines: DataFrame, target: str, feed: str,
                        parse, quarantine=None) -> str | None:
    """Ingest the files of ``feed`` that are not yet in the ledger at ``target``.

    Parsed rows go to ``<target>/rows/run=<id>/`` (and rejected lines to
    ``<target>/quarantine/run=<id>/``); only then are the run's file names written
    to ``<target>/ledger/run=<id>/``.  Readers see the rows of ledger runs only,
    so a run that stops before its ledger entry leaves no visible rows and its
    files are ingested again by the next run: each file counts exactly once.
    Returns the run id, or None when no file was new.
    """
    landed = feeds.feed_lines(lines, feed)
    done = _ledger(spark, target)
    if done is not None:
        landed = landed.join(done.select("file_name").distinct(), "file_name", "left_anti")
    files = landed.select("file_name").distinct()
    if files.isEmpty():
        return None
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    parse(landed).write.mode("errorifexists").parquet(f"{target}/rows/run={run}")
    if quarantine is not None:
        quarantine(landed).write.mode("errorifexists").parquet(f"{target}/quarantine/run={run}")
    files.write.mode("errorifexists").parquet(f"{target}/ledger/run={run}")
    return run


def ingested_table(spark: SparkSession, target: str, part: str = "rows",
                   schema: StructType | None = None) -> DataFrame:
    """Rows of committed runs only; before the first run, an empty table with ``schema``.  The run list grows by one row per run;
    adaptive execution broadcasts it while it is small."""
    if schema is not None and _ledger(spark, target) is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.option("basePath", f"{target}/{part}").parquet(f"{target}/{part}/run=*")
    runs = _ledger(spark, target).select("run").distinct()
    return rows.join(runs, "run", "left_semi").drop("run")


def ingest_activity_files(spark: SparkSession, lines: DataFrame, target: str) -> str | None:
    """Ingest newly landed activity feed files into the typed activity table."""
    return ingest_landed_files(spark, lines, target, feeds.ACTIVITY_FEED, feeds.read_user_activity)


def sales_quarantine(lines: DataFrame) -> DataFrame:
    """Sales feed lines that are not headers and have not exactly seven fields."""
    from shoplens.functions.fields import comma_fields
    return (lines.where(~F.col("line").contains("TransactionID")
                        & (F.size(comma_fields("line")) != feeds.SALES_FIELDS))
            .select("file_name", "line_no", "line"))


def ingest_sales_files(spark: SparkSession, lines: DataFrame, target: str) -> str | None:
    """Ingest newly landed sales feed files into the typed sales table, with a
    quarantine of malformed lines."""
    return ingest_landed_files(spark, lines, target, feeds.SALES_FEED, feeds.read_transactions,
                               sales_quarantine)
