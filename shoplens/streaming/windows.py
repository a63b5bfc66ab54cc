"""Event-time windows over the activity and sales streams.

A row belongs to the one-hour window holding its event time.  It counts when it arrived no later
than the window's end plus ``lateness``; otherwise it is late.  That rule depends only on the row.

A window closes, and is written once, when a row arrives that would be late for it.  Rows that
count but are read after that, because files came in another order, are written as corrections.
Readers add up closed windows, corrections and the windows that are still open, so nothing is lost
in any order of files.  Only the open windows are carried from batch to batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.activity import is_interaction, is_purchase
from shoplens.functions.times import hour_start, later_than, parse_duration_micros
from shoplens.streaming.sinks import newest_batch, previous_batch, read_batches, write_batch


HOUR_MICROS = 3600 * 1_000_000


def _window_start(ts: str):
    return hour_start(ts)


def _is_late(ts: str, lateness: str):
    """Arrived more than ``lateness`` after the end of the row's one-hour window."""
    return later_than("arrived_ts", _window_start(ts), HOUR_MICROS + parse_duration_micros(lateness))


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool, mode: str = "update"):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(sink) if callable(sink) else writer.format("parquet").option("path", sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _window_sink(path: str, keys: list[str], values: list[str], lateness: str):
    """A sink that adds ``values`` up per window and writes each window when it closes."""
    allowed = HOUR_MICROS + parse_duration_micros(lateness)

    def closed(clock):
        return F.lit(False) if clock is None else later_than(F.lit(clock), "window_start", allowed)

    def added_up(rows: DataFrame) -> DataFrame:
        types = dict(rows.dtypes)
        return rows.groupBy(*keys).agg(*[F.sum(value).cast(types[value]).alias(value) for value in values])

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = previous_batch(spark, f"{path}/open", batch_id)
        last_clock = None if before is None else before.agg(F.max("clock")).first()[0]
        rows = (batch.groupBy(*keys, "counts").agg(*[F.sum(value).alias(value) for value in values],
                                                   F.max("arrived_ts").alias("clock")).persist())
        try:
            newest = rows.agg(F.max("clock")).first()[0]
            clock = max((time for time in (last_clock, newest) if time is not None), default=None)
            new = rows.where("counts").select(*keys, *values)
            still_open = new.where(~closed(last_clock))
            if before is not None:
                still_open = still_open.union(before.where(F.col("window_start").isNotNull()).select(*keys, *values))
            still_open = added_up(still_open)
            written = still_open.where(closed(clock)).withColumn("correction", F.lit(False))
            write_batch(written.union(new.where(closed(last_clock)).withColumn("correction", F.lit(True))),
                        batch_id, f"{path}/closed")
            # A row without a window keeps the clock when no window is open.
            clock_row = spark.range(1).select(F.lit(clock).cast("timestamp_ntz").alias("clock"))
            write_batch(still_open.where(~closed(clock)).unionByName(clock_row, allowMissingColumns=True),
                        batch_id, f"{path}/open")
        finally:
            rows.unpersist()
    return sink


def _window_totals(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Closed windows with their corrections, and the windows still open."""
    rows = read_batches(spark, f"{path}/closed").select(*keys, *values)
    types = dict(rows.dtypes)
    still_open = newest_batch(spark, f"{path}/open").where(F.col("window_start").isNotNull())
    return (rows.union(still_open.select(*keys, *values)).groupBy(*keys)
            .agg(*[F.sum(value).cast(types[value]).alias(value) for value in values]))


ACTIVITY_VALUES = ["events", "interactions", "purchases"]
SALES_KEYS, SALES_VALUES = ["product_category", "window_start"], ["sales", "revenue"]


def start_windowed_activity_counts(activity_stream: DataFrame, sink_path: str, late_path: str,
                                   checkpoint: str, lateness: str = "2 HOURS",
                                   available_now: bool = True) -> list[StreamingQuery]:
    """Count activity per one-hour window; late rows go to a quarantine table.

    Two queries share the source: the window counts (each window written when it closes)
    and the late rows (appended to ``late_path``).
    """
    timed = (activity_stream.where(F.col("activity_ts").isNotNull())
             .withColumn("window_start", _window_start("activity_ts")))
    late = _is_late("activity_ts", lateness)
    counted = timed.select("window_start", "arrived_ts", (~late).alias("counts"), F.lit(1).cast("long").alias("events"),
                           is_interaction().cast("long").alias("interactions"),
                           is_purchase().cast("long").alias("purchases"))
    return [
        _start(counted, _window_sink(sink_path, ["window_start"], ACTIVITY_VALUES, lateness),
               f"{checkpoint}/counts", available_now),
        _start(timed.where(late), late_path, f"{checkpoint}/late", available_now, mode="append"),
    ]


def windowed_activity_counts_table(spark: SparkSession, sink_path: str, late_path: str) -> DataFrame:
    """Counted and late rows per window."""
    from shoplens.schemas import ACTIVITY_LOG
    from pyspark.sql.types import StructField, TimestampNTZType, StructType
    counts = _window_totals(spark, sink_path, ["window_start"], ACTIVITY_VALUES)
    late_schema = StructType(ACTIVITY_LOG.fields + [StructField("window_start", TimestampNTZType())])
    late = (spark.read.schema(late_schema).parquet(late_path)
            .groupBy("window_start").agg(F.count(F.lit(1)).alias("late_rows")))
    zero = F.lit(0).cast("bigint")
    return (counts.join(late, "window_start", "full")
            .select("window_start", *[F.coalesce(value, zero).alias(value) for value in [*ACTIVITY_VALUES, "late_rows"]]))


def start_windowed_category_sales(sales_stream: DataFrame, sink_path: str, checkpoint: str,
                                  lateness: str = "2 HOURS",
                                  available_now: bool = True) -> StreamingQuery:
    """Sales count and revenue per (category, one-hour window); late rows dropped."""
    counted = (sales_stream.where(F.col("transaction_ts").isNotNull() & F.col("product_category").isNotNull())
               .select("product_category", _window_start("transaction_ts").alias("window_start"), "arrived_ts",
                       (~_is_late("transaction_ts", lateness)).alias("counts"),
                       F.lit(1).cast("long").alias("sales"), "revenue"))
    return _start(counted, _window_sink(sink_path, SALES_KEYS, SALES_VALUES, lateness), checkpoint, available_now)


def windowed_category_sales_table(spark: SparkSession, sink_path: str) -> DataFrame:
    """Sales and revenue per (category, window)."""
    return _window_totals(spark, sink_path, SALES_KEYS, SALES_VALUES)


WINDOWED_ACTIVITY_COUNTS_SQL = """
WITH r AS (
  SELECT date_trunc('hour', activity_ts) AS window_start, activity_type,
         arrived_ts > date_trunc('hour', activity_ts) + INTERVAL 3 HOUR AS late
  FROM activity_log WHERE activity_ts IS NOT NULL)
SELECT window_start,
       count(*) FILTER (WHERE NOT late) AS events,
       count(*) FILTER (WHERE NOT late AND activity_type IN ('browse', 'add_to_cart')) AS interactions,
       count(*) FILTER (WHERE NOT late AND activity_type = 'purchase') AS purchases,
       count(*) FILTER (WHERE late) AS late_rows
FROM r GROUP BY 1"""

WINDOWED_CATEGORY_SALES_SQL = """
SELECT product_category, date_trunc('hour', transaction_ts) AS window_start, count(*) AS sales,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM shop_transactions
WHERE transaction_ts IS NOT NULL AND product_category IS NOT NULL
  AND arrived_ts <= date_trunc('hour', transaction_ts) + INTERVAL 3 HOUR
GROUP BY 1, 2"""


def late_sale_rows(sales_stream: DataFrame, lateness: str = "1 HOUR") -> DataFrame:
    """Sale rows that reached the table more than ``lateness`` after the sale, with
    the whole seconds of delay.  Each row is judged on its own, so no state is kept."""
    from shoplens.functions.times import seconds_between
    late = later_than("arrived_ts", "transaction_ts", parse_duration_micros(lateness))
    return (sales_stream.where(F.col("transaction_ts").isNotNull() & late)
            .withColumn("delay_seconds", seconds_between("transaction_ts", "arrived_ts")))


def start_late_sale_quarantine(sales_stream: DataFrame, sink_path: str, checkpoint: str,
                               lateness: str = "1 HOUR", available_now: bool = True) -> StreamingQuery:
    """Append late sale rows to a Parquet quarantine table as they arrive.  The
    file sink records its commits, so each row is written exactly once."""
    return _start(late_sale_rows(sales_stream, lateness), sink_path, checkpoint, available_now, mode="append")


def late_sale_quarantine_table(spark: SparkSession, sink_path: str) -> DataFrame:
    """The late sale rows written by the quarantine stream."""
    from pyspark.sql.types import LongType, StructField, StructType
    from shoplens.schemas import SHOP_TRANSACTIONS
    schema = StructType(SHOP_TRANSACTIONS.fields + [StructField("delay_seconds", LongType())])
    return spark.read.schema(schema).parquet(sink_path)
