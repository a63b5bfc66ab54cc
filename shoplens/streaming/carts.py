"""Products left in the cart, found while the activity log streams in.

A cart event waits for a purchase of the same user and product.  It is written, once, when
no purchase can settle it any more: when a row has arrived that lies further ahead than the
wait and the allowed lateness.  Carts that still wait, and purchases that an earlier cart event
may still follow, are all that is carried from batch to batch.

Files may come in another order.  A row is belated when its time lies so far back that what
belongs to it may have been forgotten: a belated cart event is held against the log of all
purchases, and belated purchases are kept for readers, who take them off the carts written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.times import epoch_micros, later_than, parse_duration_micros
from shoplens.streaming.sinks import newest_batch, previous_batch, read_batches, write_batch

EVENTS = ["is_cart", "user_id", "product_id", "cart_ts", "at"]


def _without_purchase(carts: DataFrame, purchases: DataFrame, wait: int) -> DataFrame:
    """Cart events that no purchase follows within ``wait`` microseconds."""
    c, p = carts.alias("c"), purchases.alias("p")
    return c.join(p, (F.col("c.user_id") == F.col("p.user_id")) & (F.col("c.product_id") == F.col("p.product_id"))
                  & F.col("p.at").between(F.col("c.at"), F.col("c.at") + wait), "left_anti")


def _cart_sink(path: str, wait: int, lateness: int):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = previous_batch(spark, f"{path}/open", batch_id)
        last_clock = None if before is None else before.agg(F.max("clock")).first()[0]
        rows = batch.groupBy(*EVENTS).agg(F.max("clock").alias("clock")).persist()
        try:
            newest = rows.agg(F.max("clock")).first()[0]
            clock = max((time for time in (last_clock, newest) if time is not None), default=0)
            new = rows.where(F.col("at").isNotNull()).select(*EVENTS)
            known = new if before is None else new.union(before.where(F.col("at").isNotNull()).select(*EVENTS))
            carts = known.where("is_cart").distinct()
            belated: Column = F.col("at") < (last_clock or 0) - lateness
            write_batch(new.where("not is_cart").withColumn("belated", belated), batch_id, f"{path}/purchases")
            waiting = _without_purchase(carts, known.where("not is_cart"), wait)
            if not new.where(belated & F.col("is_cart")).isEmpty():
                waiting = _without_purchase(waiting, read_batches(spark, f"{path}/purchases"), wait)
            waiting.persist()
            over = F.col("at") < clock - wait - lateness
            write_batch(waiting.where(over).select("user_id", "product_id", "cart_ts", "at"), batch_id, f"{path}/abandoned")
            recent = known.where(~F.col("is_cart") & (F.col("at") >= clock - lateness)).distinct()
            # A row without an event keeps the clock when nothing is carried on.
            clock_row = spark.range(1).select(F.lit(clock).cast("long").alias("clock"))
            write_batch(waiting.where(~over).union(recent).unionByName(clock_row, allowMissingColumns=True),
                        batch_id, f"{path}/open")
            waiting.unpersist()
        finally:
            rows.unpersist()
    return sink


def start_abandoned_carts(activity_stream: DataFrame, sink_path: str, checkpoint: str, wait: str = "2 HOURS",
                          lateness: str = "2 HOURS", available_now: bool = True) -> StreamingQuery:
    """Write each cart event that no purchase of the same user and product follows within ``wait``.

    Labels count exactly as written.  Rows without user, product or time are ignored, and so are
    those that arrived more than ``lateness`` after their time; they only move the clock on.
    """
    allowed = parse_duration_micros(lateness)
    counts = (F.col("activity_type").isin("add_to_cart", "purchase") & F.col("user_id").isNotNull()
              & F.col("product_id").isNotNull() & ~later_than("arrived_ts", "activity_ts", allowed))
    # Rows that don't count all become the same empty event.
    kept = {"is_cart": F.col("activity_type") == "add_to_cart", "user_id": F.col("user_id"),
            "product_id": F.col("product_id"), "cart_ts": F.col("activity_ts"), "at": epoch_micros("activity_ts")}
    events = activity_stream.select(*[F.when(counts, value).alias(name) for name, value in kept.items()],
                                    epoch_micros("arrived_ts").alias("clock"))
    writer = (events.writeStream.foreachBatch(_cart_sink(sink_path, parse_duration_micros(wait), allowed))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def abandoned_carts_table(spark: SparkSession, sink_path: str, wait: str = "2 HOURS") -> DataFrame:
    """All abandoned carts so far; those still waiting count as abandoned."""
    columns = ["user_id", "product_id", "cart_ts", "at"]
    waiting = newest_batch(spark, f"{sink_path}/open").where("is_cart")
    carts = read_batches(spark, f"{sink_path}/abandoned").select(*columns).union(waiting.select(*columns))
    belated = read_batches(spark, f"{sink_path}/purchases").where("belated")
    return _without_purchase(carts, belated, parse_duration_micros(wait)).drop("at").distinct()


ABANDONED_CARTS_SQL = """
WITH e AS (SELECT DISTINCT user_id, product_id, activity_type, activity_ts FROM activity_log
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND arrived_ts <= activity_ts + INTERVAL 2 HOUR)
SELECT user_id, product_id, activity_ts AS cart_ts FROM e c
WHERE activity_type = 'add_to_cart' AND NOT EXISTS (
  SELECT 1 FROM e p WHERE p.activity_type = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
    AND p.activity_ts BETWEEN c.activity_ts AND c.activity_ts + INTERVAL 2 HOUR)"""
