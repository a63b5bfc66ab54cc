"""Running counts over the activity and sales streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.activity import INTERACTION, PURCHASE, activity_class
from shoplens.streaming.sinks import latest_values, newest_batch, previous_batch, write_batch, write_changes

# Keys and values of each changelog.
USER_COUNTS = ["user_id"], ["interactions"]
CATEGORY_HOURS = ["product_category", "hour"], ["purchases"]
PRODUCT_STATE = ["product_id"], ["interactions", "purchases", "product_category"]


def _start(updates: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (updates.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------ user counts

def user_count_updates(activity_stream: DataFrame) -> DataFrame:
    """Running rows per non-null user, of any type; no lateness cut-off."""
    return (activity_stream.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("interactions")))


def start_user_interaction_counts(activity_stream: DataFrame, sink_path: str, checkpoint: str,
                                  available_now: bool = True) -> StreamingQuery:
    """Keep per-user counts across micro-batches and write changed counts to the
    changelog at ``sink_path``."""
    return _start(user_count_updates(activity_stream),
                  lambda df, bid: write_changes(df, bid, sink_path, *USER_COUNTS), checkpoint, available_now)


def user_interaction_counts_table(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current activity count of every user from the changelog."""
    return latest_values(spark, sink_path, *USER_COUNTS)


# ------------------------------------------------- top users, kept per batch

def start_top_engaged_users(activity_stream: DataFrame, counts_path: str, top_path: str,
                            checkpoint: str, n: int = 10, available_now: bool = True) -> StreamingQuery:
    """Keep full per-user counts and rewrite the top-``n`` table every batch.

    Counts only grow, so a user outside the previous top ``n`` whose count did not
    change this batch cannot enter it: the new top ``n`` is the top ``n`` of the
    previous list together with this batch's changed users.  Each batch therefore
    ranks at most ``n`` + changed-users rows, never the whole user table.
    """
    def sink(updates: DataFrame, batch_id: int) -> None:
        # The batch feeds two writes; keep it for the length of this call only.
        spark = updates.sparkSession
        updates.persist()
        try:
            write_changes(updates, batch_id, counts_path, *USER_COUNTS)
            candidates = updates.select("user_id", "interactions")
            previous = previous_batch(spark, top_path, batch_id)
            if previous is not None:
                candidates = candidates.unionByName(previous.select("user_id", "interactions"))
            best = (candidates.groupBy("user_id").agg(F.max("interactions").alias("interactions"))
                    .orderBy(F.desc("interactions"), F.asc("user_id")).limit(n))
            write_batch(best, batch_id, top_path)
        finally:
            updates.unpersist()
    return _start(user_count_updates(activity_stream), sink, checkpoint, available_now)


def top_engaged_users_table(spark: SparkSession, top_path: str) -> DataFrame:
    """The top list written by the latest batch."""
    latest = newest_batch(spark, top_path)
    if latest is None:
        return spark.createDataFrame([], "user_id string, interactions long")
    return latest.select("user_id", "interactions").orderBy(F.desc("interactions"), F.asc("user_id"))


# ------------------------------------------------------ category hour counts

def category_hour_updates(sales_stream: DataFrame) -> DataFrame:
    """Running sales per (category, hour of day), late rows included."""
    return (sales_stream.where(F.col("transaction_ts").isNotNull() & F.col("product_category").isNotNull())
            .groupBy("product_category", F.hour("transaction_ts").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("purchases")))


def start_category_hour_counts(sales_stream: DataFrame, sink_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep running sales counts per (category, hour of day), late rows included."""
    return _start(category_hour_updates(sales_stream),
                  lambda df, bid: write_changes(df, bid, sink_path, *CATEGORY_HOURS), checkpoint, available_now)


def category_hour_counts_table(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current sales count per (category, hour) from the changelog."""
    return latest_values(spark, sink_path, *CATEGORY_HOURS)


# ------------------------------------------------------- conversion rate

def product_state_updates(activity_stream: DataFrame, sales_stream: DataFrame) -> DataFrame:
    """Per product: running interaction and purchase counts and its latest sale
    (time, category), from both streams unioned.

    A product's category is known as soon as a sale of it arrives and changes when
    a later sale arrives, whichever stream came first.
    """
    sale_type = "struct<transaction_ts:timestamp_ntz,product_category:string>"
    cls = activity_class()
    events = (activity_stream.where(F.col("product_id").isNotNull() & cls.isNotNull())
              .select("product_id",
                      (cls == INTERACTION).cast("long").alias("interactions"),
                      (cls == PURCHASE).cast("long").alias("purchases"),
                      F.lit(None).cast(sale_type).alias("sale")))
    sales = (sales_stream.where(F.col("product_id").isNotNull() & F.col("product_category").isNotNull())
             .select("product_id", F.lit(0).cast("long").alias("interactions"),
                     F.lit(0).cast("long").alias("purchases"),
                     F.struct("transaction_ts", "product_category").alias("sale")))
    return (events.unionByName(sales).groupBy("product_id")
            .agg(F.sum("interactions").alias("interactions"), F.sum("purchases").alias("purchases"),
                 F.max("sale").alias("sale"))
            .select("product_id", "interactions", "purchases",
                    F.col("sale.product_category").alias("product_category")))


def start_conversion_rate(activity_stream: DataFrame, sales_stream: DataFrame, sink_path: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-product counts and categories; write changed products each batch."""
    return _start(product_state_updates(activity_stream, sales_stream),
                  lambda df, bid: write_changes(df, bid, sink_path, *PRODUCT_STATE), checkpoint, available_now)


def conversion_rate_table(spark: SparkSession, sink_path: str) -> DataFrame:
    """Conversion rate per category from the current per-product state.

    Each product counts under its current category only, so when a later sale
    moves a product to another category, its counts move with it.
    """
    products = latest_values(spark, sink_path, *PRODUCT_STATE)
    totals = (products.where(F.col("product_category").isNotNull())
              .groupBy("product_category")
              .agg(F.sum("interactions").cast("bigint").alias("interactions"),
                   F.sum("purchases").cast("bigint").alias("purchases")))
    return (totals.where(F.col("interactions") > 0)
            .withColumn("conversion_rate", F.col("purchases").cast("double") / F.col("interactions")))
