"""Which browsing or cart event came before a sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.activity import is_interaction
from shoplens.functions.times import epoch_micros

MICROS_PER_HOUR = 3_600_000_000


def sales_by_last_interaction(sales: DataFrame, activity: DataFrame) -> DataFrame:
    """Sales and revenue per category and kind of the buyer's last event on the product.

    Sales and events of one user and product are put in order of time together, so each row is
    moved once and every sale takes the newest event up to its own time.  At equal times a cart
    event is preferred.  Sales without such an event count as 'none'; sales without user,
    product, category or time are ignored.
    """
    # A number that grows with the time and, at equal times, with being a cart event.
    mark = epoch_micros("activity_ts") * 2 + (F.col("activity_type") == "add_to_cart").cast("long")
    events = (activity.where(is_interaction() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                             & F.col("activity_ts").isNotNull())
              .select("user_id", "product_id", epoch_micros("activity_ts").alias("at"), mark.alias("mark")))
    sold = (sales.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                        & F.col("product_category").isNotNull() & F.col("transaction_ts").isNotNull())
            .select("user_id", "product_id", epoch_micros("transaction_ts").alias("at"),
                    "product_category", "revenue"))
    up_to_now = Window.partitionBy("user_id", "product_id").orderBy("at")
    last = F.col("last")
    return (sold.unionByName(events, allowMissingColumns=True)
            .withColumn("last", F.max("mark").over(up_to_now))
            .where(F.col("product_category").isNotNull())
            .groupBy("product_category",
                     F.when(last.isNull(), "none").when(last.bitwiseAND(1) == 1, "add_to_cart")
                     .otherwise("browse").alias("last_interaction"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue"),
                 (F.avg(F.col("at") - F.shiftright(last, 1)) / MICROS_PER_HOUR).alias("avg_hours")))


SALES_BY_LAST_INTERACTION_SQL = """
WITH i AS (SELECT user_id, product_id, activity_ts, min(activity_type) AS activity_type
           FROM activity_log WHERE activity_type IN ('browse', 'add_to_cart') GROUP BY ALL),
s AS (SELECT * FROM shop_transactions
      WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND product_category IS NOT NULL
        AND transaction_ts IS NOT NULL)
SELECT s.product_category, coalesce(i.activity_type, 'none') AS last_interaction, count(*) AS sales,
       sum(s.revenue) AS revenue, avg(epoch_us(s.transaction_ts) - epoch_us(i.activity_ts)) / 3.6e9 AS avg_hours
FROM s ASOF LEFT JOIN i ON s.user_id = i.user_id AND s.product_id = i.product_id
                       AND s.transaction_ts >= i.activity_ts
GROUP BY ALL"""
