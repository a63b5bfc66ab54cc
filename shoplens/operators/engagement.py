"""User engagement: activity counts per user and the most engaged users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.activity import activity_class, is_interaction, is_purchase
from shoplens.operators.categories import CATEGORY_MAP_CTE, product_category_map


def user_interaction_counts(activity: DataFrame) -> DataFrame:
    """Activity rows per non-null user, of any type, every repeat counted.

    A plain hash aggregate: partial counts are combined map-side, so a crawler
    account holding a large share of the log costs one row per map task.
    """
    return (activity.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("interactions")))


def top_n(counts: DataFrame, n: int = 10, value: str = "interactions", key: str = "user_id") -> DataFrame:
    """The ``n`` rows with the largest ``value``, ties broken by ``key`` ascending.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: every task keeps its
    own top ``n`` and only those reach the final merge.  ``n`` is a report size;
    each task holds ``n`` rows in memory, so use the full counts, not a huge ``n``,
    to rank everything.
    """
    return counts.orderBy(F.desc(value), F.asc(key)).limit(n)


def top_engaged_users(activity: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most activity rows: ``user_id, interactions``."""
    return top_n(user_interaction_counts(activity), n)


def engaged_user_purchases(activity: DataFrame, sales: DataFrame, n: int = 10) -> DataFrame:
    """For the ``n`` most engaged users, their sales rows, spend and purchase events.

    Purchase events are counted in the same per-user aggregate that ranks the users.
    The top list restricts the sales table before that is aggregated; it carries both
    counts there too, so that both uses of the list share one pass over the log.
    """
    counts = (activity.where(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("interactions"),
                   F.count_if(is_purchase()).alias("purchase_events")))
    top = top_n(counts, n)
    bought = (sales.select("user_id", "revenue").join(top, "user_id")
              .groupBy(*top.columns)
              .agg(F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("spend")))
    return (top.join(bought, top.columns, "left")
            .select("user_id", "interactions",
                    F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
                    "spend", F.col("purchase_events").cast("bigint").alias("purchase_events")))


def user_engagement_profile(activity: DataFrame, sales: DataFrame) -> DataFrame:
    """Per user: activity by kind, first and last activity time, sales and spend.

    Both sides are aggregated per user first; the full outer join then meets two
    tables already hash-partitioned on ``user_id``, so it adds no exchange.
    """
    acts = (activity.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("activity_rows"),
                 F.count_if(is_interaction()).alias("interactions"),
                 F.count_if(is_purchase()).alias("purchase_events"),
                 F.min("activity_ts").alias("first_activity_ts"),
                 F.max("activity_ts").alias("last_activity_ts")))
    bought = (sales.where(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("spend")))
    zero = F.lit(0).cast("bigint")
    return (acts.join(bought, "user_id", "full")
            .select("user_id",
                    F.coalesce("activity_rows", zero).alias("activity_rows"),
                    F.coalesce("interactions", zero).alias("interactions"),
                    F.coalesce("purchase_events", zero).alias("purchase_events"),
                    "first_activity_ts", "last_activity_ts",
                    F.coalesce("sales", zero).alias("sales"),
                    "spend"))


def top_users_per_category(activity: DataFrame, sales: DataFrame, k: int = 3) -> DataFrame:
    """Per category, the ``k`` users with the most interaction and purchase rows on
    its products: ``product_category, rank, user_id, events``.

    Activity is first reduced to (product, user) counts, so the join with the
    category map carries one row per pair instead of one per event; the ranking
    uses a window limit, which keeps only ``k`` rows per category in each task
    before the exchange by category.
    """
    per_pair = (activity.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                               & activity_class().isNotNull())
                .groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("events")))
    per_user = (per_pair.join(product_category_map(sales), "product_id")
                .groupBy("product_category", "user_id").agg(F.sum("events").alias("events")))
    order = Window.partitionBy("product_category").orderBy(F.desc("events"), F.asc("user_id"))
    return (per_user.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("product_category", F.col("rank").cast("int").alias("rank"), "user_id",
                    F.col("events").cast("bigint").alias("events")))


USER_INTERACTION_COUNTS_SQL = """
SELECT user_id, count(*) AS interactions
FROM activity_log WHERE user_id IS NOT NULL
GROUP BY user_id"""

TOP_ENGAGED_USERS_SQL = """
SELECT user_id, count(*) AS interactions
FROM activity_log WHERE user_id IS NOT NULL
GROUP BY user_id
ORDER BY interactions DESC, user_id
LIMIT 10"""

ENGAGED_USER_PURCHASES_SQL = f"""
WITH top AS ({TOP_ENGAGED_USERS_SQL})
SELECT t.user_id, t.interactions,
       (SELECT count(*) FROM shop_transactions s WHERE s.user_id = t.user_id) AS sales,
       (SELECT CAST(sum(revenue) AS DECIMAL(28,2)) FROM shop_transactions s WHERE s.user_id = t.user_id) AS spend,
       (SELECT count(*) FROM activity_log a WHERE a.user_id = t.user_id
          AND a.activity_type = 'purchase') AS purchase_events
FROM top t"""

USER_ENGAGEMENT_PROFILE_SQL = """
WITH a AS (
  SELECT user_id, count(*) AS activity_rows,
         count(*) FILTER (WHERE activity_type IN ('browse', 'add_to_cart')) AS interactions,
         count(*) FILTER (WHERE activity_type = 'purchase') AS purchase_events,
         min(activity_ts) AS first_activity_ts, max(activity_ts) AS last_activity_ts
  FROM activity_log WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (
  SELECT user_id, count(*) AS sales, CAST(sum(revenue) AS DECIMAL(28,2)) AS spend
  FROM shop_transactions WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(a.user_id, s.user_id) AS user_id,
       coalesce(a.activity_rows, 0) AS activity_rows,
       coalesce(a.interactions, 0) AS interactions,
       coalesce(a.purchase_events, 0) AS purchase_events,
       a.first_activity_ts, a.last_activity_ts,
       coalesce(s.sales, 0) AS sales, s.spend
FROM a FULL OUTER JOIN s ON a.user_id = s.user_id"""

TOP_USERS_PER_CATEGORY_SQL = f"""
WITH {CATEGORY_MAP_CTE},
per_user AS (
  SELECT m.product_category, a.user_id, count(*) AS events
  FROM activity_log a JOIN category_map m ON a.product_id = m.product_id
  WHERE a.user_id IS NOT NULL AND a.activity_type IN ('browse', 'add_to_cart', 'purchase')
  GROUP BY m.product_category, a.user_id),
ranked AS (
  SELECT product_category, user_id, events,
         row_number() OVER (PARTITION BY product_category ORDER BY events DESC, user_id) AS rank
  FROM per_user)
SELECT product_category, CAST(rank AS INTEGER) AS rank, user_id, events
FROM ranked WHERE rank <= 3"""
