"""Conversion analytics: activity events on products, attributed to the category
of the products' latest sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.activity import (
    INTERACTION, PURCHASE, activity_class, folded_activity_class,
)
from shoplens.operators.categories import CATEGORY_MAP_CTE, product_category_map


def classified_activity(activity: DataFrame) -> DataFrame:
    """Activity rows the conversion jobs count, labelled ``activity_class``
    'interaction' or 'purchase'; rows with any other label are dropped."""
    return (activity.withColumn("activity_class", activity_class())
            .where(F.col("activity_class").isNotNull()))


def categories_with_interactions(totals: DataFrame) -> DataFrame:
    """Category totals with at least one interaction (purchase-only categories
    have no rate and are left out)."""
    return totals.where(F.col("interactions") > 0)


def product_activity_counts(activity: DataFrame, classify=activity_class) -> DataFrame:
    """Interaction and purchase rows per product with at least one of either."""
    cls = classify(F.col("activity_type"))
    return (activity.where(F.col("product_id").isNotNull() & cls.isNotNull())
            .groupBy("product_id")
            .agg(F.count_if(cls == INTERACTION).alias("interactions"),
                 F.count_if(cls == PURCHASE).alias("purchases")))


def attach_category(counts: DataFrame, category_map: DataFrame) -> DataFrame:
    """Join per-product counts onto the category map.

    Both inputs hold one row per product, so a product's many sales never multiply
    its activity.  Sold products without activity get zeros; activity on products
    without a sale is dropped.  The two sides come out of aggregations keyed by
    ``product_id``, so the join reuses that partitioning.
    """
    return (category_map.join(counts, "product_id", "left")
            .select("product_id", "product_category",
                    F.coalesce("interactions", F.lit(0)).cast("bigint").alias("interactions"),
                    F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases")))


def category_activity_totals(activity: DataFrame, sales: DataFrame) -> DataFrame:
    """Interaction and purchase totals for every category some product maps to."""
    joined = attach_category(product_activity_counts(activity), product_category_map(sales))
    return (joined.groupBy("product_category")
            .agg(F.sum("interactions").cast("bigint").alias("interactions"),
                 F.sum("purchases").cast("bigint").alias("purchases")))


def category_conversion_rate(activity: DataFrame, sales: DataFrame) -> DataFrame:
    """Purchases per interaction for each category with interactions.

    Labels are matched exactly ('browse', 'add_to_cart' are interactions,
    'purchase' is a purchase).  Purchases are not part of the denominator, so a
    rate may exceed 1; categories with purchases but no interactions are absent.
    """
    return (categories_with_interactions(category_activity_totals(activity, sales))
            .withColumn("conversion_rate",
                        F.col("purchases").cast("double") / F.col("interactions")))


def category_purchase_share(activity: DataFrame, sales: DataFrame) -> DataFrame:
    """Purchases as a share of all shopping events, labels matched ignoring case.

    ``events`` counts interactions and purchases together, so the share lies
    between 0 and 1.
    """
    joined = attach_category(product_activity_counts(activity, folded_activity_class),
                             product_category_map(sales))
    totals = (joined.groupBy("product_category")
              .agg((F.sum("interactions") + F.sum("purchases")).cast("bigint").alias("events"),
                   F.sum("purchases").cast("bigint").alias("purchases")))
    return (totals.where(F.col("events") > 0)
            .withColumn("purchase_share", F.col("purchases").cast("double") / F.col("events")))


def hourly_conversion_by_category(activity: DataFrame, sales: DataFrame) -> DataFrame:
    """Conversion rate per category and hour of day of the activity.

    Activity is first counted per (product, hour) -- at most 24 rows per product --
    and only then joined with the category map.
    """
    cls = activity_class()
    per_product_hour = (activity
                        .where(F.col("product_id").isNotNull() & F.col("activity_ts").isNotNull()
                               & cls.isNotNull())
                        .groupBy("product_id", F.hour("activity_ts").alias("hour"))
                        .agg(F.count_if(cls == INTERACTION).alias("interactions"),
                             F.count_if(cls == PURCHASE).alias("purchases")))
    return (per_product_hour.join(product_category_map(sales), "product_id")
            .groupBy("product_category", "hour")
            .agg(F.sum("interactions").cast("bigint").alias("interactions"),
                 F.sum("purchases").cast("bigint").alias("purchases"))
            .where(F.col("interactions") > 0)
            .select("product_category", F.col("hour").cast("int").alias("hour"),
                    "interactions", "purchases",
                    (F.col("purchases").cast("double") / F.col("interactions")).alias("conversion_rate")))


def orphan_activity_products(activity: DataFrame, sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products with activity that no categorised sale knows, so the conversion
    jobs drop their activity: ``product_id, activity_rows, in_catalog``."""
    per_product = (activity.where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.count(F.lit(1)).alias("activity_rows")))
    sold = (sales.where(F.col("product_id").isNotNull() & F.col("product_category").isNotNull())
            .select("product_id").distinct())
    listed = catalog.select("product_id").distinct().withColumn("in_catalog", F.lit(True))
    return (per_product.join(sold, "product_id", "left_anti")
            .join(listed, "product_id", "left")
            .select("product_id", "activity_rows",
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


_EXACT_COUNTS_CTE = """counts AS (
  SELECT product_id,
         count(*) FILTER (WHERE activity_type IN ('browse', 'add_to_cart')) AS interactions,
         count(*) FILTER (WHERE activity_type = 'purchase') AS purchases
  FROM activity_log
  WHERE product_id IS NOT NULL AND activity_type IN ('browse', 'add_to_cart', 'purchase')
  GROUP BY product_id)"""

CLASSIFIED_ACTIVITY_SQL = """
SELECT *, CASE WHEN activity_type IN ('browse', 'add_to_cart') THEN 'interaction'
               ELSE 'purchase' END AS activity_class
FROM activity_log WHERE activity_type IN ('browse', 'add_to_cart', 'purchase')"""

PRODUCT_ACTIVITY_COUNTS_SQL = f"WITH {_EXACT_COUNTS_CTE}\nSELECT * FROM counts"

CATEGORY_ACTIVITY_TOTALS_SQL = f"""
WITH {CATEGORY_MAP_CTE}, {_EXACT_COUNTS_CTE}
SELECT m.product_category,
       CAST(coalesce(sum(c.interactions), 0) AS BIGINT) AS interactions,
       CAST(coalesce(sum(c.purchases), 0) AS BIGINT) AS purchases
FROM category_map m LEFT JOIN counts c ON m.product_id = c.product_id
GROUP BY m.product_category"""

CATEGORY_CONVERSION_RATE_SQL = f"""
WITH totals AS ({CATEGORY_ACTIVITY_TOTALS_SQL})
SELECT product_category, interactions, purchases,
       CAST(purchases AS DOUBLE) / interactions AS conversion_rate
FROM totals WHERE interactions > 0"""

CATEGORY_PURCHASE_SHARE_SQL = f"""
WITH {CATEGORY_MAP_CTE},
counts AS (
  SELECT product_id,
         count(*) FILTER (WHERE lower(activity_type) IN ('browse', 'add_to_cart', 'addtocart')) AS interactions,
         count(*) FILTER (WHERE lower(activity_type) = 'purchase') AS purchases
  FROM activity_log WHERE product_id IS NOT NULL GROUP BY product_id),
totals AS (
  SELECT m.product_category,
         CAST(coalesce(sum(c.interactions), 0) + coalesce(sum(c.purchases), 0) AS BIGINT) AS events,
         CAST(coalesce(sum(c.purchases), 0) AS BIGINT) AS purchases
  FROM category_map m LEFT JOIN counts c ON m.product_id = c.product_id
  GROUP BY m.product_category)
SELECT product_category, events, purchases, CAST(purchases AS DOUBLE) / events AS purchase_share
FROM totals WHERE events > 0"""

HOURLY_CONVERSION_BY_CATEGORY_SQL = f"""
WITH {CATEGORY_MAP_CTE},
per_hour AS (
  SELECT m.product_category, CAST(hour(a.activity_ts) AS INTEGER) AS hour,
         count(*) FILTER (WHERE a.activity_type IN ('browse', 'add_to_cart')) AS interactions,
         count(*) FILTER (WHERE a.activity_type = 'purchase') AS purchases
  FROM activity_log a JOIN category_map m ON a.product_id = m.product_id
  WHERE a.activity_ts IS NOT NULL
  GROUP BY 1, 2)
SELECT product_category, hour, interactions, purchases,
       CAST(purchases AS DOUBLE) / interactions AS conversion_rate
FROM per_hour WHERE interactions > 0"""

ORPHAN_ACTIVITY_PRODUCTS_SQL = """
SELECT a.product_id, count(*) AS activity_rows,
       a.product_id IN (SELECT product_id FROM products) AS in_catalog
FROM activity_log a
WHERE a.product_id IS NOT NULL
  AND a.product_id NOT IN (SELECT product_id FROM shop_transactions
                           WHERE product_id IS NOT NULL AND product_category IS NOT NULL)
GROUP BY a.product_id"""
