"""Combined reports that put several analyses side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.catalog import current_product_catalog
from shoplens.session import fresh_dir
from shoplens.operators.conversion import (
    attach_category, categories_with_interactions, product_activity_counts,
)
from shoplens.operators.hourly import peak_hours
from shoplens.operators.revenue import attach_price, product_average_revenue, rank_products_by_profit


def category_dashboard(activity: DataFrame, sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per sales category: sales rows, revenue, earliest peak hour,
    conversion rate and the most profitable product with its profit.

    The sales table is read once: it is reduced to one row per (category, product,
    hour of day) holding row counts, revenue and the latest sale time, which is
    written as a Parquet table in a fresh folder below the shared folder; every
    part of the dashboard -- totals, hourly peaks, the product category map and
    product profits -- is read from that small table, and every join meets
    category- or product-sized tables only.  Building the dashboard therefore runs
    that aggregation eagerly.
    """
    spark = activity.sparkSession
    folder = fresh_dir(spark, "dashboard-cells")
    (sales.where(F.col("product_category").isNotNull())
     .groupBy("product_category", "product_id", F.hour("transaction_ts").alias("hour"))
     .agg(F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("revenue"),
          F.count("revenue").alias("revenue_rows"), F.max("transaction_ts").alias("last_ts"))
     .write.parquet(folder))
    cells = spark.read.parquet(folder)
    base = (cells.groupBy("product_category")
            .agg(F.sum("rows").alias("sales"), F.sum("revenue").alias("revenue")))
    hourly = (cells.where(F.col("hour").isNotNull())
              .groupBy("product_category", "hour").agg(F.sum("rows").alias("purchases")))
    peak = (peak_hours(hourly).groupBy("product_category")
            .agg(F.min("hour").cast("int").alias("peak_hour")))
    pairs = (cells.where(F.col("product_id").isNotNull())
             .groupBy("product_id", "product_category")
             .agg(F.max("last_ts").alias("last_ts"), F.sum("revenue").alias("total_revenue"),
                  F.sum("revenue_rows").alias("transactions")))
    category_map = (pairs.groupBy("product_id")
                    .agg(F.max(F.struct("last_ts", "product_category")).alias("latest"))
                    .select("product_id", F.col("latest.product_category").alias("product_category")))
    rate = (categories_with_interactions(
        attach_category(product_activity_counts(activity), category_map)
        .groupBy("product_category")
        .agg(F.sum("interactions").alias("interactions"), F.sum("purchases").alias("purchases")))
        .select("product_category",
                (F.col("purchases").cast("double") / F.col("interactions")).alias("conversion_rate")))
    profit = (attach_price(pairs.where(F.col("transactions") > 0).transform(product_average_revenue), catalog)
              .withColumn("profit", F.col("total_revenue") - F.col("price")))
    top = (rank_products_by_profit(profit, k=1)
           .select("product_category", F.col("product_id").alias("top_product"),
                   F.col("profit").alias("top_profit")))
    return (base.join(peak, "product_category", "left")
            .join(rate, "product_category", "left")
            .join(top, "product_category", "left")
            .select("product_category", F.col("sales").cast("bigint").alias("sales"),
                    F.col("revenue").cast("decimal(28,2)").alias("revenue"), "peak_hour",
                    "conversion_rate", "top_product",
                    F.col("top_profit").cast("decimal(29,2)").alias("top_profit")))


def product_funnel(activity: DataFrame, sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product: browse, cart and purchase events (exact labels), sales rows,
    revenue and the current catalog price (null when unknown)."""
    t = F.col("activity_type")
    events = (activity.where(F.col("product_id").isNotNull())
              .groupBy("product_id")
              .agg(F.count_if(t == "browse").alias("browse_rows"),
                   F.count_if(t == "add_to_cart").alias("cart_rows"),
                   F.count_if(t == "purchase").alias("purchase_rows")))
    sold = (sales.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue")))
    price = current_product_catalog(catalog).select("product_id", "price")
    zero = F.lit(0).cast("bigint")
    return (events.join(sold, "product_id", "full")
            .join(price, "product_id", "left")
            .select("product_id",
                    F.coalesce("browse_rows", zero).alias("browse_rows"),
                    F.coalesce("cart_rows", zero).alias("cart_rows"),
                    F.coalesce("purchase_rows", zero).alias("purchase_rows"),
                    F.coalesce("sales", zero).alias("sales"),
                    "revenue", "price"))


CATEGORY_DASHBOARD_SQL = """
WITH base AS (
  SELECT product_category, count(*) AS sales, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
  FROM shop_transactions WHERE product_category IS NOT NULL GROUP BY 1),
hours AS (
  SELECT product_category, hour(transaction_ts) AS hour, count(*) AS n
  FROM shop_transactions WHERE product_category IS NOT NULL AND transaction_ts IS NOT NULL GROUP BY 1, 2),
peak AS (
  SELECT product_category, CAST(min(hour) AS INTEGER) AS peak_hour FROM hours h
  WHERE n = (SELECT max(n) FROM hours g WHERE g.product_category = h.product_category) GROUP BY 1),
category_map AS (
  SELECT product_id, product_category FROM (
    SELECT product_id, product_category,
           row_number() OVER (PARTITION BY product_id ORDER BY transaction_ts DESC NULLS LAST,
                                                      product_category DESC) AS rn
    FROM shop_transactions WHERE product_id IS NOT NULL AND product_category IS NOT NULL) AS r
  WHERE rn = 1),
counts AS (
  SELECT product_id, count(*) FILTER (WHERE activity_type IN ('browse', 'add_to_cart')) AS i,
         count(*) FILTER (WHERE activity_type = 'purchase') AS p
  FROM activity_log WHERE product_id IS NOT NULL GROUP BY 1),
rate AS (
  SELECT m.product_category, CAST(sum(c.p) AS DOUBLE) / sum(c.i) AS conversion_rate
  FROM category_map m JOIN counts c ON m.product_id = c.product_id
  GROUP BY 1 HAVING sum(c.i) > 0),
price AS (
  SELECT product_id, price FROM (
    SELECT product_id, price, row_number() OVER (PARTITION BY product_id ORDER BY catalog_row DESC) AS rn
    FROM products) AS c WHERE rn = 1),
profit AS (
  SELECT s.product_category, s.product_id,
         CAST(sum(s.revenue) - coalesce(any_value(p.price), 0) AS DECIMAL(29,2)) AS profit
  FROM shop_transactions s LEFT JOIN price p ON s.product_id = p.product_id
  WHERE s.product_category IS NOT NULL AND s.product_id IS NOT NULL AND s.revenue IS NOT NULL
  GROUP BY 1, 2),
top AS (
  SELECT product_category, product_id AS top_product, profit AS top_profit FROM (
    SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY profit DESC, product_id) AS rn
    FROM profit) AS r WHERE rn = 1)
SELECT b.product_category, b.sales, b.revenue, k.peak_hour, r.conversion_rate, t.top_product, t.top_profit
FROM base b LEFT JOIN peak k USING (product_category) LEFT JOIN rate r USING (product_category)
LEFT JOIN top t USING (product_category)"""

PRODUCT_FUNNEL_SQL = """
WITH a AS (
  SELECT product_id, count(*) FILTER (WHERE activity_type = 'browse') AS browse_rows,
         count(*) FILTER (WHERE activity_type = 'add_to_cart') AS cart_rows,
         count(*) FILTER (WHERE activity_type = 'purchase') AS purchase_rows
  FROM activity_log WHERE product_id IS NOT NULL GROUP BY 1),
s AS (
  SELECT product_id, count(*) AS sales, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
  FROM shop_transactions WHERE product_id IS NOT NULL GROUP BY 1),
price AS (
  SELECT product_id, price FROM (
    SELECT product_id, price, row_number() OVER (PARTITION BY product_id ORDER BY catalog_row DESC) AS rn
    FROM products) AS c WHERE rn = 1)
SELECT coalesce(a.product_id, s.product_id) AS product_id,
       coalesce(a.browse_rows, 0) AS browse_rows, coalesce(a.cart_rows, 0) AS cart_rows,
       coalesce(a.purchase_rows, 0) AS purchase_rows, coalesce(s.sales, 0) AS sales, s.revenue, p.price
FROM a FULL OUTER JOIN s ON a.product_id = s.product_id
LEFT JOIN price p ON coalesce(a.product_id, s.product_id) = p.product_id"""
