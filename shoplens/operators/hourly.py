"""Time-of-day and calendar analytics of sales and activity.

The hour of day is a cyclic bucket: all dates merge into one day.  That is an
ordinary ``hour()`` grouping, not an event-time window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.activity import activity_class


def timed_sales(sales: DataFrame) -> DataFrame:
    """Sales that have both a time and a category, with their ``hour`` of day."""
    return (sales.where(F.col("transaction_ts").isNotNull() & F.col("product_category").isNotNull())
            .withColumn("hour", F.hour("transaction_ts").cast("int")))


def with_purchase_hour(sales: DataFrame) -> DataFrame:
    """Timed sales with their ``hour`` and the ``category_hour`` label
    ``Category@HH`` (zero-padded hour)."""
    from shoplens.sources.writers import category_hour_key
    return timed_sales(sales).withColumn(
        "category_hour", category_hour_key(F.col("product_category"), F.col("hour")))


def order_by_category_hour(counts: DataFrame) -> DataFrame:
    """Order a (category, hour) histogram by its ``Category@HH`` label."""
    from shoplens.sources.writers import category_hour_key
    return counts.orderBy(category_hour_key(F.col("product_category"), F.col("hour")))


def category_hour_counts(sales: DataFrame) -> DataFrame:
    """Sales rows per (category, hour); hours without sales are absent."""
    return (timed_sales(sales).groupBy("product_category", "hour")
            .agg(F.count(F.lit(1)).alias("purchases")))


def purchases_by_category_hour(sales: DataFrame) -> DataFrame:
    """The hourly purchase histogram, ordered by category then hour."""
    return category_hour_counts(sales).orderBy("product_category", "hour")


def peak_hours(counts: DataFrame, value: str = "purchases") -> DataFrame:
    """Rows of a (category, hour, count) histogram whose count is the category's
    largest; tied hours are all kept.  The histogram has at most 24 rows per
    category, so the per-category window is small."""
    top = F.max(value).over(Window.partitionBy("product_category"))
    return (counts.withColumn("_peak", top).where(F.col(value) == F.col("_peak")).drop("_peak"))


def peak_purchase_hours(sales: DataFrame) -> DataFrame:
    """The busiest hour or hours of day per category."""
    return peak_hours(category_hour_counts(sales))


def hourly_revenue_by_category(sales: DataFrame) -> DataFrame:
    """Sales, units and revenue per (category, hour of day)."""
    return (timed_sales(sales).groupBy("product_category", "hour")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("revenue").alias("revenue")))


def daily_category_sales(sales: DataFrame) -> DataFrame:
    """Sales, units and revenue per (calendar date, category)."""
    return (sales.where(F.col("transaction_ts").isNotNull() & F.col("product_category").isNotNull())
            .groupBy(F.to_date("transaction_ts").alias("sale_date"), "product_category")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("revenue").alias("revenue")))


def activity_by_hour(activity: DataFrame) -> DataFrame:
    """Activity rows and distinct users per (hour of day, activity class); the
    class is 'interaction', 'purchase' or 'other'."""
    return (activity.where(F.col("activity_ts").isNotNull())
            .groupBy(F.hour("activity_ts").cast("int").alias("hour"),
                     F.coalesce(activity_class(), F.lit("other")).alias("activity_class"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("user_id").alias("users")))


def category_hour_reconciliation(sales: DataFrame) -> DataFrame:
    """Per category, whether the hourly histogram and the revenue totals cover the
    same sales: rows with a time versus rows with a product and revenue."""
    hourly = F.count_if(F.col("transaction_ts").isNotNull())
    revenue = F.count_if(F.col("product_id").isNotNull() & F.col("revenue").isNotNull())
    return (sales.where(F.col("product_category").isNotNull())
            .groupBy("product_category")
            .agg(F.count(F.lit(1)).alias("all_rows"), hourly.alias("hourly_rows"),
                 revenue.alias("revenue_rows"))
            .withColumn("difference", F.col("hourly_rows") - F.col("revenue_rows")))


def reconciliation_by_arrival_day(sales: DataFrame) -> DataFrame:
    """The hourly-versus-revenue reconciliation per category and calendar day of
    arrival: which days' deliveries carried sales without a time, or without a
    product or revenue.  Arrival time is never missing, so every row has a day."""
    hourly = F.count_if(F.col("transaction_ts").isNotNull())
    revenue = F.count_if(F.col("product_id").isNotNull() & F.col("revenue").isNotNull())
    return (sales.where(F.col("product_category").isNotNull())
            .groupBy("product_category", F.to_date("arrived_ts").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("all_rows"), hourly.alias("hourly_rows"),
                 revenue.alias("revenue_rows"))
            .withColumn("difference", F.col("hourly_rows") - F.col("revenue_rows")))


RECONCILIATION_BY_ARRIVAL_DAY_SQL = """
SELECT product_category, CAST(arrived_ts AS DATE) AS arrival_date, count(*) AS all_rows,
       count(*) FILTER (WHERE transaction_ts IS NOT NULL) AS hourly_rows,
       count(*) FILTER (WHERE product_id IS NOT NULL AND revenue IS NOT NULL) AS revenue_rows,
       count(*) FILTER (WHERE transaction_ts IS NOT NULL)
         - count(*) FILTER (WHERE product_id IS NOT NULL AND revenue IS NOT NULL) AS difference
FROM shop_transactions WHERE product_category IS NOT NULL
GROUP BY 1, 2"""

PURCHASES_BY_CATEGORY_HOUR_SQL = """
SELECT product_category, CAST(hour(transaction_ts) AS INTEGER) AS hour, count(*) AS purchases
FROM shop_transactions
WHERE transaction_ts IS NOT NULL AND product_category IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""

PEAK_PURCHASE_HOURS_SQL = f"""
WITH counts AS ({PURCHASES_BY_CATEGORY_HOUR_SQL})
SELECT product_category, hour, purchases FROM counts c
WHERE purchases = (SELECT max(purchases) FROM counts d WHERE d.product_category = c.product_category)"""

HOURLY_REVENUE_BY_CATEGORY_SQL = """
SELECT product_category, CAST(hour(transaction_ts) AS INTEGER) AS hour, count(*) AS sales,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM shop_transactions
WHERE transaction_ts IS NOT NULL AND product_category IS NOT NULL
GROUP BY 1, 2"""

DAILY_CATEGORY_SALES_SQL = """
SELECT CAST(transaction_ts AS DATE) AS sale_date, product_category, count(*) AS sales,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM shop_transactions
WHERE transaction_ts IS NOT NULL AND product_category IS NOT NULL
GROUP BY 1, 2"""

ACTIVITY_BY_HOUR_SQL = """
SELECT CAST(hour(activity_ts) AS INTEGER) AS hour,
       CASE WHEN activity_type IN ('browse', 'add_to_cart') THEN 'interaction'
            WHEN activity_type = 'purchase' THEN 'purchase' ELSE 'other' END AS activity_class,
       count(*) AS rows, count(DISTINCT user_id) AS users
FROM activity_log WHERE activity_ts IS NOT NULL
GROUP BY 1, 2"""

CATEGORY_HOUR_RECONCILIATION_SQL = """
SELECT product_category, count(*) AS all_rows,
       count(*) FILTER (WHERE transaction_ts IS NOT NULL) AS hourly_rows,
       count(*) FILTER (WHERE product_id IS NOT NULL AND revenue IS NOT NULL) AS revenue_rows,
       count(*) FILTER (WHERE transaction_ts IS NOT NULL)
         - count(*) FILTER (WHERE product_id IS NOT NULL AND revenue IS NOT NULL) AS difference
FROM shop_transactions WHERE product_category IS NOT NULL
GROUP BY product_category"""
