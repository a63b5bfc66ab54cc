"""Data-quality audits of the shop tables: label variants, duplicates, late
arrivals and conflicting categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.activity import label_variant_class
from shoplens.functions.text import label_normal_form
from shoplens.functions.times import later_than, parse_duration_micros, seconds_between
from shoplens.schemas import ACTIVITY_LOG, SHOP_TRANSACTIONS

ACTIVITY_COLUMNS = ACTIVITY_LOG.fieldNames()
SALE_COLUMNS = SHOP_TRANSACTIONS.fieldNames()


def activity_type_variants(activity: DataFrame) -> DataFrame:
    """Rows per raw activity label (null is one value) and the label's class,
    showing which spellings the exact-label jobs miss."""
    return (activity.groupBy("activity_type").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("class", label_variant_class()))


def category_label_variants(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw category labels that share a normal form (case and white space folded)
    with another raw label, with their row counts in sales and catalog."""
    in_sales = (sales.where(F.col("product_category").isNotNull())
                .groupBy("product_category").agg(F.count(F.lit(1)).alias("sale_rows")))
    in_catalog = (catalog.where(F.col("product_category").isNotNull())
                  .groupBy("product_category").agg(F.count(F.lit(1)).alias("catalog_rows")))
    labels = (in_sales.join(in_catalog, "product_category", "full")
              .select("product_category",
                      F.coalesce("sale_rows", F.lit(0)).cast("bigint").alias("sale_rows"),
                      F.coalesce("catalog_rows", F.lit(0)).cast("bigint").alias("catalog_rows"))
              .withColumn("normal_form", label_normal_form("product_category")))
    shared = F.count(F.lit(1)).over(Window.partitionBy("normal_form"))
    return (labels.withColumn("_variants", shared).where(F.col("_variants") >= 2)
            .select("normal_form", "product_category", "sale_rows", "catalog_rows"))


def product_category_conflicts(sales: DataFrame) -> DataFrame:
    """Products sold under two or more category texts, one row per (product,
    category), ``chosen`` marking the category the category map picks."""
    pairs = (sales.where(F.col("product_id").isNotNull() & F.col("product_category").isNotNull())
             .groupBy("product_id", "product_category")
             .agg(F.count(F.lit(1)).alias("sales"), F.max("transaction_ts").alias("last_sale_ts")))
    per_product = Window.partitionBy("product_id")
    winner = F.max(F.struct("last_sale_ts", "product_category")).over(per_product)
    return (pairs.withColumn("_labels", F.count(F.lit(1)).over(per_product))
            .where(F.col("_labels") >= 2)
            .withColumn("chosen", F.col("product_category") == winner["product_category"])
            .select("product_id", "product_category", "sales", "last_sale_ts", "chosen"))


def duplicate_transaction_rows(sales: DataFrame) -> DataFrame:
    """Sale rows whose eight columns all repeat (nulls equal), with their copies."""
    return (sales.groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def duplicate_transaction_ids(sales: DataFrame) -> DataFrame:
    """Transaction ids carried by two or more distinct sale rows."""
    distinct_rows = sales.groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (distinct_rows.groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("_copies").alias("total_rows"))
            .where(F.col("distinct_rows") >= 2))


def duplicate_activity_rows(activity: DataFrame) -> DataFrame:
    """Log ids on two or more rows: ``rows``, distinct ``arrivals`` and
    ``exact_copies`` (rows minus distinct rows).

    Identical rows are first collapsed with their count; every later step works on
    distinct rows, so a log id re-sent many times costs one row per variant.
    """
    distinct_rows = activity.groupBy(*ACTIVITY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (distinct_rows.groupBy("log_id")
            .agg(F.sum("_copies").alias("rows"),
                 F.count_distinct("arrived_ts").alias("arrivals"),
                 (F.sum("_copies") - F.count(F.lit(1))).alias("exact_copies"))
            .where(F.col("rows") >= 2))


def _late_rows(df: DataFrame, event_ts: str, lateness: str) -> DataFrame:
    late = later_than("arrived_ts", event_ts, parse_duration_micros(lateness))
    return (df.where(F.col(event_ts).isNotNull() & late)
            .withColumn("delay_seconds", seconds_between(event_ts, "arrived_ts")))


def late_activity_rows(activity: DataFrame, lateness: str = "1 HOUR") -> DataFrame:
    """Activity rows that reached the log more than ``lateness`` after they happened,
    with the whole seconds of delay."""
    return _late_rows(activity, "activity_ts", lateness)


def late_transaction_rows(sales: DataFrame, lateness: str = "1 HOUR") -> DataFrame:
    """Sale rows that reached the table more than ``lateness`` after the sale."""
    return _late_rows(sales, "transaction_ts", lateness)


ACTIVITY_TYPE_VARIANTS_SQL = r"""
SELECT activity_type, count(*) AS rows,
  CASE WHEN activity_type IS NULL THEN 'null'
       WHEN activity_type IN ('browse', 'add_to_cart') THEN 'interaction'
       WHEN activity_type = 'purchase' THEN 'purchase'
       WHEN replace(replace(lower(regexp_replace(activity_type, '^\s+|\s+$', '', 'g')), ' ', ''), '_', '')
            IN ('browse', 'addtocart') THEN 'variant_interaction'
       WHEN replace(replace(lower(regexp_replace(activity_type, '^\s+|\s+$', '', 'g')), ' ', ''), '_', '')
            = 'purchase' THEN 'variant_purchase'
       ELSE 'other' END AS class
FROM activity_log GROUP BY activity_type"""

CATEGORY_LABEL_VARIANTS_SQL = r"""
WITH s AS (SELECT product_category, count(*) AS n FROM shop_transactions
           WHERE product_category IS NOT NULL GROUP BY 1),
c AS (SELECT product_category, count(*) AS n FROM products
      WHERE product_category IS NOT NULL GROUP BY 1),
labels AS (
  SELECT coalesce(s.product_category, c.product_category) AS product_category,
         coalesce(s.n, 0) AS sale_rows, coalesce(c.n, 0) AS catalog_rows,
         lower(regexp_replace(regexp_replace(coalesce(s.product_category, c.product_category),
               '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normal_form
  FROM s FULL OUTER JOIN c ON s.product_category = c.product_category)
SELECT normal_form, product_category, sale_rows, catalog_rows FROM labels
WHERE normal_form IN (SELECT normal_form FROM labels GROUP BY 1 HAVING count(*) >= 2)"""

PRODUCT_CATEGORY_CONFLICTS_SQL = """
WITH pairs AS (
  SELECT product_id, product_category, count(*) AS sales, max(transaction_ts) AS last_sale_ts
  FROM shop_transactions WHERE product_id IS NOT NULL AND product_category IS NOT NULL
  GROUP BY 1, 2),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS labels,
         row_number() OVER (PARTITION BY product_id
                            ORDER BY last_sale_ts DESC NULLS LAST, product_category DESC) AS rn
  FROM pairs)
SELECT product_id, product_category, sales, last_sale_ts, rn = 1 AS chosen
FROM ranked WHERE labels >= 2"""

DUPLICATE_TRANSACTION_ROWS_SQL = """
SELECT transaction_id, user_id, product_category, product_id, quantity, revenue,
       transaction_ts, arrived_ts, count(*) AS copies
FROM shop_transactions GROUP BY ALL HAVING count(*) >= 2"""

DUPLICATE_TRANSACTION_IDS_SQL = """
WITH d AS (SELECT transaction_id, user_id, product_category, product_id, quantity, revenue,
                  transaction_ts, arrived_ts, count(*) AS copies
           FROM shop_transactions GROUP BY ALL)
SELECT transaction_id, count(*) AS distinct_rows, CAST(sum(copies) AS BIGINT) AS total_rows
FROM d GROUP BY transaction_id HAVING count(*) >= 2"""

DUPLICATE_ACTIVITY_ROWS_SQL = """
WITH d AS (SELECT log_id, user_id, activity_type, product_id, activity_ts, arrived_ts,
                  count(*) AS copies
           FROM activity_log GROUP BY ALL)
SELECT log_id, CAST(sum(copies) AS BIGINT) AS rows, count(DISTINCT arrived_ts) AS arrivals,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_copies
FROM d GROUP BY log_id HAVING sum(copies) >= 2"""

LATE_ACTIVITY_ROWS_SQL = """
SELECT *, CAST(floor(epoch_us(arrived_ts - activity_ts) / 1000000) AS BIGINT) AS delay_seconds
FROM activity_log
WHERE activity_ts IS NOT NULL AND arrived_ts > activity_ts + INTERVAL 1 HOUR"""

LATE_TRANSACTION_ROWS_SQL = """
SELECT *, CAST(floor(epoch_us(arrived_ts - transaction_ts) / 1000000) AS BIGINT) AS delay_seconds
FROM shop_transactions
WHERE transaction_ts IS NOT NULL AND arrived_ts > transaction_ts + INTERVAL 1 HOUR"""
