"""The product catalog feed: current entries and price history.

The feed has one row per catalog entry; ``catalog_row`` is the entry's position in
the feed and a larger value is a later entry.  A product's current entry is the
one with the largest ``catalog_row``, taken whole: a null price or name there
stays null and is never filled in from older entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["product_id", "product_name", "product_category", "price", "catalog_row"]


def current_product_catalog(catalog: DataFrame) -> DataFrame:
    """One row per product: every column of its entry with the largest catalog_row."""
    latest = F.max_by(F.struct(*CATALOG_COLUMNS[1:]), F.col("catalog_row"))
    return (catalog.groupBy("product_id").agg(latest.alias("entry"))
            .select("product_id", "entry.product_name", "entry.product_category", "entry.price",
                    "entry.catalog_row"))


def product_price_history(catalog: DataFrame) -> DataFrame:
    """Versioned price history: one row per entry with its version number, the
    previous entry's price, the next entry's catalog_row and an ``is_current`` flag.

    The window is per product, so each task sorts only the entries of the products
    it owns; a product has a handful of entries.
    """
    by_product = Window.partitionBy("product_id").orderBy("catalog_row")
    return (catalog.select(
        "product_id",
        F.row_number().over(by_product).cast("int").alias("version"),
        "catalog_row", "price", "product_category",
        F.lag("price").over(by_product).alias("previous_price"),
        F.lead("catalog_row").over(by_product).alias("next_catalog_row"))
        .withColumn("is_current", F.col("next_catalog_row").isNull()))


def category_mismatch_with_catalog(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales whose recorded category differs exactly from the product's current
    catalog category, counted per (product, sale category)."""
    pairs = (sales.where(F.col("product_id").isNotNull() & F.col("product_category").isNotNull())
             .groupBy("product_id", F.col("product_category").alias("sale_category"))
             .agg(F.count(F.lit(1)).alias("sales")))
    current = (current_product_catalog(catalog)
               .where(F.col("product_category").isNotNull())
               .select("product_id", F.col("product_category").alias("catalog_category")))
    return (pairs.join(current, "product_id")
            .where(F.col("sale_category") != F.col("catalog_category"))
            .select("product_id", "sale_category", "catalog_category", "sales"))


_LATEST_ENTRY_CTE = """latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY catalog_row DESC) AS rn
    FROM products) AS c WHERE rn = 1)"""

CURRENT_PRODUCT_CATALOG_SQL = f"""WITH {_LATEST_ENTRY_CTE}
SELECT product_id, product_name, product_category, price, catalog_row FROM latest"""

PRODUCT_PRICE_HISTORY_SQL = """
SELECT product_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       catalog_row, price, product_category,
       lag(price) OVER w AS previous_price,
       lead(catalog_row) OVER w AS next_catalog_row,
       lead(catalog_row) OVER w IS NULL AS is_current
FROM products
WINDOW w AS (PARTITION BY product_id ORDER BY catalog_row)"""

CATEGORY_MISMATCH_WITH_CATALOG_SQL = f"""WITH {_LATEST_ENTRY_CTE}
SELECT s.product_id, s.product_category AS sale_category, l.product_category AS catalog_category,
       count(*) AS sales
FROM shop_transactions s JOIN latest l ON s.product_id = l.product_id
WHERE s.product_category IS NOT NULL AND l.product_category IS NOT NULL
  AND s.product_category <> l.product_category
GROUP BY 1, 2, 3"""
