"""Revenue and profit per product and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.catalog import current_product_catalog


def product_revenue_totals(sales: DataFrame) -> DataFrame:
    """Per (category, product): revenue sum, sale rows and average revenue per row.

    Rows without category, product or revenue are ignored.  Revenue is summed as
    decimal, so totals are exact; only the average is a double.  A product sold
    under two category texts gives two rows.
    """
    return (sales.where(F.col("product_category").isNotNull() & F.col("product_id").isNotNull()
                        & F.col("revenue").isNotNull())
            .groupBy("product_category", "product_id")
            .agg(F.sum("revenue").alias("total_revenue"),
                 F.count(F.lit(1)).alias("transactions"))
            .transform(product_average_revenue))


def product_average_revenue(totals: DataFrame) -> DataFrame:
    """Add ``avg_revenue``: revenue per sale row (not per unit), as a double."""
    return totals.withColumn("avg_revenue", F.col("total_revenue").cast("double") / F.col("transactions"))


def current_prices(catalog: DataFrame) -> DataFrame:
    """``product_id, price`` from each product's latest catalog entry (price may be null)."""
    return current_product_catalog(catalog).select("product_id", "price")


def attach_price(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the current catalog ``price`` to per-product rows; 0 where the latest
    entry has no price or the product has no entry.

    The catalog side holds one row per product; adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and otherwise keeps a
    shuffle join, so a large catalog never has to fit in memory.
    """
    return (totals.join(current_prices(catalog), "product_id", "left")
            .withColumn("price", F.coalesce("price", F.lit(0).cast("decimal(18,2)"))))


def product_profit(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue totals with the current price and ``profit`` = total revenue minus
    one unit price.  This is the shop's own profit figure, not a margin: it ignores
    quantity and may be negative."""
    priced = attach_price(product_revenue_totals(sales), catalog)
    return priced.select("product_category", "product_id", "total_revenue", "transactions",
                         "avg_revenue", "price",
                         (F.col("total_revenue") - F.col("price")).alias("profit"))


def top_profit_products(sales: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most profitable products per category, ties by product id.

    ``row_number() <= k`` over a category window plans a window group limit that
    trims every task to ``k`` rows per category before the exchange.
    """
    return rank_products_by_profit(product_profit(sales, catalog), k)


def rank_products_by_profit(profit: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most profitable rows of each category from per-product profit rows,
    ranked from 1 with ties by product id."""
    order = Window.partitionBy("product_category").orderBy(F.desc("profit"), F.asc("product_id"))
    return (profit
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("product_category", F.col("rank").cast("int").alias("rank"), "product_id",
                    "total_revenue", "avg_revenue", "profit"))


def category_revenue_report(sales: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """One nested row per category: every product's total and average revenue by
    product id, and the ``k`` most profitable products.

    A row holds all products of its category, so its size grows with the catalog,
    not with the sales table; the flat :func:`product_profit` and
    :func:`top_profit_products` are the outputs to use when categories are huge.
    """
    return nest_revenue_report(product_profit(sales, catalog), k)


def nest_revenue_report(profit: DataFrame, k: int = 3) -> DataFrame:
    """Nest per-(category, product) profit rows into one report row per category.

    Each category's products are gathered once, sorted by product id; the ``k`` most
    profitable ones come from the flat ranking, which keeps ``k`` rows per category.
    """
    products = F.sort_array(F.collect_list(F.struct("product_id", "total_revenue", "avg_revenue")))
    ranked = F.sort_array(F.collect_list(F.struct("rank", "total_revenue", "product_id", "avg_revenue", "profit")))
    lists = profit.groupBy("product_category").agg(products.alias("products"))
    top = rank_products_by_profit(profit, k).groupBy("product_category").agg(ranked.alias("ranked"))

    def listed(column: str, *fields: str):
        return F.transform(column, lambda x: F.struct(*[x[name].alias(name) for name in fields]))

    return lists.join(top, "product_category").select(
        "product_category",
        listed("products", "product_id", "total_revenue").alias("total_revenue_per_product"),
        listed("products", "product_id", "avg_revenue").alias("average_revenue_per_product"),
        listed("ranked", "total_revenue", "product_id", "avg_revenue", "profit").alias("top_products"))


def unpriced_sold_products(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sold products whose profit falls back to price 0: ``no_entry`` when the
    catalog never lists them, ``null_price`` when their latest entry has no price."""
    sold = (sales.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue")))
    latest = current_prices(catalog).withColumn("listed", F.lit(True))
    reason = (F.when(F.col("listed").isNull(), F.lit("no_entry"))
              .when(F.col("price").isNull(), F.lit("null_price")))
    return (sold.join(latest, "product_id", "left")
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("product_id", "reason", "sales", "revenue"))


def category_revenue_share(sales: DataFrame) -> DataFrame:
    """Each category's revenue and its share of all revenue (refunds included).

    The grand total is a scalar subquery over the per-category rows: Spark computes
    it once and uses it as a value, so there is no join and the category table is
    never gathered into one partition.
    """
    per_category = (sales.where(F.col("product_category").isNotNull() & F.col("revenue").isNotNull())
                    .groupBy("product_category").agg(F.sum("revenue").alias("revenue")))
    total = per_category.agg(F.sum("revenue").cast("double")).scalar()
    return per_category.select("product_category", "revenue",
                               F.try_divide(F.col("revenue").cast("double"), total).alias("share"))


_TOTALS_CTE = """totals AS (
  SELECT product_category, product_id, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
         count(*) AS transactions, CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_revenue
  FROM shop_transactions
  WHERE product_category IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL
  GROUP BY product_category, product_id)"""

_CURRENT_PRICE_CTE = """current_price AS (
  SELECT product_id, price FROM (
    SELECT product_id, price, row_number() OVER (PARTITION BY product_id ORDER BY catalog_row DESC) AS rn
    FROM products) AS c WHERE rn = 1)"""

_PROFIT_CTE = f"""{_TOTALS_CTE}, {_CURRENT_PRICE_CTE},
profit AS (
  SELECT t.*, CAST(coalesce(p.price, 0) AS DECIMAL(18,2)) AS price,
         CAST(t.total_revenue - coalesce(p.price, 0) AS DECIMAL(29,2)) AS profit
  FROM totals t LEFT JOIN current_price p ON t.product_id = p.product_id)"""

PRODUCT_REVENUE_TOTALS_SQL = f"WITH {_TOTALS_CTE}\nSELECT * FROM totals"

PRODUCT_PROFIT_SQL = f"""WITH {_PROFIT_CTE}
SELECT product_category, product_id, total_revenue, transactions, avg_revenue, price, profit
FROM profit"""

TOP_PROFIT_PRODUCTS_SQL = f"""WITH {_PROFIT_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_category
                               ORDER BY profit DESC, product_id) AS rank
  FROM profit)
SELECT product_category, CAST(rank AS INTEGER) AS rank, product_id, total_revenue,
       avg_revenue, profit
FROM ranked WHERE rank <= 3"""

UNPRICED_SOLD_PRODUCTS_SQL = f"""WITH {_CURRENT_PRICE_CTE},
sold AS (
  SELECT product_id, count(*) AS sales, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
  FROM shop_transactions WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT s.product_id,
       CASE WHEN s.product_id NOT IN (SELECT product_id FROM products) THEN 'no_entry'
            ELSE 'null_price' END AS reason,
       s.sales, s.revenue
FROM sold s LEFT JOIN current_price c ON s.product_id = c.product_id
WHERE c.product_id IS NULL OR c.price IS NULL"""

CATEGORY_REVENUE_SHARE_SQL = """
WITH per_category AS (
  SELECT product_category, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
  FROM shop_transactions WHERE product_category IS NOT NULL AND revenue IS NOT NULL
  GROUP BY product_category)
SELECT product_category, revenue,
       CASE WHEN (SELECT sum(revenue) FROM per_category) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST((SELECT sum(revenue) FROM per_category) AS DOUBLE)
       END AS share
FROM per_category"""

CATEGORY_REVENUE_REPORT_SQL = f"""WITH {_PROFIT_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY profit DESC, product_id) AS rn
  FROM profit)
SELECT product_category,
       list({{'product_id': product_id, 'total_revenue': total_revenue}} ORDER BY product_id)
         AS total_revenue_per_product,
       list({{'product_id': product_id, 'avg_revenue': avg_revenue}} ORDER BY product_id)
         AS average_revenue_per_product,
       list({{'total_revenue': total_revenue, 'product_id': product_id, 'avg_revenue': avg_revenue,
              'profit': profit}} ORDER BY rn) FILTER (WHERE rn <= 3) AS top_products
FROM ranked GROUP BY product_category"""
