"""How far revenue stays below the list prices in force at the time of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.outliers import REVENUE_OUTLIERS_SQL, typical_sizes
from shoplens.sources.feeds import CATALOG_ENTRIES_CTE, catalog_entries, catalog_records

#: Catalog files lie in a folder named after their day of delivery.
DELIVERY_DAY = r"^incoming/products/(\d{4}-\d{2}-\d{2})/"


def delivered_prices(lines: DataFrame) -> DataFrame:
    """(product_id, day, delivered): the last list price that each day's catalog files give a product."""
    place = F.struct("file_name", "line_no", "price")
    return (catalog_entries(catalog_records(lines)).where(F.col("price").isNotNull())
            .groupBy("product_id", F.regexp_extract("file_name", DELIVERY_DAY, 1).try_cast("date").alias("day"))
            .agg(F.max(place).alias("delivered")).where(F.col("day").isNotNull()))


def category_discounts(sales: DataFrame, lines: DataFrame, factor: int = 20) -> DataFrame:
    """Per category, revenue against list value: each sale at the last price delivered by its day.

    Refunds, sales without units and amounts that are ``factor`` times their product's typical
    size are left out.  Prices change by the day, so sales are added up per product, category and
    day before prices and sales are put in order: a best seller costs one row a day.
    """
    usual = (sales.where(F.col("product_category").isNotNull() & F.col("transaction_ts").isNotNull()
                         & (F.col("quantity") > 0) & (F.col("revenue") >= 0))
             .join(typical_sizes(sales), "product_id").where(F.col("revenue") <= F.col("typical_size") * factor))
    daily = (usual.groupBy("product_id", "product_category", F.to_date("transaction_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")))
    by_then = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    priced = (daily.unionByName(delivered_prices(lines), allowMissingColumns=True)
              .withColumn("price", F.max("delivered").over(by_then)["price"])
              .where(F.col("product_category").isNotNull()))
    has_price = F.col("price").isNotNull()
    return (priced.groupBy("product_category")
            .agg(F.sum("sales").alias("sales"), F.coalesce(F.sum(F.when(has_price, F.col("sales"))), F.lit(0)).alias("priced_sales"),
                 F.sum(F.when(has_price, F.col("revenue"))).cast("decimal(28,2)").alias("revenue"),
                 F.sum(F.col("units").cast("decimal(18,0)") * F.col("price")).cast("decimal(38,2)").alias("list_value"))
            .withColumn("discount", 1 - F.try_divide(F.col("revenue").cast("double"), F.col("list_value").cast("double"))))


CATEGORY_DISCOUNTS_SQL = f"""
WITH {CATALOG_ENTRIES_CTE},
outliers AS ({REVENUE_OUTLIERS_SQL}),
p AS (SELECT *, CAST(split_part(file_name, '/', 3) AS DATE) AS day FROM catalog_entries WHERE price IS NOT NULL),
s AS (SELECT *, row_number() OVER () AS sale FROM shop_transactions s
      WHERE product_category IS NOT NULL AND product_id IS NOT NULL AND transaction_ts IS NOT NULL
        AND quantity > 0 AND revenue >= 0
        AND NOT EXISTS (SELECT 1 FROM outliers o WHERE o.product_id = s.product_id AND o.revenue = s.revenue)),
l AS (SELECT sale, arg_max(p.price, (p.file_name, p.line_no)) AS price
      FROM s JOIN p ON p.product_id = s.product_id AND p.day <= CAST(s.transaction_ts AS DATE) GROUP BY 1)
SELECT product_category, count(*) AS sales, count(price) AS priced_sales,
       sum(revenue) FILTER (price IS NOT NULL) AS revenue, sum(quantity * price) AS list_value,
       1 - CAST(sum(revenue) FILTER (price IS NOT NULL) AS DOUBLE) / nullif(CAST(sum(quantity * price) AS DOUBLE), 0) AS discount
FROM s LEFT JOIN l USING (sale) GROUP BY 1"""
