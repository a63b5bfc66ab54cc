"""Sales and refunds whose amount does not fit their product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALE_COLUMNS = ["transaction_id", "user_id", "product_category", "product_id", "quantity", "revenue",
                "transaction_ts", "arrived_ts"]


def typical_sizes(sales: DataFrame) -> DataFrame:
    """Per product, the exact lower median of its sales' and refunds' amounts, signs ignored.

    Equal amounts are counted together first, so a best seller costs one row per different
    amount, not per sale.
    """
    amounts = (sales.where(F.col("product_id").isNotNull() & F.col("revenue").isNotNull())
               .groupBy("product_id", F.abs("revenue").alias("size")).agg(F.count(F.lit(1)).alias("rows")))
    product = Window.partitionBy("product_id")
    return (amounts.withColumn("up_to", F.sum("rows").over(product.orderBy("size")))
            .withColumn("all", F.sum("rows").over(product))
            .where(F.col("up_to") * 2 >= F.col("all"))
            .groupBy("product_id").agg(F.min("size").alias("typical_size")))


def revenue_outliers(sales: DataFrame, factor: int = 20) -> DataFrame:
    """Sales and refunds of more than ``factor`` times their product's typical size."""
    return (sales.where(F.col("revenue").isNotNull()).join(typical_sizes(sales), "product_id")
            .where(F.abs("revenue") > F.col("typical_size") * factor)
            .select(*SALE_COLUMNS, "typical_size"))


REVENUE_OUTLIERS_SQL = """
WITH r AS (SELECT product_id, abs(revenue) AS size,
                  row_number() OVER (PARTITION BY product_id ORDER BY abs(revenue)) AS position,
                  count(*) OVER (PARTITION BY product_id) AS n
           FROM shop_transactions WHERE product_id IS NOT NULL AND revenue IS NOT NULL),
t AS (SELECT product_id, size AS typical_size FROM r WHERE position = (n + 1) // 2)
SELECT s.transaction_id, s.user_id, s.product_category, s.product_id, s.quantity, s.revenue,
       s.transaction_ts, s.arrived_ts, t.typical_size
FROM shop_transactions AS s JOIN t USING (product_id) WHERE abs(s.revenue) > 20 * t.typical_size"""
