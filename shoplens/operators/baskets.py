"""Products that the same user buys on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import stored


def daily_baskets(sales: DataFrame) -> DataFrame:
    """(user_id, day, product_id): the different products that each user bought on each calendar day."""
    return (sales.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("transaction_ts").isNotNull())
            .select("user_id", F.to_date("transaction_ts").alias("day"), "product_id").distinct())


def shared_baskets(baskets: DataFrame) -> DataFrame:
    """How many baskets two products share; each pair once, the smaller id first."""
    others = baskets.withColumnRenamed("product_id", "other_product_id")
    return (baskets.join(others, ["user_id", "day"]).where(F.col("product_id") < F.col("other_product_id"))
            .groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("shared_baskets")))


def products_bought_together(sales: DataFrame, k: int = 10) -> DataFrame:
    """Per product, the ``k`` products that share most baskets with it, and their lift.

    A basket holds the different products of one user and calendar day.  Its pairs are made in
    one direction only and added up before the other direction is filled in.  ``lift`` compares
    the shared baskets with those that chance would give.  Sales without user, product or time
    are ignored.
    """
    baskets = stored(daily_baskets(sales), "baskets")
    n_baskets = baskets.select("user_id", "day").distinct().agg(F.count(F.lit(1)).cast("double")).scalar()
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("baskets"))

    pairs = shared_baskets(baskets)
    both = F.explode(F.array(F.struct("product_id", "other_product_id"),
                             F.struct(F.col("other_product_id").alias("product_id"),
                                      F.col("product_id").alias("other_product_id"))))
    best_first = Window.partitionBy("product_id").orderBy(F.desc("shared_baskets"), "other_product_id")
    ranked = (pairs.select(both.alias("pair"), "shared_baskets").select("pair.*", "shared_baskets")
              .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k))
    return (ranked.join(holding, "product_id")
            .join(holding.select(F.col("product_id").alias("other_product_id"), F.col("baskets").alias("other_baskets")),
                  "other_product_id")
            .select("product_id", "rank", "other_product_id", "shared_baskets",
                    (F.col("shared_baskets") * n_baskets / (F.col("baskets") * F.col("other_baskets"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, CAST(transaction_ts AS DATE) AS day, product_id FROM shop_transactions
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_ts IS NOT NULL),
h AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS shared_baskets
      FROM b AS x JOIN b AS y ON x.user_id = y.user_id AND x.day = y.day AND x.product_id <> y.product_id
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_baskets DESC, other_product_id) AS rank
      FROM p)
SELECT r.product_id, CAST(rank AS INTEGER) AS rank, other_product_id, shared_baskets,
       shared_baskets * (SELECT count(*) FROM (SELECT DISTINCT user_id, day FROM b)) / (h.n * o.n) AS lift
FROM r JOIN h ON h.product_id = r.product_id JOIN h AS o ON o.product_id = other_product_id
WHERE rank <= 10"""
