"""Products that each user is likely to buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import stored

#: How much a user's own activity on a product counts next to its sales to everybody.
INTEREST_WEIGHT = 0.5


def user_products(activity: DataFrame, sales: DataFrame, before: str) -> DataFrame:
    """Per user and product, the number of activity and sale rows before a time."""
    def rows(table: DataFrame, time: str, sold: int) -> DataFrame:
        return (table.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                            & (F.col(time) < F.lit(before).cast("timestamp_ntz")))
                .select("user_id", "product_id", F.lit(sold).alias("sold")))

    return (rows(activity, "activity_ts", 0).union(rows(sales, "transaction_ts", 1))
            .groupBy("user_id", "product_id")
            .agg(F.count_if(F.col("sold") == 0).alias("events"), F.count_if(F.col("sold") == 1).alias("sales")))


def best_sellers(known: DataFrame) -> DataFrame:
    """All products with their rank by sales; ties go by product.

    The products are dealt into ranges of the ranking.  A product's rank is its place within its
    range behind all products of the ranges before, so no task sorts the whole catalog.
    """
    order = F.desc("product_sales"), F.col("product_id")
    # Stored, as ranges dealt a second time could have other limits.
    ranges = stored(known.groupBy("product_id").agg(F.sum("sales").alias("product_sales"))
                    .repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranged-products")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    sizes = (ranges.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
             .select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("products_before")))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return (ranges.withColumn("within", within).join(F.broadcast(sizes), "range")
            .select("product_id", "product_sales", (F.col("products_before") + F.col("within")).alias("place")))


def best_sellers_not_bought(known: DataFrame, k: int) -> DataFrame:
    """Per user, the ``k`` best sellers that they have not bought; ``known`` has each product's place.

    The i-th of them stands i places down the list, plus one for each bought product above it.
    A bought product is above it if fewer than i products before that one are not bought.  So k
    counts per user are enough, however much a user has bought.
    """
    in_order = Window.partitionBy("user_id").orderBy("place")
    bought = F.col("sales") > 0
    not_bought_before = F.col("place") - F.count_if(bought).over(in_order)
    skipped = F.array(*[F.count_if(F.col("bought") & (F.col("not_bought_before") < i)) for i in range(1, k + 1)])
    return (known.select("user_id", bought.alias("bought"), not_bought_before.alias("not_bought_before"))
            .groupBy("user_id").agg(skipped.alias("skipped"))
            .select("user_id", F.posexplode("skipped").alias("i", "above"))
            .select("user_id", (F.col("i") + 1 + F.col("above")).alias("place")))


def product_recommendations(activity: DataFrame, sales: DataFrame, cutoff: str = "2024-08-01 00:00:00",
                            k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Ten products for each user, learnt from the rows before ``cutoff``, and how good they are.

    A product's score grows with its sales and with the user's own activity on it; products that
    the user has bought are left out.  Only the best sellers and the products that a user has
    looked at can be among the first ``k``, so no other pairs are made.  The second table has one
    row: how many recommended products the users bought from ``cutoff`` on, and how many it would
    have been with the best sellers alone.
    """
    pairs = stored(user_products(activity, sales, cutoff), "user-products")
    products = stored(best_sellers(pairs), "best-sellers")
    known = pairs.join(products, "product_id")
    popular = stored(best_sellers_not_bought(known, k).join(products, "place")
                     .select("user_id", "product_id", F.log1p("product_sales").alias("score")), "popular")
    looked_at = known.where(F.col("sales") == 0).select(
        "user_id", "product_id",
        (F.log1p("product_sales") + INTEREST_WEIGHT * F.log1p("events")).alias("score"))
    best_first = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    chosen = stored(popular.union(looked_at).groupBy("user_id", "product_id").agg(F.max("score").alias("score"))
                    .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
                    .select("user_id", "rank", "product_id", "score"), "recommendations")

    later = (sales.where(F.col("transaction_ts") >= F.lit(cutoff).cast("timestamp_ntz"))
             .select("user_id", "product_id").distinct())
    hits = [table.join(later, ["user_id", "product_id"], "left_semi").agg(F.count(F.lit(1)).alias(name))
            for table, name in ((chosen, "hits"), (popular, "best_seller_hits"))]
    return chosen, stored(hits[0].select("hits", hits[1].scalar().alias("best_seller_hits")), "recommendation-hits")
