"""How many users two categories have in common, for any range of days.

The users of each category and day are summarised once, in a sketch of bounded size.  Sketches
of several days can be merged and two categories' sketches intersected, so later questions read
the summaries alone, however large the activity log is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.categories import CATEGORY_MAP_CTE, product_category_map

# log2 of a sketch's size.  Counts are exact up to this many users; beyond it, the standard
# error is about 1.1% of the users that two categories have together.
LG_USERS = 13


def daily_audiences(activity: DataFrame, sales: DataFrame) -> DataFrame:
    """(product_category, day, users): a sketch of the users active on each category's products.

    Activity of any type counts; products take their category from their latest sale.  Users
    are summarised per product first, within each task, so no user-level rows are shuffled.
    """
    # Sketches pass over empty texts, so every id gets a letter in front.
    user = F.concat(F.lit("u"), F.col("user_id"))
    products = (activity.where(F.col("user_id").isNotNull() & F.col("activity_ts").isNotNull() & F.col("product_id").isNotNull())
                .groupBy("product_id", F.to_date("activity_ts").alias("day"))
                .agg(F.theta_sketch_agg(user, LG_USERS).alias("users")))
    return (products.join(product_category_map(sales), "product_id").groupBy("product_category", "day")
            .agg(F.theta_union_agg("users", LG_USERS).alias("users")))


def audience_overlap(audiences: DataFrame, period: Column) -> DataFrame:
    """Estimated users of each pair of categories and of both, per ``period`` of the days in ``audiences``.

    Both categories must have activity in the period; pairs without common users have 0.
    """
    merged = (audiences.groupBy(period.alias("period"), "product_category")
              .agg(F.theta_union_agg("users", LG_USERS).alias("users"))
              .withColumn("n", F.theta_sketch_estimate("users").cast("double")))
    a, b = merged.alias("a"), merged.alias("b")
    both = F.theta_sketch_estimate(F.theta_intersection("a.users", "b.users")).cast("double")
    return (a.join(b, (F.col("a.period") == F.col("b.period")) & (F.col("a.product_category") < F.col("b.product_category")))
            .select("a.period", F.col("a.product_category").alias("category_a"), F.col("b.product_category").alias("category_b"),
                    F.col("a.n").alias("users_a"), F.col("b.n").alias("users_b"), both.alias("users_both")))


# The exact numbers per month, which the estimates are held against.
EXACT_AUDIENCE_OVERLAP_SQL = f"""
WITH {CATEGORY_MAP_CTE},
u AS (SELECT DISTINCT CAST(date_trunc('month', activity_ts) AS DATE) AS month, product_category, user_id
      FROM activity_log JOIN category_map USING (product_id) WHERE user_id IS NOT NULL AND activity_ts IS NOT NULL),
n AS (SELECT month, product_category, count(*) AS users FROM u GROUP BY 1, 2)
SELECT a.month, a.product_category AS category_a, b.product_category AS category_b, a.users AS users_a, b.users AS users_b,
       (SELECT count(*) FROM u x JOIN u y USING (month, user_id) WHERE x.month = a.month
          AND x.product_category = a.product_category AND y.product_category = b.product_category) AS users_both
FROM n a JOIN n b ON a.month = b.month AND a.product_category < b.product_category"""
