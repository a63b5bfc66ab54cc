"""How many users come back in the weeks after their first, and how long buyers take to return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekly_user_retention(activity: DataFrame) -> DataFrame:
    """Per week of first activity and later week, how many of its users were active again.

    Weeks begin on Monday.  One shuffle brings together the weeks of each user; there are at
    most 53 a year, however active the user is.  Rows without a user or time are ignored.
    """
    day = F.to_date("activity_ts")
    weeks = (activity.where(F.col("user_id").isNotNull() & F.col("activity_ts").isNotNull())
             .groupBy("user_id").agg(F.collect_set(F.date_sub(day, F.weekday(day))).alias("weeks"))
             .select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = weeks.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("active_users"))
    # Every user is active in the first week of their cohort.
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return (active.withColumn("cohort_users", everyone)
            .select("cohort_week", "weeks_later", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


WEEKLY_USER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', activity_ts) AS DATE) AS week
           FROM activity_log WHERE user_id IS NOT NULL AND activity_ts IS NOT NULL),
f AS (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w),
c AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM f GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM f JOIN c USING (cohort_week) GROUP BY 1, 2, 3"""


def time_to_next_purchase(sales: DataFrame) -> DataFrame:
    """Share of buyers still to return, by days since their purchase.

    A buyer's different days of purchase each start a wait.  The wait ends at the next one or, so
    far, at the newest sale.  Open waits count among those waiting for as long as they have lasted
    (a Kaplan-Meier estimate), so recent buyers don't make returns look rare.  Waits are counted
    per length before anything is put in order; there are at most as many lengths as days.
    """
    days = (sales.where(F.col("user_id").isNotNull() & F.col("transaction_ts").isNotNull())
            .select("user_id", F.to_date("transaction_ts").alias("day")).distinct())
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    # Open waits are counted by their first day: the newest one is the latest of all sales.
    counted = (days.withColumn("next", following)
               .groupBy(F.datediff("next", "day").alias("ended"), F.when(F.col("next").isNull(), F.col("day")).alias("since"))
               .agg(F.count(F.lit(1)).alias("waits")))
    length = F.coalesce("ended", F.datediff(F.max("since").over(Window.partitionBy(F.lit(0))), "since"))
    by_length = (counted.withColumn("days", length).groupBy("days")
                 .agg(F.sum("waits").alias("waits"),
                      F.coalesce(F.sum(F.when(F.col("ended").isNotNull(), F.col("waits"))), F.lit(0)).alias("returned")))
    upward = Window.partitionBy(F.lit(0)).orderBy("days")
    return (by_length.withColumn("waiting", F.sum("waits").over(upward.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("still_waiting", F.product(1 - F.col("returned") / F.col("waiting"))
                        .over(upward.rowsBetween(Window.unboundedPreceding, 0)))
            .where(F.col("returned") > 0).select("days", "waiting", "returned", "still_waiting"))


TIME_TO_NEXT_PURCHASE_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(transaction_ts AS DATE) AS day FROM shop_transactions
           WHERE user_id IS NOT NULL AND transaction_ts IS NOT NULL),
n AS (SELECT day, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS next FROM d),
w AS (SELECT coalesce(next, (SELECT max(day) FROM d)) - day AS days, next IS NOT NULL AS ended FROM n),
r AS (SELECT days, count(*) AS returned FROM w WHERE ended GROUP BY 1),
a AS (SELECT days, returned, (SELECT count(*) FROM w WHERE w.days >= r.days) AS waiting FROM r)
SELECT CAST(days AS INTEGER) AS days, waiting, returned,
       product(1 - returned / waiting) OVER (ORDER BY days) AS still_waiting FROM a"""
