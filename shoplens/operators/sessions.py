"""Sessions of user activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.activity import is_purchase
from shoplens.functions.times import epoch_micros, later_than, parse_duration_micros


def user_activity_sessions(activity: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Per user, runs of activity without a pause longer than ``gap``.

    Rows are first reduced to one per user and stretch of time as long as ``gap``.  No pause
    inside such a stretch can split a session, so the result is exact, and an account that is
    always active costs 48 rows a day in the window below, however many events it has.  Rows
    without a user or time are ignored.
    """
    pause = parse_duration_micros(gap)
    micros = epoch_micros("activity_ts")
    # A number that grows with the time and, at equal times, with being a purchase.
    mark = micros * 2 + F.coalesce(is_purchase(), F.lit(False)).cast("long")
    stretches = (activity.where(F.col("user_id").isNotNull() & F.col("activity_ts").isNotNull())
                 .groupBy("user_id", F.floor(micros / pause).alias("stretch"))
                 .agg(F.min("activity_ts").alias("first"), F.max("activity_ts").alias("last"),
                      F.count(F.lit(1)).alias("events"), F.max(mark).alias("mark")))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    begins = F.coalesce(later_than("first", F.col("previous"), pause), F.lit(True))
    return (stretches.withColumn("previous", F.lag("last").over(in_order))
            .withColumn("session", F.sum(begins.cast("int")).over(in_order))
            .groupBy("user_id", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("events").alias("events"), F.max("mark").alias("mark"))
            .select("user_id", "session_start", "session_end", "events",
                    (F.col("mark").bitwiseAND(1) == 1).alias("ends_in_purchase")))


USER_ACTIVITY_SESSIONS_SQL = """
WITH r AS (
  SELECT user_id, activity_ts, activity_type,
         CASE WHEN activity_ts - lag(activity_ts) OVER (PARTITION BY user_id ORDER BY activity_ts)
                   > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS begins
  FROM activity_log WHERE user_id IS NOT NULL AND activity_ts IS NOT NULL),
s AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY activity_ts) AS session FROM r),
e AS (SELECT *, max(activity_ts) OVER (PARTITION BY user_id, session) AS session_end FROM s)
SELECT user_id, min(activity_ts) AS session_start, session_end, count(*) AS events,
       coalesce(bool_or(activity_type = 'purchase') FILTER (WHERE activity_ts = session_end), false)
         AS ends_in_purchase
FROM e GROUP BY user_id, session, session_end"""
