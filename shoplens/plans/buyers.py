"""How likely each user is to buy within the next weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import stored

#: Days of activity and sales that users are told apart by.
OBSERVED_DAYS = 126
#: A group's rate counts as much as the wider group's when it has this many users.
PRIOR_USERS = 5


def _time(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def user_levels(activity: DataFrame, sales: DataFrame, before: date) -> DataFrame:
    """Every user known before a day, with the magnitude of their recent sales and activity.

    The level of a number is its count of binary digits: 0, 1, 2-3, 4-7 and so on, plus one.
    """
    def rows(table: DataFrame, time: str, sold: bool) -> DataFrame:
        return (table.where(F.col("user_id").isNotNull() & (F.col(time) < _time(before)))
                .select("user_id", F.lit(sold).alias("sold"), (F.col(time) >= _time(before - timedelta(OBSERVED_DAYS))).alias("recent")))

    counts = rows(activity, "activity_ts", False).union(rows(sales, "transaction_ts", True)).groupBy("user_id").agg(
        F.count_if(F.col("recent") & F.col("sold")).alias("sales"), F.count_if(F.col("recent") & ~F.col("sold")).alias("events"))
    return counts.select("user_id", F.length(F.bin("sales")).alias("sales_level"), F.length(F.bin("events")).alias("events_level"),
                         (F.col("sales") > 0).alias("has_sales"))


def _with_outcome(users: DataFrame, sales: DataFrame, start: date, days: int) -> DataFrame:
    """``users`` and whether they bought (0 or 1) within ``days`` days from ``start`` on."""
    buyers = (sales.where((F.col("transaction_ts") >= _time(start)) & (F.col("transaction_ts") < _time(start + timedelta(days))))
              .select("user_id").distinct().withColumn("bought", F.lit(1)))
    return users.join(buyers, "user_id", "left").fillna(0, ["bought"])


def likely_buyers(activity: DataFrame, sales: DataFrame, cutoff: date = date(2024, 8, 4),
                  days: int = 28) -> tuple[DataFrame, DataFrame]:
    """(user_id, buy_probability) for every user known before ``cutoff``, and how good the estimates are.

    Users with like numbers of sales and events form a group.  A group's probability is the share of
    its users who bought in the last ``days`` known days, going by what was known before those;
    small groups lean on all users with like sales, and these on all users.  The second
    table has one row: the mean squared error, and that of one same probability for everybody.
    """
    group = ["has_sales", "sales_level", "events_level"]
    users = stored(user_levels(activity, sales, cutoff), "user-levels")
    past = _with_outcome(user_levels(activity, sales, cutoff - timedelta(days)), sales, cutoff - timedelta(days), days)
    # Groups that only exist now have no past users, but still need a probability.
    groups = (past.select(*group, F.lit(1).alias("n"), "bought")
              .union(users.select(*group, F.lit(0), F.lit(0))).groupBy(*group)
              .agg(F.sum("n").alias("n"), F.sum("bought").alias("bought")))

    def leaning(wider: Column, *keys: str) -> Column:
        within = Window.partitionBy(*keys)  # one row a group: a few hundred at most
        return (F.sum("bought").over(within) + PRIOR_USERS * wider) / (F.sum("n").over(within) + PRIOR_USERS)

    rates = (groups.withColumn("all", leaning(F.lit(0.5), F.lit(0)))
             .withColumn("like_sales", leaning(F.col("all"), "has_sales", "sales_level"))
             .select(*group, leaning(F.col("like_sales"), *group).alias("buy_probability")))
    scores = stored(users.join(rates, group).select("user_id", "buy_probability"), "buy-probabilities")

    before = _with_outcome(scores, sales, cutoff - timedelta(days), days).agg(F.avg("bought")).first()[0]
    outcome = _with_outcome(scores, sales, cutoff, days)
    errors = [F.avg(F.pow(p - F.col("bought"), F.lit(2))).alias(name)
              for p, name in ((F.col("buy_probability"), "error"), (F.lit(before), "same_for_all_error"))]
    return scores, stored(outcome.agg(*errors), "buy-probability-error")
