"""Estimates stay within their stated bounds of the brute-force answers."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck
from shoplens.operators import audience
from shoplens.plans import runners


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_audience_overlap(spark, folder):
    root = data_dir(folder)
    got = {tuple(row[:3]): row[3:] for row in runners.category_audience_overlap(spark, root).collect()}
    exact = {tuple(row[:3]): row[3:] for row in duck(root).execute(audience.EXACT_AUDIENCE_OVERLAP_SQL).fetchall()}
    assert got.keys() == exact.keys() and got
    for key, (one, two, both) in exact.items():
        assert all(abs(a - b) <= 0.05 * (one + two - both) for a, b in zip(got[key], (one, two, both)))


def test_audiences_of_many_users_and_any_days(spark):
    # Made-up activity: 60,000 users of each category, half of them in both, on two days; one user has an empty id.
    day = datetime.datetime(2024, 3, 31)
    users = spark.range(90_000).select(F.when(F.col("id") > 0, F.col("id").cast("string")).otherwise("").alias("user_id"), "id")
    activity = users.where("id < 60000").withColumn("product_id", F.lit("a")).union(
        users.where("id >= 30000").withColumn("product_id", F.lit("b"))).withColumn(
        "activity_ts", F.when(F.col("id") % 2 == 0, F.lit(day)).otherwise(F.lit(day + datetime.timedelta(days=1))).cast("timestamp_ntz"))
    sales = spark.createDataFrame([("a", "A", day), ("b", "B", day)], "product_id string, product_category string, transaction_ts timestamp_ntz")
    daily = audience.daily_audiences(activity, sales)
    whole = audience.audience_overlap(daily, F.lit(1)).first()
    one_day = audience.audience_overlap(daily.where(F.col("day") == day.date()), F.lit(1)).first()
    for row, (one, both, all_users) in ((whole, (60_000, 30_000, 90_000)), (one_day, (30_000, 15_000, 45_000))):
        assert all(abs(a - b) <= 0.05 * all_users for a, b in zip(row[3:], (one, one, both)))
    few = audience.audience_overlap(audience.daily_audiences(activity.where("id < 2 or id > 89998"), sales), F.lit(1)).first()
    assert tuple(few[3:]) == (2, 1, 0)
