"""Results on zone-less timestamps do not depend on the session time zone, even for
times inside a daylight-saving gap (2024-03-10 02:00-03:00 in New York)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck
from helpers import bag
from shoplens.functions.times import epoch_micros, hour_start, seconds_between
from shoplens.operators import hourly, quality
from shoplens.plans import runners
from shoplens.streaming import windows

ZONES = ["America/New_York", "Asia/Kolkata"]


@pytest.fixture
def zone(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("zone", ZONES, indirect=True)
def test_time_helpers_ignore_the_zone(spark, zone):
    df = spark.createDataFrame([("2024-03-10 02:20:45.5",), ("2024-03-10 01:59:59",), ("2024-11-03 01:30:00",)],
                               "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
    rows = df.select(hour_start("t").alias("h"), epoch_micros("t").alias("m"),
                     seconds_between(F.lit("2024-03-10 01:00:00").cast("timestamp_ntz"), "t").alias("d")).collect()
    epoch = dt.datetime(1970, 1, 1)
    assert [r.h for r in rows] == [dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 3, 10, 1), dt.datetime(2024, 11, 3, 1)]
    assert [r.m for r in rows] == [int((t - epoch).total_seconds() * 1_000_000) for t in
                                   (dt.datetime(2024, 3, 10, 2, 20, 45, 500000), dt.datetime(2024, 3, 10, 1, 59, 59),
                                    dt.datetime(2024, 11, 3, 1, 30))]
    assert rows[0].d == 4845


@pytest.mark.parametrize("zone", ZONES, indirect=True)
def test_time_based_queries_ignore_the_zone(spark, zone):
    root = data_dir("odd")
    con = duck(root)
    cases = {
        "late_activity_rows": quality.LATE_ACTIVITY_ROWS_SQL,
        "late_transaction_rows": quality.LATE_TRANSACTION_ROWS_SQL,
        "purchases_by_category_hour": hourly.PURCHASES_BY_CATEGORY_HOUR_SQL,
        "daily_category_sales": hourly.DAILY_CATEGORY_SALES_SQL,
        "activity_by_hour": hourly.ACTIVITY_BY_HOUR_SQL,
        "windowed_activity_counts": windows.WINDOWED_ACTIVITY_COUNTS_SQL,
        "windowed_category_sales": windows.WINDOWED_CATEGORY_SALES_SQL,
    }
    for name, sql in cases.items():
        assert bag(getattr(runners, name)(spark, root).collect()) == bag(con.execute(sql).fetchall()), name
