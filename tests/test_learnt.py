"""Forecast, purchase chances and segments: hand-worked numbers, planted patterns and laws."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from conftest import data_dir
from shoplens.plans import buyers, forecast, segments
from shoplens.sources.tables import activity_log, shop_transactions

CUTOFF = date(2024, 8, 4)


def sales_table(spark, rows):
    return spark.createDataFrame(rows, "user_id string, product_category string, revenue decimal(18,2), transaction_ts timestamp_ntz")


def on(day, n=1, category="c", user="u", revenue=None):
    return [(user, category, revenue and Decimal(revenue), datetime(2024, 8, 4, 12) + timedelta(days=day))] * n


def test_weekdays_are_weighted_by_age(spark):
    rows = on(-1, 4) + on(-7, 2) + on(-8, 8) + on(-16, 100)
    daily = (sales_table(spark, rows).selectExpr("product_category", "to_date(transaction_ts) AS day")
             .groupBy("product_category", "day").count().withColumnRenamed("count", "sales"))
    got = forecast.expected_sales(daily, CUTOFF - timedelta(16), CUTOFF, 8).where("weight = 0.6").collect()
    days = [r.expected_sales for r in sorted(got, key=lambda r: r.sale_date)]
    assert days == pytest.approx([2 / 1.6, 0, 0, 0, 0, 0, (4 + 0.6 * 8) / 1.6, 2 / 1.6])


def test_forecast_finds_the_weekly_pattern_and_never_looks_ahead(spark):
    known = [row for d in range(-150, 0) for row in on(d, 1 + 9 * (d % 7 == 0) + (d * 7919 % 4))] + on(-3, 2, "new")
    later = [row for d in range(28) for row in on(d, 2 + 9 * (d % 7 == 0))] + on(1, 5, "unknown")
    expected, errors = forecast.category_sales_forecast(sales_table(spark, known + later))
    alone, _ = forecast.category_sales_forecast(sales_table(spark, known))
    key = lambda rows: sorted((r.product_category, r.sale_date, round(r.expected_sales, 9)) for r in rows)
    rows = key(expected.collect())
    assert rows == key(alone.collect()) and len(rows) == 56 and {r[0] for r in rows} == {"c", "new"}
    error = errors.first()
    assert error.error < 0.8 * error.last_week_error


def test_chances_are_shares_of_like_users(spark):
    # Made-up users: 40 regular ones buy every week, 60 others only browsed.
    sales = [row for u in range(40) for d in range(-150, 28, 7) for row in on(d, user=f"regular{u}")]
    activity = spark.createDataFrame([(f"guest{u}", datetime(2024, 5, 1)) for u in range(60)] + [(None, datetime(2024, 5, 1)), ("x", None)],
                                     "user_id string, activity_ts timestamp_ntz")
    scores, errors = buyers.likely_buyers(activity, sales_table(spark, sales))
    got = {r.user_id: r.buy_probability for r in scores.collect()}
    everybody = (40 + 5 * 0.5) / 105
    guests = 5 * (5 * everybody / 65) / 65
    assert len(got) == 100 and got["guest1"] == pytest.approx(guests) and got["regular3"] > 0.95
    assert errors.first().error < 0.1 * errors.first().same_for_all_error


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_learning_beats_the_simple_guess(spark, folder):
    sales, activity = shop_transactions(spark, data_dir(folder)), activity_log(spark, data_dir(folder))
    error = forecast.category_sales_forecast(sales)[1].first()
    assert error.error <= 0.8 * error.last_week_error
    error = buyers.likely_buyers(activity, sales)[1].first()
    assert error.error <= 0.9 * error.same_for_all_error


def spread(points, labels):
    return sum(((points[labels == g] - points[labels == g].mean(0)) ** 2).sum() for g in np.unique(labels))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_are_closer_than_equal_groups_by_spend(spark, folder):
    sales = shop_transactions(spark, data_dir(folder))
    rows = sorted(segments.customer_segments(sales).collect(), key=lambda r: r.user_id)
    again = segments.customer_segments(sales.repartition(5)).collect()
    assert rows == sorted(again, key=lambda r: r.user_id)
    points = np.array([[math.log1p(r.days_since_last), math.log1p(r.sales), math.log1p(max(0, r.spend))] for r in rows])
    points = (points - points.mean(0)) / points.std(0)
    labels, spend = np.array([r.segment for r in rows]), np.array([float(r.spend) for r in rows])
    fifths = np.argsort(np.argsort(spend, kind="stable"), kind="stable") * 5 // len(rows)
    assert set(labels) == {1, 2, 3, 4, 5} and spread(points, labels) <= 0.75 * spread(points, fifths)
    means = [spend[labels == g].mean() for g in range(1, 6)]
    assert means == sorted(means, reverse=True)


def test_few_different_buyers_and_none(spark):
    rows = on(0, user="a", revenue=5) + on(0, user="b", revenue=5) + on(-9, 3, user="c", revenue=-2) + on(0, user=None)
    got = {r.user_id: tuple(r)[1:] for r in segments.customer_segments(sales_table(spark, rows)).collect()}
    assert got == {"a": (0, 1, 5, 1), "b": (0, 1, 5, 1), "c": (9, 3, -6, 2)}
    nothing = sales_table(spark, [])
    activity = spark.createDataFrame([], "user_id string, activity_ts timestamp_ntz")
    assert segments.customer_segments(nothing).collect() == []
    assert forecast.category_sales_forecast(nothing)[0].collect() == []
    assert buyers.likely_buyers(activity, nothing)[0].collect() == []
