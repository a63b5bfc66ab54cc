"""Small hand-worked inputs with odd rows: unknown labels, products sold under two
categories, unsold products, missing prices and a bad time."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators import conversion, engagement, hourly, revenue
from shoplens.schemas import ACTIVITY_LOG, PRODUCTS, SHOP_TRANSACTIONS

T = dt.datetime


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up shop rows for the test, with odd ones: an unknown spelling, a
    # null user, a product sold twice, an unsold product and a sale without time.
    a = T(2024, 1, 1)
    activity = spark.createDataFrame([
        ("1", "u1", "browse", "p1", T(2024, 1, 1, 9, 0), a),
        ("2", "u1", "add_to_cart", "p1", T(2024, 1, 1, 9, 1), a),
        ("3", "u1", "purchase", "p1", T(2024, 1, 1, 9, 2), a),
        ("4", "u2", "browse", "p2", T(2024, 1, 1, 10, 0), a),
        ("5", "u2", "AddToCart", "p2", T(2024, 1, 1, 10, 1), a),
        ("6", "u3", "purchase", "p5", T(2024, 1, 1, 11, 0), a),
        ("7", "u3", "browse", "p9", T(2024, 1, 1, 11, 1), a),
        ("8", "u4", "browse", "p6", T(2024, 1, 1, 12, 0), a),
        ("9", "u4", "purchase", "p6", T(2024, 1, 1, 12, 1), a),
        ("10", "u4", "purchase", "p6", T(2024, 1, 1, 12, 2), a),
        ("11", "u1", "browse", "p7", T(2024, 1, 1, 13, 0), a),
        ("12", None, "browse", "p1", None, a),
    ], ACTIVITY_LOG)
    sales = spark.createDataFrame([
        ("1", "u1", "Books", "p1", 1, Decimal("100.00"), T(2024, 1, 1, 9, 2), a),
        ("2", "u2", "Books", "p1", 3, Decimal("300.00"), T(2024, 1, 2, 9, 59, 59), a),
        ("3", "u2", "Books", "p2", 1, Decimal("250.00"), T(2024, 1, 2, 0, 0), a),
        ("4", "u3", "Books", "p3", 1, Decimal("90.00"), T(2024, 1, 2, 23, 59, 59), a),
        ("5", "u3", "Books", "p4", 1, Decimal("50.00"), T(2024, 1, 3, 23, 0), a),
        ("6", "u3", "Sports", "p5", 1, Decimal("20.00"), T(2024, 1, 1, 11, 0), a),
        ("7", "u4", "Toys", "p6", 2, Decimal("60.00"), T(2024, 1, 1, 12, 1), a),
        ("8", "u1", "Garden", "p7", 1, Decimal("15.00"), None, a),
    ], SHOP_TRANSACTIONS)
    catalog = spark.createDataFrame([
        ("p1", "Atlas", "Books", Decimal("999.00"), 1),
        ("p2", "Lexicon", "Books", Decimal("240.00"), 2),
        ("p3", "Novel", "Books", Decimal("40.00"), 3),
        ("p5", "Ball", "Outdoor", Decimal("35.00"), 4),
        ("p6", 'Kite, "large"', "Toys", Decimal("30.00"), 5),
        ("p7", "Trowel", "Garden", Decimal("15.00"), 6),
        ("p9", "Leaflet", "Books", Decimal("5.00"), 7),
        ("p1", "Atlas", "Books", Decimal("100.00"), 8),
    ], PRODUCTS)
    return activity, sales, catalog


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_top_users_cut_breaks_ties_by_id(tables):
    activity, _, _ = tables
    got = engagement.top_engaged_users(activity, n=3).collect()
    assert [(r.user_id, r.interactions) for r in got] == [("u1", 4), ("u4", 3), ("u2", 2)]


def test_conversion_rate_counts_each_product_once(tables):
    activity, sales, _ = tables
    got = rows(conversion.category_conversion_rate(activity, sales),
               "product_category", "interactions", "purchases", "conversion_rate")
    # The null-user browse of p1 still counts: the user plays no part in conversion.
    assert got == [("Books", 4, 1, 0.25), ("Garden", 1, 0, 0.0), ("Toys", 1, 2, 2.0)]


def test_purchase_share_folds_case(tables):
    activity, sales, _ = tables
    got = rows(conversion.category_purchase_share(activity, sales),
               "product_category", "events", "purchases", "purchase_share")
    assert got == [("Books", 6, 1, 1 / 6), ("Garden", 1, 0, 0.0), ("Sports", 1, 1, 1.0), ("Toys", 3, 2, 2 / 3)]


def test_hourly_histogram_and_peaks(tables):
    _, sales, _ = tables
    got = rows(hourly.purchases_by_category_hour(sales), "product_category", "hour", "purchases")
    assert got == [("Books", 0, 1), ("Books", 9, 2), ("Books", 23, 2), ("Sports", 11, 1), ("Toys", 12, 1)]
    peaks = rows(hourly.peak_purchase_hours(sales), "product_category", "hour", "purchases")
    assert peaks == [("Books", 9, 2), ("Books", 23, 2), ("Sports", 11, 1), ("Toys", 12, 1)]


def test_top_profit_uses_latest_price_and_zero_default(tables):
    _, sales, catalog = tables
    got = rows(revenue.top_profit_products(sales, catalog),
               "product_category", "product_id", "total_revenue", "avg_revenue", "profit")
    assert got == [
        ("Books", "p1", Decimal("400.00"), 200.0, Decimal("300.00")),
        ("Books", "p3", Decimal("90.00"), 90.0, Decimal("50.00")),
        ("Books", "p4", Decimal("50.00"), 50.0, Decimal("50.00")),
        ("Garden", "p7", Decimal("15.00"), 15.0, Decimal("0.00")),
        ("Sports", "p5", Decimal("20.00"), 20.0, Decimal("-15.00")),
        ("Toys", "p6", Decimal("60.00"), 60.0, Decimal("30.00")),
    ]


def test_revenue_report_lists_every_product(tables):
    _, sales, catalog = tables
    books = [r for r in revenue.category_revenue_report(sales, catalog).collect()
             if r.product_category == "Books"][0]
    assert [p.product_id for p in books.total_revenue_per_product] == ["p1", "p2", "p3", "p4"]
    assert [p.product_id for p in books.top_products] == ["p1", "p3", "p4"]


def test_repeated_sales_leave_rates_unchanged(tables):
    activity, sales, _ = tables
    once = rows(conversion.category_conversion_rate(activity, sales), "product_category", "conversion_rate")
    twice = rows(conversion.category_conversion_rate(activity, sales.unionByName(sales)),
                 "product_category", "conversion_rate")
    assert once == twice


def test_results_survive_repartitioning(tables):
    activity, sales, catalog = tables
    base = rows(revenue.product_profit(sales, catalog), "product_id", "product_category", "profit")
    spread = rows(revenue.product_profit(sales.repartition(7), catalog.repartition(3)),
                  "product_id", "product_category", "profit")
    assert base == spread
