"""Levels of daily sales against trying every way to cut a short series."""

import random
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import combinations
from math import log

import numpy as np

from shoplens.operators.levels import level_starts, sales_level_changes


def best_by_hand(series, least):
    n = len(series)
    noise = Fraction(sum((b - a) ** 2 for a, b in zip(series, series[1:])), 2 * (n - 1))
    price = 3 * noise * Fraction(log(n))
    ways = []
    for k in range(n // least):
        for cuts in combinations(range(least, n - least + 1), k):
            edges = [0, *cuts, n]
            parts = [series[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= least:
                spread = sum(sum(v * v for v in part) - Fraction(sum(part) ** 2, len(part)) for part in parts)
                ways.append((spread + k * price, k, edges[:-1]))
    return min(ways)[2]


def test_cuts_equal_the_best_of_all():
    pick = random.Random(2)
    several = 0
    for _ in range(150):
        steps = [pick.choice([0, 5, 20])] * 5 + [pick.choice([0, 5, 30])] * pick.randint(3, 6) + [4] * 4
        series = [level + pick.randint(0, 2) for level in steps]
        expected = best_by_hand(series, 3)
        several += len(expected) > 1
        assert level_starts(np.array(series), 3) == expected
    assert several > 50
    assert level_starts(np.array([7] * 12), 3) == [0]


def test_planted_shift_is_found_and_quiet_categories_have_none(spark):
    start = datetime(2024, 3, 1)
    rows = [("moved", start + timedelta(days=d)) for d in range(80) for _ in range(3 if d < 40 else 12)]
    rows += [("even", start + timedelta(days=d)) for d in range(80) for _ in range(5 + d % 2)]
    rows += [("once", start + timedelta(days=70)), (None, start), ("even", None)]
    sales = spark.createDataFrame(rows, "product_category string, transaction_ts timestamp_ntz")
    got = sorted(map(tuple, sales_level_changes(sales).collect()))
    last, shift = date(2024, 5, 19), date(2024, 4, 10)
    assert got == [("even", start.date(), last, 440, 5.5, None),
                   ("moved", start.date(), shift - timedelta(days=1), 120, 3.0, None),
                   ("moved", shift, last, 480, 12.0, 9.0),
                   ("once", start.date(), last, 1, 1 / 80, None)]


def test_without_sales(spark):
    sales = spark.createDataFrame([], "product_category string, transaction_ts timestamp_ntz")
    assert sales_level_changes(sales).collect() == []
