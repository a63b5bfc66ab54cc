"""Days on which a category's daily sales move to a lasting new level."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import stored


def level_starts(series: np.ndarray, least_days: int) -> list[int]:
    """First days of the stretches of even level into which a series is cut best.

    Cuts are chosen so that the squared deviations from each stretch's mean, plus a price per cut
    that grows with the noise between neighbouring days, are least.  Ties go to fewer, then to
    earlier cuts.  Every suffix of the series is solved from the shorter ones.
    """
    n = len(series)
    if n < 2 * least_days:
        return [0]
    x = series.astype(float)
    price = 3 * np.sum(np.diff(x) ** 2) / (2 * (n - 1)) * np.log(n)
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    # Cost, number of cuts and first cut of the best way to cut the days from i on.
    cost, cuts, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -price  # no price for the end of the series
    cuts[n] = -1
    for i in range(n - least_days, -1, -1):
        ends = np.arange(i + least_days, n + 1)
        spread = squares[ends] - squares[i] - (total[ends] - total[i]) ** 2 / (ends - i)
        costs = spread + price + cost[ends]
        best = np.flatnonzero(costs <= costs.min() + 1e-9 * (1 + squares[n]))
        j = ends[best[np.argmin(cuts[ends[best]])]]
        cost[i], cuts[i], cut[i] = costs[j - i - least_days], cuts[j] + 1, j
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i = cut[i]
    return starts


def sales_level_changes(sales: DataFrame, least_days: int = 14) -> DataFrame:
    """Per category, the stretches of at least ``least_days`` days in which its daily sales keep one level.

    Sales are counted per day first, so a category's series has one number a day, however large it is.
    Days without sales count as 0, from the first to the last day of all sales.
    """
    daily = stored(sales.where(F.col("product_category").isNotNull() & F.col("transaction_ts").isNotNull())
                   .groupBy("product_category", F.to_date("transaction_ts").alias("day"))
                   .agg(F.count(F.lit(1)).alias("sales")), "daily-sales")
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    def stretches(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros((last - first).days + 1, np.int64)
        series[[(day - first).days for day in rows["day"]]] = rows["sales"]
        starts = np.array(level_starts(series, least_days))
        ends = np.append(starts[1:], len(series))
        sums = np.add.reduceat(series, starts)
        means = sums / (ends - starts)
        return pd.DataFrame({
            "product_category": rows["product_category"].iloc[0],
            "start_date": [first + timedelta(int(i)) for i in starts],
            "end_date": [first + timedelta(int(i) - 1) for i in ends],
            "sales": sums, "daily_sales": means, "change": [None, *np.diff(means)]})

    return daily.groupBy("product_category").applyInPandas(stretches, """product_category string, start_date date,
        end_date date, sales long, daily_sales double, change double""")
