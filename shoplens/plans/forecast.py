"""Daily sales of each category for the next weeks, learnt from its past ones."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import stored

#: How much each week counts next to the week after it; each category takes the one that served it best.
WEEKLY_WEIGHTS = (0.3, 0.6, 0.8, 0.9, 0.97)


def expected_sales(daily: DataFrame, first: date, start: date, days: int) -> DataFrame:
    """(product_category, weight, sale_date, expected_sales) for ``days`` days from ``start`` on.

    A day is expected to have the weighted mean of the sales on the same weekday of all whole weeks
    from ``first`` to ``start``, the newest counting most (exponential smoothing).  Days without
    sales have no row in ``daily`` and count as 0.
    """
    weeks = max(1, (start - first).days // 7)
    age = F.datediff(F.lit(start), "day") - 1
    known = (daily.where((age >= 0) & (age < 7 * weeks))
             .withColumn("weight", F.explode(F.array(*map(F.lit, WEEKLY_WEIGHTS)))))

    def on_weekday(i: int) -> Column:
        # The i-th day from the start is a multiple of seven days after those of this age.
        share = F.when(age % 7 == 6 - i, F.col("sales") * F.pow("weight", F.floor(age / 7)))
        return F.coalesce(F.sum(share), F.lit(0.0))

    total = (1 - F.pow("weight", F.lit(weeks))) / (1 - F.col("weight"))
    day = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    return (known.groupBy("product_category", "weight").agg(F.array(*map(on_weekday, range(7))).alias("weekdays"))
            .withColumn("day", day)
            .select("product_category", "weight", F.date_add(F.lit(start), F.col("day")).alias("sale_date"),
                    (F.col("weekdays")[F.col("day") % 7] / total).alias("expected_sales")))


def _squared_errors(expected: DataFrame, daily: DataFrame) -> DataFrame:
    actual = daily.select("product_category", F.col("day").alias("sale_date"), "sales")
    error = F.pow(F.col("expected_sales") - F.coalesce("sales", F.lit(0)), F.lit(2))
    return expected.join(actual, ["product_category", "sale_date"], "left").withColumn("squared_error", error)


def category_sales_forecast(sales: DataFrame, cutoff: date = date(2024, 8, 4), days: int = 28) -> tuple[DataFrame, DataFrame]:
    """Expected sales per category and day from ``cutoff`` on, and how good they are.

    Only sales before ``cutoff`` are learnt from.  How fast old weeks lose weight is chosen per
    category by forecasting the last ``days`` known days from those before.  The second table has
    one row: the forecast's squared error, and that of repeating the last known week.
    """
    daily = stored(sales.where(F.col("product_category").isNotNull() & F.col("transaction_ts").isNotNull())
                   .groupBy("product_category", F.to_date("transaction_ts").alias("day"))
                   .agg(F.count(F.lit(1)).alias("sales")), "daily-sales")
    known = daily.where(F.col("day") < F.lit(cutoff))
    first = known.agg(F.min("day")).first()[0] or cutoff

    trial = _squared_errors(expected_sales(known, first, cutoff - timedelta(days), days), known)
    chosen = (trial.groupBy("product_category", "weight").agg(F.sum("squared_error").alias("error"))
              .groupBy("product_category").agg(F.min(F.struct("error", -F.col("weight")))["col2"].alias("chosen")))
    # Categories without earlier sales let old weeks fade slowly.
    categories = known.select("product_category").distinct().join(chosen, "product_category", "left").select(
        "product_category", F.coalesce(-F.col("chosen"), F.lit(WEEKLY_WEIGHTS[-1])).alias("weight"))
    expected = expected_sales(known, min(first, cutoff - timedelta(7)), cutoff, days)
    forecast = stored(categories.join(expected, ["product_category", "weight"], "left")
                      .select("product_category", "sale_date", "expected_sales"), "sales-forecast")

    last_week = known.select("product_category", F.explode(F.sequence(F.lit(1), F.lit((days + 6) // 7))).alias("later"), "day", "sales")
    repeated = (last_week.where(F.col("day") >= F.lit(cutoff - timedelta(7)))
                .select("product_category", F.expr("date_add(day, 7 * later)").alias("sale_date"), F.col("sales").alias("repeated")))
    scored = _squared_errors(forecast, daily).join(repeated, ["product_category", "sale_date"], "left")
    by_repeating = F.pow(F.coalesce("repeated", F.lit(0)) - F.coalesce("sales", F.lit(0)), F.lit(2))
    return forecast, stored(scored.agg(F.sum("squared_error").alias("error"), F.sum(by_repeating).alias("last_week_error")),
                            "forecast-error")
