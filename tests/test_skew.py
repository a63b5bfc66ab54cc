"""A hot user holding a third of all activity and a hot product holding a third of
all sales (made-up rows built for the test) give the same answers as a brute-force
pandas computation, with the data spread over many partitions."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators import conversion, engagement, revenue

LABELS = ["browse", "add_to_cart", "purchase", "Browse", None, "wishlist"]


@pytest.fixture(scope="module")
def skewed(spark):
    key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "1KB")
    n = 30000
    ids = spark.range(n, numPartitions=12)
    activity = ids.select(
        F.col("id").cast("string").alias("log_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), (F.col("id") % 401).cast("string")))
        .alias("user_id"),
        F.element_at(F.array(*[F.lit(x) for x in LABELS]), (F.col("id") % 6 + 1).cast("int")).alias("activity_type"),
        F.when(F.col("id") % 3 == 1, F.lit("p-hot")).otherwise(F.concat(F.lit("p"), (F.col("id") % 53).cast("string")))
        .alias("product_id"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 60).cast("timestamp_ntz").alias("activity_ts"),
        F.timestamp_seconds(F.lit(1_700_000_100) + F.col("id") * 60).cast("timestamp_ntz").alias("arrived_ts"))
    sales = ids.where(F.col("id") < n // 2).select(
        F.col("id").cast("string").alias("transaction_id"),
        F.concat(F.lit("u"), (F.col("id") % 97).cast("string")).alias("user_id"),
        F.element_at(F.array(F.lit("Books"), F.lit("Toys"), F.lit(" Books")), (F.col("id") % 3 + 1).cast("int"))
        .alias("product_category"),
        F.when(F.col("id") % 3 == 0, F.lit("p-hot")).otherwise(F.concat(F.lit("p"), (F.col("id") % 53).cast("string")))
        .alias("product_id"),
        (F.col("id") % 4).cast("int").alias("quantity"),
        ((F.col("id") % 1000) / 10).cast("decimal(18,2)").alias("revenue"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 37).cast("timestamp_ntz").alias("transaction_ts"),
        F.timestamp_seconds(F.lit(1_700_000_050) + F.col("id") * 37).cast("timestamp_ntz").alias("arrived_ts"))
    catalog = spark.range(60).select(
        F.concat(F.lit("p"), F.col("id").cast("string")).alias("product_id"),
        F.lit("x").alias("product_name"), F.lit("Books").alias("product_category"),
        (F.col("id") + 1).cast("decimal(18,2)").alias("price"), F.col("id").alias("catalog_row"))
    yield activity, sales, catalog
    spark.conf.set(key, old)


def test_top_users_with_a_hot_user(skewed):
    activity, _, _ = skewed
    pdf = activity.toPandas()
    expected = (pdf.dropna(subset=["user_id"]).groupby("user_id").size().reset_index(name="n")
                .sort_values(["n", "user_id"], ascending=[False, True]).head(10))
    got = [(r.user_id, r.interactions) for r in engagement.top_engaged_users(activity).collect()]
    assert got == list(zip(expected.user_id, expected.n))
    assert got[0] == ("hot", 10000)


def test_conversion_with_a_hot_product(skewed):
    activity, sales, _ = skewed
    a, s = activity.toPandas(), sales.toPandas()
    s = s.dropna(subset=["product_id", "product_category"])
    latest = (s.sort_values(["transaction_ts", "product_category"]).groupby("product_id").tail(1)
              .set_index("product_id")["product_category"])
    a = a[a.product_id.isin(latest.index)].copy()
    a["category"] = a.product_id.map(latest)
    inter = a[a.activity_type.isin(["browse", "add_to_cart"])].groupby("category").size()
    purch = a[a.activity_type == "purchase"].groupby("category").size()
    got = {r.product_category: (r.interactions, r.purchases) for r in
           conversion.category_conversion_rate(activity, sales).collect()}
    assert got == {c: (int(inter[c]), int(purch.get(c, 0))) for c in inter.index if inter[c] > 0}


def test_top_users_per_category_and_profit_under_skew(skewed, spark):
    activity, sales, catalog = skewed
    top = [tuple(r) for r in engagement.top_users_per_category(activity, sales).collect()]
    a, s = activity.toPandas(), sales.toPandas()
    s = s.dropna(subset=["product_id", "product_category"])
    latest = (s.sort_values(["transaction_ts", "product_category"]).groupby("product_id").tail(1)
              .set_index("product_id")["product_category"])
    a = a[a.product_id.isin(latest.index) & a.user_id.notna()
          & a.activity_type.isin(["browse", "add_to_cart", "purchase"])].copy()
    a["category"] = a.product_id.map(latest)
    counts = a.groupby(["category", "user_id"]).size().reset_index(name="events")
    expected = []
    for category, group in counts.groupby("category"):
        ranked = group.sort_values(["events", "user_id"], ascending=[False, True]).head(3)
        expected += [(category, i + 1, u, int(e)) for i, (u, e) in enumerate(zip(ranked.user_id, ranked.events))]
    assert sorted(top) == sorted(expected)
    assert ("Toys", 1, "hot", 3307) in top
    totals = revenue.product_revenue_totals(sales)
    pdf = sales.toPandas()
    expected = pdf.groupby(["product_category", "product_id"]).size().sum()
    assert totals.agg(F.sum("transactions")).first()[0] == expected
