"""Recommended products against a plain version that scores every pair."""

import math
import random
from datetime import datetime

from pyspark.sql import functions as F

from shoplens.plans.recommendations import best_sellers, product_recommendations

BEFORE, AFTER = datetime(2024, 7, 1), datetime(2024, 8, 1)


def recommend(spark, events, sales, k):
    activity = spark.createDataFrame(events, "user_id string, product_id string, activity_ts timestamp_ntz")
    sold = spark.createDataFrame(sales, "user_id string, product_id string, transaction_ts timestamp_ntz")
    chosen, hits = product_recommendations(activity, sold, k=k)
    return sorted((r.user_id, r.rank, r.product_id, round(r.score, 9)) for r in chosen.collect()), tuple(hits.first())


def by_hand(events, sales, k):
    known = [row for row in events + sales if None not in row and row[2] < AFTER]
    bought = [row[:2] for row in sales if None not in row and row[2] < AFTER]
    later = {row[:2] for row in sales if None not in row and row[2] >= AFTER}
    total = {p: sum(b[1] == p for b in bought) for _, p, _ in known}
    rows, hits, plain = [], 0, 0
    for user in {row[0] for row in known}:
        open_to = sorted(p for p in total if (user, p) not in bought)
        seen = {p: sum(e[:2] == (user, p) and e in known for e in events) for p in open_to}
        score = {p: math.log1p(total[p]) + 0.5 * math.log1p(seen[p]) for p in open_to}
        best = sorted(open_to, key=lambda p: (-round(score[p], 9), p))[:k]
        rows += [(user, i + 1, p, round(score[p], 9)) for i, p in enumerate(best)]
        hits += sum((user, p) in later for p in best)
        plain += sum((user, p) in later for p in sorted(open_to, key=lambda p: (-total[p], p))[:k])
    return sorted(rows), (hits, plain)


def test_matches_scoring_every_pair(spark):
    pick = random.Random(4)
    users, products = ["a", "b", "c", "", None], [f"p{i}" for i in range(9)] + [None]

    def rows(n):
        return [(pick.choice(users), products[int(pick.triangular(0, 9.99, 0))], pick.choice([BEFORE, BEFORE, AFTER, None]))
                for _ in range(n)]
    events, sales = rows(60), rows(40)
    for k in (1, 3, 20):
        assert recommend(spark, events, sales, k) == by_hand(events, sales, k)


def test_products_are_ranked_in_several_tasks(spark):
    known = spark.range(3000).select(F.format_string("p%04d", F.col("id") % 1000).alias("product_id"),
                                     (F.col("id") * 7 % 5).alias("sales"))
    total = {}
    for row in known.collect():
        total[row.product_id] = total.get(row.product_id, 0) + row.sales
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = best_sellers(known).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [r.product_id for r in sorted(got, key=lambda r: r.place)] == sorted(total, key=lambda p: (-total[p], p))
    assert sorted(r.place for r in got) == list(range(1, 1001))
    assert len({r.task for r in got}) > 1


def test_without_rows(spark):
    assert recommend(spark, [], [], 3) == ([], (0, 0))
