"""Groups of buyers by how recently, how often and for how much they bought."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import stored

FEATURES = ["recency", "frequency", "amount"]
#: Logarithms are held as whole numbers of this unit, so that sums don't depend on their order.
UNIT = 1e-9
#: Places between a group's least and greatest value at which it may be split.
BINS = 256
#: How often buyers move to the nearest mean.
MOVES = 10


def buyer_features(sales: DataFrame) -> DataFrame:
    """Per user: days since the latest sale, sales, spend, and the logarithms of the three."""
    buyers = (sales.where(F.col("user_id").isNotNull() & F.col("transaction_ts").isNotNull()).groupBy("user_id")
              .agg(F.to_date(F.max("transaction_ts")).alias("last_day"), F.count(F.lit(1)).alias("sales"),
                   F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("spend")))
    buyers = stored(buyers, "buyers")
    newest = buyers.agg(F.max("last_day")).scalar()

    def logarithm(value: Column) -> Column:
        return F.round(F.log1p(value) / UNIT).cast("long")

    return buyers.withColumn("days_since_last", F.datediff(newest, "last_day")).select(
        "user_id", "days_since_last", "sales", "spend", logarithm(F.col("days_since_last")).alias("recency"),
        logarithm(F.col("sales")).alias("frequency"),
        logarithm(F.greatest(F.col("spend").cast("double"), F.lit(0.0))).alias("amount"))


def _best_split(bins: np.ndarray, sums: np.ndarray, scale: np.ndarray) -> tuple[float, int]:
    """How much the best split between two bins lowers the squared distances to the means, and its bin.

    ``sums`` has the number of users and the sum of each feature per bin.
    """
    order = np.argsort(bins)
    below = np.cumsum(sums[order], axis=0)
    low, high = below[:-1], below[-1] - below[:-1]
    apart = (low[:, 1:] / low[:, :1] - high[:, 1:] / high[:, :1]) / scale
    gain = low[:, 0] * high[:, 0] / below[-1, 0] * (apart ** 2).sum(axis=1)
    best = int(np.argmax(gain))
    return float(gain[best]), int(bins[order][best])


def _nearest_means(buyers: DataFrame, group: Column, groups: int, scale: np.ndarray) -> Column:
    """The group whose mean is nearest, after moving buyers and means in turn (Lloyd's algorithm)."""
    last = group
    for _ in range(MOVES):
        means = buyers.groupBy(group.alias("group")).agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(F.col(f).cast("decimal(20,0)")).alias(f) for f in FEATURES]).orderBy("group").collect()
        if len(means) < groups:  # a group has lost all its buyers
            return last
        centres = [[float(row[f]) / row.n for f in FEATURES] for row in means]
        distances = [sum(((F.col(f) - c) / float(s)) ** 2 for f, c, s in zip(FEATURES, centre, scale)) for centre in centres]
        last, group = group, F.array_min(F.array(*[F.struct(d.alias("far"), F.lit(i).alias("group"))
                                                   for i, d in enumerate(distances)]))["group"]
    return last


def customer_segments(sales: DataFrame, k: int = 5) -> DataFrame:
    """All buyers with their segment, numbered from 1 by mean spend, the highest first.

    Buyers start as one group.  Step by step, the one split of a group at a value of one feature is
    made that brings buyers closest to their group's mean; then they move to the nearest means.
    No step is random and sums are exact, so equal buyers are never parted and reruns agree.
    Splits count all buyers into at most ``BINS`` bins per group and feature; only such sums
    reach the driver.
    """
    buyers = stored(buyer_features(sales), "buyer-features")
    exact = [F.col(f).cast("decimal(20,0)") for f in FEATURES]
    moments = buyers.agg(F.count(F.lit(1)), *[F.sum(x) for x in exact], *[F.sum(x * x) for x in exact]).first()
    n = moments[0]
    scale = np.array([((moments[4 + i] - moments[1 + i] ** 2 / n) / n) ** type(moments[1])("0.5") if n else 1
                      for i in range(3)], float)
    scale[scale == 0] = 1

    group: Column = F.lit(0)
    groups = 1
    while groups < k:
        marked = buyers.withColumn("group", group)
        limits = {row.group: row for row in marked.groupBy("group").agg(
            *[f(x).alias(f"{name}_{x}") for x in FEATURES for name, f in (("min", F.min), ("max", F.max))]).collect()}
        options = []
        for feature in FEATURES:
            ranges = {g: (row[f"min_{feature}"], row[f"max_{feature}"]) for g, row in limits.items()
                      if row[f"min_{feature}"] < row[f"max_{feature}"]}
            if not ranges:
                continue
            place = F.lit(None).cast("long")
            for g, (low, high) in ranges.items():
                width = -(-(high - low + 1) // BINS)
                place = F.when(F.col("group") == g, F.floor((F.col(feature) - low) / width)).otherwise(place)
            counted = (marked.withColumn("bin", place).where(F.col("bin").isNotNull()).groupBy("group", "bin")
                       .agg(F.count(F.lit(1)), *[F.sum(x) for x in exact]).collect())
            for g, (low, high) in ranges.items():
                rows = np.array([[float(v) for v in row[1:]] for row in counted if row.group == g])
                if len(rows) > 1:
                    gain, last = _best_split(rows[:, 0].astype(int), rows[:, 1:], scale)
                    options.append((gain, -g, feature, low + (last + 1) * -(-(high - low + 1) // BINS)))
        if not options:  # fewer different buyers than segments
            break
        _, g, feature, above = max(options)
        group = F.when((group == -g) & (F.col(feature) >= above), groups).otherwise(group)
        groups += 1

    group = _nearest_means(buyers, group, groups, scale)
    marked = buyers.withColumn("group", group)
    spend = marked.groupBy("group").agg(F.avg("spend").alias("spend")).collect()
    number = F.lit(None).cast("int")
    for i, row in enumerate(sorted(spend, key=lambda r: (-r.spend, r.group))):
        number = F.when(F.col("group") == row.group, i + 1).otherwise(number)
    return stored(marked.select("user_id", "days_since_last", "sales", "spend", number.alias("segment")), "segments")
